"""Price model: route-group medians shrunk toward their parent groups.

Groups are nested: (origin country, destination country, airline, stops)
inside (countries, stops) inside (stops) inside all flights. Each level's
prediction blends the group's exact median price with its parent's
prediction, weighted by the group's size: (n * median + K * parent) / (n + K).
Large groups keep their own median; a group of one flight moves only part of
the way from its parent toward its own price. Medians minimise absolute
error and ignore the 100-fold outlier fares. The flights are folded once to
counts per (features, price); every level's exact median comes from those
counts, and the levels are joined on their keys, all far smaller than the
flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.medians import fold_counts, lower_medians

FEATURES = ("origin_country", "dest_country", "airline", "stops")
# Finest first; each level's keys contain the next level's keys.
LEVELS = (
    FEATURES,
    ("origin_country", "dest_country", "stops"),
    ("stops",),
)
DEFAULT_SHRINKAGE = 3.0


def training_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with a price and a stop count, the airline named 'airline'."""
    return fact.where(F.col("price").isNotNull() & F.col("stops").isNotNull()).select(
        "origin_country", "dest_country", F.col("flight").alias("airline"), "stops", "price"
    )


def fit_predict(training: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE) -> DataFrame:
    """predicted_price for every distinct feature combination of the training rows."""
    counts = fold_counts(training, FEATURES, "price", "price-model")
    overall = lower_medians(counts, (), "price").first()
    prior_value = float(overall["_m"]) if overall is not None else 0.0
    parent: DataFrame | None = None
    parent_keys: tuple[str, ...] = ()
    k = F.lit(float(shrinkage))
    for keys in reversed(LEVELS):
        level = lower_medians(counts, keys, "price")
        if parent is None:
            joined, prior = level, F.lit(prior_value)
        else:
            joined = level.join(parent.withColumnRenamed("predicted_price", "_prior"), list(parent_keys), "left")
            prior = F.col("_prior")
        blended = (F.col("_n") * F.col("_m") + k * prior) / (F.col("_n") + k)
        parent = joined.select(*keys, blended.cast("double").alias("predicted_price"))
        parent_keys = keys
    return parent.select(*FEATURES, "predicted_price")


def mean_absolute_error(training: DataFrame, predictions: DataFrame) -> float:
    """Mean absolute error of ``predictions`` over the training rows."""
    joined = training.join(predictions, list(FEATURES))
    return joined.agg(F.avg(F.abs(F.col("price") - F.col("predicted_price")))).first()[0]
