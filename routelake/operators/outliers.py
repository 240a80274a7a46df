"""Flag implausible fares: zero prices and prices far from the usual fare of their route.

The usual fare blends the exact median prices of the airport pair, the country
pair and all flights: a median of n fares counts n against ``weight`` for the
wider one, so a route's own fares gain weight evenly as they grow in number. The fares are folded once to counts per (route, price), and all three
medians come from those counts. The counts are judged too, so the flights themselves
are only read again to pick those whose fare was flagged. A fare is flagged when it is zero or negative, at least
``factor`` times the usual fare, or at most the usual fare divided by ``factor``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.operators.lineage import cut_lineage
from routelake.operators.medians import fold_counts, lower_medians

DEFAULT_FACTOR = 20.0
DEFAULT_WEIGHT = 5.0
_KEYS = ("origin_iata", "dest_iata", "origin_country", "dest_country")


def price_outlier_flags(
    fact_with_time: DataFrame, factor: float = DEFAULT_FACTOR, weight: float = DEFAULT_WEIGHT,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    priced = fact_with_time.where(F.col("price").isNotNull())
    counts = fold_counts(priced, _KEYS, "price", "fare-outliers")
    pairs = cut_lineage(lower_medians(counts, ("origin_country", "dest_country"), "price").toDF("_co", "_cd", "_cn", "_cm"))
    overall_row = lower_medians(counts, (), "price").first()
    overall = F.lit(float(overall_row["_m"]) if overall_row is not None else 0.0)
    wide = (F.col("_cn") * F.col("_cm") + weight * overall) / (F.col("_cn") + weight)
    usual = (F.col("_rn") * F.col("_rm") + weight * wide) / (F.col("_rn") + weight)
    # Equal prices of a route count together, whatever countries its codes stand for.
    route = Window.partitionBy("origin_iata", "dest_iata")
    upto = route.orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("cnt").over(upto), "_rn": F.sum("cnt").over(route)})
    routes = ranked.withColumn("_rm", F.min(F.when(F.col("_cum") >= F.ceil(F.col("_rn") / 2), F.col("price"))).over(route))
    judged = join_dimension(routes, pairs, ["origin_country", "dest_country"], ["_co", "_cd"], measure(pairs).fits(broadcast_bytes))
    judged = judged.withColumn("usual_price", usual.cast("double"))
    p, u = F.col("price"), F.col("usual_price")
    reason = (
        F.when(p <= 0, "zero_or_negative")
        .when((u > 0) & (p >= u * F.lit(factor)), "far_above_usual")
        .when((u > 0) & (p <= u / F.lit(factor)), "far_below_usual")
    )
    fares = [*_KEYS, "price"]
    flags = judged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    flags = cut_lineage(flags.select(*[F.col(c).alias(f"_{c}") for c in fares], "usual_price", "reason"))
    above = F.col("reason") == "far_above_usual"
    low, high = flags.agg(F.max(F.when(~above, F.col("_price"))), F.min(F.when(above, F.col("_price")))).first()
    # Every flagged fare lies beyond one of these two, so that few others take part in the join.
    beyond = F.coalesce(p <= F.lit(low), F.lit(False)) | F.coalesce(p >= F.lit(high), F.lit(False))
    flagged = join_dimension(priced.where(beyond), flags, fares, [f"_{c}" for c in fares], measure(flags).fits(broadcast_bytes))
    return flagged.select(
        "flight", "origin_iata", "dest_iata", "origin_country", "dest_country", "stops", "price", "departed",
        "usual_price", F.when(u > 0, p / u).alias("price_ratio"), "reason",
    )
