"""Spellings of one name, and near spellings of airport codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure


def plain_name(value: Column) -> Column:
    """A name without blanks at either end, in lower case."""
    return F.lower(F.trim(value))


def standard_spellings(uses: DataFrame) -> DataFrame:
    """Map every spelling to the most used one of the same name: kind, spelling, standard, n_uses.

    ``uses`` has one row per use of a ``spelling`` of some ``kind``; nulls are
    left out. Uses are counted before anything else, so only distinct spellings
    are compared. Ties go to the first in code-point order.
    """
    counted = uses.where("spelling is not null").groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("n_uses"))
    best_first = Window.partitionBy("kind", plain_name(F.col("spelling"))).orderBy(F.desc("n_uses"), "spelling")
    return counted.select("kind", "spelling", F.first("spelling").over(best_first).alias("standard"), "n_uses")


def _with_keys(codes: DataFrame, name: str) -> DataFrame:
    """Every code once for itself and once for each way to leave one character out."""
    plain = plain_name(F.col(name))
    without = F.transform(F.sequence(F.lit(1), F.length(plain)), lambda i: F.concat(F.substring(plain, F.lit(1), i - 1), F.substring(plain, i + 1, F.length(plain))))
    keys = F.array_distinct(F.concat(F.array(plain), F.when(F.length(plain) > 0, without).otherwise(F.array().cast("array<string>"))))
    return codes.select("*", plain.alias(f"{name}_plain"), F.explode(keys).alias(f"{name}_key"))


def nearest_codes(codes: DataFrame, known: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each ``code`` with the known codes nearest to it: all columns of ``codes``, suggestion and distance.

    ``codes`` has distinct values in ``code``, ``known`` in ``suggestion``.
    Distance is the fewest characters to insert, delete or replace, blanks at
    the ends and case aside; only distances 0 and 1 count. Two such codes
    agree after leaving at most one character out of each, so they are found by an
    equal key instead of comparing all pairs. A code without a near one keeps one row of nulls.
    """
    index = _with_keys(known.select("suggestion"), "suggestion")
    small = measure(index).fits(broadcast_bytes)
    met = join_dimension(_with_keys(codes.select("code"), "code"), index, "code_key", "suggestion_key", small)
    distance = F.levenshtein("code_plain", "suggestion_plain")
    near = met.select("code", "suggestion", distance.alias("distance")).where("distance <= 1").distinct()
    best = near.groupBy("code").agg(F.min("distance").alias("least"))
    nearest = near.join(best, "code").where("distance = least").drop("least")
    return codes.join(nearest, "code", "left")
