"""Exact lower medians of many groupings from one pass over the rows.

Rows are folded once to counts per (keys, value) and written to the shared
folder; each grouping's median then comes from those counts with a running
total over the distinct values of a group, not over its rows, so a group
holding most rows still fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routelake.session import new_run_dir


def fold_counts(rows: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """``rows`` folded to (keys, value, cnt), written once below the shared folder and read back."""
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, label)}/counts"
    rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")).write.parquet(path)
    return spark.read.parquet(path)


def lower_medians(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys``: _n (rows) and _m, the ceil(_n/2)-th smallest ``value`` (repeats counted)."""
    per_value = counts.groupBy(*keys, value).agg(F.sum("cnt").alias("cnt"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = per_value.withColumn("_cum", F.sum("cnt").over(upto)).withColumn("_n", F.sum("cnt").over(whole))
    return ranked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*keys).agg(
        F.first("_n").alias("_n"), F.min(value).alias("_m")
    )
