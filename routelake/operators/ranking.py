"""Top-k: the "most" form of any count report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(report: DataFrame, k: int, keys: Sequence[str], measure: str = "n_flights") -> DataFrame:
    """The k groups with the largest ``measure``; ties go to the smaller key text (code-point order).

    Spark keeps only k rows per task (TakeOrderedAndProject), so ranking needs
    no sort of the whole report. Output: rank (1..k), keys, measure.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc(measure), *[F.asc(c) for c in keys]]
    kept = report.orderBy(*order).limit(k)
    return kept.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, measure
    )
