"""Fill missing text with 'unknown'."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelake.functions.text import UNKNOWN


def fill_unknown(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls in every text column with ``value``; other columns keep their nulls.

    Non-null text is left untouched (no trimming, no case change), so the job is
    idempotent and keeps the row count.
    """
    return df.na.fill(value)
