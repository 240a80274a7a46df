"""Calendar parts of a timestamp in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant, as a DATE."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of an instant, as BIGINT."""
    return F.year(utc_day(ts)).cast("bigint")
