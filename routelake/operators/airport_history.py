"""Airport details over time, from all delivered airport lists, and joins to those valid at a time.

A list sets the details of the codes it holds from its landing time on. Spans
of unchanged details are merged, so the history grows with the changes and not
with the deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.operators.csv_typing import source_profiles, value_by_name, with_member_key
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure

DETAILS = ("airport", "City", "State", "Country")
#: Seconds of the periods by which events and spans are matched.
PERIOD_SECONDS = 30 * 24 * 3600


def list_entries(records: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per code and landing time: iata, landed_at and the details set then.

    ``records`` are the CSV records of airport lists, ``landed`` gives each
    path's modificationTime. Lists with a record longer than their header and records
    without a code are left out. Of several records for a code at one time the
    last by path, member and place in the list counts.
    """
    long_lists = with_member_key(source_profiles(records).where("has_long_row")).select(F.col("path").alias("_p"), F.col("_member_key").alias("_mk"))
    data = with_member_key(records.where("record_no > 0"))
    known = join_dimension(data, long_lists, ["path", "_member_key"], ["_p", "_mk"], measure(long_lists).fits(DEFAULT_BROADCAST_BYTES), how="left")
    values = known.where("_p is null").select(
        "path", F.struct("path", "_member_key", "record_no").alias("place"), value_by_name("iata", "nullable_text").alias("iata"),
        F.struct(*[value_by_name(c, "filled_text").alias(c) for c in DETAILS]).alias("details"),
    ).where("iata is not null")
    times = landed.select(F.col("path").alias("_path"), F.col("modificationTime").alias("landed_at"))
    timed = join_dimension(values, times, "path", "_path", measure(times).fits(DEFAULT_BROADCAST_BYTES))
    return timed.groupBy("iata", "landed_at").agg(F.max_by("details", "place").alias("details"))


def validity_spans(entries: DataFrame) -> DataFrame:
    """Merge :func:`list_entries` into spans of unchanged details: iata, the details, valid_from and valid_to.

    ``valid_to`` is the start of the next span, null for the current one. A
    code has one entry per landing time, however often the lists repeat it.
    """
    in_time = Window.partitionBy("iata").orderBy("landed_at")
    changes = entries.withColumn("_before", F.lag("details").over(in_time)).where(~F.col("details").eqNullSafe(F.col("_before")))
    return changes.select(
        "iata", *[F.col(f"details.{c}").alias(c) for c in DETAILS], F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to")
    )


def _period(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / PERIOD_SECONDS).cast("int")


def by_period(spans: DataFrame, last: object) -> DataFrame:
    """Every span once per period that it touches, up to the time ``last``; spans that begin later are dropped."""
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    return spans.where(F.col("valid_from") <= F.lit(last)).withColumn("period", F.explode(F.sequence(_period(F.col("valid_from")), _period(end))))


def fact_as_of(flights: DataFrame, spans: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The fact columns and ``departed``, with the airport details valid when each flight departed.

    Flights and spans meet on code and period, then by exact time, so a flight is
    compared with the changes of one period only, and a busy code is split by
    period. Flights without a departure time, or leaving before their codes were
    first listed, drop. ``flights`` have their missing text filled.
    """
    dated = flights.where("Departed is not null")
    last = dated.agg(F.max("Departed")).first()[0]
    periods = by_period(spans, last).checkpoint() if last is not None else spans.withColumn("period", F.lit(0)).limit(0)
    size = measure(periods)
    part_fits = size.bytes // int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= DEFAULT_BROADCAST_BYTES
    facts = keyed = dated.withColumn("_period", _period(F.col("Departed")))
    for role, code in (("origin", "Orgin"), ("dest", "Dept")):
        names = {"airport": "airport", "iata": "iata", "Country": "country", "City": "city", "State": "state"}
        side = periods.select(*[F.col(c).alias(f"{role}_{n}") for c, n in names.items()], F.col("period").alias("_p"), "valid_from", "valid_to")
        met = join_dimension(
            facts, side, [code, "_period"], [f"{role}_iata", "_p"], size.fits(broadcast_bytes), counted=keyed, hashed=part_fits
        )
        valid = (F.col("valid_from") <= F.col("Departed")) & (F.col("valid_to").isNull() | (F.col("Departed") < F.col("valid_to")))
        facts = met.where(valid).drop("_p", "valid_from", "valid_to", code)
    places = [f"{role}_{n}" for role in ("origin", "dest") for n in ("airport", "iata", "country", "city", "state")]
    return facts.select(
        F.col("Flight").alias("flight"), *places, F.col("Stops").alias("stops"), F.col("Price").alias("price"), F.col("Departed").alias("departed")
    )
