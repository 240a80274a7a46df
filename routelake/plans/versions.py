"""Keep the flights table at the last delivered flights list that can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelake.functions.text import file_name_of, is_direct_child_of_delivery
from routelake.functions.timeparts import utc_day
from routelake.operators.csv_typing import value_by_name
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.plans.ingest import FACT_FLIGHT_TARGETS, FLIGHT_FILE_NAME
from routelake.session import new_run_dir, written_once
from routelake.sinks.lake import create_run_database, switch_table
from routelake.sources import tables
from routelake.sources.csv_records import csv_outcomes, csv_records, is_archive


def flight_versions(listing: DataFrame) -> DataFrame:
    """Every delivered flights list: path, landed_at, whether it can be loaded (accepted) and its n_records."""
    path = F.col("path")
    loose = is_direct_child_of_delivery(path) & (file_name_of(path) == FLIGHT_FILE_NAME)
    found = csv_outcomes(listing.where(loose | is_archive(path))).where(F.when(is_archive(path), F.col("member") == FLIGHT_FILE_NAME).otherwise(True))
    times = listing.select(F.col("path").alias("_path"), F.col("modificationTime").alias("landed_at"))
    timed = join_dimension(found, times, "path", "_path", measure(times).fits(DEFAULT_BROADCAST_BYTES))
    return timed.select("path", "landed_at", (F.col("outcome") == "loaded").alias("accepted"), "n_records")


def version_log(versions: DataFrame) -> DataFrame:
    """What the flights table holds after each version: path, accepted, current_path and n_rows.

    Versions go by landing time, then path. The last accepted one is carried
    forward inside each day and from day to day, so no task sees all versions.
    """
    day = utc_day(F.col("landed_at"))
    held = F.when(F.col("accepted"), F.struct("landed_at", "path", "n_records"))
    dated = versions.withColumn("day", day).withColumn("held", held)
    per_day = dated.groupBy("day").agg(F.max("held").alias("held"))
    before = per_day.select("day", F.max("held").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    so_far = Window.partitionBy("day").orderBy("landed_at", "path").rowsBetween(Window.unboundedPreceding, 0)
    current = F.coalesce(F.max("held").over(so_far), F.col("before"))
    return dated.join(before, "day").select("path", "accepted", current.alias("current")).select(
        "path", "accepted", F.col("current.path").alias("current_path"), F.coalesce("current.n_records", F.lit(0)).alias("n_rows")
    )


def replace_flights_by_versions(spark: SparkSession, listing: DataFrame, table: str, versions_uri: str) -> DataFrame:
    """Bring external ``table`` to the last delivered flights list that can be loaded; returns the :func:`version_log`.

    Lists that a later one replaces anyway are judged but not written. The rows
    are cleaned (missing text 'unknown', Stops and Price integers) and shown in one switch.
    """
    log = version_log(written_once(flight_versions(listing), "flight-versions")).checkpoint()
    accepted = log.where("accepted").select("path").join(listing.select("path", "modificationTime"), "path")
    last = accepted.agg(F.max(F.struct("modificationTime", "path")).alias("last")).first()["last"]
    if last is not None:
        records = csv_records(listing.where(F.col("path") == last["path"]), strict=True)
        rows = records.where((F.col("record_no") > 0) & (F.coalesce("member", F.lit(FLIGHT_FILE_NAME)) == FLIGHT_FILE_NAME))
        switch_table(rows.select(*[value_by_name(n, k).alias(n) for n, k in FACT_FLIGHT_TARGETS]), table, versions_uri)
    return log


def lake_copy_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the flights table by each delivered list in turn; what it holds after each."""
    run_dir = new_run_dir(spark, "flight-versions")
    database = create_run_database(spark, f"{run_dir}/warehouse")
    return replace_flights_by_versions(spark, tables.landing_files(spark, tables_dir), f"{database}.flights", f"{run_dir}/lake/flights")
