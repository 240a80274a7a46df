"""Ingest straight from files in storage, named by URI, whatever their size.

Files are read with Spark's text reader, so a large one is split over many
tasks; see :mod:`routelake.sources.split_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.text import delivery_folder_of, file_name_of, is_direct_child_of_delivery
from routelake.operators.csv_typing import value_by_name
from routelake.operators.fact import delivery_fact
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.plans.ingest import AIRPORT_FILE_NAMES, AIRPORT_TARGETS, FACT_FLIGHT_TARGETS, FLIGHT_FILE_NAME
from routelake.sinks.lake import external_table, materialize_table, parquet_sink, publish_table
from routelake.sources.landing import relative_path
from routelake.sources.split_csv import csv_lines, split_csv_records


def _long_row_files(records: DataFrame) -> DataFrame:
    """Files with a record longer than their header."""
    return records.where(F.size("fields") > F.col("n_header")).select("path").distinct()


def _accepted(records: DataFrame, left_out: DataFrame) -> DataFrame:
    """Data records of all files that are not left out."""
    bad = left_out.select(F.col("path").alias("_bad"))
    data = records.where("record_no > 0")
    return join_dimension(data, bad, "path", "_bad", measure(bad).fits(DEFAULT_BROADCAST_BYTES), how="left").where("_bad is null").drop("_bad")


def ingest_flight_folder(spark: SparkSession, uri: str, lake_uri: str, table: str, file_glob: str = "*.csv") -> str:
    """Load all flights CSVs below ``uri`` into one cleaned table: lake Parquet, ``<table>_external`` and a native copy.

    Missing text becomes 'unknown', all other text stays as written; Stops and
    Price are integers. A file with a record longer than its header fails the
    ingest, as dropping it would lose flights unnoticed. Returns the native table's name.
    """
    records = split_csv_records(csv_lines(spark, uri, file_glob))
    long_rows = [r["path"] for r in _long_row_files(records).limit(10).collect()]
    if long_rows:
        raise ValueError(f"records longer than their header in {long_rows}")
    rows = records.where("record_no > 0").select(*[value_by_name(name, kind).alias(name) for name, kind in FACT_FLIGHT_TARGETS])
    parquet_sink(rows, lake_uri)
    return materialize_table(spark, external_table(spark, f"{table}_external", lake_uri), table)


def landing_folder_to_fact(spark: SparkSession, uri: str, database: str, mode: str = "errorifexists") -> str:
    """Build ``<database>.fact_flights`` from the loose CSVs of every delivery folder below ``uri``.

    The flights of a delivery meet the airports of the same delivery. Files with a
    record longer than their header are left out and listed in
    ``<database>.left_out_files`` (path, reason); empty files have nothing to leave out. Paths start with the name
    of the folder that ``uri`` names, with or without a scheme. Returns the fact table's name.
    """
    names = [*AIRPORT_FILE_NAMES, FLIGHT_FILE_NAME]
    file_glob = "{" + ",".join(names) + "}"
    records = split_csv_records(csv_lines(spark, uri, file_glob)).withColumn("path", relative_path(F.col("path"), uri))
    records = records.where(is_direct_child_of_delivery(F.col("path")))
    long_rows = _long_row_files(records).withColumn("reason", F.lit("long_row"))
    left_out = spark.table(publish_table(long_rows, f"{database}.left_out_files", mode=mode))

    data = _accepted(records, left_out).withColumn("delivery", delivery_folder_of(F.col("path")))
    is_flights = file_name_of(F.col("path")) == FLIGHT_FILE_NAME
    flights = data.where(is_flights).select("delivery", *[value_by_name(n, k).alias(n) for n, k in FACT_FLIGHT_TARGETS])
    airports = data.where(~is_flights).select("delivery", *[value_by_name(n, k).alias(n) for n, k in AIRPORT_TARGETS])
    return publish_table(delivery_fact(flights, airports, "delivery"), f"{database}.fact_flights", mode=mode)
