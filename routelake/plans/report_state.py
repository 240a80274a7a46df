"""A country report that is kept current as deliveries land.

The state holds partial results per country pair and airline, which can be
added up in any order, and the deliveries they come from. An update reads the
state and the new deliveries only and writes a new version of both. The version
counts once a line in the commit log names it, so a stopped update changes
nothing and a repeated one finds nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.text import delivery_folder_of, file_name_of, is_direct_child_of_delivery
from routelake.operators.csv_typing import value_by_name
from routelake.operators.fact import delivery_fact
from routelake.plans.ingest import AIRPORT_FILE_NAMES, AIRPORT_TARGETS, FACT_FLIGHT_TARGETS, FLIGHT_FILE_NAME
from routelake.session import new_run_dir, written_once
from routelake.sources import tables
from routelake.sources.csv_records import csv_records, is_archive

PAIR = ("origin_country", "dest_country")
PART_SCHEMA = "origin_country string, dest_country string, flight string, n_flights long, total_price long, min_price long, max_price long, last_landed timestamp"


def _merged() -> list[Column]:
    """Partial results added up."""
    return [
        F.sum("n_flights").alias("n_flights"), F.sum("total_price").alias("total_price"), F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"), F.max("last_landed").alias("last_landed"),
    ]


def _state(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame, DataFrame]:
    """Number, partial results and deliveries of the latest whole version; 0 and no rows before the first."""
    try:
        log = spark.read.schema("version long, folder string").parquet(f"{state_dir}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, spark.createDataFrame([], PART_SCHEMA), spark.createDataFrame([], "delivery string")
    last = log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    folder = f"{state_dir}/{last['folder']}"
    return last["version"], spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts"), spark.read.schema("delivery string").parquet(f"{folder}/deliveries")


def delivery_parts(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partial results of the given deliveries, and the deliveries that were complete.

    ``listing`` has a ``delivery`` column besides those of a landing listing. A
    delivery with a record longer than its header counts as read but adds nothing.
    """
    records = written_once(csv_records(listing), "report-records")
    name = F.coalesce("member", file_name_of(F.col("path")))
    names = [AIRPORT_FILE_NAMES[0], FLIGHT_FILE_NAME]
    keyed = records.withColumn("name", name).where(F.col("name").isin(names))
    keyed = keyed.withColumn("delivery", F.when(is_archive(F.col("path")), F.col("path")).otherwise(delivery_folder_of(F.col("path"))))
    judged = keyed.groupBy("delivery").agg(
        F.size(F.collect_set("name")).alias("n_names"), F.bool_or(F.size("fields") > F.col("n_header")).alias("long_row")
    ).where(F.col("n_names") == len(names)).checkpoint()
    data = keyed.where("record_no > 0").join(judged.where("not long_row").select("delivery"), "delivery", "left_semi")
    is_flights = F.col("name") == FLIGHT_FILE_NAME
    flights = data.where(is_flights).select("delivery", *[value_by_name(n, k).alias(n) for n, k in FACT_FLIGHT_TARGETS])
    airports = data.where(~is_flights).select("delivery", *[value_by_name(n, k).alias(n) for n, k in AIRPORT_TARGETS])
    per_delivery = delivery_fact(flights, airports, "delivery").groupBy("delivery", *PAIR, "flight").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("price").alias("total_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    landed = listing.where(is_archive(F.col("path")) | (file_name_of(F.col("path")) == FLIGHT_FILE_NAME))
    landed = landed.select("delivery", F.col("modificationTime").alias("last_landed"))
    return per_delivery.join(landed, "delivery").groupBy(*PAIR, "flight").agg(*_merged()), judged.select("delivery")


def update_report_state(spark: SparkSession, listing: DataFrame, state_dir: str) -> int:
    """Add the deliveries of ``listing`` that the state lacks; returns the state's version.

    A delivery is a folder below the landing folder, or an archive, that holds
    both an airports and a flights CSV. A folder still lacking one is left for a
    later update; an archive is read once, whatever it holds. One update runs at a time.
    """
    version, parts, deliveries = _state(spark, state_dir)
    path = F.col("path")
    loose = is_direct_child_of_delivery(path) & file_name_of(path).isin(AIRPORT_FILE_NAMES[0], FLIGHT_FILE_NAME)
    known = listing.where(loose | is_archive(path)).withColumn("delivery", F.when(is_archive(path), path).otherwise(delivery_folder_of(path)))
    new = known.join(deliveries, "delivery", "left_anti")
    if new.select("path").isEmpty():
        return version
    new_parts, read = delivery_parts(new)
    folder = uuid.uuid4().hex
    parts.unionByName(new_parts).groupBy(*PAIR, "flight").agg(*_merged()).write.parquet(f"{state_dir}/{folder}/parts")
    archives = new.where(is_archive(path)).select("delivery")
    deliveries.unionByName(read).unionByName(archives).distinct().write.parquet(f"{state_dir}/{folder}/deliveries")
    spark.createDataFrame([(version + 1, folder)], "version long, folder string").coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")
    return version + 1


def country_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report of the latest state: flights, airlines, prices and last landing per ordered country pair."""
    _, parts, _ = _state(spark, state_dir)
    report = parts.groupBy(*PAIR).agg(*_merged(), F.count(F.lit(1)).alias("n_airlines"))
    return report.select(*PAIR, "n_flights", "n_airlines", "total_price", "min_price", "max_price", "last_landed")


def report_state_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country report after two updates: one when half of the files had landed, one with all."""
    listing, state_dir = tables.landing_files(spark, tables_dir), new_run_dir(spark, "report-state")
    middle = listing.agg(F.percentile_approx("modificationTime", 0.5).alias("middle")).first()["middle"]
    update_report_state(spark, listing.where(F.col("modificationTime") <= F.lit(middle)), state_dir)
    update_report_state(spark, listing, state_dir)
    return country_report(spark, state_dir)
