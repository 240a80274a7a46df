"""Jobs over the history of delivered airport lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.text import file_name_of, is_direct_child_of_delivery
from routelake.operators.airport_history import fact_as_of, list_entries, validity_spans
from routelake.operators.clean import fill_unknown
from routelake.plans.ingest import AIRPORT_FILE_NAMES
from routelake.session import written_once
from routelake.sources import tables
from routelake.sources.csv_records import csv_records, is_archive


def airport_spans(listing: DataFrame) -> DataFrame:
    """Validity spans from every airport list of a landing listing, loose or in an archive."""
    path = F.col("path")
    loose = is_direct_child_of_delivery(path) & file_name_of(path).isin(*AIRPORT_FILE_NAMES)
    records = csv_records(listing.where(loose | is_archive(path)))
    lists = written_once(records.where(F.coalesce("member", F.lit(AIRPORT_FILE_NAMES[0])).isin(*AIRPORT_FILE_NAMES)), "airport-lists")
    return validity_spans(list_entries(lists, listing))


def airport_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport code's details over time, one row per span in which they stayed the same."""
    return airport_spans(tables.landing_files(spark, tables_dir))


def fact_flights_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table with airport details as they were when each flight departed."""
    flights = tables.flights(spark, tables_dir).select("Flight", "Orgin", "Dept", "Stops", "Price", "Departed")
    return fact_as_of(fill_unknown(flights), airport_spans(tables.landing_files(spark, tables_dir)))
