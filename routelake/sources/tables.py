"""Read the parsed airport and flight tables and the landing-file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AIRPORT_COLUMNS = ("iata", "airport", "City", "State", "Country")
FLIGHT_COLUMNS = ("Flight", "Orgin", "Dept", "Stops", "Price", "Departed")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports").select(*AIRPORT_COLUMNS)


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing-folder listing: path, modificationTime, length, content."""
    return read_table(spark, tables_dir, "landing_files")
