"""Single pipeline steps as jobs: the CSV scan, the origin join alone, and lake and catalog round trips.

They expose one step of the ingest or fact build on its own, for checking a
step in isolation; each writes to a fresh folder and database and returns
what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.text import null_if_missing
from routelake.operators.clean import fill_unknown
from routelake.operators.fact import airport_role
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.session import new_run_dir
from routelake.sinks import lake
from routelake.sources import landing as lf
from routelake.sources import tables
from routelake.sources.csv_records import csv_records


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every loose CSV of the landing folder, missing-value tokens as nulls:
    path, record_no (0 is the header), fields."""
    recs = csv_records(lf.loose_csv_files(tables.landing_files(spark, tables_dir)))
    return recs.select("path", "record_no", F.transform("fields", null_if_missing).alias("fields"))


def join_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled flights joined to their origin airport only (the first of the fact table's two joins)."""
    airports = fill_unknown(tables.airports(spark, tables_dir))
    flights = fill_unknown(tables.flights(spark, tables_dir).select("Flight", "Orgin", "Dept", "Stops", "Price"))
    origin = airport_role(airports, "origin")
    joined = join_dimension(flights, origin, "Orgin", "origin_iata", measure(airports).fits(DEFAULT_BROADCAST_BYTES))
    return joined.select("Flight", "Orgin", "Dept", "Stops", "Price", *origin.columns)


JOIN_ORIGIN_SQL = """
WITH a AS (
  SELECT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
         coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
         coalesce(Country, 'unknown') AS Country FROM airports)
SELECT coalesce(f.Flight, 'unknown') AS Flight, coalesce(f.Orgin, 'unknown') AS Orgin,
       coalesce(f.Dept, 'unknown') AS Dept, f.Stops, f.Price,
       o.airport AS origin_airport, o.iata AS origin_iata, o.Country AS origin_country,
       o.City AS origin_city, o.State AS origin_state
FROM flights f JOIN a o ON o.iata = coalesce(f.Orgin, 'unknown')"""


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled airports written to a fresh lake folder and read back."""
    uri = f"{new_run_dir(spark, 'parquet-sink')}/lake/airports"
    lake.parquet_sink(fill_unknown(tables.airports(spark, tables_dir)), uri)
    return spark.read.parquet(uri)


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled airports in the lake, read through an external catalog table over them."""
    run = new_run_dir(spark, "external-table")
    db = lake.create_run_database(spark, f"{run}/warehouse")
    uri = lake.parquet_sink(fill_unknown(tables.airports(spark, tables_dir)), f"{run}/lake/airports")
    return spark.table(lake.external_table(spark, f"{db}.airports_external", uri))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airports loaded from a native catalog table and named as a view for SQL."""
    run = new_run_dir(spark, "table-scan")
    db = lake.create_run_database(spark, f"{run}/warehouse")
    lake.publish_table(tables.airports(spark, tables_dir), f"{db}.airports")
    spark.table(f"{db}.airports").createOrReplaceTempView("airports_scan")
    return spark.sql("SELECT iata, airport, City, State, Country FROM airports_scan")


FILLED_AIRPORTS_SQL = """
SELECT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
       coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
       coalesce(Country, 'unknown') AS Country
FROM airports"""
PARQUET_SINK_SQL = FILLED_AIRPORTS_SQL
EXTERNAL_TABLE_SQL = FILLED_AIRPORTS_SQL
TABLE_SCAN_SQL = "SELECT iata, airport, City, State, Country FROM airports"
