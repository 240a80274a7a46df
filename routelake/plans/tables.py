"""Table jobs: land cleaned flights in the lake, append airports under a guard, publish the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routelake.operators.clean import fill_unknown
from routelake.operators.fact import build_fact
from routelake.plans import dashboard
from routelake.session import new_run_dir
from routelake.sinks.lake import (
    append_table,
    create_run_database,
    create_table_if_absent,
    external_table,
    materialize_table,
    parquet_sink,
)
from routelake.sources import tables


def _new_run(spark: SparkSession, label: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, label)
    return run_dir, create_run_database(spark, f"{run_dir}/warehouse")


def land_flights(spark: SparkSession, flights: DataFrame, lake_uri: str, database: str, table: str = "flights") -> str:
    """Replace the lake copy of the filled flights, re-register ``<table>_external`` over it and
    replace the native ``<table>`` with a full copy. Returns the native table's name."""
    parquet_sink(fill_unknown(flights), lake_uri, f"{database}.{table}_external")
    ext = external_table(spark, f"{database}.{table}_external", lake_uri)
    return materialize_table(spark, ext, f"{database}.{table}")


def land_flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, db = _new_run(spark, "land-flights")
    return spark.table(land_flights(spark, tables.flights(spark, tables_dir), f"{run_dir}/lake/flights", db))


LAND_FLIGHTS_TABLE_SQL = """
SELECT coalesce(Flight, 'unknown') AS Flight, coalesce(Orgin, 'unknown') AS Orgin,
       coalesce(Dept, 'unknown') AS Dept, Stops, Price, Departed
FROM flights"""


def append_required(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Create ``table`` from ``df``'s columns (all required) if absent, then append ``df`` to it."""
    create_table_if_absent(spark, table, df)
    append_table(spark, table, df)
    return table


def append_airports_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, db = _new_run(spark, "append-airports")
    filled = fill_unknown(tables.airports(spark, tables_dir))
    return spark.table(append_required(spark, filled, f"{db}.airports"))


APPEND_AIRPORTS_REQUIRED_SQL = """
SELECT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
       coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
       coalesce(Country, 'unknown') AS Country
FROM airports"""


def publish_fact(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    table: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> str:
    """Build the fact table and save it as ``table``; fails if it exists unless ``mode='overwrite'``.

    ``partition_by`` (for example ('origin_country',)) lets the origin-country
    selector prune whole folders.
    """
    writer = build_fact(flights, airports).write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return table


BUILD_FACT_FLIGHTS_SQL = dashboard.FACT_FLIGHTS_SQL


def build_fact_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, db = _new_run(spark, "fact-flights")
    name = publish_fact(
        spark, tables.flights(spark, tables_dir), tables.airports(spark, tables_dir), f"{db}.fact_flights"
    )
    return spark.table(name)
