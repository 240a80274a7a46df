"""Streaming jobs over the flights and landing_files tables: each streams its table to the end and
returns the resulting table. State, checkpoints and outputs live in a new folder below the session's
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.plans.dashboard import FLIGHTS_BETWEEN_COUNTRIES_SQL, FACT_FLIGHTS_SQL, FACT_ROWS_SQL
from routelake.session import new_run_dir
from routelake.sinks.lake import create_run_database
from routelake.sources import landing as lf
from routelake.sources import tables
from routelake.streaming import flights as fs
from routelake.streaming import landing as ls
from routelake.streaming.batches import BATCH_COLUMN, exact_file_glob, rocksdb_state, run_available


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.flight_stream(spark, exact_file_glob(f"{tables_dir.rstrip('/')}/flights.parquet"))


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-fact")
    run_available(fs.fact_append(_source(spark, tables_dir), tables.airports(spark, tables_dir), f"{run}/fact", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/fact")


STREAM_FACT_APPEND_SQL = FACT_FLIGHTS_SQL


def stream_country_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-pairs")
    db = create_run_database(spark, f"{run}/warehouse")
    table = f"{db}.country_pair_counts"
    run_available(fs.country_pair_counts(_source(spark, tables_dir), tables.airports(spark, tables_dir), table, f"{run}/checkpoint"))
    return fs.current_counts(spark, table, ["origin_country", "dest_country"])


STREAM_COUNTRY_PAIR_COUNTS_SQL = FLIGHTS_BETWEEN_COUNTRIES_SQL


def stream_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily")
    db = create_run_database(spark, f"{run}/warehouse")
    table = f"{db}.daily_departures"
    run_available(fs.daily_departures(_source(spark, tables_dir), tables.airports(spark, tables_dir), table, f"{run}/checkpoint"))
    return fs.current_counts(spark, table, ["origin_country", "day"])


STREAM_DAILY_DEPARTURES_SQL = FACT_ROWS_SQL + """
SELECT origin_country, CAST(timezone('UTC', departed) AS DATE) AS day, count(*) AS n_flights
FROM fact WHERE departed IS NOT NULL GROUP BY 1, 2"""


def stream_distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-distinct")
    with rocksdb_state(spark):
        run_available(fs.distinct_flights(_source(spark, tables_dir), f"{run}/distinct", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/distinct")


STREAM_DISTINCT_FLIGHTS_SQL = "SELECT DISTINCT Flight, Orgin, Dept, Stops, Price, Departed FROM flights"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.listing_stream(spark, exact_file_glob(f"{tables_dir.rstrip('/')}/landing_files.parquet"))


def stream_landing_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned rows of every landed flights CSV to one table, as the files come in."""
    run = new_run_dir(spark, "stream-landing-flights")
    db = create_run_database(spark, f"{run}/warehouse")
    files = ls.flight_files(_landed(spark, tables_dir))
    run_available(ls.landed_flights_stream(files, f"{db}.landed_flights", f"{db}.rejected_files", f"{run}/checkpoint"))
    return spark.table(f"{db}.landed_flights").drop(BATCH_COLUMN)


def stream_landing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every landed archive into its members' tables and its fact rows, as they come in."""
    run = new_run_dir(spark, "stream-landing-archives")
    db = create_run_database(spark, f"{run}/warehouse")
    files = lf.archives(_landed(spark, tables_dir))
    run_available(ls.landed_archives_stream(files, f"{run}/tables", db, f"{run}/checkpoint"))
    return spark.table(f"{db}.fact_flights").drop(BATCH_COLUMN)
