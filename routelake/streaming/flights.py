"""Streams of flight rows: fact append, running country-pair counts, daily departures, de-duplication.

Flights arrive as Parquet files in a folder (or a glob); airports is a fixed
table joined to each micro-batch (broadcast when its measured size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routelake.functions.timeparts import utc_day
from routelake.operators.fact import build_fact
from routelake.streaming.batches import FOLD_EVERY, compact_batches, create_batch_table, latest_per_key, write_batch

FLIGHT_SCHEMA = T.StructType([
    T.StructField("Flight", T.StringType()),
    T.StructField("Orgin", T.StringType()),
    T.StructField("Dept", T.StringType()),
    T.StructField("Stops", T.LongType()),
    T.StructField("Price", T.LongType()),
    T.StructField("Departed", T.TimestampType()),
])


def flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight rows of the Parquet files at ``source`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def fact_append(
    flights: DataFrame, airports: DataFrame, fact_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append each micro-batch's fact rows to the Parquet fact table at ``fact_dir``.

    The file sink commits each batch once through its log, so a restart
    neither loses nor repeats rows; read the table with ``spark.read.parquet``.
    """
    return (
        build_fact(flights, airports)
        .writeStream.format("parquet")
        .option("path", fact_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _running_counts(
    counts: DataFrame, table: str, checkpoint_dir: str
) -> StreamingQuery:
    keys = [c for c in counts.columns if c != "n_flights"]

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)
        if batch_id and batch_id % FOLD_EVERY == 0:
            compact_batches(batch.sparkSession, table, keys, "n_flights", batch_id - 1)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def country_pair_counts(
    flights: DataFrame, airports: DataFrame, table: str, checkpoint_dir: str
) -> StreamingQuery:
    """Running fact-row counts per country pair; each micro-batch writes the pairs it changed to
    the batch-keyed ``table`` (read it with :func:`current_counts`)."""
    spark = flights.sparkSession
    counts = build_fact(flights, airports).groupBy("origin_country", "dest_country").agg(
        F.count(F.lit(1)).alias("n_flights")
    )
    create_batch_table(spark, table, counts.schema)
    return _running_counts(counts, table, checkpoint_dir)


def daily_departures(
    flights: DataFrame, airports: DataFrame, table: str, checkpoint_dir: str
) -> StreamingQuery:
    """Running takeoffs per origin country and UTC day of departure.

    There is no watermark: a late row still counts in its own day however late
    it comes (state is one counter per country and day). Rows without a
    departure time are left out.
    """
    spark = flights.sparkSession
    fact = build_fact(flights, airports, extra_cols=("Departed",)).where(F.col("departed").isNotNull())
    counts = fact.groupBy("origin_country", utc_day(F.col("departed")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_flights")
    )
    create_batch_table(spark, table, counts.schema)
    return _running_counts(counts, table, checkpoint_dir)


def current_counts(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest running count per key of a table fed by :func:`country_pair_counts` or
    :func:`daily_departures`."""
    return latest_per_key(spark.table(table), keys, "n_flights")


def distinct_flights(flights: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Drop repeated flight rows (all six columns, nulls equal) however far apart they arrive.

    With no bound on the distance between repeats the state keeps every distinct
    row; use :func:`routelake.streaming.batches.rocksdb_state` for large streams.
    """
    return (
        flights.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
