"""Streams over the landing folder: new files are picked up in landing-time order.

Spark's file source remembers every path it has handed out in the query's
checkpoint, so each path is loaded once across stops and restarts (a
'_retry' folder is a new path and loads again). Each micro-batch writes its
own partition of batch-keyed tables, so a replayed batch replaces its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routelake.functions.text import file_name_of
from routelake.operators.csv_typing import MEMBER_KEY, source_types, value_by_name, with_member_key
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.plans.ingest import ARCHIVE_FACT_COLUMNS, FLIGHT_FILE_NAME, FLIGHT_TARGETS, archive_fact_rows
from routelake.plans.ingest_core import ingest_sources
from routelake.sources.csv_records import csv_records
from routelake.sources.landing import loose_csv_files
from routelake.streaming.batches import create_batch_table, write_batch

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LANDED_FLIGHT_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType())]
    + [T.StructField(n, T.StringType() if k == "text" else T.DoubleType()) for n, k in FLIGHT_TARGETS]
)
REJECTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("member", T.StringType()), T.StructField("reason", T.StringType())
])


# How far back a file may have landed and still be picked up.
MAX_FILE_AGE = "36500d"


def landing_stream(
    spark: SparkSession, landing_root: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files matching ``<landing_root>/*/<file_glob>`` (directly in a delivery folder), with
    paths relative to the root's parent ('landing/<drop>/<name>')."""
    root = landing_root.rstrip("/")
    # Deliveries can land long after one another; by default the file source
    # forgets files more than 7 days older than the newest it has seen.
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{root}/*/{file_glob}")
    prefix = root.rsplit("/", 1)[-1]
    rel = F.concat(F.lit(prefix + "/"), F.substring_index(F.col("path"), "/", -2))
    return files.select(rel.alias("path"), "modificationTime", "length", "content")


def listing_stream(spark: SparkSession, listing_path: str) -> DataFrame:
    """New files from a folder (or glob) of Parquet listings with the columns of ``binaryFile``."""
    return spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(listing_path)


def flight_files(files: DataFrame) -> DataFrame:
    """The flights CSVs directly in a delivery folder."""
    return loose_csv_files(files).where(file_name_of(F.col("path")) == FLIGHT_FILE_NAME)


def clean_flight_rows(files: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned flight rows of a batch of loose flights CSVs, and the files rejected.

    ``records`` are the decoded records of ``files``. Text nulls become 'unknown'; Stops and Price
    are parsed numbers; a file with a row longer than its header is rejected.
    """
    profiles = source_types(records)
    accepted = profiles.where(~F.col("has_long_row")).select(
        F.col("path").alias("_p"), F.col(MEMBER_KEY).alias("_mk"), "types"
    )
    data = with_member_key(records.where(F.col("record_no") > 0))
    small = measure(accepted).fits(DEFAULT_BROADCAST_BYTES)
    joined = join_dimension(data, accepted, ["path", MEMBER_KEY], ["_p", "_mk"], small)
    rows = joined.select("path", *[value_by_name(n, k).alias(n) for n, k in FLIGHT_TARGETS])
    long_rows = profiles.where("has_long_row").select("path", "member", F.lit("long_row").alias("reason"))
    empty = files.join(profiles.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("string").alias("member"), F.lit("empty").alias("reason")
    )
    return rows, long_rows.unionByName(empty)


def landed_flights_stream(
    files: DataFrame, table: str, rejected_table: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append the cleaned rows of each new flights CSV to the batch-keyed ``table``; report
    rejected files in ``rejected_table``."""
    spark = files.sparkSession
    create_batch_table(spark, table, LANDED_FLIGHT_SCHEMA)
    create_batch_table(spark, rejected_table, REJECTED_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        records = csv_records(batch).persist()
        try:
            rows, rejected = clean_flight_rows(batch, records)
            write_batch(rows, batch_id, table)
            write_batch(rejected, batch_id, rejected_table)
        finally:
            records.unpersist()

    return (
        files.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


ARCHIVE_FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("stops", "price") else T.StringType()) for c in ARCHIVE_FACT_COLUMNS]
)


def landed_archives_stream(
    files: DataFrame, work_dir: str, database: str, checkpoint_dir: str
) -> StreamingQuery:
    """For each new archive: its '.csv' members become tables (as the archive ingest does) and its
    fact rows are appended to ``<database>.fact_flights``; rejected archives go to
    ``<database>.rejected_archives``."""
    spark = files.sparkSession
    fact_table = create_batch_table(spark, f"{database}.fact_flights", ARCHIVE_FACT_SCHEMA)
    rejected_table = create_batch_table(
        spark, f"{database}.rejected_archives",
        T.StructType([T.StructField("archive", T.StringType()), T.StructField("reason", T.StringType())]),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        run = ingest_sources(
            spark, batch, f"{work_dir}/batches/{batch_id}-{uuid.uuid4().hex[:8]}", database,
            infer_types=True, lake_dir=work_dir, skip_clashes=False, register=True,
        )
        fact, rejected = archive_fact_rows(run)
        write_batch(fact, batch_id, fact_table)
        write_batch(rejected, batch_id, rejected_table)

    return (
        files.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
