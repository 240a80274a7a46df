"""Ingest jobs: loose airport and flight CSVs, archives to facts, and a restartable landing ingest."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.functions.text import file_name_of
from routelake.operators.fact import FACT_COLUMNS, delivery_fact
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES
from routelake.plans.ingest_core import NO_READABLE_CSV, IngestRun, ingest_sources
from routelake.session import new_run_dir
from routelake.sinks.lake import create_run_database, publish_table, quote
from routelake.sources import landing as lf
from routelake.sources import tables
from routelake.sources.csv_records import RECORD_SCHEMA, csv_records

AIRPORT_FILE_NAMES = ("AirPorts.csv", "Airports.csv")
FLIGHT_FILE_NAME = "Flights(2).csv"
AIRPORT_TARGETS = [("iata", "filled_text"), ("airport", "filled_text"), ("City", "filled_text"),
                   ("State", "filled_text"), ("Country", "filled_text")]
FLIGHT_TARGETS = [("Flight", "text"), ("Orgin", "text"), ("Dept", "text"), ("Stops", "double"),
                  ("Price", "double"), ("Departed", "text")]
# Flight columns as the fact table needs them.
FACT_FLIGHT_TARGETS = [("Flight", "filled_text"), ("Orgin", "filled_text"), ("Dept", "filled_text"), ("Stops", "bigint"), ("Price", "bigint")]


def _new_run(spark: SparkSession, label: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, label)
    return run_dir, create_run_database(spark, f"{run_dir}/warehouse")


def _named(listing: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return lf.loose_csv_files(listing).where(file_name_of(F.col("path")).isin(*names))


def ingest_airport_files(spark: SparkSession, listing: DataFrame, run_dir: str, database: str, register: bool = False) -> IngestRun:
    """Every loose airports CSV as its own cleaned all-text table; rejects go to ``<database>.rejected_files``."""
    return ingest_sources(
        spark, _named(listing, AIRPORT_FILE_NAMES), run_dir, database, infer_types=False, skip_clashes=False,
        rejected_table=f"{database}.rejected_files", register=register,
    )


def ingest_flight_files(spark: SparkSession, listing: DataFrame, run_dir: str, database: str, register: bool = False) -> IngestRun:
    """Every loose flights CSV as its own cleaned table typed from its values."""
    return ingest_sources(
        spark, _named(listing, (FLIGHT_FILE_NAME,)), run_dir, database, infer_types=True,
        rejected_table=f"{database}.rejected_files", register=register,
    )


def ingest_airport_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined rows of the loose airports CSVs after their per-file ingest."""
    run_dir, db = _new_run(spark, "ingest-airports")
    run = ingest_airport_files(spark, tables.landing_files(spark, tables_dir), run_dir, db, register=True)
    return run.rows(AIRPORT_TARGETS).drop("member")


def ingest_flight_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined rows of the loose flights CSVs after their per-file ingest."""
    run_dir, db = _new_run(spark, "ingest-flights")
    run = ingest_flight_files(spark, tables.landing_files(spark, tables_dir), run_dir, db, register=True)
    return run.rows(FLIGHT_TARGETS).drop("member")


ARCHIVE_FACT_COLUMNS = ("archive", *FACT_COLUMNS)


def archive_fact_rows(run: IngestRun, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """Fact rows of every usable archive of an archive ingest, and the rejected archives.

    An archive is usable when no member has a row longer than its header and
    both its airports and flights members were loaded. Flights join the airports
    of their own archive on (archive, code), exactly.
    """
    members = run.sources.groupBy(F.col("path").alias("archive")).agg(
        F.bool_or(F.col("status") == "long_row").alias("long_row"),
        F.bool_or((F.col("member") == AIRPORT_FILE_NAMES[0]) & (F.col("status") == "ok")).alias("has_airports"),
        F.bool_or((F.col("member") == FLIGHT_FILE_NAME) & (F.col("status") == "ok")).alias("has_flights"),
    )
    reason = F.when(F.col("long_row"), "long_row").when(~F.col("has_airports"), "no_airports").when(
        ~F.col("has_flights"), "no_flights"
    )
    judged = members.withColumn("reason", reason)
    usable = judged.where(F.col("reason").isNull()).select(F.col("archive").alias("_ok"))
    unread = run.rejected.where(F.col("reason") == NO_READABLE_CSV).select(F.col("path").alias("archive"), "reason")
    rejected = judged.where(F.col("reason").isNotNull()).select("archive", "reason").unionByName(unread)

    airports = run.rows(AIRPORT_TARGETS).where(F.col("member") == AIRPORT_FILE_NAMES[0])
    airports = airports.select(F.col("path").alias("archive"), "iata", "airport", "City", "State", "Country")
    flights = run.rows(FACT_FLIGHT_TARGETS).where(F.col("member") == FLIGHT_FILE_NAME)
    flights = flights.join(usable, flights["path"] == usable["_ok"], "left_semi").withColumnRenamed("path", "archive")

    fact = delivery_fact(flights, airports, "archive", broadcast_bytes)
    return fact, rejected


def archives_to_fact(
    spark: SparkSession, listing: DataFrame, run_dir: str, database: str, mode: str = "errorifexists", register: bool = False
) -> str:
    """Ingest every archive's '.csv' members as tables and publish ``<database>.fact_flights``.

    Rejected archives go to ``<database>.rejected_archives``. The fact table is
    published with ``mode`` ('errorifexists' by default, 'overwrite' when asked).
    ``register`` gives every member its catalog tables.
    Returns the fact table's name.
    """
    run = ingest_sources(
        spark, lf.archives(listing), run_dir, database, infer_types=True, skip_clashes=False,
        rejected_table=f"{database}.rejected_files", register=register,
    )
    fact, rejected = archive_fact_rows(run)
    rejected.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.rejected_archives")
    return publish_table(fact, f"{database}.fact_flights", mode=mode)


def archive_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, db = _new_run(spark, "archive-to-fact")
    name = archives_to_fact(spark, tables.landing_files(spark, tables_dir), run_dir, db, register=True)
    return spark.table(name)


# Restartable ingest of every loose CSV ------------------------------------------------

DONE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_key", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch", T.StringType()),
])


def _state_database(spark: SparkSession, state_dir: str) -> str:
    name = "routelake_" + hashlib.sha1(state_dir.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{state_dir}/warehouse'")
    return name


def _done_log(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/done"
    try:
        return spark.read.schema(DONE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has finished yet.
        return spark.createDataFrame([], DONE_SCHEMA)


def resumable_landing_ingest(
    spark: SparkSession,
    listing: DataFrame,
    state_dir: str,
    files_per_batch: int = 50_000,
    max_batches: int | None = None,
    register: bool = False,
) -> DataFrame:
    """Load every top-level CSV of every delivery folder into its own table, resumably.

    Progress lives in ``<state_dir>/done``: after a batch's tables are written
    and registered, its files are appended there, so a restart skips them.
    A batch cut short is redone on restart; its tables are rewritten with
    dynamic partition overwrite, so nothing doubles. The pending files are
    decoded in one pass and staged by batch, so file contents are read once
    per start however many batches there are. Empty files, files with a
    long row and files whose table name is empty or collides in their folder are
    skipped and logged. ``max_batches`` stops after that many batches (to
    resume later); ``register`` also creates catalog tables. Returns one row per
    written table: folder, table_name, n_rows.
    """
    db = _state_database(spark, state_dir)
    loose = lf.loose_csv_files(listing)
    manifest = lf.csv_manifest(listing)
    colliding = manifest.where("bad").select(F.concat("folder", "file_name").alias("path"))
    done = _done_log(spark, state_dir)
    pending = loose.join(done.select("path"), "path", "left_anti")
    n_pending = pending.count()
    if n_pending == 0:
        return _written_tables(spark, state_dir)
    n_batches = max(1, -(-n_pending // files_per_batch))
    # Files of one delivery folder share a batch. All pending files are decoded
    # in one pass, staged by batch, so each batch reads only its own records.
    batch_of = F.pmod(F.xxhash64(F.substring_index(F.col("path"), "/", 2)), F.lit(n_batches)).cast("int")
    run_id = uuid.uuid4().hex[:12]
    staged_dir = f"{state_dir}/staged/{run_id}"
    csv_records(pending).withColumn("batch", batch_of).write.partitionBy("batch").parquet(staged_dir)
    staged_schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])
    staged = spark.read.schema(staged_schema).parquet(staged_dir)
    paths = pending.select("path", batch_of.alias("batch"))
    for i, b in enumerate(range(n_batches)):
        if max_batches is not None and i >= max_batches:
            break
        batch_id = f"{run_id}-{b}"
        run = ingest_sources(
            spark, paths.where(F.col("batch") == b).drop("batch"), f"{state_dir}/batches/{batch_id}", db,
            infer_types=True, colliding=colliding, lake_dir=state_dir, register=register,
            records=staged.where(F.col("batch") == b).drop("batch"),
        )
        ok = run.sources.select(
            "path", "folder", "table_name", "table_key", F.col("n_data").cast("bigint").alias("n_rows"), "status"
        )
        skipped = run.rejected.where(F.col("reason") == "empty").select(
            "path", F.regexp_extract("path", r"^([^/]+/[^/]+/)", 1).alias("folder"),
            F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("table_key"),
            F.lit(0).cast("bigint").alias("n_rows"), F.col("reason").alias("status"),
        )
        ok.unionByName(skipped).withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{state_dir}/done")
    return _written_tables(spark, state_dir)


def _written_tables(spark: SparkSession, state_dir: str) -> DataFrame:
    log = _done_log(spark, state_dir).where(F.col("status") == "ok")
    return log.groupBy("folder", "table_name").agg(F.max("n_rows").alias("n_rows"))


def restart_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    state_dir = new_run_dir(spark, "landing-ingest")
    return resumable_landing_ingest(spark, tables.landing_files(spark, tables_dir), state_dir)
