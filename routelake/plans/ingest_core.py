"""Batched ingest of landed CSV files and archive members into one table per source.

Every source (a loose CSV or a '.csv' member of an archive) becomes its own
cleaned, typed Parquet table in the lake, an external catalog table over it
and a native copy, as one table per file is the model users query. The data
work does not loop over files:

1. the selected files are decoded once (``mapInArrow``) and staged as Parquet;
2. one aggregate pass profiles every source (header, row count, long rows) and
   infers its column types;
3. sources with the same header and types share a *signature*; one pass deals
   the records out by signature, and each signature is one write job over its
   own records, partitioned by table, with dynamic partition overwrite, so a
   rerun replaces a table instead of adding to it;
4. the driver collects the distinct signatures and, if asked to register catalog
   tables, pages through the sources.

Sources that are empty or damaged, have a row longer than their header, or whose
table name is empty or collides are rejected and reported, not loaded; their
neighbours in the same archive are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.functions.text import delivery_folder_of, file_name_of, table_name_first_dot
from routelake.operators.csv_typing import (
    MEMBER_KEY,
    column_names,
    source_types,
    typed_value,
    value_by_name,
    with_member_key,
)
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.sinks.lake import external_table
from routelake.sources.csv_records import UNREADABLE, csv_records

#: Why an archive that is damaged, or holds no CSV with records, is rejected.
NO_READABLE_CSV = "no_readable_csv"

# Driver threads submitting independent writes and catalog calls at once.
PARALLEL_SUBMITTERS = 8
# Sources whose catalog tables are registered before the driver fetches more.
REGISTER_PAGE = 1000

SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


# Records dealt out by signature.
DEALT_SCHEMA = "table_key string, fields array<string>, sig string"


@dataclass(frozen=True)
class SourceTable:
    """One loaded source and where its table lives."""

    path: str
    member: str | None
    folder: str
    table_name: str
    table_key: str
    signature: str
    n_rows: int


@dataclass
class Signature:
    sig: str
    header: tuple[str, ...]
    types: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return column_names(self.header)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in zip(self.names, self.types)])


@dataclass
class IngestRun:
    """Result of one ingest: sources, their layouts, rejected sources and the staged records."""

    spark: SparkSession
    database: str
    lake_dir: str
    native_dir: str
    staged: DataFrame
    sources: DataFrame
    signatures: dict[str, Signature] = field(default_factory=dict)
    rejected: DataFrame | None = None
    fill_text: bool = True
    # Whether the per-source table (one row per file) fits the broadcast budget; measured once,
    # it bounds every slice of it that is joined to the staged records.
    sources_small: bool | None = None

    def _sources_fit(self) -> bool:
        if self.sources_small is None:
            self.sources_small = measure(
                self.sources.select("path", MEMBER_KEY, "table_key", "sig", "types")
            ).fits(DEFAULT_BROADCAST_BYTES)
        return self.sources_small

    def tables(self) -> Iterator[SourceTable]:
        """The loaded sources, fetched partition by partition."""
        loaded = self.sources.where(F.col("status") == "ok").select(
            "path", "member", "folder", "table_name", "table_key", "sig", F.col("n_data").cast("int")
        )
        return (SourceTable(*row) for row in loaded.toLocalIterator())

    def records_by_signature(self) -> DataFrame:
        """Data records of the accepted sources with their ``table_key`` and ``sig``."""
        accepted = self.sources.where(F.col("status") == "ok").select(
            F.col("path").alias("_p"), F.col(MEMBER_KEY).alias("_mk"), "table_key", "sig"
        )
        data = with_member_key(self.staged.where(F.col("record_no") > 0))
        joined = join_dimension(data, accepted, ["path", MEMBER_KEY], ["_p", "_mk"], self._sources_fit())
        return joined.select("table_key", "fields", "sig")

    def rows(self, targets: Sequence[tuple[str, str]]) -> DataFrame:
        """Combined data records of every accepted source: path, member and ``targets``.

        Each target is (header name, kind); see :func:`value_by_name`. One join of
        the staged records to the per-source types serves every file layout.
        """
        accepted = self.sources.where(F.col("status") == "ok").select(
            F.col("path").alias("_p"), F.col(MEMBER_KEY).alias("_mk"), "types"
        )
        data = with_member_key(self.staged.where(F.col("record_no") > 0))
        joined = join_dimension(data, accepted, ["path", MEMBER_KEY], ["_p", "_mk"], self._sources_fit())
        return joined.select("path", "member", *[value_by_name(n, k).alias(n) for n, k in targets])


def _clean_folder(folder: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(folder, r"^landing/", ""), "[^A-Za-z0-9_]+", "")


def _name_suffix(path: Column, is_member: Column) -> Column:
    """A short hash of the folder (and archive) where cleaning its name loses something, else nothing.

    'drop-1' and 'drop1', or 'Drop1', thus keep separate tables.
    """
    place = F.when(is_member, F.regexp_replace(path, r"\.zip$", "")).otherwise(delivery_folder_of(path))
    return F.when(place.rlike("[^a-z0-9_/]"), F.concat(F.lit("_"), F.substring(F.sha2(place, 256), 1, 10))).otherwise("")


def source_names(profiles: DataFrame, colliding: DataFrame | None = None, skip_clashes: bool = True) -> DataFrame:
    """Add folder, table_name, table_key and bad_name to per-source profiles.

    Loose files are named by their first-dot file name; archive members by the
    archive's and the member's names. A name is bad when empty or when another
    source of the same folder (or archive) has it, ignoring case. ``colliding``
    may list loose paths already known to collide (from the full manifest).
    With ``skip_clashes`` off only empty names are bad, and sources that share a
    name get distinct table keys.
    """
    p, m = F.col("path"), F.col("member")
    named = profiles.withColumn("folder", delivery_folder_of(p)).withColumn(
        "table_name", table_name_first_dot(F.coalesce(m, file_name_of(p)))
    )
    archive_part = F.when(m.isNotNull(), F.concat(table_name_first_dot(file_name_of(p)), F.lit("_"))).otherwise("")
    named = named.withColumn(
        "table_key",
        F.concat(_clean_folder(F.col("folder")), _name_suffix(p, m.isNotNull()), F.lit("_"), archive_part, F.col("table_name")),
    )
    scope = F.when(m.isNotNull(), p).otherwise(F.col("folder"))
    named = named.withColumn("_scope", scope).withColumn("_lname", F.lower("table_name"))
    counts = named.groupBy("_scope", "_lname").agg(F.count(F.lit(1)).alias("_same"))
    named = named.join(counts, ["_scope", "_lname"])
    bad = F.col("table_name") == ""
    if skip_clashes:
        bad = bad | (F.col("_same") > 1)
    else:
        own = F.substring(F.sha2(F.coalesce(m, file_name_of(p)), 256), 1, 10)
        named = named.withColumn("table_key", F.when(F.col("_same") > 1, F.concat("table_key", F.lit("_"), own)).otherwise(F.col("table_key")))
    if colliding is not None:
        named = named.join(colliding.select(F.col("path").alias("_cp"), F.lit(True).alias("_coll")),
                           F.col("path") == F.col("_cp"), "left")
        bad = bad | (F.col("member").isNull() & F.coalesce(F.col("_coll"), F.lit(False)))
        named = named.drop("_cp")
    return named.withColumn("bad_name", bad).drop("_scope", "_lname", "_same", "_coll")


def ingest_sources(
    spark: SparkSession,
    files: DataFrame,
    run_dir: str,
    database: str,
    infer_types: bool = True,
    colliding: DataFrame | None = None,
    register: bool = False,
    lake_dir: str | None = None,
    rejected_table: str | None = None,
    records: DataFrame | None = None,
    skip_clashes: bool = True,
) -> IngestRun:
    """Decode, profile, type and write every CSV source among ``files``, and register it on request.

    ``files`` is a landing listing of loose CSVs and/or archives. Text columns
    are filled with 'unknown'; with ``infer_types=False`` every column is text.
    Tables land in ``<lake_dir>/lake`` and ``<lake_dir>/native`` (``lake_dir``
    defaults to ``run_dir``, which also holds the staged records). With
    ``register`` each gets catalog tables in ``database``, ``<table_key>_external`` and
    ``<table_key>``; that takes two catalog calls a file, so very many files are
    better read by layout, or registered later with :func:`register_tables`;
    rejected sources are written to ``rejected_table`` when given. ``records``
    may pass already staged records of ``files`` (then ``files`` needs only
    its path column). See :func:`source_names` for ``skip_clashes``.
    """
    if records is None:
        staged_dir = f"{run_dir}/staged_records"
        csv_records(files, report_unreadable=True).write.mode("overwrite").parquet(staged_dir)
        staged = spark.read.parquet(staged_dir)
    else:
        staged = records
    damaged = staged.where((F.col("record_no") == UNREADABLE) & F.col("member").isNotNull())
    staged = staged.where(F.col("record_no") != UNREADABLE)

    prof = source_types(staged, infer_types)
    prof = source_names(prof, colliding, skip_clashes)
    status = (
        F.when(F.col("has_long_row"), "long_row").when(F.col("bad_name"), "bad_name").otherwise("ok")
    )
    prof = prof.withColumn("status", status).withColumn(
        "sig", F.substring(F.sha2(F.to_json(F.struct("header", "types")), 256), 1, 16)
    )
    sources_dir = f"{run_dir}/sources"
    prof.write.mode("overwrite").parquet(sources_dir)
    sources = spark.read.parquet(sources_dir)

    # Empty files and archives without a readable CSV decode to no records at all: report them
    # next to the other rejects.
    empty = files.join(sources.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("string").alias("member"),
        F.when(F.col("path").endswith(".zip"), NO_READABLE_CSV).otherwise("empty").alias("reason"),
    )
    rejected = sources.where(F.col("status") != "ok").select("path", "member", F.col("status").alias("reason"))
    rejected = rejected.unionByName(empty).unionByName(damaged.select("path", "member", F.lit("damaged").alias("reason")))

    tables_root = lake_dir or run_dir
    run = IngestRun(
        spark, database, f"{tables_root}/lake", f"{tables_root}/native", staged, sources, fill_text=True
    )
    layouts = sources.where(F.col("status") == "ok").select("sig", "header", "types").distinct().collect()
    run.signatures = {r["sig"]: Signature(r["sig"], tuple(r["header"]), tuple(r["types"])) for r in layouts}

    dealt_dir = f"{run_dir}/records_by_signature"
    run.records_by_signature().write.mode("overwrite").partitionBy("sig").parquet(dealt_dir)
    dealt = spark.read.schema(DEALT_SCHEMA).parquet(dealt_dir)
    # Signatures are independent write jobs; submitting them together keeps the cluster busy.
    _in_parallel([lambda g=g: _write_signature(run, dealt, g) for g in run.signatures.values()])
    if register:
        register_tables(run)
    if rejected_table is not None:
        rejected.write.mode("overwrite").format("parquet").saveAsTable(rejected_table)
        run.rejected = spark.table(rejected_table)
    else:
        run.rejected = rejected
    return run


def _write_signature(run: IngestRun, dealt: DataFrame, signature: Signature) -> None:
    """Write the typed tables of one layout, and their copies; sources without records get no files."""
    values = [typed_value(i, t, run.fill_text).alias(n) for i, (n, t) in enumerate(zip(signature.names, signature.types))]
    typed = dealt.where(F.col("sig") == signature.sig).select(*values, "table_key")
    # Both are written from the same records: reading the tables back would list a folder for every source.
    for folder in (run.lake_dir, run.native_dir):
        _write_by_table(typed, f"{folder}/{signature.sig}")


def _write_by_table(rows: DataFrame, uri: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_key").parquet(uri)


def table_location(run: IngestRun, t: SourceTable, native: bool = False) -> str:
    base = run.native_dir if native else run.lake_dir
    return f"{base}/{t.signature}/table_key={t.table_key}"


def register_tables(run: IngestRun) -> None:
    """Create or replace the external and the native catalog table of every loaded source."""
    spark = run.spark

    def register(t: SourceTable) -> None:
        schema = run.signatures[t.signature].schema()
        external_table(spark, f"{run.database}.{t.table_key}_external", table_location(run, t), schema)
        external_table(spark, f"{run.database}.{t.table_key}", table_location(run, t, native=True), schema)

    tables = run.tables()
    while page := list(islice(tables, REGISTER_PAGE)):
        _in_parallel([lambda t=t: register(t) for t in page])


def _in_parallel(tasks, workers: int = PARALLEL_SUBMITTERS) -> None:
    """Run driver-side tasks (each submitting its own Spark jobs or catalog calls) on a thread pool."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
