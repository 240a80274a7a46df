"""Micro-batch helpers: run a stream to the end of its input, and batch-keyed tables.

A batch-keyed table is a managed Parquet table partitioned by ``batch_id``.
Each micro-batch overwrites only its own partition, so a batch replayed after
a failure replaces its rows instead of adding them: together with the
stream's checkpoint this gives exactly-once results from ``foreachBatch``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routelake.sinks.lake import quote

BATCH_COLUMN = "batch_id"
#: Batches after which a table of running values is folded.
FOLD_EVERY = 50
#: How far the id of a partition of folded batches lies below the last of them.
FOLDED = 1 << 40
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file stream can watch a single file path."""
    return f"{path[:-1]}[{path[-1]}]"


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def create_batch_table(spark: SparkSession, name: str, schema: T.StructType) -> str:
    """Create the batch-keyed table ``name`` for rows of ``schema`` unless it exists."""
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {quote(name)} ({cols}, `{BATCH_COLUMN}` BIGINT) USING parquet "
            f"PARTITIONED BY (`{BATCH_COLUMN}`)"
        )
    return name


def write_batch(df: DataFrame, batch_id: int, table: str) -> None:
    """Replace partition ``batch_id`` of a batch-keyed table with ``df``'s rows (a static-partition
    INSERT OVERWRITE, which touches no other partition)."""
    spark = df.sparkSession
    cols = [c for c in spark.table(table).columns if c != BATCH_COLUMN]
    view = f"batch_rows_{uuid.uuid4().hex[:12]}"
    df.select(*[F.col(f"`{c}`") for c in cols]).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote(table)} PARTITION (`{BATCH_COLUMN}` = {int(batch_id)}) "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def latest_per_key(table_df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The value of the latest batch per key, for tables fed by update-mode aggregations."""
    return table_df.groupBy(*keys).agg(F.max_by(value, BATCH_COLUMN).alias(value))


def compact_batches(spark: SparkSession, table: str, keys: list[str], value: str, through: int) -> None:
    """Fold all batches up to ``through`` into one partition with the latest value per key.

    Its id lies below those of all batches and above those of earlier folds, so
    a stop between writing it and dropping the old partitions changes no result.
    ``through`` must be a batch that will not be replayed.
    """
    old = spark.table(table).where(F.col(BATCH_COLUMN) <= through)
    ids = [row[0] for row in old.select(BATCH_COLUMN).distinct().collect()]
    if len(ids) < 2:
        return
    folded = through - FOLDED
    write_batch(latest_per_key(old, keys, value).checkpoint(), folded, table)
    for batch_id in ids:
        if batch_id != folded:
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION (`{BATCH_COLUMN}` = {batch_id})")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB (on local disk, checkpointed), not on the JVM heap.

    Afterwards the session's own setting holds again.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
