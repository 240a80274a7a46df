"""Lake and catalog sinks.

- :func:`parquet_sink` replaces a lake folder with a table's Parquet files.
- :func:`external_table` (re)registers a catalog table over lake files without copying.
- :func:`materialize_table` replaces a native table with a full copy of another table.
- :func:`create_table_if_absent` creates an empty table with all columns required.
- :func:`append_table` appends rows after checking names, types and required columns.
- :func:`publish_table` saves a table, failing if it exists unless asked to overwrite.
- :func:`switch_table` replaces a table's rows in one switch, once the new ones are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_PROPERTY = "routelake.required_columns"


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_run_database(spark: SparkSession, location: str, prefix: str = "routelake") -> str:
    """A new database whose managed tables live under ``location``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {quote(name)} LOCATION '{location}'")
    return name


def parquet_sink(df: DataFrame, uri: str, table: str | None = None) -> str:
    """Write ``df`` as Parquet at ``uri``, replacing what was there; returns the uri.

    ``table`` names an external table over ``uri``; if it exists, it is
    refreshed and shows the new rows at once.
    """
    df.write.mode("overwrite").parquet(uri)
    if table is not None and df.sparkSession.catalog.tableExists(table):
        df.sparkSession.catalog.refreshTable(table)
    return uri


def external_table(
    spark: SparkSession, name: str, uri: str, schema: T.StructType | None = None
) -> str:
    """Create or replace table ``name`` over the Parquet files at ``uri`` (no copy); returns the name.

    Re-registering after the files were replaced makes the table read the new files.
    Only an external table is replaced (dropping it leaves its files); a managed
    table of that name is an error, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {quote(name)}")
    if schema is None:
        spark.catalog.createTable(name, path=uri, source="parquet")
    else:
        # Unlike catalog.createTable, the statement doesn't open the new table, which would list its files again.
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {_ddl_type(f.dataType)}" for f in schema.fields)
        location = uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet LOCATION '{location}'")
    return name


def materialize_table(spark: SparkSession, source_table: str, target_table: str) -> str:
    """Replace ``target_table`` with a full copy of ``source_table``; later changes to the source
    do not reach the copy."""
    spark.table(source_table).write.mode("overwrite").format("parquet").saveAsTable(target_table)
    return target_table


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def create_table_if_absent(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Create an empty Parquet table with ``df``'s columns and types, all required, unless it exists.

    The required columns are kept in the table definition (NOT NULL plus a table
    property that :func:`append_table` enforces). An existing table is left as is.
    Returns ``df``.
    """
    if spark.catalog.tableExists(name):
        return df
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)} NOT NULL" for f in df.schema.fields)
    required = ",".join(f.name for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE {quote(name)} ({cols}) USING parquet "
        f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
    )
    return df


def required_columns(spark: SparkSession, name: str) -> list[str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()
    props = {r["key"]: r["value"] for r in rows}
    value = props.get(REQUIRED_PROPERTY, "")
    return [c for c in value.split(",") if c]


def append_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append every row of ``df`` to table ``name`` (no de-duplication: a repeat doubles rows).

    Column names and types must equal the table's (order aside). A null in a
    required column raises inside the write job, before any file is committed,
    so a failing batch leaves the table unchanged.
    """
    target = spark.table(name).schema
    want = {f.name.lower(): f.dataType for f in target.fields}
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    if want != have:
        raise ValueError(f"schema of the batch {df.schema.simpleString()} differs from {name}: {target.simpleString()}")
    required = {c.lower() for c in required_columns(spark, name)}
    guarded = []
    for f in target.fields:
        c = F.col(f"`{f.name}`")
        if f.name.lower() in required:
            c = F.coalesce(c, F.raise_error(F.lit(f"null in required column {f.name} of {name}")).cast(f.dataType))
        guarded.append(c.alias(f.name))
    df.select(*guarded).write.mode("append").format("parquet").saveAsTable(name)


def publish_table(df: DataFrame, name: str, mode: str = "errorifexists") -> str:
    """Save ``df`` as table ``name``; by default fail if it exists, or pass mode='overwrite'."""
    df.write.mode(mode).format("parquet").saveAsTable(name)
    return name


def switch_table(df: DataFrame, name: str, versions_uri: str) -> str:
    """Replace the rows of external table ``name`` with ``df``'s in one switch; returns the new version's folder.

    Every version has a folder of its own below ``versions_uri``. The table is
    pointed at it only after all files are written, so a failed or stopped
    write leaves the old rows readable, and a reader who began with the old version can
    finish. ``df`` must have the table's columns and may read the table itself.
    """
    spark, uri = df.sparkSession, f"{versions_uri}/{uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).schema.simpleString() != df.schema.simpleString():
        raise ValueError(f"{df.schema.simpleString()} differs from {name}: {spark.table(name).schema.simpleString()}")
    df.write.parquet(uri)
    if exists:
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{uri}'")
        spark.catalog.refreshTable(name)
    else:
        external_table(spark, name, uri, df.schema)
    return uri
