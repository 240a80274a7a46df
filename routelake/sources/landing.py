"""The landing folder: a binary-file listing with one folder per delivery.

A listing has the columns of Spark's ``binaryFile`` source (path,
modificationTime, length, content) with ``path`` relative to the landing
root's parent, e.g. 'landing/drop_00000001/AirPorts.csv'.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.text import (
    delivery_folder_of,
    file_name_of,
    is_direct_child_of_delivery,
    table_name_first_dot,
    table_name_last_dot,
)
from routelake.session import written_once


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """List a landing folder with Spark's binaryFile source, paths made relative to its parent.

    binaryFile skips names starting with '_' or '.', like every Hadoop listing.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root)
    return listing.select(relative_path(F.col("path"), landing_root).alias("path"), "modificationTime", "length", "content")


#: Scheme and authority of a URI, as in 'hdfs://host:8020/landing' or 'file:/landing'.
URI_START = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(path: Column, landing_root: str) -> Column:
    """A listed file's path from the name of the landing root on, with or without a scheme on either."""
    root = re.sub(URI_START, "", landing_root).strip("/")
    parent = len(root) - len(root.rsplit("/", 1)[-1])
    plain = F.regexp_replace(path, URI_START, "")
    return F.substring(plain, F.instr(plain, f"/{root}/") + 1 + parent, F.length(plain))


def loose_csv_files(landing: DataFrame) -> DataFrame:
    """Files directly in a delivery folder whose name ends '.csv' (case-sensitive)."""
    p = F.col("path")
    return landing.where(is_direct_child_of_delivery(p) & p.endswith(".csv"))


def archives(landing: DataFrame) -> DataFrame:
    """Landed zip archives."""
    return landing.where(F.col("path").endswith(".zip"))


def csv_manifest(landing: DataFrame) -> DataFrame:
    """Listed CSV files with the table name each would load into.

    bad is true when the first-dot table name is empty or another listed file of
    the same folder has the same name ignoring case. Collisions are found with
    a group-by and a join, so a folder with very many files is still split.
    """
    listed = loose_csv_files(landing).select(
        delivery_folder_of(F.col("path")).alias("folder"),
        file_name_of(F.col("path")).alias("file_name"),
    )
    named = listed.select(
        "folder",
        "file_name",
        table_name_first_dot(F.col("file_name")).alias("table_name"),
        table_name_last_dot(F.col("file_name")).alias("table_name_last_dot"),
    ).withColumn("_key", F.lower("table_name"))
    sharing = named.groupBy("folder", "_key").agg(F.count(F.lit(1)).alias("_same"))
    return named.join(sharing, ["folder", "_key"]).select(
        "folder", "file_name", "table_name", "table_name_last_dot",
        ((F.col("table_name") == "") | (F.col("_same") > 1)).alias("bad"),
    )


def delivery_inventory(landing: DataFrame) -> DataFrame:
    """Per delivery folder: files, bytes, direct CSVs and archives, first and last landing time."""
    p = F.col("path")
    direct = is_direct_child_of_delivery(p)
    return landing.groupBy(delivery_folder_of(p).alias("folder")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("n_bytes"),
        F.count(F.when(direct & p.endswith(".csv"), 1)).alias("n_csv"),
        F.count(F.when(direct & p.endswith(".zip"), 1)).alias("n_archives"),
        F.min("modificationTime").alias("first_landed"),
        F.max("modificationTime").alias("last_landed"),
    )


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Non-empty files repeating the exact bytes of a file earlier in (modificationTime, path) order.

    A file's identity is its length with two independent digests (SHA-256 and
    MD5) of its bytes; two different files agreeing on all three is not a practical possibility.
    Files are grouped on that identity with a partial aggregate keeping the
    first file of each group, so a group holding most files is still spread
    over tasks. The contents are read once; what is grouped and joined are the
    digests, written to the shared folder.
    """
    files = landing.where(F.col("length") > 0).select(
        "path", "modificationTime", "length",
        F.sha2(F.col("content"), 256).alias("sha256"), F.md5(F.col("content")).alias("md5"),
    )
    files = written_once(files, "digests")
    identity = ["length", "sha256", "md5"]
    first = files.groupBy(*identity).agg(
        F.min(F.struct("modificationTime", "path")).alias("first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return files.join(first, identity).where(F.col("path") != F.col("first.path")).select(
        "path", F.col("first.path").alias("original_path"), F.col("length").alias("n_bytes")
    )
