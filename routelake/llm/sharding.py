"""Sharding by extendible hashing: every shard stays under a byte limit.

A directory is indexed by the leading bits of each row's hash code. It starts
with one bucket; a bucket over the limit splits on one more bit, and only that
one, so shards differ in how many bits they use. The sums behind the splits
come from one histogram of hash prefixes, so the rows are read once to build
the directory, however deep it gets, unless single cells of the histogram are
still too large; only rows of such cells are looked at again, with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.session import shared_dir

#: Bits of the hash code that come from the key; the others tell rows of one key apart.
KEY_BITS = 40
#: Histogram cells per expected shard, as bits.
CELL_BITS = 6
CODE_BITS = 64


def hash_code(key: Column) -> Column:
    """64 bits: the key's hash, then bits of the row's own, so that one key may fill many shards."""
    low = (1 << (CODE_BITS - KEY_BITS)) - 1
    own = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low))
    return F.xxhash64(key).bitwiseAND(F.lit(~low)).bitwiseOR(own)


def _prefix(code: Column, bits: int) -> Column:
    return F.shiftrightunsigned(code, CODE_BITS - bits) if bits else F.lit(0).cast("long")


def _buckets(cells: DataFrame, top: int, bits: int, max_bytes: int) -> DataFrame:
    """Every bucket of ``top`` to ``bits`` bits whose parent had to split, with its sums and whether it fits."""
    levels = cells.select(
        F.explode(F.sequence(F.lit(top), F.lit(bits))).alias("bits"), "cell", "n_rows", "n_bytes"
    ).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - bits)"))
    sums = levels.groupBy("bits", "prefix").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
    sums = sums.withColumn("fits", (F.col("n_bytes") <= max_bytes) | (F.col("n_rows") == 1))
    parents = sums.where(~F.col("fits")).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
    split = sums.withColumn("parent", F.expr("shiftrightunsigned(prefix, 1)")).join(parents, ["bits", "parent"], "left_semi")
    return sums.where(F.col("bits") == top).unionByName(split.drop("parent"))


def directory(codes: DataFrame, max_bytes: int) -> DataFrame:
    """The shards of rows with ``code`` and ``n_bytes``: ``bits``, ``prefix``, ``n_rows``, ``n_bytes``.

    A shard over ``max_bytes`` holds a single row that is itself larger.
    """
    total = codes.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n")).first()["n"]
    top, bits = 0, min(CODE_BITS, math.ceil(math.log2(max(1, total / max_bytes))) + CELL_BITS)
    shards, rest = None, codes
    while True:
        cells = rest.groupBy(_prefix(F.col("code"), bits).alias("cell")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
        )
        found = _buckets(cells, top, bits, max_bytes).checkpoint()
        closed = found.where("fits" if bits < CODE_BITS else f"fits or bits = {bits}").drop("fits")
        shards = closed if shards is None else shards.unionByName(closed)
        full = found.where((~F.col("fits")) & (F.col("bits") == bits)).select("prefix")
        if bits == CODE_BITS or full.isEmpty():
            return shards
        rest = rest.join(full, _prefix(F.col("code"), bits) == full["prefix"], "left_semi")
        top, bits = bits + 1, min(CODE_BITS, bits + CELL_BITS)


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard of every row: the id column, ``n_bytes``, ``shard_bits`` and ``shard``.

    ``shard`` is the shard's hash prefix in binary digits (empty when one shard
    holds all). ``n_bytes`` is the text's UTF-8 length, 0 for null. A row
    larger than ``max_bytes`` gets a shard of its own. Rows with a null or
    repeated id are rows like any other; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    codes = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long").alias("n_bytes"),
        hash_code(F.col(f"`{id_col}`")).alias("code"),
    ).checkpoint()
    shards = directory(codes, max_bytes).select(
        F.col("bits").cast("int").alias("shard_bits"),
        F.when(F.col("bits") == 0, "").otherwise(F.expr("lpad(bin(prefix), cast(bits as int), '0')")).alias("shard"),
        "prefix",
    )
    depths = [r["shard_bits"] for r in shards.select("shard_bits").distinct().collect()]  # 65 at most
    placed = None
    for bits in sorted(depths):
        own = shards.where(F.col("shard_bits") == bits)
        part = codes.join(own, _prefix(F.col("code"), bits) == own["prefix"])
        placed = part if placed is None else placed.unionByName(part)
    if placed is None:
        placed = codes.withColumns({"shard_bits": F.lit(0), "shard": F.lit("")})
    return placed.select(F.col("id").alias(id_col), "n_bytes", "shard_bits", "shard")
