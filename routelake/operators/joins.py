"""Equi-joins of a large table to a dimension, broadcast only behind a measured size.

The dimension is measured with one small aggregate (rows and bytes of its
columns). When it fits the budget it is broadcast, so the large side is never
shuffled and hot keys cost nothing. Otherwise both sides are shuffled on the
key. Keys that hold many of the large side's rows are counted first and get a
salt: their rows spread over ``salts`` tasks, and only their dimension rows are
copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALTS = 32
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class DimensionSize:
    rows: int
    bytes: int

    def fits(self, budget_bytes: int) -> bool:
        return self.bytes <= budget_bytes


def _field_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    return F.lit(8).cast("long")


def measure(dim: DataFrame) -> DimensionSize:
    """Exact row count and approximate in-memory bytes of a dimension (one small job)."""
    size_expr = F.lit(_ROW_OVERHEAD_BYTES).cast("long")
    for field in dim.schema.fields:
        size_expr = size_expr + _field_bytes(field)
    row = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(size_expr).alias("bytes")).first()
    return DimensionSize(int(row["rows"] or 0), int(row["bytes"] or 0))


def _code(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*[df[k].cast("string") for k in keys])


def hot_keys(df: DataFrame, keys: Sequence[str], salts: int) -> list[int]:
    """Hash codes of the keys that hold more than one in ``2 * salts`` rows; there are fewer than ``2 * salts``."""
    counts = df.groupBy(_code(df, keys).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    often = counts.where(F.col("n") * 2 * salts > F.lit(df.count()))
    return [row["code"] for row in often.select("code").collect()]


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_dimension(
    big: DataFrame,
    dim: DataFrame,
    big_key: str | Sequence[str],
    dim_key: str | Sequence[str],
    broadcast: bool,
    salts: int = DEFAULT_SALTS,
    how: str = "inner",
    spread: Sequence[str] | None = None,
    counted: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``big.big_key = dim.dim_key`` ('inner' or 'left'), keeping all columns of both sides.

    Keys may be one column name or a list. ``broadcast`` must come from
    :func:`measure`; the shuffle join is the path for dimensions over the
    budget. ``spread`` names the columns of ``big`` that tell rows of a hot key
    apart (all columns by default); naming a few keeps the scan narrow.
    ``counted`` holds the rows in which keys are counted, such as those that an
    earlier join gave ``big``, which then isn't worked out for the count. In a
    stream, where keys cannot be counted ahead, every key is salted. ``hashed``
    says that each task's part of the dimension fits in memory, so that the
    shuffled rows of ``big`` need no sort.
    """
    big_keys, dim_keys = _keys(big_key), _keys(dim_key)
    cond = None
    for b, d in zip(big_keys, dim_keys, strict=True):
        term = big[b] == dim[d]
        cond = term if cond is None else cond & term
    if broadcast:
        return big.join(F.broadcast(dim), cond, how)
    hot = None if big.isStreaming else hot_keys(big if counted is None else counted, big_keys, salts)
    if hot == []:
        return big.join(dim.hint("shuffle_hash") if hashed else dim, cond, how)

    def if_hot(df: DataFrame, keys: Sequence[str], split: Column, whole: Column) -> Column:
        return split if hot is None else F.when(_code(df, keys).isin(hot), split).otherwise(whole)

    # The salt comes from the row's own values, so a retried task gives the same one.
    own = F.pmod(F.xxhash64(*[big[f"`{c}`"] for c in spread or big.columns]), F.lit(salts)).cast("int")
    copies = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_big = big.withColumn("_salt", if_hot(big, big_keys, own, F.lit(0)))
    salted_dim = dim.withColumn("_salt", F.explode(if_hot(dim, dim_keys, copies, F.array(F.lit(0)))))
    cond = salted_big["_salt"] == salted_dim["_salt"]
    for b, d in zip(big_keys, dim_keys, strict=True):
        cond = cond & (salted_big[b] == salted_dim[d])
    # Each big row meets exactly its own salt's copy of the dimension, so left joins stay exact.
    return salted_big.join(salted_dim.hint("shuffle_hash") if hashed else salted_dim, cond, how).drop(salted_big["_salt"]).drop(salted_dim["_salt"])
