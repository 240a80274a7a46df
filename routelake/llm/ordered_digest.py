"""Digests of values joined in order, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, separator: str) -> DataFrame:
    """The ``keys`` and ``sha256``, the lowercase digest of each group's values joined by ``separator``.

    Values go by ``order``; nulls count as empty. SHA-256 reads its input from
    start to end, so a group's values pass through one task, one batch at a time.
    """
    schema = T.StructType([rows.schema[c] for c in keys] + [T.StructField("sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest, columns = None, None, None
        for batch in batches:
            done = []
            for *own, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own == group:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        done.append([*group, digest.hexdigest()])
                    group, digest = own, sha256()
                digest.update((text or "").encode())
            columns = [*(column.type for column in batch.columns[: len(keys)]), pa.string()]
            if done:
                yield _rows(done, columns, schema.names)
        if digest is not None:
            yield _rows([[*group, digest.hexdigest()]], columns, schema.names)

    picked = rows.select(*keys, *order, F.col(value).cast("string").alias("value"))
    return picked.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "value").mapInArrow(run, schema)


def _rows(rows: list[list], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)
