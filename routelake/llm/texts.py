"""Passing whole texts through Python tasks in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm import use_in_workers

SLICE_BYTES = 4 * 1024 * 1024


def slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of one binary column, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[tuple[str, T.DataType]],
    make: Callable[..., list[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
    also: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns of every row with new columns made from its whole text.

    ``make`` gets the UTF-8 bytes of a slice of texts (None for null) and
    returns one Arrow array per field. It also gets the values of each column
    named in ``also``, which must be in ``keep``. Other columns of ``docs`` are not read,
    so their names cannot clash with the new ones.
    """
    use_in_workers(docs.sparkSession)
    kept = [F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)]
    rows = docs.select(*kept, F.col(f"`{text}`").cast("binary").alias("text"))
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, t) for n, t in fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(keep), slice_bytes):
                more = [part.column(list(keep).index(c)).to_pylist() for c in also]
                made = make(part.column(len(keep)).to_pylist(), *more)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names=names)

    return rows.mapInArrow(run, schema)
