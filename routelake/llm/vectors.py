"""Exact top-k search by inner product with vector-approximation files.

Vectors are stored in blocks, once exactly and once as small cell numbers per
dimension, both worked out when the blocks are written. A query first scans a block's cells, which bound every inner product
from both sides; it then reads exact vectors in the order of their bounds and
stops when the k-th best found beats the bound of all that are left. Blocks of
queries meet every block of vectors, straight from the stored blocks and without a
shuffle. A task keeps the best of all blocks that it has seen, so that later ones
are read only where their bounds beat them; the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.llm import use_in_workers
from routelake.session import shared_dir

CELLS = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 2048
#: Queries that one task holds the best for.
TASK_QUERIES = 32 * QUERY_ROWS
#: Exact vectors read at a time.
STEP = 32
#: What is stored of a block.
STORED = ("ids", "exact", "low", "width", "cells")


def grid_components(batches: Iterator[pa.RecordBatch], factor: int = 256) -> Iterator[pa.RecordBatch]:
    """Rows of ``id`` and ``vector`` with floor(factor * x) of every component x; rows drop if one is null or not finite."""
    for batch in batches:
        starts = batch["vector"].offsets.to_numpy()
        components = batch["vector"].values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]].astype(np.float64)
        usable = np.isfinite(components)
        odd = np.concatenate([[0], np.cumsum(~usable)])[starts - starts[0]]
        cells = np.floor(np.where(usable, components, 0) * factor).astype(np.int64)
        vectors = pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), pa.array(cells))
        yield pa.RecordBatch.from_arrays([batch["id"], vectors], names=["id", "vector"]).filter(pa.array(np.diff(odd) == 0))


def approximate(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least value and cell width of every dimension, and the cell of every component."""
    low = exact.min(0, initial=2**62)
    width = (exact.max(0, initial=-(2**62)) - low) // CELLS + 1
    return low, width, ((exact - low) // width).astype(np.uint8)


def _narrow(exact: np.ndarray) -> np.ndarray:
    """The same integers in the fewest bytes each that hold them all."""
    least, most = exact.min(initial=0), exact.max(initial=0)
    return exact.astype(next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max))


def _blocks(vectors: DataFrame, rows: int, prepare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Rows of ``id`` and ``vector``, once ``prepare`` has made them integers, packed into blocks of one dimension count with their approximation."""

    def packed(size: int, ids: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
        stored = [ids, _narrow(exact), *approximate(exact)]
        return pa.RecordBatch.from_arrays([pa.array([size]), *(pa.array([a.tobytes()]) for a in stored)], names=["size", *STORED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in prepare(batches):
            ids, starts = batch["id"].to_numpy(), batch["vector"].offsets.to_numpy()
            sizes, components = np.diff(starts), batch["vector"].values.to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                new = ids[own], components[starts[own][:, None] + np.arange(size)]
                known, exact = (np.concatenate(p) for p in zip(held[size], new, strict=True)) if size in held else new
                while len(known) >= rows:
                    yield packed(size, known[:rows], exact[:rows])
                    known, exact = known[rows:], exact[rows:]
                held[size] = known, exact
        for size, (known, exact) in held.items():
            if len(known):
                yield packed(size, known, exact)

    return vectors.mapInArrow(run, "size long, " + ", ".join(f"{c} binary" for c in STORED))


def _integers(stored: bytes, rows: int, size: int) -> np.ndarray:
    """Stored vectors as rows; their number tells how many bytes a component has."""
    return np.frombuffer(stored, f"i{len(stored) // (rows * size) if rows * size else 8}").reshape(rows, size)


class ApproximationFile:
    """A stored block of vectors with the cell of each component; ``n_read`` counts exact vectors read."""

    def __init__(self, size: int, ids: bytes, exact: bytes, low: bytes, width: bytes, cells: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = _integers(exact, len(self.ids), size)
        self.low, self.width = np.frombuffer(low, np.int64), np.frombuffer(width, np.int64)
        self.cells = np.frombuffer(cells, np.uint8).reshape(len(self.ids), size)
        self.n_read = 0

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle of every inner product's range by query and vector, and half its width by query."""
        reach = np.abs(queries) @ (np.abs(self.low) + CELLS * self.width)
        short = reach.max(initial=0) < 2**22  # then single precision holds every sum, in halves, exactly
        kind = np.float32 if short else np.float64
        middle = (queries * self.width).astype(kind) @ self.cells.T.astype(kind)
        middle += (queries @ (self.low + (self.width - 1) / 2)).astype(kind)[:, None]
        half = np.abs(queries) @ ((self.width - 1) / 2)
        return middle, half + (0 if short else 1e-12 * reach)

    def nearest(
        self, own: int, query: np.ndarray, middle: np.ndarray, half: float, k: int, known: Sequence[tuple[int, int]] = ()
    ) -> list[tuple[int, int]]:
        """The k best (-score, id) of this block and those ``known``, ties to the smaller id, without the query's own id."""
        if len(known) == k:
            left = np.flatnonzero(middle >= -known[-1][0] - half)
        else:
            middle = np.where(self.ids == own, -np.inf, middle)
            least = np.partition(middle, -k)[-k] if k < len(middle) else -np.inf
            left = np.flatnonzero(middle >= least - 2 * half)
        left = left[self.ids[left] != own]
        left = left[np.argsort(-middle[left], kind="stable")]
        best = list(known)
        for start in range(0, len(left), STEP):
            if len(best) == k and -best[-1][0] > middle[left[start]] + half:
                break
            read = left[start : start + STEP]
            self.n_read += len(read)
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(self.exact[read] @ query, self.ids[read], strict=True)])[:k]
        return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows of highest inner product for every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries from the same table; a query never finds
    rows of its own id. Components are turned into integers first, so scores
    are exact. Rows whose id or vector is null, or whose vector holds null or
    non-finite components, take no part, and vectors of different length are
    not compared. Ties go to the smaller id; fewer than k candidates give fewer
    rows. Repeated rows are candidates each, but one query.
    """
    shared_dir(vectors.sparkSession)
    use_in_workers(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"), is_query.alias("asked")
    ).where("id is not null and vector is not null")
    blocks = _blocks(rows.select("id", "vector"), BLOCK_ROWS, grid_components).checkpoint()
    asked = rows.where("asked").select("id", "vector").mapInArrow(grid_components, "id long, vector array<long>")
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    groups = vectors.where(is_query).count() // TASK_QUERIES + 1
    queries = _blocks(asked.coalesce(groups), QUERY_ROWS).select(F.col("size").alias("length"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[list[tuple[int, int]]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                size, length, query_ids = (batch[c][row].as_py() for c in ("size", "length", "query_ids"))
                if size != length:
                    continue
                file = ApproximationFile(size, *(batch[c][row].as_buffer() for c in STORED))
                own = np.frombuffer(query_ids, np.int64)
                asked = _integers(batch["queries"][row].as_buffer(), len(own), size).astype(np.int64)
                known = best.setdefault(query_ids, [[] for _ in own])
                middle, half = file.bounds(asked.astype(np.float64))
                least = np.array([-b[-1][0] if len(b) == k else -np.inf for b in known])
                for q in np.flatnonzero(middle.max(1) + half >= least).tolist():
                    known[q] = file.nearest(int(own[q]), asked[q], middle[q], half[q], k, known[q])
        for query_ids, known in best.items():
            found = [(q, i, -s) for q, b in zip(np.frombuffer(query_ids, np.int64).tolist(), known, strict=True) for s, i in b]
            columns = [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    # Each task reads some blocks and a bounded group of queries; neither side is shuffled or sent to every executor.
    pairs = blocks.crossJoin(queries.checkpoint().hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
