"""Streaming over sorted rows group by group, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(
    batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], least_rows: int = 1
) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of complete groups from batches sorted by a group number.

    ``read`` turns a batch into arrays of one length, the group number first.
    Each result holds one group, or as many as it takes to reach ``least_rows``.
    """
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        arrays = read(batch)
        if not len(arrays[0]):
            continue
        if held and held[0][0][0] == arrays[0][-1]:  # still the same group
            held.append(arrays)
            continue
        if held:
            arrays = tuple(np.concatenate(parts) for parts in zip(*held, arrays, strict=True))
        cuts = np.flatnonzero(arrays[0][1:] != arrays[0][:-1]) + 1
        start = 0
        for cut in cuts:
            if cut - start >= least_rows or cut == cuts[-1]:
                yield tuple(a[start:cut] for a in arrays)
                start = cut
        held = [tuple(a[start:] for a in arrays)]
    if held:
        yield tuple(np.concatenate(parts) for parts in zip(*held, strict=True))


def spanning_links(n: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect n items just as all pairs of similar items would.

    ``similar(i)`` says which items are similar to item i. Any similar pair
    across two components has a side outside the largest one, so only items
    that are, or once were, outside it are compared with all.
    """
    component, done, links = np.arange(n), np.zeros(n, bool), []
    at = 0
    while True:
        done[at] = True
        near = np.flatnonzero(similar(at))
        joined, first = np.unique(component[near], return_index=True)
        for other, j in zip(joined, near[first], strict=True):
            if other != component[at]:
                links.append((at, int(j)))
        component[np.isin(component, joined)] = component[at]
        left = np.flatnonzero(~done & (component != np.bincount(component).argmax()))
        if not len(left):
            return links
        at = int(left[0])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` (``a``, ``b``).

    Alternates between pointing each node's larger neighbours and its smaller
    ones at the smallest neighbour until the links form stars; every step is a
    distributed aggregate and join, and each round is checkpointed.
    """

    def towards_least(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = pairs.join(least.withColumnRenamed("a", "own"), F.col("a") == F.col("own")).where(keep)
        return moved.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct(F.col("a"), F.col("least").alias("b")))).alias("p"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before, after = None, state(now)
    while after != before:
        both = now.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
        large = towards_least(both, "b > a").select("p.*").where("a > b").distinct()
        now = towards_least(large, "true").select("p.*").where("a > b").distinct().checkpoint()
        before, after = after, state(now)
    ends = F.array(*[F.struct(F.col(end).alias("node"), F.col("b").alias("component")) for end in ("a", "b")])
    return now.select(F.explode(ends).alias("p")).select("p.*").distinct()
