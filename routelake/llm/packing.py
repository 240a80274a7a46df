"""Best-fit packing of documents into training sequences, with conflicts.

Rows are dealt by the hash of their id into windows of a fixed number of
documents, so no task or window grows with a source or a group of copies. In a
window, documents go longest first into the open sequence with the least room
that still holds them. Every open sequence carries two bitmaps, of the sources
and of the groups of copies in it; a sequence that already has the document's
source or group is passed over and the search goes on to the next larger room,
until the tightest compatible sequence is found or a new one is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm import use_in_workers

WINDOW = 4096
PLACES = ("sequence_id", "slot", "start", "length")


def best_fit(sizes: list[int], sources: list, groups: list, capacity: int) -> list[int]:
    """The sequence number of each item; no size may exceed ``capacity``.

    Items of one source, or of one group, never share a sequence; a source or
    group that is None or occurs once conflicts with nothing. Equal sizes keep
    their order, and equal rooms go to the sequence opened first.
    """

    def bits(values: list) -> list[int]:
        shared = [v for v, n in Counter(values).items() if n > 1 and v is not None]
        place = {v: 1 << i for i, v in enumerate(shared)}
        return [place.get(v, 0) for v in values]

    source_bits, group_bits = bits(sources), bits(groups)
    rooms: list[tuple[int, int]] = []  # (room left, sequence), in order
    held_sources: list[int] = []
    held_groups: list[int] = []
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        s, g, at = source_bits[i], group_bits[i], bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms) and (held_sources[rooms[at][1]] & s or held_groups[rooms[at][1]] & g):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held_sources)
            held_sources.append(0)
            held_groups.append(0)
        held_sources[number] |= s
        held_groups[number] |= g
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], number))
        out[i] = number
    return out


def pack_documents(
    docs: DataFrame,
    capacity: int,
    size: Column,
    source: Column,
    group: Column,
    id_col: str = "doc_id",
    window: int = WINDOW,
) -> DataFrame:
    """Where every document goes: the id column, ``sequence_id``, ``slot``, ``start`` and ``length``.

    ``size`` is a document's length in the unit of ``capacity``. A longer
    document is cut into full sequences and a rest; ``start`` and ``length``
    say which part of it a row places, so the parts of a document add up to
    the whole. ``slot`` orders the parts of a sequence. A null size counts as
    0, and an empty document still gets a place. Null sources and groups
    conflict with nothing; repeated rows are packed as often as they occur.
    """
    use_in_workers(docs.sparkSession)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        source.cast("string").alias("source"),
        group.cast("string").alias("copies"),
    )
    spread = F.xxhash64("id", "size", "source", "copies")
    partitions = max(1, -(-docs.count() // (8 * window)))
    dealt = rows.repartition(partitions, spread).sortWithinPartitions(spread, "id", "size", "source", "copies")

    def place(sizes: np.ndarray, sources: list, groups: list) -> tuple[np.ndarray, ...]:
        """The row of each part, then its sequence, slot, start and length, and the number of sequences."""
        full = np.maximum(sizes - 1, 0) // capacity
        rest = np.array(best_fit((sizes - full * capacity).tolist(), sources, groups, capacity))
        used = rest.max() + 1
        order = np.argsort(rest, kind="stable")
        slot = np.empty(len(rest), np.int64)
        slot[order] = np.arange(len(rest)) - np.searchsorted(rest[order], rest[order])
        cut = np.repeat(np.arange(len(sizes)), full)
        start = (np.arange(len(cut)) - np.searchsorted(cut, cut)) * capacity
        row = np.concatenate([np.arange(len(sizes)), cut])
        return (
            row,
            np.concatenate([rest, used + np.arange(len(cut))]),
            np.concatenate([slot, np.zeros(len(cut), np.int64)]),
            np.concatenate([full * capacity, start]),
            np.concatenate([sizes - full * capacity, np.full(len(cut), capacity)]),
            used + len(cut),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        n_held = 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            rows = pa.Table.from_batches(held).combine_chunks()
            row, sequence, slot, start, length, used = place(rows["size"].to_numpy(), rows["source"].to_pylist(), rows["copies"].to_pylist())
            ids = rows["id"].combine_chunks().take(pa.array(row))
            columns = [ids, *(pa.array(c, pa.int64()) for c in (first + sequence, slot, start, length))]
            first += used
            return pa.RecordBatch.from_arrays(columns, names=[id_col, *PLACES])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, window - n_held)
                held.append(part)
                n_held += part.num_rows
                batch = batch.slice(part.num_rows)
                if n_held == window:
                    yield packed()
                    held, n_held = [], 0
        if held:
            yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    return dealt.mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in PLACES))

