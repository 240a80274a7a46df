"""Removing passages that occur more than once, found with a family of suffix arrays.

A suffix array over every byte would outgrow its texts several times, so only
some suffixes are indexed: in every stretch of text, the one whose first eight
bytes hash lowest. Equal passages choose alike, so each window of the wanted
length has a suffix of its own inside it, and two equal windows have equal ones
at the same place. A batch of texts yields arrays of suffixes ordered by a
fingerprint of the bytes that every such window shares. The arrays of a bucket
of fingerprints form a logarithmic family: a new array is merge-scanned against
the existing levels for matches, then joins them, and levels of equal size
merge.

Most suffixes match none and are done. Where the whole stretch of windows
around a suffix occurs again, all of it goes. What is left are the ends of
repeated passages; there the single windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm.groups import whole_groups
from routelake.llm.texts import map_texts
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES
from routelake.session import shared_dir

GRAM = 8
#: Texts are looked at in pieces of this many bytes; pieces of one text overlap by a window.
PIECE = 1 << 20
#: Windows ends of one fingerprint beyond this number are compared in several parts.
PART_ENDS = 50_000
DOCS_PER_BUCKET = 4000

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(8).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Fingerprints:
    """64-bit fingerprints of any part of a piece of text, from one running sum."""

    up = np.zeros(0, np.uint64)
    down = np.zeros(0, np.uint64)

    def __init__(self, piece: np.ndarray) -> None:
        if len(self.up) <= len(piece):
            Fingerprints.up = _powers(_BASE, max(PIECE + 1, len(piece) + 1))
            Fingerprints.down = _powers(pow(_BASE, -1, 1 << 64), max(PIECE + 1, len(piece) + 1))
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * self.up[: len(piece)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[stop] - self.sums[start]) * self.down[start])

    def all_of(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self._mixed((self.sums[size:] - self.sums[:n]) * self.down[:n])

    @staticmethod
    def _mixed(code: np.ndarray) -> np.ndarray:
        code = (code ^ (code >> np.uint64(32))) * _MIX
        return code ^ (code >> np.uint64(29))


def _least_in_window(codes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` codes, the place of its least one; the first, if several are least."""
    low = np.uint64((1 << 21) - 1)
    padded = np.full(-(-len(codes) // width) * width, np.uint64(2**64 - 1))
    padded[: len(codes)] = (codes & ~low) | np.arange(len(codes), dtype=np.uint64)
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    n = len(codes) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)


def sampled_suffixes(piece: np.ndarray, ends: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The chosen suffixes of joined texts that end at ``ends``.

    ``first`` and ``last`` are the starts of the windows that chose a suffix,
    ``key`` fingerprints the bytes they all share from the suffix on, and
    ``whole`` everything they cover.
    """
    reach = window - window * 3 // 8  # how far into a window its suffix may start
    empty = np.zeros(0, np.int64)
    if len(piece) < window:
        return {"first": empty, "last": empty, "key": empty, "whole": empty}
    prints = Fingerprints(piece)
    place = _least_in_window(prints.all_of(GRAM), reach)[: len(piece) - window + 1]
    inside = np.ones(len(place), bool)
    for end in ends[:-1]:
        inside[max(0, end - window + 1) : end] = False
    change = np.ones(len(place), bool)
    change[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(place)) - 1
    used = inside[first]
    first, last = first[used], last[used]
    suffix = place[first]
    shape = ((suffix - first) * window + last - first).astype(np.uint64)
    whole = prints.of(first, last + window) + shape * _MIX
    return {"first": first, "last": last, "key": prints.of(suffix, suffix + window - reach + 1).view(np.int64), "whole": whole.view(np.int64)}


class SuffixFamily:
    """Suffix arrays of growing size over the entries of one bucket."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.matched = np.zeros(len(keys), bool)
        self.levels: list[np.ndarray] = []  # entry numbers in the order of their keys

    def add(self, start: int, stop: int) -> None:
        """Index a new batch of entries and mark all matches with what is there already."""
        new = start + np.argsort(self.keys[start:stop], kind="stable")
        keys = self.keys[new]
        same = keys[1:] == keys[:-1]
        self.matched[new[1:][same]] = self.matched[new[:-1][same]] = True
        for level in self.levels:
            held = self.keys[level]
            left, right = np.searchsorted(held, keys, "left"), np.searchsorted(held, keys, "right")
            hit = right > left
            self.matched[new[hit]] = True
            edges = np.zeros(len(level) + 1, np.int64)
            np.add.at(edges, left[hit], 1)
            np.add.at(edges, right[hit], -1)
            self.matched[level[np.cumsum(edges[:-1]) > 0]] = True
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            both = np.concatenate([self.levels.pop(-2), self.levels.pop()])
            self.levels.append(both[np.argsort(self.keys[both], kind="stable")])


def _pieces(texts: list[bytes | None], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces of about PIECE bytes: the bytes, and each part's end, text number and offset in its text."""
    held: list[bytes] = []
    owners: list[int] = []
    offsets: list[int] = []
    size = 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ends = np.cumsum([len(h) for h in held])
        return np.frombuffer(b"".join(held), np.uint8), ends, np.array(owners), np.array(offsets)

    for number, text in enumerate(texts):
        for offset in range(0, max(0, len(text or b"") - window + 1), PIECE - window):
            part = text[offset : offset + PIECE - 1]
            if size + len(part) > PIECE and held:
                yield joined()
                held, owners, offsets, size = [], [], [], 0
            held.append(part)
            owners.append(number)
            offsets.append(offset)
            size += len(part)
    if held:
        yield joined()


def _index(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Suffix arrays of each slice of texts, by bucket of keys; entries are packed 64-bit integers."""
    fields = [("arrays", T.ArrayType(T.StructType.fromDDL("bucket int, entries binary")))]
    kind = pa.list_(pa.struct({"bucket": pa.int32(), "entries": pa.binary()}))

    def make(found: list[bytes | None], owners: list[int]) -> list[pa.Array]:
        parts, names = [], np.array(owners, np.int64)
        for piece, ends, numbers, offsets in _pieces(found, window):
            s = sampled_suffixes(piece, ends, window)
            at = np.searchsorted(ends, s["first"], side="right")
            shift = offsets[at] - np.concatenate([[0], ends[:-1]])[at]
            parts.append(np.stack([s["key"], s["whole"], names[numbers[at]], s["first"] + shift, s["last"] + shift]))
        out: list[dict] = []
        if parts:
            entries = np.concatenate(parts, 1)
            bucket = (entries[0].view(np.uint64) >> np.uint64(33)).astype(np.int64) % buckets
            order = np.lexsort((entries[0], bucket))
            entries, bucket = entries[:, order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for start, stop in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
                out.append({"bucket": int(bucket[start]), "entries": entries[:, start:stop].tobytes()})
        return [pa.array([out] + [[]] * (len(found) - 1), kind)]

    return map_texts(texts, ["owner"], "text", fields, make, also=["owner"]).selectExpr("inline(arrays)")


REPEATED, END, PEER = 0, 1, 2
#: What a struct of a few numbers takes in a list.
ITEM_BYTES = 48


def _scan(arrays: DataFrame) -> DataFrame:
    """Entries with a match: repeated as a whole, the end of a passage, or a repeated peer to compare ends with."""

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packed in whole_groups(batches, read):
            runs = [np.frombuffer(p, np.int64).reshape(5, -1) for p in packed]
            entries = np.concatenate(runs, 1)
            family, start = SuffixFamily(entries[0]), 0
            for r in runs:
                family.add(start, start + r.shape[1])
                start += r.shape[1]
            key, whole, owner, first, last = entries[:, family.matched]
            _, one, place, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            role = np.where(counts[place] > 1, REPEATED, END)
            _, group = np.unique(key, return_inverse=True)
            ends = np.bincount(group, role == END) if len(key) else np.zeros(0)
            peers = one[(role[one] == REPEATED) & (ends[group[one]] > 0)]
            at = np.concatenate([np.arange(len(key)), peers])
            role = np.concatenate([role, np.full(len(peers), PEER)])
            parts = 1 + (ends[group[at]] // PART_ENDS).astype(np.int64)
            columns = [owner[at], first[at], last[at], key[at], role, parts]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["owner", "first", "last", "key", "role", "parts"])

    return arrays.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "owner long, first long, last long, key long, role long, parts long")


def _with_owner(docs: DataFrame, wanted: DataFrame, items: str, how: str) -> DataFrame:
    """Documents with the list of items wanted for them; those are broadcast if their measured size allows."""
    size = wanted.agg(F.sum(64 + ITEM_BYTES * F.size(items))).first()[0] or 0
    small = size <= DEFAULT_BROADCAST_BYTES
    named = wanted.withColumnRenamed("owner", "wanted")
    return docs.join(F.broadcast(named) if small else named, F.col("owner") == F.col("wanted"), how)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the single windows of all passage ends and their peers.

    ``asked`` lists, per text, the first window start, how many follow, the key
    and the number of parts to compare it in, negative for a peer.
    """
    item = pa.struct({"part": pa.int64(), "peer": pa.bool_(), "owner": pa.int64(), "first": pa.int64(), "places": pa.binary(), "prints": pa.binary()})
    fields = [("found", T.ArrayType(T.StructType.fromDDL("part long, peer boolean, owner long, first long, places binary, prints binary")))]

    def make(found: list[bytes], owners: list[int], asked: list[list[dict]]) -> list[pa.Array]:
        out = []
        for text, owner, ends in zip(found, owners, asked, strict=True):
            rows = []
            for end in ends:
                first, last = end["first"], end["first"] + end["more"]
                codes = Fingerprints(np.frombuffer(text, np.uint8, last + window - first, first)).all_of(window)
                part = (codes >> np.uint64(7)) % np.uint64(abs(end["parts"]))
                for number in range(abs(end["parts"])):
                    places = np.flatnonzero(part == number).astype(np.uint16)
                    if len(places):
                        group = (end["key"] + number * 0x9E3779B9 + 2**63) % 2**64 - 2**63
                        rows.append({"part": group, "peer": end["parts"] < 0, "owner": owner, "first": first, "places": places.tobytes(), "prints": codes[places].tobytes()})
            out.append(rows)
        return [pa.array(out, pa.list_(item))]

    return map_texts(texts, ["owner", "asked"], "text", fields, make, also=["owner", "asked"]).selectExpr("inline(found)")


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """Ranges of window starts (``owner``, ``first``, ``last``) whose windows occur again."""

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, peer, owner, first, places, prints in whole_groups(batches, read, least_rows=2000):
            sizes = np.array([len(p) // 2 for p in places])
            _, code, counts = np.unique(np.frombuffer(b"".join(prints), np.uint64), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(sizes)), sizes)
            again = (counts[code] > 1) & ~peer.astype(bool)[row]
            row, start = row[again], (first[row] + np.frombuffer(b"".join(places), np.uint16))[again]
            opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            closes = np.append(opens[1:], len(row))[: len(opens)] - 1
            columns = [owner[row[opens]], start[opens], start[closes]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["owner", "first", "last"])

    return windows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "owner long, first long, last long")


def _merged(ranges: DataFrame, window: int) -> DataFrame:
    """The removed ``spans`` of each owner from ranges of window starts, which never overlap."""
    lists = ranges.groupBy("owner").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"))
    kind = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1)
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            first, last = (x.to_numpy() for x in found.flatten().flatten())
            opens = np.ones(len(owner), bool)
            opens[1:] = (owner[1:] != owner[:-1]) | (first[1:] > last[:-1] + window)
            at = np.flatnonzero(opens)
            stops = last[np.append(at[1:], len(owner)) - 1] + window
            offsets = np.searchsorted(owner[at], np.arange(len(found) + 1)).astype(np.int32)
            spans = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(first[at]), pa.array(stops)], names=["start", "stop"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans.cast(kind)], names=["owner", "spans"])

    return lists.mapInArrow(run, "owner long, spans array<struct<start: long, stop: long>>")


def remove_repeated(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """Every text without the bytes covered by a ``window``-byte string that starts anywhere else too.

    Returns the id column (or the columns in ``keep``), ``n_bytes`` of the
    text's UTF-8 bytes, the maximal removed ``spans`` (``start``, ``stop``) and
    ``rest``, the remaining bytes joined; with ``as_text`` a string, without
    characters that lost some of their bytes. All occurrences go, also within one
    document; what repeats is judged on the input. A null text is empty;
    texts shorter than the window stay whole. Repeated rows are copies of each
    other, so their long texts go. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    keep = keep or [id_col]
    text = F.col(f"`{text_col}`")
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), text.cast("binary").alias("text"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("owner"))
    buckets = max(1, docs.count() // DOCS_PER_BUCKET)
    matches = _scan(_index(named.select("owner", "text"), window, buckets)).checkpoint()

    ends = matches.where(F.col("role") != REPEATED).withColumns(
        {"more": (F.col("last") - F.col("first")).cast("int"), "parts": F.when(F.col("role") == PEER, -F.col("parts")).otherwise(F.col("parts")).cast("int")}
    )
    asked = ends.groupBy("owner").agg(F.collect_list(F.struct("key", "first", "more", "parts")).alias("asked"))
    asked = asked.checkpoint()
    again = _repeated_windows(_windows(_with_owner(named.select("owner", "text"), asked, "asked", "inner"), window))
    ranges = matches.where(F.col("role") == REPEATED).select("owner", "first", "last").unionByName(again)
    spans = _merged(ranges, window).checkpoint()

    def cut(texts: list[bytes | None], found: list[list[dict] | None]) -> list[pa.Array]:
        rests = []
        for text, runs in zip(texts, found, strict=True):
            edges = [0, *(x for run in runs or () for x in (run["start"], run["stop"])), len(text or b"")]
            rests.append(b"".join((text or b"")[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        rest = pa.array([r.decode("utf-8", "ignore") for r in rests], pa.string()) if as_text else pa.array(rests, pa.binary())
        return [pa.array([len(t or b"") for t in texts], pa.int64()), rest]

    fields = [("n_bytes", T.LongType()), ("rest", T.StringType() if as_text else T.BinaryType())]
    out = map_texts(_with_owner(named, spans, "spans", "left"), ["kept", "spans"], "text", fields, cut, also=["spans"])
    return out.select("kept.*", "n_bytes", F.coalesce("spans", F.array()).alias("spans"), "rest")
