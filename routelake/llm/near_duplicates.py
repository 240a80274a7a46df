"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch holds, for each of many hash functions, the least hash over a
document's word shingles as a count of leading zeros and a few mantissa bits.
Bands of registers bring likely pairs together. Inside a band's bucket the
share of equal registers, corrected for chance collisions, estimates the
Jaccard similarity; links above a lenient bound form provisional groups. In
each provisional group the full sets then decide. Both steps report only as
many links as it takes to connect what belongs together, never all pairs, and
a large bucket or group is cut into blocks that meet pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm.groups import components, spanning_links, whole_groups
from routelake.llm.texts import map_texts
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, measure
from routelake.session import shared_dir

WORDS = 5
REGISTERS = 128
#: Registers of 16 bits; four of them make the 64-bit key of a band.
BAND = 4
MANTISSA_BITS = 10
#: An estimate this far under the threshold, over five standard deviations, still gets a pair checked.
MARGIN = 0.2
#: Sketches, or bytes of shingle sets, that meet in one block.
BLOCK_SKETCHES = 4096
BLOCK_BYTES = 32 * 1024 * 1024

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_PLACES = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word, worked out once; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


_hashes = WordHashes()


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted hashes of a text's distinct five-word shingles; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found += codes[i : len(words) - size + 1 + i] * _PLACES[i]
    found ^= found >> np.uint64(31)
    return np.unique(found * np.uint64(0xD6E8FEB86659FD93))


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a shingle set: leading zeros and mantissa of the least hash of each function."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(1), out=least)
    mantissa, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    fraction = ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | fraction


def estimate(own: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch with others, given the sizes of the sets.

    The least hashes of sets of n and m shingles are exponential with these
    rates. A register's cell at x is 0.72 * x / 2**MANTISSA_BITS wide on
    average, so different minima share one with the probability below.
    """
    chance = 0.72 / (1 << MANTISSA_BITS) * n * sizes / (n + sizes) ** 2.0
    return ((others == own).mean(1) - chance) / (1 - chance)


def _linked(members: DataFrame, weight: str, block: int, columns: list[str], links: Callable[[tuple[np.ndarray, ...]], list[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) inside each ``part`` of ``members`` (``part``, ``node`` and ``columns``).

    Parts whose summed ``weight`` is over ``block`` are cut into blocks by the
    hash of the node, and every two blocks are looked at together.
    """
    totals = members.groupBy("part").agg(F.ceil(F.sum(F.expr(weight)) / block).cast("int").alias("blocks")).where("blocks > 1")
    cut = members.join(totals, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = cut.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or own != other")
    dealt = met.select(F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", *columns)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        arrays = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
        return tuple(arrays)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[np.ndarray] = []
        b: list[np.ndarray] = []
        for group in whole_groups(batches, read):
            nodes = group[1]
            found = np.array(links(group) if len(nodes) > 1 else [], np.int64).reshape(-1, 2)
            a.append(nodes[found[:, 0]])
            b.append(nodes[found[:, 1]])
            if len(a) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group", "node").mapInArrow(run, "a long, b long")


def _similar_sketches(threshold: float) -> Callable[[tuple[np.ndarray, ...]], list[tuple[int, int]]]:
    def links(group: tuple[np.ndarray, ...]) -> list[tuple[int, int]]:
        _, _, sizes, packed = group
        registers = np.frombuffer(b"".join(packed), np.uint16).reshape(-1, REGISTERS)
        return spanning_links(len(sizes), lambda i: estimate(registers[i], sizes[i], registers, sizes) >= threshold)

    return links


def _similar_sets(percent: int) -> Callable[[tuple[np.ndarray, ...]], list[tuple[int, int]]]:
    def links(group: tuple[np.ndarray, ...]) -> list[tuple[int, int]]:
        packed = group[2]
        sizes = np.array([len(p) // 8 for p in packed])
        starts = np.cumsum(sizes) - sizes
        _, codes = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
        mark = np.zeros(codes.max() + 1, np.int64)

        def similar(i: int) -> np.ndarray:
            own = codes[starts[i] : starts[i] + sizes[i]]
            mark[own] = 1
            shared = np.add.reduceat(mark[codes], starts)
            mark[own] = 0
            return 100 * shared >= percent * (sizes + sizes[i] - shared)

        return spanning_links(len(sizes), similar)

    return links


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Groups of near-duplicates: the id column, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct five-word shingles share
    at least ``percent`` of their union; ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that has it. Only ASCII
    letters are lower-cased. Texts that are null, empty or blank have no
    shingles and stay alone. Rows with a null id are kept, alone. Repeated rows
    fall into one component; rows of one id are then all kept. The columns
    named in ``keep`` follow after these.
    """
    shared_dir(docs.sparkSession)

    def make(texts: list[bytes | None]) -> list[pa.Array]:
        sets = [shingles(t) for t in texts]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())]

    fields = [("n_shingles", T.LongType()), ("digest", T.BinaryType()), ("registers", T.BinaryType())]
    more = [f"more{i}" for i in range(len(keep))]
    sketches = map_texts(docs.withColumn("_id", F.col(f"`{id_col}`").cast("long")), ["_id", *keep], text_col, fields, make)
    sketches = sketches.toDF("id", *more, "n_shingles", "digest", "registers").checkpoint()

    # Equal sets are one node, named by their smallest id.
    nodes = sketches.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    ).checkpoint()
    bands = nodes.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND)))))
    keyed = bands.select("node", F.xxhash64("pos", "col").alias("part"))
    # Bands often gather the same nodes; one bucket of each kind is enough.
    buckets = keyed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("sum")).where("n > 1")
    buckets = buckets.groupBy("n", "least", "sum").agg(F.min("part").alias("part")).select("part")
    members = keyed.join(buckets, "part").join(nodes.select("node", "n_shingles", "registers"), "node")
    likely = components(_linked(members, "1", BLOCK_SKETCHES, ["n_shingles", "registers"], _similar_sketches(percent / 100 - MARGIN))).checkpoint()

    # Only documents in provisional groups are read again.
    fits = measure(likely).fits(DEFAULT_BROADCAST_BYTES)
    wanted = likely.select(F.col("node").alias("wanted"), F.col("component").alias("part"))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("node"), F.col(f"`{text_col}`").alias("text"))
    texts = texts.join(F.broadcast(wanted) if fits else wanted, F.col("node") == F.col("wanted"))

    def full(found: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([shingles(t).tobytes() for t in found], pa.binary())]

    sets = map_texts(texts, ["part", "node"], "text", [("shingles", T.BinaryType())], full).where("length(shingles) > 0")
    linked = components(_linked(sets, "length(shingles)", BLOCK_BYTES, ["shingles"], _similar_sets(percent)))

    named = nodes.select("digest", "node").join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    rows = sketches.select("id", "n_shingles", "digest", *more).join(named, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    kept = F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), kept, *[F.col(m).alias(c) for m, c in zip(more, keep, strict=True)])
