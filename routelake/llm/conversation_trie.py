"""The trie of all conversations: one node per distinct sequence of first turns.

A conversation becomes its path, 16 bytes a turn: 12 of a digest of role and
text, 4 of the text's length. Paths are dealt out by range, so the members of a node lie
next to each other, and even the copies of one conversation are spread over shards. A node that no
splitter between two shards passes through lies in one shard, which finishes
it alone with a stack of open nodes. The others form the skeleton, the trie of
the splitters: every shard gives a part of each such node it meets, and the
parts are added up. The skeleton is broadcast as two depths a shard, whatever
the length of the conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm import use_in_workers
from routelake.llm.ordered_digest import ordered_sha256
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES
from routelake.session import written_once

#: Bytes of one turn in a path, the last four of which hold the length of its text.
STEP = 16
#: Conversation ids that travel in one row when a node's members lie in several shards.
IDS_PER_ROW = 50_000
#: Rough size of a skeleton node in memory.
NODE_BYTES = 200
PART_SCHEMA = T.StructType([
    T.StructField("whole", T.BooleanType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("depth", T.LongType()),
    T.StructField("parent_shard", T.IntegerType()),
    T.StructField("parent_conv_id", T.LongType()),
    T.StructField("conv_id", T.LongType()),
    T.StructField("n_convs", T.LongType()),
    T.StructField("n_children", T.LongType()),
    T.StructField("n_leaves", T.LongType()),
    T.StructField("saved_tokens", T.LongType()),
    T.StructField("ends_sha256", T.StringType()),
    T.StructField("part", T.LongType()),
    T.StructField("ends", T.StringType()),
])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // STEP
    if a[: high * STEP] == b[: high * STEP]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle
    return low


@dataclass
class Skeleton:
    """The trie of the splitters between shards, as depths.

    ``before[s]`` is how many turns the first path of shard ``s`` shares with
    the last path before it, -1 if there is none; ``within[s]`` how many the first and last
    path of the shard share. ``previous`` and ``after`` follow from them.
    """

    before: dict[int, int]
    within: dict[int, int]
    previous: dict[int, int] = field(init=False)
    after: dict[int, int] = field(init=False)

    def __post_init__(self) -> None:
        shards = sorted(self.before)
        self.previous = dict(zip(shards[1:], shards))
        self.after = {s: self.before[later] for s, later in zip(shards, shards[1:])}

    def size(self) -> int:
        """An upper bound for the number of nodes that lie in several shards."""
        return sum(depth + 1 for depth in self.before.values())

    def start(self, shard: int, depth: int) -> int:
        """The shard in which a node on the first path of ``shard`` begins."""
        while depth <= self.before[shard]:
            shard = self.previous[shard]
            if self.within[shard] < depth:
                break
        return shard


@dataclass(slots=True)
class _Node:
    """An open node of one shard: what its members and finished children add up to."""

    size: int
    first: bool
    ends: list[int] = field(default_factory=list)
    n_convs: int = 0
    least: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    inner: bool = False
    held: list[tuple] = field(default_factory=list)


def shard_nodes(shard: int, rows: Iterator[tuple[bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of PART_SCHEMA for the sorted (path, conv_id) rows of one shard.

    Children wait for their parent to close, since its smallest member is known
    only then, so a shard's memory is bounded by its own nodes.
    """
    before, after = skeleton.before[shard], skeleton.after.get(shard, -1)

    def close(node: _Node, depth: int, parent: _Node | None, last: bool) -> Iterator[tuple]:
        from_before, goes_on = node.first and depth <= before, last and depth <= after
        n_convs = node.n_convs + len(node.ends)
        least = min(node.ends[:1] + ([] if node.least is None else [node.least]))
        saved = node.saved + node.size * (n_convs - (not from_before))
        # The members that end at a node come before all others, so the last shard knows whether it is a leaf.
        leaves = node.n_leaves if node.inner else int(not goes_on)
        if parent is not None:
            parent.n_convs += n_convs
            parent.least = least if parent.least is None else min(parent.least, least)
            parent.n_children += not from_before
            parent.n_leaves += leaves
            parent.saved += saved
            parent.inner = True
        counts = (least, n_convs, node.n_children, leaves, saved)
        if not from_before and not goes_on:
            for child in node.held:
                yield (True, None, depth + 1, None, least, *child)
            ends = sha256(",".join(map(str, node.ends)).encode()).hexdigest() if node.ends else None
            if parent is not None:
                parent.held.append((*counts, ends, None, None))
            else:
                yield (True, None, depth, None, None, *counts, ends, None, None)
            return
        start = skeleton.start(shard, depth) if from_before else shard
        for child in node.held:
            yield (True, None, depth + 1, start, None, *child)
        above = None
        if parent is not None:
            above = skeleton.start(shard, depth - 1) if parent.first and depth - 1 <= before else shard
        yield (False, start, depth, above, None, *counts, None, None, None)
        for at in range(0, len(node.ends), IDS_PER_ROW):
            ids = ",".join(map(str, node.ends[at : at + IDS_PER_ROW]))
            yield (None, start, depth, None, None, None, None, None, None, None, None, (shard << 32) + at, ids)

    opened, last_path = [_Node(0, True)], None
    for path, conv_id in rows:
        same = 0 if last_path is None else shared_turns(last_path, path)
        while len(opened) - 1 > same:
            node = opened.pop()
            yield from close(node, len(opened), opened[-1], False)
        for at in range(same * STEP, len(path), STEP):
            opened.append(_Node(int.from_bytes(path[at + STEP - 4 : at + STEP]), last_path is None))
        opened[-1].ends.append(conv_id)
        last_path = path
    while opened:
        node = opened.pop()
        yield from close(node, len(opened), opened[-1] if opened else None, True)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; see :func:`conversation_trie` for the arguments."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(digest, 1, 2 * STEP - 8), F.lpad(F.hex(size), 8, "0"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").alias("turn"), role.alias("role"), step.alias("step")).alias("turn"),
        F.lit(conversations is None).alias("listed"),
    )
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["turn"].dataType)
        ids = conversations.where("conv_id is not null")
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id"), none.alias("turn"), F.lit(True).alias("listed")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.bool_or("listed").alias("listed"))
    return whole.where("listed").select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["step"]), "")).alias("path"))


def _skeleton(shards: DataFrame) -> Skeleton:
    """Measure where shards touch: one small row a shard reaches the driver."""

    def depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for shard, low, high in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                before = -1 if last is None else shared_turns(last, low)
                yield pa.RecordBatch.from_pylist([{"shard": shard, "before": before, "within": shared_turns(low, high)}])
                last = high

    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    found = edges.repartition(1).sortWithinPartitions("shard").mapInArrow(depths, "shard long, before long, within long").collect()
    return Skeleton({r["shard"]: r["before"] for r in found}, {r["shard"]: r["within"] for r in found})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, n_shards: int | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, from the textless root down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn`` (null first), then by role and a digest of the text. ``conversations``, if
    given, lists the ``conv_id`` that count: one without turns belongs to the
    root, turns of others are left out. Null roles and texts are empty; turns
    without ``conv_id`` are left out; repeated rows are turns of their own; an
    empty table has no nodes, not even a root.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the
    subtree), ``saved_tokens`` (bytes that storing each node once saves in the
    subtree) and ``ends_sha256`` (digest of the ids of members that end here, ascending and comma-joined).
    """
    use_in_workers(turns.sparkSession)
    n_shards = n_shards or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = conversation_paths(turns, conversations).repartitionByRange(n_shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = dealt.select(F.spark_partition_id().alias("shard"), "path", "conv_id").checkpoint()
    skeleton = _skeleton(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        made: list[tuple] = []
        for shard, own in groupby(rows, lambda row: row[0]):
            for node in shard_nodes(shard, ((path, conv_id) for _, path, conv_id in own), skeleton):
                made.append(node)
                if len(made) == 10_000:
                    yield _batch(made)
                    made = []
        if made:
            yield _batch(made)

    parts = written_once(shards.mapInArrow(run, PART_SCHEMA), "trie-parts")
    key = ["shard", "depth"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = ordered_sha256(parts.where("whole is null"), key, ["part"], "ends", ",").withColumnRenamed("sha256", "ends_sha256")
    spanning = parts.where("not whole").groupBy(*key).agg(F.min("parent_shard").alias("parent_shard"), F.min("conv_id").alias("conv_id"), *sums)
    spanning = spanning.join(ends, key, "left").checkpoint()
    names = spanning.select(F.col("shard").alias("parent_shard"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    if skeleton.size() * NODE_BYTES <= DEFAULT_BROADCAST_BYTES:
        names = F.broadcast(names)
    nodes = parts.where("whole").drop("part", "ends", "whole").unionByName(spanning, allowMissingColumns=True)
    none = sha256(b"").hexdigest()
    return nodes.join(names, ["parent_shard", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
    columns = [pa.array(column, kinds[f.dataType.simpleString()]) for column, f in zip(zip(*rows), PART_SCHEMA, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=PART_SCHEMA.names)
