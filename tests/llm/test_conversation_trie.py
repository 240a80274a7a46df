"""The trie of conversations against a plain version that lists every prefix. All turns are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from routelake.llm.conversation_trie import Skeleton, conversation_trie, shared_turns

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return [
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, own in members.items()
    ]


def rows_of(conversations):
    return [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def check(spark, conversations, **options):
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie(turns, ids, **options).collect()]
    assert sorted(found, key=str) == sorted(plain(conversations), key=str)


@pytest.mark.parametrize("n_shards", [1, 2, 7, 40])
def test_equals_plain_version(spark, n_shards):
    pick = random.Random(n_shards)
    turns = [("user", "hé"), ("assistant", "hé"), ("user", ""), ("", "a long answer")]
    conversations = {c: pick.choices(turns, weights=[9, 2, 1, 1], k=pick.choice([0, 1, 2, 3, 6])) for c in range(120)}
    check(spark, conversations, n_shards=n_shards)


def test_copies_and_long_conversations_span_shards(spark):
    opening = [("user", f"question {i}") for i in range(300)]
    conversations = {c: opening for c in range(60)} | {c: opening[:150] for c in range(60, 80)} | {90: [*opening, ("user", "more")], 91: []}
    check(spark, conversations, n_shards=9)


def test_null_values_repeats_and_unlisted_conversations(spark):
    rows = [(1, None, None, "b", "x", 1), (1, 0, "user", None, "x", 1), (1, 0, "user", None, "x", 1), (None, 0, "user", "lost", "x", 1), (5, 0, "user", "not listed", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    found = [tuple(r) for r in conversation_trie(turns, ids).collect()]
    assert sorted(found, key=str) == sorted(plain({1: [("", "b"), ("user", ""), ("user", "")], 2: []}), key=str)
    assert conversation_trie(turns).where("depth = 0").first()["n_convs"] == 2


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skeleton_finds_where_a_node_begins():
    skeleton = Skeleton(before={0: -1, 2: 3, 3: 5, 6: 1}, within={0: 2, 2: 4, 3: 5, 6: 1})
    assert [skeleton.start(3, depth) for depth in (0, 3, 4, 5, 6)] == [0, 0, 2, 2, 3]
    assert skeleton.after == {0: 3, 2: 5, 3: 1}


@pytest.mark.parametrize("same", range(6))
def test_shared_turns(same):
    path = [bytes([i]) * 16 for i in range(5)]
    assert shared_turns(b"".join(path), b"".join(path[:same] + [b"x" * 16] * 3)) == min(same, 5)
