"""Exact search, packing and sharding against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from routelake.llm import jobs, packing, sharding, vectors


@pytest.mark.parametrize("block", [7, 4096])
def test_top_k_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(vectors, "STEP", 2)
    pick = np.random.default_rng(5)
    rows = [(i, pick.normal(size=6).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(9)] + [(200, [1e6] * 6), (205, [-1e6] * 6)]
    odd = [(300, None), (305, [1.0, None] * 3), (310, [float("nan")] * 6), (315, [float("inf")] * 6), (None, [1.0] * 6), (320, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vectors.top_k(df, F.col("vec_id") % 5 == 0, k=4).collect()}
    exact = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows}
    want = {}
    for q in (i for i in exact if i % 5 == 0):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:4]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == want
    assert vectors.top_k(df.limit(0), F.lit(True)).count() == 0


def test_blocks_meet_queries_without_a_broadcast(spark, monkeypatch):
    """Neither side fits every executor in a large table, so each task reads some blocks and some queries."""
    for name, rows in (("BLOCK_ROWS", 7), ("QUERY_ROWS", 3), ("TASK_QUERIES", 6)):
        monkeypatch.setattr(vectors, name, rows)
    exact = np.random.default_rng(6).integers(-300, 300, (50, 5))
    df = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(exact)], "vec_id long, embedding array<double>")
    top = vectors.top_k(df, F.col("vec_id") % 2 == 0, k=3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan
    scores = exact @ exact.T
    want = {(q, n): i for q in range(0, 50, 2) for n, i in enumerate(sorted(set(range(50)) - {q}, key=lambda i: (-scores[q, i], i))[:3], 1)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in top.collect()} == want


def test_few_exact_vectors_are_read():
    """In a block of 4,096 vectors the bounds leave a few dozen to read for each query."""
    exact = np.floor(256 * np.random.default_rng(3).normal(size=(4096, 32))).astype(np.int64)
    file = vectors.ApproximationFile(32, *(a.tobytes() for a in (np.arange(4096), exact, *vectors.approximate(exact))))
    queries = exact[:20]
    for own, (query, middle, half) in enumerate(zip(queries, *file.bounds(queries.astype(float)), strict=True)):
        scores = sorted((-int(s), i) for i, s in enumerate(exact @ query) if i != own)
        assert file.nearest(own, query, middle, half, 5) == scores[:5]
    assert file.n_read <= 20 * 3 * vectors.STEP


def test_best_fit_takes_the_tightest_compatible_sequence():
    assert packing.best_fit([6, 5, 4, 3], [None] * 4, [None] * 4, 10) == [0, 1, 0, 1]
    assert packing.best_fit([6, 5, 4], ["a", "b", "a"], [None] * 3, 10) == [0, 1, 1]
    assert packing.best_fit([6, 5, 4], [None] * 3, [1, 2, 1], 10) == [0, 1, 1]
    assert packing.best_fit([5, 5], ["a", "a"], [None] * 2, 10) == [0, 1]


def test_packed_documents_are_whole(spark):
    sizes = [0, None, 1, 10, 11, 20, 25, 7, 3, 3] * 12
    rows = [(i, n, f"s{i % 3}" if i % 7 else None, i // 4) for i, n in enumerate(sizes)] + [(None, 5, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, n long, source string, slot long")
    parts = packing.pack_documents(df, 10, F.col("n"), F.col("source"), F.col("slot"), window=50).collect()
    about, by_doc, by_sequence = {r[0]: r for r in rows}, defaultdict(list), defaultdict(list)
    for p in parts:
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == about.keys()
    for doc, found in by_doc.items():
        found.sort()
        assert found[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:]))
        assert sum(n for _, n in found) == (about[doc][1] or 0)
    for inside in by_sequence.values():
        assert sum(p["length"] for p in inside) <= 10
        assert sorted(p["slot"] for p in inside) == list(range(len(inside)))
        for column in (2, 3):
            values = Counter(about[p["doc_id"]][column] for p in inside if about[p["doc_id"]][column] is not None)
            assert not values or max(values.values()) == 1
    assert packing.pack_documents(df.limit(0), 10, F.col("n"), F.col("source"), F.col("slot")).count() == 0


@pytest.mark.parametrize("limit", [50, 400, 10**6])
def test_shards_stay_under_the_limit(spark, limit):
    rows = [(i, "x" * (i % 40)) for i in range(300)] + [(7, "y" * 30)] * 100 + [(None, None), (500, "é" * 40)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    found = sharding.assign_shards(df, limit).collect()
    assert Counter((r["doc_id"], r["n_bytes"]) for r in found) == Counter((i, len((t or "").encode())) for i, t in rows)
    total, count = Counter(), Counter()
    for r in found:
        total[r["shard"]] += r["n_bytes"]
        count[r["shard"]] += 1
        assert len(r["shard"]) == r["shard_bits"]
    assert all(total[s] <= limit or count[s] == 1 for s in total)
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # a bucket splits only if it has to
        assert not name or sum(total[n] for n in names if n.startswith(name[:-1])) > limit
    assert sharding.assign_shards(df.limit(0), limit).count() == 0


def test_near_duplicates_never_share_a_sequence(spark, prose, scratch):
    """Copies that differ in one word, some of them in rows without an id of their own."""
    rows = [(i, f"{prose(1, 80)} w{i}", None) for i in range(4)] + [(None, f"{prose(2, 80)} w{i}", None) for i in range(3)]
    rows += [(50, prose(3, 80), None), (51, prose(4, 80), None), (60, None, None), (61, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    parts = jobs.packed_sequences(spark, scratch).collect()
    assert Counter(p["doc_id"] for p in parts) == Counter(r[0] for r in rows)
    at = defaultdict(list)
    for p in parts:
        at[p["doc_id"]].append(p["sequence_id"])
    assert len({at[i][0] for i in range(4)}) == 4
    assert len(set(at[None])) == 3
    assert at[60] == at[61]
    assert len({p["sequence_id"] for p in parts}) == 4
