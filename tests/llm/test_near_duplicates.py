"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np

from routelake.llm import near_duplicates as nd
from routelake.llm.groups import components, spanning_links
from tests.llm.conftest import table


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=75):
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    low = min(label[i], label[j])
                    changed |= label[i] != low or label[j] != low
                    label[i] = label[j] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(text, seed, share):
    pick, words = random.Random(seed), text.split()
    for at in pick.sample(range(len(words)), int(share * len(words))):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def made_up_documents(prose):
    texts = [None, "", "  \n", "one", "One", "one two", "a b c d e", "a b c d e f", "a b c d e f g"]
    for family in range(6):
        base = prose(100 + family, 60 + 80 * family)
        texts += [base, base.upper()] + [edited(base, 10 * family + k, 0.005 + 0.01 * k) for k in range(8)]
    texts += [prose(300 + i, 120) + " " + prose(299, 40) for i in range(10)]
    random.Random(1).shuffle(texts)
    return [(3 * i + 5, t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark, prose):
    rows = made_up_documents(prose)
    found = nd.near_duplicates(table(spark, rows)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows)


def test_blocks_of_large_groups(spark, prose, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SKETCHES", 4)
    monkeypatch.setattr(nd, "BLOCK_BYTES", 3000)
    rows = made_up_documents(prose)
    found = nd.near_duplicates(table(spark, rows)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows)


def test_odd_rows(spark, prose):
    text = prose(5, 50)
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (None, text, 1), (4, text, 1), (None, None, 1)], "doc_id long, text string, digest int")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in nd.near_duplicates(docs).collect())
    assert found == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (4, 1, False)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_estimates_follow_the_similarity():
    pick = np.random.default_rng(3)
    errors = []
    for share in np.linspace(0.3, 0.95, 60):
        common = pick.integers(0, 2**63, int(400 * share), dtype=np.uint64)
        a, b = (np.concatenate([common, pick.integers(0, 2**63, int(200 * (1 - share)), dtype=np.uint64)]) for _ in "ab")
        true = len(common) / (len(a) + len(b) - len(common))
        errors.append(nd.estimate(nd.sketch(a), len(a), nd.sketch(b)[None, :], np.array([len(b)]))[0] - true)
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < nd.MARGIN


def test_spanning_links_connect_like_all_pairs():
    pick = np.random.default_rng(2)
    for _ in range(30):
        near = pick.random((25, 25)) < 0.06
        near |= near.T | np.eye(25, dtype=bool)
        links = spanning_links(25, lambda i, near=near: near[i])
        assert all(near[i, j] for i, j in links)
        reach = np.linalg.matrix_power(near.astype(float), 25) > 0
        graph = np.eye(25)
        for i, j in links:
            graph[i, j] = graph[j, i] = 1
        assert ((np.linalg.matrix_power(graph, 25) > 0) == reach).all()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id + 1 as b").unionByName(spark.createDataFrame([(900, 901), (901, 902)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 301), 1), 900: 900, 901: 900, 902: 900}
