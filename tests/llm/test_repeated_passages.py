"""Removed passages against a comparison of every window of every text."""

from __future__ import annotations

from collections import Counter

from routelake.llm import repeated_passages as rp
from tests.llm.conftest import table

WINDOW = 200


def expected(texts):
    """For each text its bytes kept, by looking at every window."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[p : p + WINDOW] for d in data for p in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = set()
        for p in range(len(d) - WINDOW + 1):
            if windows[d[p : p + WINDOW]] > 1:
                gone.update(range(p, p + WINDOW))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


def check(spark, texts, **options):
    rows = rp.remove_repeated(table(spark, list(enumerate(texts))), **options).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    for i, rest in enumerate(expected(texts)):
        text = (texts[i] or "").encode()
        assert bytes(found[i]["rest"]) == rest
        assert found[i]["n_bytes"] == len(text)
        spans = [(s["start"], s["stop"]) for s in found[i]["spans"]]
        assert sum(b - a for a, b in spans) == len(text) - len(rest)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_passages_across_and_inside_documents(spark, prose):
    shared, other = prose(1, 90), prose(2, 60)
    texts = [
        prose(3, 200) + shared + prose(4, 100),
        shared[:250] + prose(5, 50),
        prose(6, 30) + "é" + shared[40:300] + other,
        other + prose(7, 20) + other,
        prose(8, 300),
        prose(8, 300),
        shared[:199],
        None,
        "",
        "ab" * 300,
        "x" * 205,
        "é" * 150 + prose(9, 40) + "è" * 150,
    ]
    check(spark, texts)


def test_edited_copies(spark, prose):
    base = prose(11, 400)
    texts = [base[: 150 * i] + str(i) + base[150 * i + 3 * (i % 2) :] for i in range(12)]
    check(spark, texts)


def test_ends_compared_in_parts(spark, prose, monkeypatch):
    monkeypatch.setattr(rp, "PART_ENDS", 2)
    passage = prose(12, 60)
    check(spark, [prose(20 + i, 30) + " " + passage + " " + prose(40 + i, 30) for i in range(9)])


def test_long_text_in_overlapping_pieces(prose):
    shared = prose(13, 100).encode()
    text = prose(14, 3000).encode()
    text = text[:9000] + shared + text[9000:] + shared
    before = rp.PIECE
    try:
        rp.PIECE = 2000
        windows = [f + o for _, e, _, offsets in rp._pieces([text, None], WINDOW) for f, o in [(0, offsets[0])]]
        covered = set()
        for piece, ends, _, offsets in rp._pieces([text], WINDOW):
            found = rp.sampled_suffixes(piece, ends, WINDOW)
            for first, last in zip(found["first"], found["last"], strict=True):
                covered.update(range(first + offsets[0], last + offsets[0] + 1))
    finally:
        rp.PIECE = before
    assert windows[0] == 0
    assert covered == set(range(len(text) - WINDOW + 1))


def test_family_marks_all_matches():
    import numpy as np

    pick = np.random.default_rng(1)
    keys = pick.integers(0, 400, 700)
    family = rp.SuffixFamily(keys)
    for start in range(0, 700, 100):
        family.add(start, start + 100)
    counts = Counter(keys.tolist())
    assert family.matched.tolist() == [counts[k] > 1 for k in keys.tolist()]
    assert len(family.levels) <= 4 and sum(map(len, family.levels)) == 700


def test_text_output_and_odd_rows(spark, prose):
    shared = "é" * 110  # the first byte of "è" is that of "é", and goes with them
    docs = spark.createDataFrame([(1, "a" + shared, 7), (2, "b" + shared[:105] + "è", 7), (None, None, 7), (None, "short", 7)], "doc_id long, text string, spans int")
    rows = rp.remove_repeated(docs, as_text=True).collect()
    assert sorted((r["doc_id"] or 0, r["rest"]) for r in rows) == [(0, ""), (0, "short"), (1, "a"), (2, "b")]
    assert rp.remove_repeated(docs.limit(0)).count() == 0
