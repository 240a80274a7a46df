"""Every job on one small made-up corpus against plain versions, and the whole corpus pipeline."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from routelake.llm import jobs

PASSAGE = "This made-up passage stands in several documents, word for word. " * 4


@pytest.fixture(scope="module")
def corpus(spark, prose, tmp_path_factory):
    """Texts by id in a folder of tables: clean ones, copies, near copies, a shared passage, junk, insults and odd values."""
    good = {i: "\n".join(prose(10 * i + k, 30) for k in range(3)) for i in range(40)}
    texts = dict(good)
    texts |= {100: good[0], 101: good[1].replace(" ", "  ") + " end", 102: good[2] + " " + PASSAGE, 103: PASSAGE + good[3], 104: None, 105: "", 106: " \n"}
    texts |= {200 + i: f"{prose(900 + i, 20)} hateful scum {prose(950 + i, 20)} hateful scum {prose(980 + i, 30)}" for i in range(20)}
    texts |= {300 + i: "### $$$ buy now *** " * 20 + prose(700 + i, 5) for i in range(20)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), int(200 <= i < 300)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.mark.parametrize(("job", "folds", "fold", "wanted"), [("quality_scores", 5, 0, lambda i: i < 300), ("toxicity_scores", 4, 2, lambda i: 200 <= i < 300)])
def test_scores_of_held_out_documents(spark, corpus, job, folds, fold, wanted):
    folder, texts = corpus
    rows = getattr(jobs, job)(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if texts[r.doc_id] and texts[r.doc_id].strip():
            assert r.predicted == wanted(r.doc_id), r


def test_near_duplicate_groups_equal_all_pairs(spark, corpus):
    folder, texts = corpus
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in range(3):
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_repeated_passage_cuts_equal_plain_version(spark, corpus):
    folder, texts = corpus
    data = {i: (t or "").encode() for i, t in texts.items()}
    windows = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        cut = bytearray(len(d))
        for k in range(len(d) - 199):
            if windows[d[k : k + 200]] > 1:
                cut[k : k + 200] = b"\x01" * 200
        spans = len(re.findall(b"\x01+", bytes(cut)))
        want[i] = (len(d), sum(cut), spans, sha256(bytes(b for b, c in zip(d, cut) if not c)).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passage_cuts(spark, folder).collect()} == want


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    """Junk, insults and copies go, the shared passage is cut, and everything clean is packed."""
    folder, texts = corpus
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(40)) <= kept and not kept & {100, 101, *range(200, 220), *range(300, 320)}
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (102, 103, 5)")
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert cut[5].text == texts[5] and PASSAGE[:200] not in cut[102].text + cut[103].text
    assert all(r.n_chars == len(r.text) and list(r.asDict()) == docs.columns for r in cut.values())
