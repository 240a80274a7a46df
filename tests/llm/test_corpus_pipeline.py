"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels", [[], [(1, None, None)], [(99, 1, 1)]])
def test_documents_stay_without_usable_labels(spark, prose, scratch, labels):
    docs = spark.createDataFrame([(i, prose(i, 40)) for i in range(5)] + [(None, None)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic):
        assert stage(spark, docs, scratch).count() == 6


def test_null_texts_do_not_conflict(spark, scratch):
    docs = spark.createDataFrame([(1, None, None), (2, None, None)], "doc_id long, text string, source string")
    assert len({r["sequence_id"] for r in corpus_pipeline.pack(spark, docs, scratch).collect()}) == 1
