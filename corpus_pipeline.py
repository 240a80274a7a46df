"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), where
``sf_dir`` holds the ``labels`` table, and returns a DataFrame: the documents
it keeps, with the columns it got, or for the last step where each document
lies in the sequences. ``run`` applies them to the ``documents`` table and
writes every step's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import near_duplicates, packing, quality_model, repeated_passages, toxicity
from routelake.llm.jobs import CUTOFF, SEQUENCE_BYTES
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, measure
from routelake.session import new_run_dir


def _labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col(column).alias("label"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    weights = quality_model.fit(docs, _labels(spark, sf_dir, "quality"))
    return docs.where(quality_model.quality_score(F.col("text"), weights) >= CUTOFF)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not flag."""
    weights = toxicity.fit(docs, _labels(spark, sf_dir, "toxic"))
    return docs.where(toxicity.toxicity_score(F.col("text"), weights) < CUTOFF)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id.

    Documents without an id stay. Of rows that share an id, one stays.
    """
    groups = near_duplicates.near_duplicates(docs).select("doc_id", "kept").checkpoint()
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    small = measure(dropped).fits(DEFAULT_BROADCAST_BYTES)
    left = docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes and more that occur again anywhere."""
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    place = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    keep = [c for c in numbered.columns if c != place["text"]]
    cut = repeated_passages.remove_repeated(numbered, id_col=place["doc_id"], text_col=place["text"], keep=keep, as_text=True)
    made = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return cut.select(*[made.get(name, F.col(c)).alias(name) for name, c in place.items()])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document, or each part of a long one, lies in the training sequences."""
    return packing.pack_documents(docs, SEQUENCE_BYTES, F.octet_length("text"), F.col("source"), F.when(F.col("text").isNotNull(), F.xxhash64("text")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
