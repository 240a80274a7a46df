"""Jobs of (spark, tables_dir) that apply the operators to whole tables.

They read ``documents``, ``labels``, ``pages`` and ``embeddings`` and return
one row per document, page or result, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import bpe, fragment_bpe, html_text, near_duplicates, packing, quality_model, quality_rules, repeated_passages, sharding, toxicity, vectors

#: A score from here on counts as label 1.
CUTOFF = 0.3
#: Bytes of a training sequence, for models that read bytes.
SEQUENCE_BYTES = 8192
#: Bytes of text in a shard.
SHARD_BYTES = 64 * 1024 * 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone; null ids are in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def encode_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode its tokens again, with digests of both.

    ``ranks_path`` defaults to the multilingual ranks in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = bpe.codec(spark, path)
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), codec)
    decoded = bpe.decode_tokens(encoded.withColumn("ids_sha256", F.sha2("token_ids", 256)), codec, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def fragment_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document by a tokenizer file and decode its tokens again, with digests of both.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    codec = fragment_bpe.codec(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = fragment_bpe.encode_texts(_table(spark, tables_dir, "documents"), codec)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    counted = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "token_ids")
    decoded = fragment_bpe.decode_tokens(counted, codec, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules, cheapest rejections first."""
    docs = _table(spark, tables_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.order_rules(docs)).drop("rejected_by")


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; labels of one fold in four are held out of training."""
    docs, fold = _table(spark, tables_dir, "documents"), _fold(F.col("doc_id"), 4)
    labels = _table(spark, tables_dir, "labels").where(fold != 2).select("doc_id", F.col("toxic").alias("label"))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), toxicity.fit(docs, labels)), fold == 2)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article of every page."""
    texts = html_text.extract_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; labels of one fold in five are held out of training."""
    docs, fold = _table(spark, tables_dir, "documents"), _fold(F.col("doc_id"), 5)
    labels = _table(spark, tables_dir, "labels").where(fold != 0).select("doc_id", F.col("quality").alias("label"))
    return _scored(docs, quality_model.quality_score(F.col("text"), quality_model.fit(docs, labels)), fold == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vectors.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur again anywhere out of all documents."""
    cut = repeated_passages.remove_repeated(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences without two of one source, or two near-duplicates, in the same one.

    Rows are told apart by their place in the files, so that those with a null
    or repeated id are compared too. Texts without words are no duplicates.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text", F.octet_length("text").alias("size"), place.alias("place"))
    rows = near_duplicates.near_duplicates(docs, id_col="place", keep=["doc_id", "source", "size"]).checkpoint()
    return packing.pack_documents(rows, SEQUENCE_BYTES, F.col("size"), F.col("source"), F.when(F.col("n_shingles") > 0, F.col("component_id")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign all documents to shards of bounded size."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARD_BYTES)
