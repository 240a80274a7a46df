"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

A text is cut into runs of letters, digits and other marks; a run that equals
one of the three before it is written as one common mark, so that stuttering
looks alike whatever the words. Single runs and pairs of neighbours are hashed into a fixed
number of weights. A text's score is the logistic of the sparse dot product of
its n-gram shares with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import use_in_workers

BITS = 18
RUNS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
AGAIN = np.uint64(zlib.crc32(b"<again>") + 1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Feature values are shares of a text's n-grams times this.
SCALE = 10.0


class RunHashes(dict):
    """Hash of each run, worked out once; emptied when full."""

    def __missing__(self, run: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[run] = code = zlib.crc32(run.encode("utf-8", "replace")) + 1
        return code


_hashes = RunHashes()


def ngrams(text: str | None) -> np.ndarray:
    """Weight numbers of a text's single runs and neighbouring pairs, repeats included."""
    runs = RUNS.findall(text or "")
    codes = np.fromiter(map(_hashes.__getitem__, runs), np.uint64, len(runs))
    again = np.zeros(len(codes), bool)
    for back in (1, 2, 3):
        again[back:] |= codes[back:] == codes[:-back]
    codes[again] = AGAIN
    pairs = (codes[:-1] * np.uint64(31) + codes[1:]) * _PAIR
    return (np.concatenate([codes * _PAIR, pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class FollowTheLeader:
    """FTRL-proximal updates: each weight has its own rate, and small ones stay exactly 0."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at, counts = np.unique(features, return_counts=True)
        at, value = np.append(at, 1 << BITS), np.append(counts * (SCALE / max(1, len(features))), 1.0)
        held = self.weights(at)
        slope = (1 / (1 + np.exp(-held @ value)) - label) * value
        squares = slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * held
        self.n[at] += squares


def train(examples: list[tuple[np.ndarray, int]], passes: int = 3) -> np.ndarray:
    model = FollowTheLeader()
    for _ in range(passes):
        for features, label in examples:
            model.learn(features, label)
    return model.weights().astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 8000) -> np.ndarray:
    """Weights learnt from ``labels`` (id column, ``label`` 0 or 1) and the texts of those documents.

    At most ``max_rows`` labelled rows are used, chosen by the hash of their
    id; rows without a label are left out. With no labelled document all
    weights are 0 and every score is 0.5. One task learns; only the weights
    reach the driver.
    """
    key = labels[id_col]
    chosen = labels.where("label is not null").select(key.alias("key"), F.col("label").cast("int")).orderBy(F.xxhash64("key"), "label").limit(max_rows)
    use_in_workers(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    @F.pandas_udf("binary")
    def grams(text: pd.Series) -> pd.Series:
        return text.map(lambda t: ngrams(t).tobytes())

    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("key")).select(F.xxhash64("key").alias("at"), "key", "label", grams("text").alias("grams"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["grams"].to_pylist(), b["label"].to_pylist(), strict=True))
        held = [(np.frombuffer(g, np.int32), y) for g, y in islice(rows, max_rows)]  # ids may repeat among the documents
        yield pa.RecordBatch.from_arrays([pa.array([train(held).tobytes()], pa.binary())], names=["weights"])

    one = rows.repartition(1).sortWithinPartitions("at", "key", "label", "grams")
    found = one.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def score_texts(texts: pd.Series, weights: np.ndarray) -> pd.Series:
    def one(text: str | None) -> float:
        features = ngrams(text)
        return float(weights[-1]) + SCALE * float(weights[features].sum(dtype=np.float64)) / max(1, len(features))

    return 1 / (1 + np.exp(-texts.map(one, na_action=None).astype("float64")))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The chance, 0 to 1, that a text is good. Null and empty texts get the score of no words."""
    spark = SparkSession.active()
    use_in_workers(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return score_texts(texts, shared.value)

    return score(text)
