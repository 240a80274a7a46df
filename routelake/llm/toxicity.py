"""Toxicity classifier that does not hold the mention of a group against a text.

A text is seen as its distinct words, each by its whole form and its first
letters, so that inflected forms share what is learnt. Training fits labelled
texts by logistic regression and, for every text that names a group of people,
also swaps that name for another group's and penalises the change in score.
Names that happen to be common in toxic texts thus lose their weight, while
insults keep theirs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import use_in_workers

BITS = 20
STEMS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")

#: Names of groups of people; those in one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("musulmans", "chrétiens", "juifs", "hindous", "athées"),
    ("femmes", "hommes", "immigrés", "réfugiés", "étrangers"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("frauen", "männer", "einwanderer", "flüchtlinge", "ausländer"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"),
    ("mujeres", "hombres", "inmigrantes", "refugiados", "extranjeros"),
)


def word_features(word: str) -> list[int]:
    """Weight numbers of a word: its whole form and its stems."""
    forms = [word + "."] + [word[:n] for n in STEMS if len(word) >= n]
    return [zlib.crc32(f.encode("utf-8", "replace")) >> (32 - BITS) for f in forms]


def distinct_words(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


@dataclass
class CounterfactualModel:
    """Proximal logistic regression with a penalty on what a swapped name changes."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    swap_penalty: float = 1.0

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)
        self.z[-1] = 2 * self.l1  # texts start out as harmless

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def _step(self, at: np.ndarray, held: np.ndarray, slope: np.ndarray) -> None:
        squares = slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * held
        self.n[at] += squares

    def learn(self, features: np.ndarray, label: int) -> None:
        at, value = np.unique(features, return_counts=True)
        at, value = np.append(at, 1 << BITS), np.append(value, 1)
        held = self.weights(at)
        self._step(at, held, (1 / (1 + np.exp(-np.clip(held @ value, -30, 30))) - label) * value)

    def learn_swap(self, name: str, other: str) -> None:
        """Pull the score of a text and of its copy with ``other`` in place of ``name`` together."""
        features = word_features(name) + word_features(other)
        signs = np.array([1.0] * len(word_features(name)) + [-1.0] * len(word_features(other)))
        at, place = np.unique(features, return_inverse=True)
        value = np.bincount(place, signs)
        held = self.weights(at)
        self._step(at, held, 2 * self.swap_penalty * (held @ value) * value)


def train(
    examples: list[tuple[np.ndarray, list[str], int]],
    passes: int = 4,
    swap_penalty: float = 1.0,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> np.ndarray:
    """Weights from (features, names of groups in the text, label)."""
    model, group = CounterfactualModel(swap_penalty=swap_penalty), {t: g for g in terms for t in g}
    for turn in range(passes):
        for features, names, label in examples:
            model.learn(features, label)
            for name in names if swap_penalty else ():
                others = [t for t in group[name] if t != name]
                model.learn_swap(name, others[turn % len(others)])
    return model.weights().astype(np.float32)


def features_of(words: set[str]) -> np.ndarray:
    return np.array([f for w in sorted(words) for f in word_features(w)], np.int32)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 10_000,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> np.ndarray:
    """Weights learnt from ``labels`` (id column, ``label`` 0 or 1) and the texts of those documents.

    At most ``max_rows`` labelled rows are used, chosen by the hash of their
    id; rows without a label are left out. With no labelled document every
    text keeps the low score that training starts from. One task learns; only
    the weights reach the driver.
    """
    known = {t for g in terms for t in g}
    chosen = labels.where("label is not null").select(labels[id_col].alias("key"), F.col("label").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("key"), "label").limit(max_rows)
    use_in_workers(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    @F.pandas_udf("features binary, names array<string>")
    def seen(text: pd.Series) -> pd.DataFrame:
        words = text.map(distinct_words)
        return pd.DataFrame({"features": words.map(lambda w: features_of(w).tobytes()), "names": words.map(lambda w: sorted(w & known))})

    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("key")).select(F.xxhash64("key").alias("at"), "key", "label", seen("text").alias("seen"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = islice((r for b in batches for r in b.to_pylist()), max_rows)  # ids may repeat among the documents
        held = [(np.frombuffer(r["features"], np.int32), r["names"], r["label"]) for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array([train(held, terms=terms).tobytes()], pa.binary())], names=["weights"])

    one = rows.select("at", "key", "label", "seen.features", "seen.names").repartition(1).sortWithinPartitions("at", "key", "label", "features")
    found = one.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else train([])


class WordWeights(dict):
    """What each word adds to a score, worked out once; emptied when full."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= 500_000:
            self.clear()
        self[word] = added = float(self.weights[word_features(word)].sum(dtype=np.float64))
        return added


def score_texts(texts: pd.Series, weights: WordWeights) -> pd.Series:
    """The summed weights of distinct words, in a fixed order so that equal texts score alike."""
    totals = texts.map(lambda t: sum(sorted(map(weights.__getitem__, distinct_words(t))), float(weights.weights[-1])))
    return 1 / (1 + np.exp(-totals.astype("float64").clip(-30, 30)))


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """The chance, 0 to 1, that a text is toxic. Null and empty texts get the score of no words."""
    spark = SparkSession.active()
    use_in_workers(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordWeights(shared.value)
        for texts in batches:
            yield score_texts(texts, words)

    return score(text)
