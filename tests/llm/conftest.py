"""Small tables for the training-data tests. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function giving made-up prose of n words from a seed."""

    def make(seed: int, n: int) -> str:
        pick = random.Random(seed)
        parts = ["ta", "ro", "min", "el", "su", "ka", "ve", "dor", "il", "pe"]
        words = ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(n)]
        return " ".join(words)

    return make


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)
