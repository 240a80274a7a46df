"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from routelake.llm import bpe
from tests.llm.conftest import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    marks = ["a", "b", " ", " ", "é", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", " ", "　", "0", "٣", "'s", "'ll", "the", "漢字", "😀", "-", "==", "<|endoftext|>"]
    mixed = ["".join(pick.choices(marks, k=pick.randint(0, 30))) for _ in range(500)]
    return mixed + ["", " " * 700, "=" * 501, "ha" * 400, "a" * 3000, "漢" * 400, "".join(pick.choices("etaoinsr", k=2000))]


def test_encodes_like_tiktoken(ranks_path, texts):
    codec = bpe.BytePairCodec(bpe.read_ranks(ranks_path))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_table_round_trip(spark, ranks_path, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None), (0, texts[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, decoded string, n_tokens int")
    codec = bpe.codec(spark, ranks_path)
    encoded = bpe.encode_texts(docs, codec)
    found = bpe.decode_tokens(encoded, codec, ["doc_id", "n_tokens", "token_ids"]).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row["decoded"]) == ("" if row["doc_id"] is None else texts[row["doc_id"]]).encode()
        assert len(np.frombuffer(row["token_ids"], "<u4")) == row["n_tokens"]


def test_empty_table(spark, ranks_path):
    assert bpe.encode_texts(table(spark, []), bpe.codec(spark, ranks_path)).count() == 0
