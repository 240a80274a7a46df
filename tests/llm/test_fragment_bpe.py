"""BPE with forced boundaries against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from routelake.llm import fragment_bpe, jobs
from tests.llm.conftest import table


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    marks = ["a", "b", " ", " ", "é", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "　", "0", "٣", "'s", "'ll", "the", "漢字", "😀", "-", "==", "\x00", "<|endoftext|>"]
    mixed = ["".join(pick.choices(marks, k=pick.randint(0, 30))) for _ in range(500)]
    return mixed + ["", " " * 700, "=" * 501, "ha" * 400, "a" * 3000, "漢字" * 400, "".join(pick.choices("etaoinsr", k=2000)), "<|endoftext|>" * 3]


def test_encodes_and_decodes_like_the_library(path, texts):
    codec, library = fragment_bpe.FragmentCodec.read(path), Tokenizer.from_file(path)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_decodes_any_ids_like_the_library(path):
    codec, library, pick = fragment_bpe.FragmentCodec.read(path), Tokenizer.from_file(path), random.Random(1)
    for _ in range(200):
        ids = [pick.randrange(50257) for _ in range(20)]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_no_token_spans_a_cut(path):
    codec = fragment_bpe.FragmentCodec.read(path)
    words = [token for i, token in codec.tokens.items() if i not in codec.special.values()]
    pieces, counts = codec.fragments(words)
    assert pieces == words and set(counts) == {1}
    assert codec.fragments([b"a\x00b", b"x"])[0] == [b"a", b"\x00", b"b", b"x"]


def test_refuses_other_tokenizers(path, scratch):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with open(f"{scratch}/other.json", "w", encoding="utf-8") as file:
        json.dump(spec, file)
    with pytest.raises(ValueError):
        fragment_bpe.FragmentCodec.read(f"{scratch}/other.json")


def test_job_digests(spark, path, texts, scratch):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None), (0, texts[0])]
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, decoded string, n_tokens int").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(path)
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        want.append((doc_id, len(ids), *digests))
    found = [tuple(r) for r in jobs.fragment_round_trip(spark, scratch, path).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_empty_table(spark, path):
    assert fragment_bpe.encode_texts(table(spark, []), fragment_bpe.codec(spark, path)).count() == 0
