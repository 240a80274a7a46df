"""BPE encoding and decoding by a tokenizer file, with texts cut at forced boundaries.

Two bytes that stand side by side in no token of the vocabulary can never end
up in one token, so every text may be cut between them. The fragments are
encoded independently, each distinct one once, and their ids are put together
again. The merges of a fragment run over a heap, so a long text without any
boundary costs little more than its length.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routelake.llm import use_in_workers
from routelake.llm.texts import map_texts

#: How the byte-level step splits a text before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words that a worker remembers before it starts anew.
REMEMBERED = 1 << 18
#: Bytes from which the merges of a fragment run over a heap.
LONG_FRAGMENT = 256


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a tokenizer file.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class FragmentCodec:
    """Token bytes by id, merges as (left id, right id) -> rank, the merged id of every rank, and special tokens."""

    tokens: dict[int, bytes]
    ranks: dict[tuple[int, int], int]
    merged: np.ndarray
    special: dict[str, int]
    first: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)
    pair_ranks: np.ndarray = field(init=False)
    neighbours: np.ndarray = field(init=False)
    #: One object for every id, shared by all remembered words.
    numbers: list[int] = field(init=False)
    known: dict[str, tuple[int, ...]] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        plain = {token: i for i, token in self.tokens.items() if i not in self.special.values()}
        self.first = np.array([plain[bytes([b])] for b in range(256)], np.int64)
        # Pairs in order, to find many at once.
        pairs = np.array([left << 32 | right for left, right in self.ranks] or [-1], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array([*self.ranks.values()] or [0], np.int64)[order]
        self.numbers = list(range(max(self.tokens) + 1))
        # Which pairs of bytes stand side by side in some token.
        self.neighbours = np.zeros(1 << 16, bool)
        for token in plain:
            row = np.frombuffer(token, np.uint8).astype(np.int64)
            self.neighbours[row[:-1] << 8 | row[1:]] = True

    @classmethod
    def read(cls, path: str) -> FragmentCodec:
        """The codec of a byte-level BPE file in the JSON format of the tokenizers library.

        Files with steps that this codec does not know are refused.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        unknown = [name for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(name)]
        unknown += [name for token in added for name in ("single_word", "lstrip", "rstrip") if token[name]]
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            unknown.append("model or pre_tokenizer")
        if unknown or spec["normalizer"] or spec["post_processor"]:
            raise ValueError(f"{path} is no plain byte-level BPE: {unknown or 'normalizer or post_processor'}")
        letters, vocabulary = byte_letters(), model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)}
        merged = np.array([vocabulary[left + right] for left, right in pairs], np.int64)
        tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        special = {token["content"]: token["id"] for token in added}
        return cls(tokens | {i: token.encode() for token, i in special.items()}, ranks, merged, special)

    def merge(self, fragments: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of every fragment: its leftmost pair of least rank merges until none is left.

        All fragments lie in one array and merge side by side; those that are done leave it.
        """
        none = len(self.merged)
        ids = self.first[np.frombuffer(b"".join(fragments), np.uint8)]
        owner = np.repeat(np.arange(len(fragments)), [len(f) for f in fragments])
        ranks = np.append(self._ranks(ids[:-1], ids[1:], owner[:-1] == owner[1:]), none) if len(ids) else ids
        done_ids, done_owners = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(ids))
            live = np.repeat(best < none, sizes)
            done_ids.append(ids[~live])
            done_owners.append(owner[~live])
            hits = np.flatnonzero(live & (ranks == np.repeat(best, sizes)))
            at = hits[np.diff(owner[hits], prepend=-1) != 0]
            ids[at] = self.merged[ranks[at]]
            keep = live.copy()
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            ranks[moved] = none
            for left in (moved - 1, moved):  # the two pairs that hold the merged token
                left = left[(left >= 0) & (left + 1 < len(ids))]
                ranks[left] = self._ranks(ids[left], ids[left + 1], owner[left] == owner[left + 1])
        owners = np.concatenate([*done_owners, np.zeros(0, np.int64)])
        order = np.argsort(owners, kind="stable")
        found = np.concatenate([*done_ids, np.zeros(0, np.int64)])[order].tolist()
        merged = list(map(self.numbers.__getitem__, found))
        ends = np.cumsum(np.bincount(owners, minlength=len(fragments))).tolist()
        return [tuple(merged[a:b]) for a, b in zip([0, *ends], ends)]

    def _ranks(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """The rank of every pair of ids; as many as there are merges where none applies."""
        wanted = left << 32 | right
        slot = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(together & (self.pairs[slot] == wanted), self.pair_ranks[slot], len(self.merged))

    def merge_long(self, fragment: bytes) -> tuple[int, ...]:
        """The same for one long fragment with a heap of pairs, so that a merge costs the logarithm of the length."""
        ids = self.first[np.frombuffer(fragment, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.ranks[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            right = after[at]
            if right == len(ids) or (ids[at], ids[right]) != pair:
                continue  # one side has merged with another neighbour since
            ids[at], ids[right] = int(self.merged[rank]), -1
            after[at] = right = after[right]
            if right < len(ids):
                before[right] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    pair = (ids[left], ids[after[left]])
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], left, pair))
        return tuple(i for i in ids if i >= 0)

    def fragments(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """All words cut wherever two neighbouring bytes stand side by side in no token, and the fragments of each word."""
        joined = b"".join(words)
        row = np.frombuffer(joined, np.uint8).astype(np.int64)
        ends = np.cumsum([len(word) for word in words])
        cut = np.append(~self.neighbours[row[:-1] << 8 | row[1:]], True)
        cut[ends - 1] = True
        stops = np.flatnonzero(cut) + 1
        pieces = [joined[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
        return pieces, np.diff(np.searchsorted(stops, ends, side="right"), prepend=0)

    def learn(self, words: set[str]) -> None:
        """Encode words and remember their ids."""
        if not words:
            return
        pieces, counts = self.fragments([word.encode() for word in words])
        distinct = set(pieces)
        short = [piece for piece in distinct if len(piece) <= LONG_FRAGMENT]
        found = dict(zip(short, self.merge(short), strict=True))
        found |= {piece: self.merge_long(piece) for piece in distinct if len(piece) > LONG_FRAGMENT}
        at = iter(pieces)
        for word, n in zip(words, counts.tolist(), strict=True):
            self.known[word] = found[next(at)] if n == 1 else tuple(i for piece in islice(at, n) for i in found[piece])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of every text; the name of a special token in a text becomes that token."""
        find = regex.compile(WORD_PATTERN).findall
        names = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts: list[list[tuple[list[str], str | None]]] = []
        for text in texts:
            parts.append([])
            start = 0
            for name in names.finditer(text):
                parts[-1].append((find(text, start, name.start()), name[0]))
                start = name.end()
            parts[-1].append((find(text, start), None))
        self.learn(set(chain.from_iterable(words for own in parts for words, _ in own)) - self.known.keys())
        out = []
        for own in parts:
            ids: list[int] = []
            for words, special in own:
                ids += chain.from_iterable(map(self.known.__getitem__, words))
                if special is not None:
                    ids.append(self.special[special])
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens by name; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def codec(spark: SparkSession, path: str):
    """A broadcast codec. The file is read on the driver; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(FragmentCodec.read(path))


def encode_texts(docs: DataFrame, shared, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``token_ids``, the token ids of every whole text.

    A null or empty text has no tokens; repeated rows stay repeated; an empty
    table gives no rows; other columns are not read.
    """

    def make(texts: list[bytes | None]) -> list[pa.Array]:
        ids = shared.value.encode([(t or b"").decode("utf-8", "replace") for t in texts])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1])))]

    return map_texts(docs, [id_col], text_col, [("token_ids", T.ArrayType(T.IntegerType()))], make)


def decode_tokens(encoded: DataFrame, shared, keep: list[str], ids_col: str = "token_ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text of an array of token ids (null: empty)."""
    use_in_workers(encoded.sparkSession)
    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(keep)).fill_null([])
            ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
            texts = [shared.value.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*keep, ids_col).mapInArrow(run, schema)
