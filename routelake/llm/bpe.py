"""Byte-level BPE encoding and decoding of whole texts.

Texts are split by a pattern and every distinct piece of a slice is encoded
once. Pieces of similar length share a padded matrix; in every round each row
merges its leftmost pair of least rank, found in a hash table of token pairs,
and rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routelake.llm.texts import map_texts

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Rank of a pair that is no token.
NO_MERGE = np.int32(2**31 - 1)
#: Pieces longer than this are encoded one by one.
LONG_PIECE = 256
_HASH = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@dataclass
class PairTable:
    """Open-addressing hash table from a pair of token ids to the rank of their merge."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, pairs: np.ndarray, ranks: np.ndarray) -> PairTable:
        bits = max(4, int(np.ceil(np.log2(len(pairs) * 3 + 1))))
        table = cls(np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_MERGE, np.int32))
        slot = table._slot(pairs)
        left = np.arange(len(pairs))
        while len(left):
            at = slot[left]
            free = table.keys[at] == -1
            _, first = np.unique(at[free], return_index=True)
            won = left[free][first]
            table.keys[slot[won]] = pairs[won]
            table.ranks[slot[won]] = ranks[won]
            left = left[table.keys[slot[left]] != pairs[left]]
            slot[left] = (slot[left] + 1) & (len(table.keys) - 1)
        return table

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(64 - int(np.log2(len(self.keys))))
        return ((keys.astype(np.uint64) * _HASH) >> shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair; NO_MERGE where there is none or one side is padding (-1)."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        out = np.full(len(keys), NO_MERGE, np.int32)
        todo = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slot = self._slot(keys[todo])
        while len(todo):
            held = self.keys[slot]
            hit = held == keys[todo]
            out[todo[hit]] = self.ranks[slot[hit]]
            on = ~hit & (held != -1)
            todo, slot = todo[on], (slot[on] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


@dataclass
class BytePairCodec:
    """Encodes and decodes texts by a table of token ranks."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    tokens: list[bytes] = field(init=False)
    pairs: PairTable = field(init=False)
    lowers: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        found = []
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found.append((left, right, rank))
        left, right, rank = np.array(found or [(0, 0, NO_MERGE)], np.int64).T
        self.pairs = PairTable.build(left << 32 | right, rank.astype(np.int32))
        # Tokens that can stand in a pair of lower rank than their own.
        self.lowers = np.zeros(len(self.tokens), bool)
        for side in (left, right):
            self.lowers[side[rank < side]] = True
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in one array, and the number of ids of each piece."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        buckets = defaultdict(list)
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                found[i] = np.array([whole], np.int32)
            elif len(piece) > LONG_PIECE:
                found[i] = self._merge_long(self.first[np.frombuffer(piece, np.uint8)])
            else:
                buckets[(len(piece) + 3) // 4].append(i)
        for width, rows in buckets.items():
            grid = np.full((len(rows), 4 * width), -1, np.int32)
            sizes = np.array([len(pieces[i]) for i in rows])
            used = np.arange(4 * width) < sizes[:, None]
            grid[used] = self.first[np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)]
            merged = self._merge_rows(grid)
            kept = merged >= 0
            for i, ids in zip(rows, np.split(merged[kept], np.cumsum(kept.sum(1))[:-1]), strict=True):
                found[i] = ids
        counts = np.array([len(x) for x in found], np.int64)
        return (np.concatenate(found) if found else np.zeros(0, np.int32)), counts

    def _merge_rows(self, grid: np.ndarray) -> np.ndarray:
        done = np.full(grid.shape, -1, np.int32)
        rows = np.arange(len(grid))
        ranks = self.pairs.find(grid[:, :-1], grid[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NO_MERGE
            done[rows[~live], : grid.shape[1]] = grid[~live]
            rows, grid, ranks, at, best = rows[live], grid[live], ranks[live], at[live], best[live]
            n, width = grid.shape
            if not n:
                break
            each = np.arange(n)
            grid[each, at] = best
            keep = np.ones(grid.shape, bool)
            keep[each, at + 1] = False
            grid = grid[keep].reshape(n, width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            for left in (at - 1, at):  # the two pairs that hold the merged token
                ok = (left >= 0) & (left < width - 2)
                r, c = each[ok], left[ok]
                ranks[r, c] = self.pairs.find(grid[r, c], grid[r, c + 1])
            if width == 2:
                done[rows, :1] = grid
                break
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: a round merges every occurrence of the least pair.

        That equals merging them one after another unless the new token can
        open a pair of still lower rank; then only the leftmost is merged.
        """
        ranks = self.pairs.find(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NO_MERGE:
            at = np.flatnonzero(ranks == best)
            if self.lowers[best]:
                at = at[:1]
            else:  # in a run of one repeated token the occurrences overlap: take every other one
                starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                run = np.repeat(at[starts], np.diff(starts, append=len(at)))
                at = at[(at - run) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
            ranks = self.pairs.find(ids[:-1], ids[1:])
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text; special tokens are ordinary text."""
        split = regex.compile(self.pattern).findall
        index: defaultdict[str, int] = defaultdict()
        index.default_factory = index.__len__
        codes = [np.fromiter(map(index.__getitem__, found), np.int64, len(found)) for found in map(split, texts)]
        ids, counts = self.encode_pieces([piece.encode() for piece in index])
        starts = np.cumsum(counts) - counts
        out = []
        for own in codes:
            n = counts[own]
            shift = np.repeat(starts[own] - (np.cumsum(n) - n), n)
            out.append(ids[shift + np.arange(len(shift))])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def codec(spark: SparkSession, ranks_path: str):
    """A broadcast codec. The file is read on the driver; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, shared, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is binary, packed as little-endian unsigned 32-bit integers.
    A null or empty text has no tokens; repeated rows stay repeated; an empty
    table gives no rows.
    """

    def make(texts: list[bytes | None]) -> list[pa.Array]:
        ids = shared.value.encode([(t or b"").decode("utf-8", "replace") for t in texts])
        return [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]

    return map_texts(docs, [id_col], text_col, [("n_tokens", T.LongType()), ("token_ids", T.BinaryType())], make)


def decode_tokens(encoded: DataFrame, shared, keep: list[str], ids_col: str = "token_ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the bytes that packed token ids stand for (null: none)."""

    def make(packed: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([shared.value.decode(np.frombuffer(x or b"", "<u4")) for x in packed], pa.binary())]

    return map_texts(encoded, keep, ids_col, [("decoded", T.BinaryType())], make)
