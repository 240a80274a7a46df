"""Quality rules as a short-circuit cascade.

A document is kept when no rule rejects it. How much a rule costs and how many
documents it rejects are measured on a bounded sample of documents that pass
the base measures, after those are worked out, as in the real run; the rules then
run in the order of rejections per second, and the first rejection ends the work on a
document. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm import use_in_workers
from routelake.llm.texts import map_texts

SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL = bytes(range(ord("a"), ord("z") + 1))
#: Words without a letter; bytes from 0x80 on belong to letters more often than not.
NO_LETTER = re.compile(rb"(?<![^ \t\n\x0b\x0c\r])[^A-Za-z\x80-\xff \t\n\x0b\x0c\r]+(?![^ \t\n\x0b\x0c\r])")
BULLETS = (b"- ", b"* ", "\u2022".encode(), "\u25cf".encode())
CUT_ENDS = (b"...", "\u2026".encode())


@dataclass
class Measures:
    """What rules look at, each worked out when first asked for. Words are split at ASCII white space."""

    text: bytes

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, SPACE + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any three-word window that occurs twice or more."""
        n = len(self.words)
        if n < 4:
            return 0
        index: dict[bytes, int] = {}
        codes = np.fromiter((index.setdefault(w, len(index)) for w in self.words), np.int64, n)
        _, pairs = np.unique(codes[:-1] * len(index) + codes[1:], return_inverse=True)
        _, windows, counts = np.unique(pairs[:-1] * len(index) + codes[2:], return_inverse=True, return_counts=True)
        often = counts[windows] > 1
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : n - 2 + shift] |= often
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


def _symbols(m: Measures) -> bool:
    return m.n_symbols > 0.1 * m.n_words


def _repeated_lines(m: Measures) -> bool:
    return m.n_dup_lines > 0.5 * len(m.lines)


def _word_length(m: Measures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 20 * m.n_words


def _shouting(m: Measures) -> bool:
    return m.count(b"!") > 0.1 * m.n_words


def _capitals(m: Measures) -> bool:
    return m.count(CAPITALS) > m.count(SMALL)


def _no_letters(m: Measures) -> bool:
    return len(NO_LETTER.findall(m.text)) > 0.3 * m.n_words


def _cut_lines(m: Measures) -> bool:
    return sum(line.rstrip().endswith(CUT_ENDS) for line in m.lines) > 0.3 * len(m.lines)


def _bullet_lines(m: Measures) -> bool:
    return sum(line.lstrip().startswith(BULLETS) for line in m.lines) > 0.9 * len(m.lines)


def _redundant(m: Measures) -> bool:
    """Text that packs to less than a twelfth says the same over and over."""
    return 12 * len(zlib.compress(m.text, 1)) < len(m.text)


RULES = (
    Rule("symbols", _symbols),
    Rule("repeated lines", _repeated_lines),
    Rule("word length", _word_length),
    Rule("shouting", _shouting),
    Rule("capitals", _capitals),
    Rule("no letters", _no_letters),
    Rule("cut lines", _cut_lines),
    Rule("bullet lines", _bullet_lines),
    Rule("redundant", _redundant),
)


#: Partitions that the order of the rules is measured on.
SAMPLED_TASKS = 32
#: Base measures, worked out for every text whatever the rules say.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_failed(measures: Measures, min_words: int = 50, max_repeat_share: float = 0.5) -> bool:
    """Whether a text has too few words, or too many in repeated three-word windows."""
    return measures.n_words < min_words or measures.n_repeat_words > max_repeat_share * measures.n_words


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = 1000
) -> list[Rule]:
    """The rules by rejections per second on about ``sample_rows`` documents from all over the table.

    Only what a rule costs on top of the base measures counts, and only on texts
    that pass the base. Up to SAMPLED_TASKS partitions give their first rows, and
    nothing else is read, so ordering costs the same for a table of any size.
    """
    use_in_workers(docs.sparkSession)
    texts = docs.select(F.col(f"`{text_col}`").cast("binary").alias("text"))
    partitions = max(1, texts.rdd.getNumPartitions())
    step = -(-partitions // SAMPLED_TASKS)
    rows_each = -(-sample_rows * step // partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % step:
            return
        for batch in batches:
            read = [Measures(t or b"") for t in batch.column(0).slice(0, rows_each).to_pylist()]
            passed = [m for m in read if [getattr(m, c) for c in COUNTS] and not base_failed(m)]
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(map(rule.rejects, passed))
                cost = {"rule": [rule.name], "seconds": [time.perf_counter() - began], "rejected": [float(rejected)]}
                yield pa.RecordBatch.from_pydict(cost)
            return

    costs = texts.mapInArrow(run, "rule string, seconds double, rejected double").groupBy("rule").sum("seconds", "rejected").collect()
    seconds, rejected = dict.fromkeys((r.name for r in rules), 1e-9), dict.fromkeys((r.name for r in rules), 0.0)
    for row in costs:
        seconds[row[0]] += row[1]
        rejected[row[0]] += row[2]
    return sorted(rules, key=lambda r: -rejected[r.name] / seconds[r.name])


def first_rejection(measures: Measures, rules: Sequence[Rule]) -> str | None:
    """The name of the first rule that rejects the text; the later ones don't run."""
    return next((rule.name for rule in rules if rule.rejects(measures)), None)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
) -> DataFrame:
    """Base measures and verdict of every whole text.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or too
    many in repeated three-word windows), ``rejected_by`` (a rule that rejects
    the text; null if it is kept or failed already) and ``kept``. A null or
    empty text has no words and fails. Repeated rows get equal results; an
    empty table gives no rows.
    """
    def make(texts: list[bytes | None]) -> list[pa.Array]:
        rows, failed, by = [], [], []
        for text in texts:
            m = Measures(text or b"")
            rows.append([getattr(m, c) for c in COUNTS])
            failed.append(base_failed(m, min_words, max_repeat_share))
            by.append(None if failed[-1] else first_rejection(m, rules))
        kept = [not f and r is None for f, r in zip(failed, by, strict=True)]
        return [*(pa.array(c, pa.int64()) for c in zip(*rows, strict=True)), pa.array(failed), pa.array(by, pa.string()), pa.array(kept)]

    fields = [*((c, T.LongType()) for c in COUNTS), ("base_failed", T.BooleanType()), ("rejected_by", T.StringType()), ("kept", T.BooleanType())]
    return map_texts(docs, [id_col], text_col, fields, make)
