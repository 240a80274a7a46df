"""Repairs the turn structure of conversations at least cost.

A repaired conversation is empty, or alternates user and assistant turns,
ending with an assistant, after at most one system turn. Each turn is kept
(K), given another role (R) or deleted (D), and empty turns may be inserted
(I). The cheapest edits are found by branch and bound over one small code per
turn: the search keeps an explicit stack, an incumbent, a lower bound of the
cost of every suffix and, per turn and role state, the least cost at which it
was reached. Texts take no part in it. They pass once more, in order and next to their
conversation's edits, when the repaired turns or their digests are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm import use_in_workers

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: White space in texts: a turn with nothing else is blank.
SPACE = " \t\n\x0b\x0c\r"
# Role states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of each role where it may stand.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: State after a turn that gets its role from its place.
PLACED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def suffix_bounds(turns: list[tuple[str, bool, bool]]) -> list[tuple[int, ...]]:
    """For every turn and role state, the least cost of what is left from there on."""
    least = [0, NEVER, NEVER, 0]
    bounds = []
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            role, must_go, cut_off = turns[at]
            after, extra = least, TRUNCATED if cut_off else 0
            least = [DELETE + after[state] for state in range(4)]
            if not must_go:
                for state in range(4):
                    kept = KEPT.get((state, role))
                    least[state] = min(
                        least[state], REROLE + extra + after[PLACED[state]], NEVER if kept is None else extra + after[kept]
                    )
        # Two inserts in a row lead back to the same state, so each needs to look one or two ahead only.
        user, assistant = min(least[USER], INSERT + least[ASSISTANT]), min(least[ASSISTANT], INSERT + least[USER])
        least = [min(least[START], INSERT + user), min(least[SYSTEM], INSERT + user), user, assistant]
        bounds.append(tuple(least))
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, ties to the least initials.

    A turn is (initial of its role, whether it must be deleted, whether its text
    is cut off). Siblings are tried by bound, then by initial, so a later prefix
    with no lower bound than the incumbent's cost has no lesser audit either.
    """
    bounds = suffix_bounds(turns)
    reached: dict[tuple[int, int], int] = {}
    incumbent, best = NEVER, None
    stack = [(bounds[0][START], 0, START, 0, None)]
    while stack:
        bound, at, state, cost, audit = stack.pop()
        if bound >= incumbent or cost >= reached.get((at, state), NEVER):
            continue
        reached[at, state] = cost
        if at == len(turns) and state in (START, ASSISTANT):
            incumbent, best = cost, audit
            continue
        nexts = [("I", at, PLACED[state], cost + INSERT)]
        if at < len(turns):
            role, must_go, cut_off = turns[at]
            extra = cost + (TRUNCATED if cut_off else 0)
            nexts.append(("D", at + 1, state, cost + DELETE))
            if not must_go:
                nexts.append(("R", at + 1, PLACED[state], extra + REROLE))
                if (state, role) in KEPT:
                    nexts.append(("K", at + 1, KEPT[state, role], extra))
        branches = [(spent + bounds[to][then], edit, to, then, spent) for edit, to, then, spent in nexts]
        for low, edit, to, then, spent in sorted(branches, reverse=True):
            stack.append((low, to, then, spent, (edit, audit)))
    edits = []
    while best is not None:
        edit, best = best
        edits.append(edit)
    return incumbent, "".join(reversed(edits))


def examine(turns: list[int | None], roles: list[str], texts: list, blank: list[bool], cut_off: list[bool]) -> tuple:
    """The FINDINGS of one conversation, and its edits. ``texts`` may be anything that tells texts apart."""
    seen, codes, faults = set(), [], [0, 0, 0]
    for role, text, is_blank, is_cut in zip(roles, texts, blank, cut_off, strict=True):
        fault = 0 if is_blank else 1 if (role, text) in seen else 2 if is_cut else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        codes.append((role[:1], fault in (0, 1), fault == 2))
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    cost, audit = cheapest_edits(codes)
    return gaps, *faults, illegal, cost, audit


def _columns() -> tuple[Column, Column, Column]:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return role, text, F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn`` (null first), then by role and a digest of the text. A null role or text
    counts as one space; a role without one of the initials s, u and a is never
    kept. ``conversations``, if given, lists further ``conv_id``; those without
    turns have no faults and no edits. Turns with a null ``conv_id`` form one
    conversation; repeated rows are duplicates; an empty table gives no rows.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the first and
    the last turn; ``blank``, ``duplicate`` and ``truncated``, turns by their first
    fault; ``illegal``, neighbours whose roles cannot follow each other;
    ``cost`` and ``audit``, the edits' initials in order.
    """
    use_in_workers(turns.sparkSession)
    role, text, digest = _columns()
    bare = F.rtrim(text, F.lit(SPACE))
    code = F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("text"), (bare == "").alias("blank"),
        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut_off"),
    )
    rows = turns.select("conv_id", code.alias("code"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["code"].dataType).alias("code")))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("code")).alias("turns"))
    schema = T.StructType([grouped.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in FINDINGS), T.StructField("audit", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in batch.column(1):
                fields = own.values
                found.append(examine(*(fields.field(i).to_pylist() for i in range(5))))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*found))[:-1]] if found else [pa.array([], pa.int64())] * len(FINDINGS)
            audits = pa.array([row[-1] for row in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, audits], names=schema.names)

    return grouped.mapInArrow(run, schema)


def _replay(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns (conv_id, role, text) from rows that hold a conversation's audit, then its turns.

    A conversation starts with a row of role None.
    """
    edits, state, conv_id = iter(()), START, None

    def insert_until_row() -> Iterator[tuple]:
        nonlocal state
        for edit in edits:
            if edit != "I":
                return edit
            state = PLACED[state]
            yield conv_id, ROLES[state], ""
        return None

    for own, audit, role, text in rows:
        if audit is not None:
            yield from insert_until_row()
            conv_id, edits, state = own, iter(audit), START
            yield conv_id, None, None
            continue
        edit = yield from insert_until_row()
        if edit == "K":
            state = KEPT[state, role[:1]]
            yield conv_id, role, text
        elif edit == "R":
            state = PLACED[state]
            yield conv_id, ROLES[state], text
    yield from insert_until_row()


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's audit followed by its turns, whole conversations in one partition."""
    role, text, digest = _columns()
    heads = plans.select("conv_id", "audit", *(F.lit(None).cast(t).alias(n) for n, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "binary"))))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))
    both = heads.unionByName(rows).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "audit", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    ``plans`` is the result of :func:`plan_repairs` for the same turns. A
    conversation streams through its task, so its texts need not fit in memory.
    """
    use_in_workers(turns.sparkSession)
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(n, t) for n, t in (("place", T.LongType()), ("role", T.StringType()), ("text", T.StringType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for conv_id, role, text in _replay(_rows(batches)):
            place = 0 if role is None else place + 1
            if place:
                yield (conv_id, place, role, text)

    return _edited(turns, plans).mapInArrow(_in_batches(run, schema), schema)


def transcript_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of every repaired conversation as ``role:text`` lines, without keeping the texts."""
    use_in_workers(turns.sparkSession)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, own, first = None, None, True
        for conv_id, role, text in _replay(_rows(batches)):
            if role is None:
                if digest is not None:
                    yield own, digest.hexdigest()
                digest, own, first = sha256(), conv_id, True
                continue
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
        if digest is not None:
            yield own, digest.hexdigest()

    return _edited(turns, plans).mapInArrow(_in_batches(run, schema), schema)


def _in_batches(rows_of, schema: T.StructType, max_rows: int = 10_000, max_chars: int = 1 << 24):
    """Turn a generator of row tuples into one of Arrow batches of bounded size."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [kinds[f.dataType.simpleString()] for f in schema.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names=names)

        for row in rows_of(batches):
            held.append(row)
            size += len(row[-1])
            if len(held) >= max_rows or size >= max_chars:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run
