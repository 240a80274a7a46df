"""Conversation repair against a uniform-cost search over whole role strings. All turns are made up."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from routelake.llm.conversation_repair import FINDINGS, cheapest_edits, plan_repairs, repaired_turns, transcript_digests

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def plain(turns):
    """Cheapest edits by trying all, least cost first, then least initials."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit
        if len(roles) > 2 * len(turns) + 3 or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            own, must_go, cut_off = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if not must_go:
                spent = cost + 3 * cut_off
                heapq.heappush(queue, (spent, audit + "K", at + 1, roles + (own or "?")))
                for role in "ua":
                    heapq.heappush(queue, (spent + 3, audit + "R", at + 1, roles + role))


def test_cheapest_edits_equal_plain_search():
    pick = random.Random(3)
    for _ in range(600):
        turns = [(pick.choice(["s", "u", "u", "a", "a", "x", ""]), pick.random() < 0.2, pick.random() < 0.2) for _ in range(pick.randrange(6))]
        assert cheapest_edits(turns) == plain(turns)


def test_long_conversation():
    cost, audit = cheapest_edits([("u", False, False)] * 50_001)
    assert cost == 25_001 * 3 and audit.startswith("KIKRKR") and len(audit) == 50_002


@pytest.fixture
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Why?", "x"), (1, 3, "assistant", "Because it", "x"), (1, 4, "assistant", " \n", "x"),
        (2, None, "user", "Hi!", "x"), (2, 5, "user", "Hi!", "x"), (2, 5, None, None, "x"),
        (3, 0, "assistant", "Answer.", "x"), (None, 0, "user", "Whose?", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_findings_and_repaired_turns(spark, turns):
    plans = plan_repairs(turns, spark.createDataFrame([(1,), (9,)], "conv_id long")).checkpoint()
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert plans.columns == ["conv_id", *FINDINGS, "audit"]
    assert found == {
        1: (1, 1, 0, 1, 1, 7, "KKKD"),
        2: (0, 1, 1, 0, 2, 11, "KDDI"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    made = {}
    for row in sorted(repaired_turns(turns, plans).collect(), key=lambda r: (str(r["conv_id"]), r["place"])):
        made.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert made[1] == ["system:Be kind.", "user:Why?", "assistant:Because it"]
    assert made[3] == ["user:", "assistant:Answer."] and made[None] == ["user:Whose?", "assistant:"]
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(turns, plans).collect()}
    assert digests == {c: sha256("\n".join(made.get(c, [])).encode()).hexdigest() for c in found}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(none)
    assert plans.count() == 0 and repaired_turns(none, plans).count() == 0
