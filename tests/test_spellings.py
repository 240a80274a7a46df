"""Spelling and route jobs against DuckDB SQL, and their rules on made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from routelake.operators.spellings import nearest_codes, standard_spellings
from routelake.plans import spellings
from tests.conftest import data_root
from tests.oracle import assert_same_bag


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["standard_spellings", "unmatched_code_suggestions"])
def test_matches_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert assert_same_bag(getattr(spellings, name)(spark, folder), getattr(spellings, name.upper() + "_SQL"), folder) > 0


def test_standard_spelling_laws(spark):
    uses = [("a", s) for s in ["Red", "red", "red", " RED ", "Blue", "blue", None, "É", "é ", "\tred"]] + [("b", "Red")]
    found = {(r.kind, r.spelling): (r.standard, r.n_uses) for r in standard_spellings(spark.createDataFrame(uses, "kind string, spelling string")).collect()}
    assert found == {
        ("a", "Red"): ("red", 1), ("a", "red"): ("red", 2), ("a", " RED "): ("red", 1), ("a", "Blue"): ("Blue", 1), ("a", "blue"): ("Blue", 1),
        ("a", "É"): ("É", 1), ("a", "é "): ("É", 1), ("a", "\tred"): ("\tred", 1), ("b", "Red"): ("Red", 1),
    }
    assert all(found[kind, standard][0] == standard for (kind, _), (standard, _) in found.items())


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_nearest_codes_equal_all_pairs(spark, broadcast_bytes):
    pick = random.Random(2)
    make = lambda n: sorted({"".join(pick.choices("abcé ", k=pick.randrange(5))) for _ in range(n)})
    codes, known = make(80), make(40)
    left, right = spark.createDataFrame([(c, 1) for c in codes], "code string, n_uses int"), spark.createDataFrame([(c,) for c in known], "suggestion string")
    got = {tuple(r) for r in nearest_codes(left, right, broadcast_bytes).select("code", "suggestion", "distance").collect()}
    pairs = left.crossJoin(right).selectExpr("code", "suggestion", "levenshtein(lower(trim(code)), lower(trim(suggestion))) AS distance").where("distance <= 1").collect()
    want = {tuple(p) for p in pairs if p.distance == min(q.distance for q in pairs if q.code == p.code)}
    assert got == want | {(c, None, None) for c in codes if c not in {p.code for p in pairs}}

