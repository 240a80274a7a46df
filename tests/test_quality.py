"""Data-quality jobs equal the DuckDB SQL stating their results, on the sample and the odd tables."""

import os

import pytest

from routelake.operators import quality as checks
from routelake.plans import quality
from tests.conftest import data_root
from tests.oracle import assert_same_bag

JOBS = sorted(n[:-4].lower() for n in dir(quality) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(quality, name)(spark, sf001), getattr(quality, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_odd(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_bag(getattr(quality, name)(spark, odd), getattr(quality, name.upper() + "_SQL"), odd)


def test_a_task_counts_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(checks, "TASK_ROWS", 10)
    row = "Flight string, Orgin string, Dept string, Stops long, Price long, Departed timestamp"
    flights = spark.createDataFrame([("F", None, "B", 0, n // 2 if n < 8 else n, None) for n in range(95)], row)
    repeated = checks.repeated_flight_rows(flights)
    assert repeated.rdd.getNumPartitions() == 10
    assert sorted((r.Price, r.n_copies) for r in repeated.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_columns_are_profiled_apart(spark):
    """No task holds each row once per column."""
    df = spark.createDataFrame([("a", 1), (None, 1), ("A", None), ("a", 2)], "x string, y long")
    profile = checks.null_profile(df, "t")
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in profile.collect()} == {("t", "x", 4, 1, 2), ("t", "y", 4, 1, 2)}
    assert {tuple(r) for r in checks.null_profile(df.limit(0), "t").collect()} == {("t", "x", 0, 0, 0), ("t", "y", 0, 0, 0)}


def test_orphans_plus_matched_is_all(spark, sf001):
    from pyspark.sql import functions as F

    from routelake.operators.clean import fill_unknown
    from routelake.sources import tables
    flights = tables.flights(spark, sf001)
    codes = {r[0] for r in fill_unknown(tables.airports(spark, sf001)).select("iata").distinct().collect()}
    matched = fill_unknown(flights).where(F.col("Orgin").isin(list(codes)) & F.col("Dept").isin(list(codes))).count()
    assert quality.orphan_flights(spark, sf001).count() + matched == flights.count()
