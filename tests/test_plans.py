"""Physical plans: broadcast joins behind a measured size, pruned scans, no Python in the fact path."""

import re

from routelake.operators import reports
from routelake.operators.fact import build_fact
from routelake.operators.joins import hot_keys, join_dimension
from routelake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_report_plan_broadcasts_and_prunes(spark, sf001):
    fact = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001))
    plan = _plan(reports.flights_between_countries(fact))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    flights_scan = [s for s in _read_schemas(plan) if "Orgin" in s]
    assert flights_scan and all("Price" not in s and "Flight:" not in s and "Departed" not in s for s in flights_scan)
    # Partial aggregation happens before the only shuffle.
    assert plan.index("HashAggregate") < plan.index("Exchange") or "partial_count" in plan


def test_price_report_reads_price_only_where_needed(spark, sf001):
    fact = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001))
    plan = _plan(reports.price_by_country(fact))
    schemas = [s for s in _read_schemas(plan) if "Dept" in s]
    assert schemas and all("Price" in s and "Flight:" not in s for s in schemas)


def test_over_budget_dimension_salts_hot_codes_and_stays_narrow(spark, sf001):
    fact = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001), broadcast_bytes=0)
    plan = _plan(reports.flights_between_countries(fact))
    assert "_salt" in plan
    assert {s for s in _read_schemas(plan) if "Orgin" in s} == {"Orgin:string,Dept:string"}
    small = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001))
    assert sorted(reports.flights_between_countries(fact).collect()) == sorted(
        reports.flights_between_countries(small).collect())


def test_filters_reach_the_flights_scan(spark, sf001):
    from pyspark.sql import functions as F
    flights = tables.flights(spark, sf001).where(F.col("Price") > 500)
    fact = build_fact(flights, tables.airports(spark, sf001))
    plan = _plan(reports.airline_popularity(fact))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(Price,500\)", plan)


def test_origin_selector_filters_the_airport_side(spark, sf001):
    fact = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001))
    plan = _plan(reports.flights_between_countries(fact, ["Torrel"]))
    # The selector becomes a filter on the airports scan, inside the broadcast, not a filter on fact rows.
    broadcast_part = plan[plan.index("BroadcastExchange"):]
    assert re.search(r"Filter \(?\(?coalesce\(Country#\d+, unknown\) = Torrel", broadcast_part) or "Torrel" in broadcast_part
    assert "Filter" not in plan[: plan.index("BroadcastHashJoin")]


def test_partitioned_fact_prunes_by_origin_country(spark, sf001, scratch):
    from routelake.plans.tables import publish_fact
    from routelake.sinks.lake import create_run_database
    db = create_run_database(spark, f"{scratch}/warehouse")
    name = publish_fact(spark, tables.flights(spark, sf001), tables.airports(spark, sf001), f"{db}.fact",
                        partition_by=("origin_country",))
    fact = spark.table(name)
    picked = reports.flights_between_countries(fact, ["Torrel"])
    assert re.search(r"PartitionFilters: \[[^\]]*origin_country", _plan(picked))
    full = build_fact(tables.flights(spark, sf001), tables.airports(spark, sf001))
    assert sorted(picked.collect()) == sorted(reports.flights_between_countries(full, ["Torrel"]).collect())


def test_only_hot_keys_are_copied(spark):
    big = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id)) AS key", "id AS row")
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("gone", 4)], "name string, value int")
    assert len(hot_keys(big, ["key"], 32)) == 1
    for how in ("inner", "left"):
        want = big.join(dim, big["key"] == dim["name"], how)
        got = join_dimension(big, dim, "key", "name", broadcast=False, how=how, spread=["row"])
        assert got.columns == want.columns and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert "_salt" not in _plan(join_dimension(big.where("key <> 'hot'"), dim, "key", "name", broadcast=False))
