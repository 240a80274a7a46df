"""Versioned flights table, running report state and contained files: plain-Python versions and made-up deliveries."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routelake.plans import report_state, versions
from routelake.sinks.lake import create_run_database, switch_table
from tests import brute
from tests.fixtures import AIRPORTS_CSV, FLIGHTS_CSV, listing, zip_bytes

HEAD = b"Flight,Orgin,Dept,Stops,Price\n"


def landed_csvs(tables_dir, names):
    """(landing time, path, name, records) of the named loose CSVs and archive members, in landing order."""
    rows = brute.landing_rows(tables_dir)
    times = {path: time for path, time, _, _ in rows}
    found = [(times[p], p, m or p.split("/")[-1], recs) for p, m, recs in brute.sources(rows)]
    return sorted((f for f in found if f[2] in names), key=lambda f: f[:3])


def long_row(recs):
    return any(len(r) > len(recs[0]) for r in recs)


def test_version_log_brute_force(spark, sf001):
    want, current = [], (None, 0)
    for _, path, _, recs in landed_csvs(sf001, ["Flights(2).csv"]):
        accepted = bool(recs) and not long_row(recs)
        current = (path, len(recs) - 1) if accepted else current
        want.append((path, accepted, *current))
    got = versions.lake_copy_switch(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 5


def test_table_keeps_the_last_version_that_can_be_loaded(spark, scratch):
    files = {
        "landing/d0/Flights(2).csv": HEAD + b"A,B,C,1,2,3\n", "landing/d1/Flights(2).csv": HEAD + b"A,B,C,1,2\n", "landing/d2/a.zip": zip_bytes({"Flights(2).csv": HEAD + b"007,,NA,x,0300\nD,E\n", "o.csv": b"a\n"}),
        "landing/d3/Flights(2).csv": HEAD + b"\xff,B,C,1,2\n", "landing/d4/Flights(2).csv": b"", "landing/d5/sub/Flights(2).csv": HEAD,
    }
    database = create_run_database(spark, f"{scratch}/warehouse")
    log = versions.replace_flights_by_versions(spark, listing(spark, files), f"{database}.flights", f"{scratch}/lake")
    zipped = ("landing/d2/a.zip", 2)
    assert [tuple(r)[1:] for r in log.orderBy("path").collect()] == [(False, None, 0), (True, "landing/d1/Flights(2).csv", 1), (True, *zipped), (False, *zipped), (False, *zipped)]
    assert {tuple(r) for r in spark.table(f"{database}.flights").collect()} == {("007", "unknown", "unknown", None, 300), ("D", "E", "unknown", None, None)}


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    name = f"{create_run_database(spark, f'{scratch}/warehouse')}.t"
    switch_table(spark.range(3), name, f"{scratch}/t")
    before = spark.table(name)
    with pytest.raises(PySparkException):
        switch_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id")), name, f"{scratch}/t")
    assert spark.table(name).count() == 3
    switch_table(spark.table(name).select((F.col("id") + 10).alias("id")), name, f"{scratch}/t")
    assert sorted(r.id for r in spark.table(name).collect()) == [10, 11, 12] and before.count() == 3
    with pytest.raises(ValueError):
        switch_table(spark.range(1).select(F.col("id").cast("string")), name, f"{scratch}/t")


def test_report_state_brute_force(spark, sf001):
    sides = defaultdict(dict)
    for time, path, name, recs in landed_csvs(sf001, ["AirPorts.csv", "Flights(2).csv"]):
        sides[path if path.endswith(".zip") else path.rpartition("/")[0]][name] = (time, recs)
    pairs = defaultdict(list)
    for files in sides.values():
        if len(files) < 2 or any(recs and long_row(recs) for _, recs in files.values()):
            continue
        tables = {name: [{c: v for c, v in zip(recs[0], r) if v not in brute.TOKENS} for r in recs[1:]] if recs else [] for name, (_, recs) in files.items()}
        countries = defaultdict(list)
        for a in tables["AirPorts.csv"]:
            countries[a.get("iata", "unknown")].append(a.get("Country", "unknown"))
        for f in tables["Flights(2).csv"]:
            for o in countries[f.get("Orgin", "unknown")]:
                for d in countries[f.get("Dept", "unknown")]:
                    price = f.get("Price")
                    pairs[o, d].append((f.get("Flight", "unknown"), None if price is None else int(float(price)), files["Flights(2).csv"][0]))
    want = Counter()
    for pair, rows in pairs.items():
        prices = [p for _, p, _ in rows if p is not None]
        want[(*pair, len(rows), len({a for a, _, _ in rows}), sum(prices) if prices else None, min(prices, default=None), max(prices, default=None), max(t for *_, t in rows).replace(tzinfo=None))] += 1
    got = Counter(tuple(r) for r in report_state.report_state_update(spark, sf001).collect())
    assert got == want and len(want) > 50


def test_updates_read_only_what_is_new(spark, scratch):
    """Any order gives one report; a repeated update, and one that was stopped before its commit, change nothing."""
    flights, airports = FLIGHTS_CSV.encode(), AIRPORTS_CSV.encode()
    first = {"landing/d1/AirPorts.csv": airports, "landing/d1/Flights(2).csv": flights, "landing/d2/Flights(2).csv": flights}
    rest = {"landing/d2/AirPorts.csv": airports, "landing/d3/a.zip": zip_bytes({"AirPorts.csv": airports, "Flights(2).csv": flights}), "landing/d4/b.zip": b"PK"}
    whole = listing(spark, first | rest)
    update = lambda rows, name: report_state.update_report_state(spark, rows, f"{scratch}/{name}")
    report = lambda name: sorted(map(tuple, report_state.country_report(spark, f"{scratch}/{name}").collect()))
    assert update(whole.where(F.col("path").isin(*first)), "steps") == 1
    # The contents of a delivery that was read are gone; reading them again would lose its flights.
    later = whole.withColumn("content", F.when(F.col("path").startswith("landing/d1/"), None).otherwise(F.col("content")))
    spark.range(1).write.parquet(f"{scratch}/steps/stopped/parts")
    assert update(later, "steps") == 2 and update(later, "steps") == 2
    assert update(whole, "once") == 1
    assert report("steps") == report("once") and sum(r[2] for r in report("once")) == 30
