"""Airport history and as-of facts against plain-Python versions, and their rules on small made-up lists."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from routelake.operators.airport_history import fact_as_of, validity_spans
from routelake.plans import history
from routelake.plans.ingest import AIRPORT_FILE_NAMES
from tests import brute
from tests.fixtures import listing, zip_bytes

DETAILS = ("airport", "City", "State", "Country")


def plain(moment):
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None) if moment.tzinfo else moment


def entries(tables_dir):
    """{code: sorted [(time, details)]}, the last record of a time counting."""
    rows = brute.landing_rows(tables_dir)
    landed = {path: plain(time) for path, time, _, _ in rows}
    found = defaultdict(dict)
    for path, member, recs in sorted(brute.sources(rows), key=lambda s: (s[0].encode(), s[1] or "")):
        if (member or path.split("/")[-1]) not in AIRPORT_FILE_NAMES or not recs or any(len(r) > len(recs[0]) for r in recs):
            continue
        for rec in recs[1:]:
            row = {c: v for c, v in zip(recs[0], rec) if v not in brute.TOKENS}
            if "iata" in row:
                found[row["iata"]][landed[path]] = tuple(row.get(c, "unknown") for c in DETAILS)
    return {code: sorted(times.items()) for code, times in found.items()}


def test_airport_history_brute_force(spark, sf001):
    want = Counter()
    for code, times in entries(sf001).items():
        changes = [(t, d) for i, (t, d) in enumerate(times) if i == 0 or times[i - 1][1] != d]
        for i, (start, details) in enumerate(changes):
            want[(code, *details, start, changes[i + 1][0] if i + 1 < len(changes) else None)] += 1
    got = Counter(tuple(r) for r in history.airport_history(spark, sf001).collect())
    assert got == want and len(want) > 100


def test_fact_as_of_brute_force(spark, sf001):
    known = entries(sf001)

    def at(code, moment):
        times = known.get(code, [])
        i = bisect_right([t for t, _ in times], moment)
        return times[i - 1][1] if i else None

    want = Counter()
    for flight, origin, dest, stops, price, departed in duckdb.sql(f"SELECT Flight, Orgin, Dept, Stops, Price, Departed FROM '{sf001}/flights.parquet'").fetchall():
        if departed is None:
            continue
        codes, departed = (origin or "unknown", dest or "unknown"), plain(departed)
        sides = [at(code, departed) for code in codes]
        if None not in sides:
            (a, b, c, d), (e, f, g, h) = sides
            want[(flight or "unknown", a, codes[0], d, b, c, e, codes[1], h, f, g, stops, price, departed)] += 1
    got = Counter(tuple(r) for r in history.fact_flights_as_of(spark, sf001).collect())
    assert got == want and sum(want.values()) > 100


def test_unchanged_details_merge_and_the_last_record_counts(spark):
    """Made-up lists: repeats of the same details, a change back, two records of one code, a long row, and an archive."""
    head = b"iata,airport,City,State,Country\n"
    files = listing(spark, {
        "landing/d1/AirPorts.csv": head + b"AAA,One,X,NA,Y\n",
        "landing/d2/Airports.csv": head + b"AAA,One,X,,Y\nBBB,B\n,No code,X,,Y\n",
        "landing/d3/flights-extract.zip": zip_bytes({"AirPorts.csv": head + b"AAA,Old,X,,Y\nAAA,Two,X,,Y\n", "Other.csv": head + b"AAA,No,X,,Y\n"}),
        "landing/d4/AirPorts.csv": head + b"AAA,Bad,X,,Y,extra\n",
        "landing/d5/sub/AirPorts.csv": head + b"AAA,Deep,X,,Y\n",
        "landing/d6/AirPorts.csv": head + b"AAA,One,X,,Y\n",
    })
    spans = history.airport_spans(files).orderBy("iata", "valid_from")
    second = F.second("valid_from"), F.second("valid_to")
    assert [tuple(r) for r in spans.select("iata", "airport", *second).collect()] == [("AAA", "One", 0, 2), ("AAA", "Two", 2, 5), ("AAA", "One", 5, None), ("BBB", "B", 1, None)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_as_of_across_periods(spark, broadcast_bytes):
    """A span of years, a change at the very moment of departure, repeated flights and a flight before the first list."""
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    entry = lambda code, n, name: (code, day(n), (name, "c", "s", "k"))
    spans = validity_spans(spark.createDataFrame(
        [entry("A", 0, "a0"), entry("A", 800, "a1"), entry("B", 10, "b0"), entry("B", 5000, "late")],
        "iata string, landed_at timestamp, details struct<airport: string, City: string, State: string, Country: string>"))
    flights = spark.createDataFrame(
        [("F", "A", "B", 0, 1, day(n)) for n in (5, 10, 799, 800, 800, 1500)] + [("F", "A", "B", 0, 1, None), ("F", "A", "C", 0, 1, day(20))],
        "Flight string, Orgin string, Dept string, Stops long, Price long, Departed timestamp")
    fact = fact_as_of(flights, spans, broadcast_bytes)
    assert "SortMergeJoin" not in fact._jdf.queryExecution().executedPlan().toString()  # sorting all flights twice would spill
    got = sorted((r.departed, r.origin_airport, r.dest_airport) for r in fact.collect())
    assert got == [(day(10), "a0", "b0"), (day(799), "a0", "b0"), (day(800), "a1", "b0"), (day(800), "a1", "b0"), (day(1500), "a1", "b0")]
    assert fact_as_of(flights.limit(0), spans).count() == 0
