"""Ingest of loose CSVs and archives: per-file tables, combined rows, facts and restarts."""

import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from routelake.plans import ingest
from routelake.plans.ingest_core import ingest_sources
from routelake.sinks.lake import create_run_database
from routelake.sources import landing as lf
from routelake.sources import tables
from tests import brute
from tests.fixtures import AIRPORTS_CSV, FLIGHTS_CSV, listing, zip_bytes


def _run(spark):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return run_dir, create_run_database(spark, f"{run_dir}/warehouse")


def test_airport_ingest_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in ingest.ingest_airport_csvs(spark, sf001).collect())
    want = Counter()
    for p, _, recs in brute.sources(brute.landing_rows(sf001), zips=False):
        if p.split("/")[-1] not in ingest.AIRPORT_FILE_NAMES or not recs:
            continue
        t = brute.table(recs, infer_types=False)
        if t is None:
            continue
        values, _, n = t
        cols = ("iata", "airport", "City", "State", "Country")
        for i in range(n):
            want[(p,) + tuple(values[c][i] if c in values else "unknown" for c in cols)] += 1
    assert got == want and sum(want.values()) > 0


def test_flight_ingest_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in ingest.ingest_flight_csvs(spark, sf001).collect())
    want = Counter()
    for p, _, recs in brute.sources(brute.landing_rows(sf001), zips=False):
        if p.split("/")[-1] != ingest.FLIGHT_FILE_NAME or not recs:
            continue
        t = brute.table(recs)
        if t is None:
            continue
        (v, _, n), (s, _, _) = t, brute.table(recs, infer_types=False)
        for i in range(n):
            want[(p, s["Flight"][i], s["Orgin"][i], s["Dept"][i],
                  brute.number(v["Stops"][i]), brute.number(v["Price"][i]),
                  s["Departed"][i] if "Departed" in s else None)] += 1
    assert got == want and sum(want.values()) > 0


def test_per_file_tables_and_rejects(spark):
    run_dir, db = _run(spark)
    files = listing(spark, {
        "landing/d1/Flights(2).csv": FLIGHTS_CSV.encode(),
        "landing/d2/Flights(2).csv": b"Flight,Orgin,Dept,Stops,Price\nA,B,C,1,2,3\n",  # a long row
        "landing/d3/Flights(2).csv": b"",
    })
    run = ingest.ingest_flight_files(spark, files, run_dir, db, register=True)
    native = spark.table(f"{db}.d1_Flights2")
    external = spark.table(f"{db}.d1_Flights2_external")
    assert native.count() == external.count() == 12
    assert dict(native.dtypes)["Price"] == "bigint" and dict(native.dtypes)["Flight"] == "string"
    assert native.where("Flight = 'unknown'").count() == 1
    rejected = {(r.path, r.reason) for r in spark.table(f"{db}.rejected_files").collect()}
    assert rejected == {("landing/d2/Flights(2).csv", "long_row"), ("landing/d3/Flights(2).csv", "empty")}
    assert run.rows(ingest.FLIGHT_TARGETS).count() == 12


def test_golden_archive_to_fact(spark):
    run_dir, db = _run(spark)
    good = zip_bytes({"AirPorts.csv": AIRPORTS_CSV.encode(), "Flights(2).csv": FLIGHTS_CSV.encode(), "notes.txt": b"x"})
    long_row = zip_bytes({"AirPorts.csv": AIRPORTS_CSV.encode() + b"A,B,C,D,E,F\n", "Flights(2).csv": FLIGHTS_CSV.encode()})
    lacking = zip_bytes({"AirPorts.csv": AIRPORTS_CSV.encode()})
    files = listing(spark, {"landing/d1/flights-extract.zip": good, "landing/d2/flights-extract.zip": long_row,
                            "landing/d3/flights-extract.zip": lacking})
    name = ingest.archives_to_fact(spark, files, run_dir, db, register=True)
    fact = spark.table(name)
    assert fact.count() == 10 and fact.agg(F.sum("price")).first()[0] == 4000
    assert {r.archive for r in fact.select("archive").distinct().collect()} == {"landing/d1/flights-extract.zip"}
    reasons = {(r.archive, r.reason) for r in spark.table(f"{db}.rejected_archives").collect()}
    assert reasons == {("landing/d2/flights-extract.zip", "long_row"), ("landing/d3/flights-extract.zip", "no_flights")}
    # Publishing again fails: the fact table exists.
    try:
        ingest.archives_to_fact(spark, files, tempfile.mkdtemp(prefix="run-", dir="/tmp"), db)
        raise AssertionError("second publish should fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(e)
    assert spark.table(name).count() == 10


def test_archive_to_fact_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in ingest.archive_to_fact(spark, sf001).collect())
    want = Counter()
    per = {}
    for p, m, recs in brute.sources(brute.landing_rows(sf001), loose=False):
        per.setdefault(p, {})[m] = recs
    for p, members in per.items():
        tabs = {m: (brute.table(r, infer_types=False) if r else None) for m, r in members.items()}
        if any(r and tabs[m] is None for m, r in members.items()):
            continue
        if not tabs.get("AirPorts.csv") or not tabs.get("Flights(2).csv"):
            continue
        (a, _, an), (f, _, fn) = tabs["AirPorts.csv"], tabs["Flights(2).csv"]
        air = [tuple(brute.text(a[c][i]) if c in a else "unknown" for c in ("airport", "iata", "Country", "City", "State"))
               for i in range(an)]
        for i in range(fn):
            o, d = brute.text(f["Orgin"][i]) or "unknown", brute.text(f["Dept"][i]) or "unknown"
            stops, price = brute.number(f["Stops"][i]), brute.number(f["Price"][i])
            for x in air:
                for y in air:
                    if x[1] == o and y[1] == d:
                        want[(p, brute.text(f["Flight"][i]) or "unknown") + x + y
                             + (None if stops is None else int(stops), None if price is None else int(price))] += 1
    assert got == want and sum(want.values()) > 0


def test_restart_equals_clean_run(spark, sf001):
    clean = Counter(tuple(r) for r in ingest.restart_landing_ingest(spark, sf001).collect())
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    lst = tables.landing_files(spark, sf001)
    ingest.resumable_landing_ingest(spark, lst, state, files_per_batch=3, max_batches=1)
    ingest.resumable_landing_ingest(spark, lst, state, files_per_batch=3, max_batches=1)
    resumed = Counter(tuple(r) for r in ingest.resumable_landing_ingest(spark, lst, state, files_per_batch=3).collect())
    assert resumed == clean and len(clean) > 0
    # Row counts are the files' data records.
    want = {}
    man = {(r.folder + r.file_name): r.bad for r in lf.csv_manifest(lst).collect()}
    for p, _, recs in brute.sources(brute.landing_rows(sf001), zips=False):
        if not recs or man[p] or brute.table(recs) is None:
            continue
        folder = "/".join(p.split("/")[:2]) + "/"
        name = re.sub("[^A-Za-z0-9]+", "", p.split("/")[-1].split(".")[0])
        want[(folder, name)] = len(recs) - 1
    assert {(f, t): n for f, t, n in clean} == want


def test_batch_written_but_not_logged_is_replaced(spark):
    """A stop after a batch's tables are written but before it is logged: the restart rewrites them."""
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    files = listing(spark, {"landing/d1/Flights(2).csv": FLIGHTS_CSV.encode()})
    db = ingest._state_database(spark, state)
    ingest_sources(spark, files, f"{state}/batches/crashed", db, lake_dir=state)
    out = ingest.resumable_landing_ingest(spark, files, state, register=True).collect()
    assert [(r.table_name, r.n_rows) for r in out] == [("Flights2", 12)]
    assert spark.table(f"{db}.d1_Flights2").count() == 12


def test_restart_with_only_empty_files(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    files = listing(spark, {"landing/d1/empty.csv": b""})
    assert ingest.resumable_landing_ingest(spark, files, state).count() == 0
    assert ingest.resumable_landing_ingest(spark, files, state).count() == 0


def test_numeric_codes_stay_text_and_names_may_clash(spark):
    """Codes of digits only, and an extra member whose table name equals that of the airports."""
    run_dir, db = _run(spark)
    airports = b"iata,airport,City,State,Country\n007,Seven,C,S,X\n7,Other,C,S,Y\n"
    flights = b"Flight,Orgin,Dept,Stops,Price\n12,007,007,1,90071992547409931\n"
    good = zip_bytes({"AirPorts.csv": airports, "air-ports.csv": airports, "Flights(2).csv": flights})
    cut_off = good[: len(good) // 2]
    corrupt = bytearray(good)
    corrupt[60] ^= 255
    files = listing(spark, {
        "landing/d1/a.zip": good, "landing/d2/a.zip": cut_off, "landing/d3/a.zip": bytes(corrupt),
        "landing/d4/a.zip": zip_bytes({"notes.txt": b"x"}),
    })
    fact = spark.table(ingest.archives_to_fact(spark, files, run_dir, db)).collect()
    assert [(r.flight, r.origin_iata, r.dest_country, r.price) for r in fact] == [("12", "007", "X", 90071992547409931)]
    rejected = {(r.archive, r.reason) for r in spark.table(f"{db}.rejected_archives").collect()}
    unread = {("landing/d2/a.zip", "no_readable_csv"), ("landing/d3/a.zip", "no_airports"), ("landing/d4/a.zip", "no_readable_csv")}
    assert rejected == unread
    files = {tuple(r) for r in spark.table(f"{db}.rejected_files").where("reason = 'damaged'").collect()}
    assert files == {("landing/d3/a.zip", "AirPorts.csv", "damaged")}


def test_airport_files_of_like_names_all_load(spark):
    run_dir, db = _run(spark)
    both = {f"landing/{d}/{n}.csv": AIRPORTS_CSV.encode() for d in ("drop-1", "drop1", "Drop1") for n in ("AirPorts", "Airports")}
    run = ingest.ingest_airport_files(spark, listing(spark, both), run_dir, db, register=True)
    assert {r.path for r in run.rows(ingest.AIRPORT_TARGETS).collect()} == set(both)
    assert len({t.table_key.lower() for t in run.tables()}) == 6
    assert all(spark.table(f"{db}.{t.table_key}").count() == t.n_rows for t in run.tables())
