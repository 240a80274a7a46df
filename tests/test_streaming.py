"""Streams equal their batch answers, also when stopped and restarted between files."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from routelake.operators import reports
from routelake.operators.fact import build_fact
from routelake.plans import ingest
from routelake.sources import landing as lf
from routelake.sources import tables
from routelake.streaming import flights as fs
from routelake.streaming import landing as ls
from routelake.streaming.batches import BATCH_COLUMN, STATE_STORE, compact_batches, rocksdb_state, run_available
from routelake.streaming import jobs
from tests.fixtures import AIRPORTS_CSV, FLIGHTS_CSV, zip_bytes
from tests.oracle import duckdb_rows


def _chunks(spark, sf, folder, parts=4):
    """Write the flights table as ``parts`` Parquet files landing one after another."""
    flights = tables.flights(spark, sf).withColumn("_part", F.pmod(F.xxhash64(*tables.FLIGHT_COLUMNS), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p}"
        flights.where(f"_part = {p}").drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_fact_append_with_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _chunks(spark, sf001, f"{work}/staging")
    source = f"{work}/source"
    os.makedirs(source)
    airports = tables.airports(spark, sf001)

    def land(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(f"{parts[i]}/{name}", f"{source}/{i}-{name}")

    land(0)
    land(1)
    run_available(fs.fact_append(fs.flight_stream(spark, source, 1), airports, f"{work}/fact", f"{work}/ck"))
    land(2)
    land(3)
    run_available(fs.fact_append(fs.flight_stream(spark, source, 1), airports, f"{work}/fact", f"{work}/ck"))
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/fact").collect())
    want = Counter(tuple(r) for r in build_fact(tables.flights(spark, sf001), airports).collect())
    assert got == want


def test_running_counts_with_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _chunks(spark, sf001, f"{work}/staging", parts=3)
    source = f"{work}/source"
    os.makedirs(source)
    airports = tables.airports(spark, sf001)
    from routelake.sinks.lake import create_run_database
    db = create_run_database(spark, f"{work}/warehouse")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{source}/{i}-{name}")
        run_available(fs.country_pair_counts(fs.flight_stream(spark, source), airports, f"{db}.pairs", f"{work}/ck"))
        run_available(fs.daily_departures(fs.flight_stream(spark, source), airports, f"{db}.daily", f"{work}/ck2"))
    got = {tuple(r) for r in fs.current_counts(spark, f"{db}.pairs", ["origin_country", "dest_country"]).collect()}
    fact = build_fact(tables.flights(spark, sf001), airports)
    assert got == {tuple(r) for r in reports.flights_between_countries(fact).collect()}
    assert spark.table(f"{db}.pairs").select(BATCH_COLUMN).distinct().count() == 3
    for _ in range(2):  # folding the first two batches, even twice, changes no count
        compact_batches(spark, f"{db}.pairs", ["origin_country", "dest_country"], "n_flights", 1)
        assert got == {tuple(r) for r in fs.current_counts(spark, f"{db}.pairs", ["origin_country", "dest_country"]).collect()}
        assert spark.table(f"{db}.pairs").select(BATCH_COLUMN).distinct().count() == 2
    daily = fs.current_counts(spark, f"{db}.daily", ["origin_country", "day"])
    _, days = duckdb_rows(jobs.STREAM_DAILY_DEPARTURES_SQL, sf001)
    assert sorted(tuple(r) for r in daily.collect()) == sorted(days)


def test_distinct_flights(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{work}/source"
    flights = tables.flights(spark, sf0001)
    flights.write.parquet(f"{source}/a")
    flights.limit(100).write.parquet(f"{source}/b")  # the same rows again, later
    run_available(fs.distinct_flights(fs.flight_stream(spark, f"{source}/*"), f"{work}/out", f"{work}/ck"))
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == Counter(tuple(r) for r in flights.distinct().collect())


def _land(root, files):
    for i, (path, data) in enumerate(files.items()):
        dest = os.path.join(root, path)
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        with open(dest, "wb") as fh:
            fh.write(data)
        ts = (dt.datetime(2024, 1, 1) + dt.timedelta(days=30 * i)).timestamp()
        os.utime(dest, (ts, ts))


def test_landing_flights_stream_loads_each_path_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from routelake.sinks.lake import create_run_database
    db = create_run_database(spark, f"{work}/warehouse")
    _land(work, {"landing/d1/Flights(2).csv": FLIGHTS_CSV.encode(), "landing/d1/AirPorts.csv": AIRPORTS_CSV.encode()})

    def run():
        files = ls.landing_stream(spark, f"{work}/landing", "Flights(2).csv", 1)
        run_available(ls.landed_flights_stream(files, f"{db}.flights", f"{db}.rejected", f"{work}/ck"))

    run()
    run()
    assert spark.table(f"{db}.flights").count() == 12
    _land(work, {"landing/d1_retry/Flights(2).csv": FLIGHTS_CSV.encode(),
                 "landing/d2/Flights(2).csv": b"Flight,Orgin,Dept,Stops,Price\nA,B,C,1,2,3\n"})
    run()
    assert spark.table(f"{db}.flights").count() == 24
    assert {r.reason for r in spark.table(f"{db}.rejected").collect()} == {"long_row"}


def test_landing_archives_stream_with_restart(spark, scratch):
    from routelake.sinks.lake import create_run_database
    db = create_run_database(spark, f"{scratch}/warehouse")
    whole = zip_bytes({"AirPorts.csv": AIRPORTS_CSV.encode(), "Flights(2).csv": FLIGHTS_CSV.encode()})

    def land(number, files):
        rows = [(path, dt.datetime(2024, 1, number), len(data), bytearray(data)) for path, data in files.items()]
        spark.createDataFrame(rows, ls.BINARY_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/listing")

    def run():
        files = lf.archives(ls.listing_stream(spark, f"{scratch}/listing"))
        run_available(ls.landed_archives_stream(files, f"{scratch}/tables", db, f"{scratch}/ck"))
        return Counter(r.archive for r in spark.table(f"{db}.fact_flights").collect())

    land(1, {"landing/d1/a.zip": whole, "landing/d1/notes.txt": b"no archive"})
    first = run()
    assert set(first) == {"landing/d1/a.zip"}
    assert run() == first  # nothing new, nothing twice
    land(2, {"landing/d2/a.zip": whole, "landing/d2/b.zip": b"damaged"})
    assert run() == {"landing/d1/a.zip": first["landing/d1/a.zip"], "landing/d2/a.zip": first["landing/d1/a.zip"]}
    assert {r.archive for r in spark.table(f"{db}.rejected_archives").collect()} == {"landing/d2/b.zip"}


def test_landing_jobs_equal_the_batch_ingest(spark, sf0001):
    for stream, batch in ((jobs.stream_landing_flights, ingest.ingest_flight_csvs), (jobs.stream_landing_archives, ingest.archive_to_fact)):
        got, want = stream(spark, sf0001), batch(spark, sf0001)
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.select(got.columns).collect())


def test_state_store_setting_is_restored(spark):
    before = spark.conf.get(STATE_STORE, None)
    with rocksdb_state(spark):
        assert "RocksDB" in spark.conf.get(STATE_STORE)
    assert spark.conf.get(STATE_STORE, None) == before
