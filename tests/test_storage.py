"""CSV files read from storage in byte ranges, and the tables built from them. All file contents are made up."""

from __future__ import annotations

import csv
import io
import os
import random
import re

import pytest

from routelake.operators.csv_typing import value_by_name
from routelake.plans import storage
from routelake.plans.ingest import FACT_FLIGHT_TARGETS
from routelake.sinks.lake import create_run_database
from routelake.sources.split_csv import csv_lines, split_csv_records
from tests.fixtures import AIRPORTS_CSV, FLIGHTS_CSV


def write(folder, files):
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "wb") as file:
            file.write(data)


@pytest.fixture
def small_ranges(spark):
    """Byte ranges so small that records, quoted fields and even headers span several."""
    names = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_split_files_read_like_the_csv_module(spark, scratch, small_ranges, broadcast_bytes):
    pick = random.Random(5)
    bits = ["a", "é", '"', '""', ",", "\n", "\r\n", 'x"y', '"q"', ' "', "\n\n\n", "word word", "line\n" * 200]
    want = {}
    for name, end, start in (("a b+c%41.csv", "\n", b""), ("marked(1).csv", "\r\n", b"\xef\xbb\xbf"), ("blank.csv", "\n", b"\n\n\n")):
        text = io.StringIO(newline="")
        rows = csv.writer(text, lineterminator=end)
        rows.writerow(["h1", "h\n2", "h3"])
        rows.writerows([["".join(pick.choices(bits, weights=[9] * 12 + [1], k=pick.randrange(8))) for _ in range(pick.choice([2, 3, 3, 4]))] for _ in range(60)])
        data = text.getvalue() + 'plain,5" pipe,end'
        write(scratch, {f"in/{name}": start + data.encode()})
        want[name] = [r for r in csv.reader(io.StringIO(data, newline="")) if r]
    write(scratch, {"in/empty.csv": b"", "in/other.txt": b"a,b\n"})
    lines = csv_lines(spark, f"{scratch}/in")
    assert lines.rdd.getNumPartitions() > 20
    got = {}
    for row in sorted(split_csv_records(lines, broadcast_bytes=broadcast_bytes).collect(), key=lambda r: r.record_no):
        got.setdefault(os.path.basename(row.path), []).append(row.fields)
        assert row.header == ["h1", "h\n2", "h3"] and (row.record_no == 0) == (row.fields == row.header)
    assert got == want


def test_stretches_of_plain_lines_read_like_the_csv_module(spark, scratch, small_ranges):
    """Short lines, so that ranges hold many at once, between lines that need care."""
    pick, odd = random.Random(7), ['"a\nb",c', 'a"b,c', '', '"x""y",""', 'a', 'a,b,c', '\ufeffm,n', '"p"q,r', ' "s",t', '\r', '"u,v",w\r', '"\n' + "k,l\n" * 150 + '",z']
    want = {}
    for name, start in (("short.csv", b""), ("marked.csv", b"\xef\xbb\xbf")):
        data = "h,i\n" + "".join(line + "\n" for _ in range(40) for line in [*[pick.choice(["a,b", '"c",d', '"",é'])] * pick.choice([3, 60, 90]), pick.choice(odd)])
        write(scratch, {f"in/{name}": start + data.encode() + b"\xff,x\n" * 40})
        want[name] = [r for r in csv.reader(io.StringIO(data, newline="")) if r] + [["\ufffd", "x"]] * 40
    for ranges in ("400", "1000000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", ranges)
        got = {}
        for row in sorted(split_csv_records(csv_lines(spark, f"{scratch}/in")).collect(), key=lambda r: r.record_no):
            got.setdefault(os.path.basename(row.path), []).append(row.fields)
        assert got == want


def test_typing_of_flight_records_is_compiled(spark, scratch, capsys):
    """The JVM runs a method of more than 8,000 bytes uncompiled, many times slower."""
    spark.sql("SELECT array('Flight', 'Price') AS header, array('a', '1') AS fields").write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    records.select(*[value_by_name(name, kind).alias(name) for name, kind in FACT_FLIGHT_TARGETS]).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_flight_folder_keeps_text_and_rows(spark, scratch, small_ranges):
    rows = [["007", " A\nB ", 'say "x"', "1", "300"], ["NA", "", "é,", "", "0300"], ["nan", "NAN", "x", "2", "300.0"]] * 40
    text = io.StringIO(newline="")
    csv.writer(text).writerows([["Flight", "Orgin", "Dept", "Stops", "Price"], *rows])
    write(scratch, {"in/one.csv": text.getvalue().encode()})
    database = create_run_database(spark, f"{scratch}/warehouse")
    name = storage.ingest_flight_folder(spark, f"{scratch}/in", f"{scratch}/lake", f"{database}.flights")
    want = [("007", " A\nB ", 'say "x"', 1, 300), ("unknown", "unknown", "é,", None, 300), ("unknown", "NAN", "x", 2, 300)] * 40
    for source in (spark.table(name), spark.table(f"{name}_external"), spark.read.parquet(f"{scratch}/lake")):
        assert sorted(map(tuple, source.collect()), key=str) == sorted(want, key=str)
    write(scratch, {"in/bad.csv": b"Flight,Orgin\na,b,c\n"})
    with pytest.raises(ValueError, match="bad.csv"):
        storage.ingest_flight_folder(spark, f"{scratch}/in", f"{scratch}/lake2", f"{database}.flights2")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_landing_folder_to_fact(spark, scratch, scheme):
    write(scratch, {
        "landing/d 1/AirPorts.csv": AIRPORTS_CSV.encode(), "landing/d 1/Flights(2).csv": FLIGHTS_CSV.encode(),
        "landing/d2/Airports.csv": b"iata,Country\nRUH,Elsewhere\n", "landing/d2/Flights(2).csv": b"Flight,Orgin,Dept,Stops,Price\n007,RUH,RUH,0300,300.0\n",
        "landing/d3/AirPorts.csv": b"iata\nRUH,too,long\n", "landing/d3/Flights(2).csv": FLIGHTS_CSV.encode(),
        "landing/d4/AirPorts.csv": b"", "landing/d4/sub/Flights(2).csv": b"Flight\n1,2\n", "landing/d4/other.csv": b"a\n1,2\n",
    })
    database = create_run_database(spark, f"{scratch}/warehouse")
    fact = spark.table(storage.landing_folder_to_fact(spark, f"{scheme}{scratch}/landing", database))
    counts = {r.delivery: r["count"] for r in fact.groupBy("delivery").count().collect()}
    assert counts == {"landing/d 1/": 10, "landing/d2/": 1}
    row = fact.where("delivery = 'landing/d2/'").first()
    assert (row.flight, row.origin_country, row.dest_city, row.stops, row.price) == ("007", "Elsewhere", "unknown", 300, 300)
    left_out = {tuple(r) for r in spark.table(f"{database}.left_out_files").collect()}
    assert left_out == {("landing/d3/AirPorts.csv", "long_row")}
