"""Landing-folder jobs: CSV decoding rules, typing, file names, inventories and copies."""

from collections import Counter

import pytest
from routelake.operators.csv_typing import column_types
from routelake.sources import landing as lf
from routelake.sources.csv_records import UNREADABLE, csv_records, load_outcomes, zip_members
from tests.fixtures import listing, zip_bytes


def _records(spark, files):
    return csv_records(listing(spark, files)).orderBy("path", "member", "record_no").collect()


def test_decoding_rules(spark):
    # Made-up file: byte-order mark, CRLF, a quoted newline, doubled quotes, a blank line, a short row.
    data = '﻿a,b,c\r\n"x\ny",2,3\r\n\r\n"say ""hi""",5\r\n7,8,9\r\n'.encode()
    rows = _records(spark, {"landing/d1/t.csv": data})
    assert [r.fields for r in rows] == [["a", "b", "c"], ["x\ny", "2", "3"], ['say "hi"', "5"], ["7", "8", "9"]]
    assert [r.record_no for r in rows] == [0, 1, 2, 3]
    assert all(r.n_header == 3 and r.member is None for r in rows)


def test_zip_members_top_level_csv_only(spark):
    z = zip_bytes({"AirPorts.csv": b"iata\nAAA\n", "UP.CSV": b"x\n1\n", "notes.txt": b"hi", "sub/deep.csv": b"a\n1\n"})
    files = {"landing/d1/flights-extract.zip": z}
    rows = _records(spark, files)
    assert {(r.member, r.record_no) for r in rows} == {("AirPorts.csv", 0), ("AirPorts.csv", 1)}
    members = {(r.member, r.listed) for r in zip_members(listing(spark, files)).collect()}
    assert members == {("AirPorts.csv", True), ("UP.CSV", False), ("notes.txt", False), ("sub/deep.csv", False)}


def test_type_rules(spark):
    # One column per typing rule.
    data = (
        "a,b,c,d,e,f,g,h\n"
        "007,5,1.5,NA,True,TRUE,12F,2020-01-02\n"
        "10,NA,2e3,NA,false,NA,5D,N/A\n"
    ).encode()
    types = column_types(csv_records(listing(spark, {"landing/d1/t.csv": data})))
    got = {r.column: (r.inferred_type, r.non_null) for r in types.collect()}
    assert got == {
        "a": ("bigint", 2), "b": ("bigint", 1), "c": ("double", 2), "d": ("double", 0),
        "e": ("boolean", 2), "f": ("string", 1), "g": ("string", 2), "h": ("string", 1),
    }


def test_header_only_and_overflow(spark):
    """A header-only file types as text, and so do integers past 64 bits, which keep their digits."""
    files = {"landing/d1/h.csv": b"x,y\n", "landing/d1/big.csv": b"n\n99999999999999999999\n1\n"}
    types = {(r.path, r.column): r.inferred_type for r in column_types(csv_records(listing(spark, files))).collect()}
    assert types == {("landing/d1/h.csv", "x"): "string", ("landing/d1/h.csv", "y"): "string",
                     ("landing/d1/big.csv", "n"): "string"}


def test_file_names(spark):
    names = ["Flights(2).csv", "my file.v2.csv", "br[1].csv", "a-b.csv", "A_B.csv", "().csv", "UP.CSV", "notes.txt",
             "sub/deep.csv", "_hidden.csv", "empty.csv"]
    files = {f"landing/d1/{n}": (b"" if n == "empty.csv" else b"a\n1\n") for n in names}
    got = {r.file_name: (r.table_name, r.table_name_last_dot, r.bad) for r in lf.csv_manifest(listing(spark, files)).collect()}
    assert got == {
        "Flights(2).csv": ("Flights2", "Flights2", False),
        "my file.v2.csv": ("myfile", "myfilev2", False),
        "br[1].csv": ("br1", "br1", False),
        "a-b.csv": ("ab", "ab", True),
        "A_B.csv": ("AB", "AB", True),
        "().csv": ("", "", True),
        "_hidden.csv": ("hidden", "hidden", False),
        "empty.csv": ("empty", "empty", False),
    }


def damaged_zip(members, bad):
    """An archive in which the packed bytes of one member, made up for the test, are overwritten."""
    data = bytearray(zip_bytes(members))
    at = data.index(bad.encode()) + len(bad)
    data[at : at + 4] = b"\xff\xff\xff\xff"
    return bytes(data)


def test_a_damaged_member_does_not_touch_its_neighbours(spark):
    members = {"AirPorts.csv": b"iata\nAAA\n", "notes.txt": b"hi", "Flights(2).csv": b"Flight\nx\ny\n"}
    files = {"landing/d1/a.zip": damaged_zip(members, "notes.txt"), "landing/d2/b.zip": damaged_zip(members, "AirPorts.csv"), "landing/d3/c.zip": b"PK"}
    rows = _records(spark, files)
    assert [(r.path[-5], r.member, r.fields[0]) for r in rows] == [
        ("a", "AirPorts.csv", "iata"), ("a", "AirPorts.csv", "AAA"), ("a", "Flights(2).csv", "Flight"), ("a", "Flights(2).csv", "x"), ("a", "Flights(2).csv", "y"),
        ("b", "Flights(2).csv", "Flight"), ("b", "Flights(2).csv", "x"), ("b", "Flights(2).csv", "y"),
    ]
    reported = csv_records(listing(spark, files), report_unreadable=True).where(f"record_no = {UNREADABLE}").collect()
    assert {(r.path, r.member) for r in reported} == {("landing/d2/b.zip", "AirPorts.csv"), ("landing/d3/c.zip", None)}


def test_load_outcomes(spark):
    """One made-up file for every outcome; the first that fits counts."""
    latin = "Café".encode("latin-1")
    files = {
        "landing/d1/notes.txt": b"x", "landing/d1/sub/deep.csv": b"a\n1,2\n", "landing/d1/UP.CSV": b"a\n",
        "landing/d1/bad.zip": b"PK", "landing/d1/latin.csv": b"a\n" + latin + b",2\n", "landing/d1/sub/member.zip": zip_bytes({"a.csv": b"a\n1\n", "b.csv": latin}),
        "landing/d1/none.zip": zip_bytes({"sub/a.csv": b"a\n", "n.txt": latin}), "landing/d1/empty.csv": b"\n\n", "landing/d1/empties.zip": zip_bytes({"a.csv": b"", "b.csv": b"\n"}),
        "landing/d1/long.csv": b"a,b\n1\n1,2,3\n", "landing/d1/long.zip": zip_bytes({"a.csv": b"", "b.csv": b"a\n1,2\n"}),
        "landing/d1/head.csv": b"\xef\xbb\xbfa,b\n", "landing/d1/good.csv": b'a,b\n"x\ny",2\n\n1\n1\n', "landing/d1/good.zip": zip_bytes({"a.csv": b"a\n1\n", "b.csv": b"", "c.csv": b"a\n1\n2\n"}),
    }
    rows = listing(spark, files)
    candidate = rows.path.endswith(".zip") | (rows.path.endswith(".csv") & ~rows.path.contains("sub/deep"))
    got = {r.path.removeprefix("landing/d1/"): (r.outcome, r.n_records) for r in load_outcomes(rows, candidate).collect()}
    assert got == {
        "notes.txt": ("ignored", None), "sub/deep.csv": ("ignored", None), "UP.CSV": ("ignored", None),
        "bad.zip": ("damaged", None), "latin.csv": ("damaged", None), "sub/member.zip": ("damaged", None),
        "none.zip": ("no_csv", None), "empty.csv": ("empty", None), "empties.zip": ("empty", None),
        "long.csv": ("long_row", None), "long.zip": ("long_row", None),
        "head.csv": ("loaded", 0), "good.csv": ("loaded", 3), "good.zip": ("loaded", 3),
    }


def test_redelivered_needs_equal_bytes(spark):
    files = {"landing/a/x.csv": b"same", "landing/b/y.csv": b"same", "landing/c/z.csv": b"diff",
             "landing/d/e.csv": b"", "landing/e/f.csv": b""}
    got = {(r.path, r.original_path, r.n_bytes) for r in lf.redelivered_files(listing(spark, files)).collect()}
    assert got == {("landing/b/y.csv", "landing/a/x.csv", 4)}


def test_delivery_inventory_counts(spark):
    files = {"landing/d1/a.csv": b"1", "landing/d1/b.zip": b"12", "landing/d1/sub/c.csv": b"123", "landing/d1/UP.CSV": b""}
    r = lf.delivery_inventory(listing(spark, files)).first()
    assert (r.folder, r.n_files, r.n_bytes, r.n_csv, r.n_archives) == ("landing/d1/", 4, 6, 1, 1)
    assert r.first_landed < r.last_landed


def test_read_landing_folder(spark, scratch):
    import os
    for rel, data in {"landing/d1/a.csv": b"x\n1\n", "landing/d1/sub/b.csv": b"y\n", "landing/d2/c.zip": b"PK"}.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    got = {(r.path, r.length) for r in lf.read_landing(spark, os.path.join(scratch, "landing")).collect()}
    assert got == {("landing/d1/a.csv", 4), ("landing/d1/sub/b.csv", 2), ("landing/d2/c.zip", 2)}


def test_landing_paths_with_and_without_a_scheme(spark, scratch):
    import os

    from routelake.sources.landing import read_landing, relative_path

    os.makedirs(f"{scratch}/landing/d1")
    with open(f"{scratch}/landing/d1/a.csv", "w") as f:
        f.write("x\n1\n")
    for root in (f"{scratch}/landing", f"{scratch}/landing/", f"file://{scratch}/landing", f"file:{scratch}/landing"):
        assert [r.path for r in read_landing(spark, root).collect()] == ["landing/d1/a.csv"]
    listed = spark.createDataFrame([("hdfs://host:8020/data/landing/d1/a.csv",)], "path string")
    for root in ("hdfs://host:8020/data/landing", "/data/landing"):
        assert listed.select(relative_path(listed.path, root)).first()[0] == "landing/d1/a.csv"
