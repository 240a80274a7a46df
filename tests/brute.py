"""Plain-Python versions of the landing-file jobs (standard library only), to check the Spark jobs."""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile

import duckdb

csv.field_size_limit(sys.maxsize)

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def landing_rows(tables_dir: str):
    return duckdb.sql(
        f"SELECT path, modificationTime, length, content FROM '{tables_dir}/landing_files.parquet'"
    ).fetchall()


def records(data: bytes) -> list[list[str]]:
    text = data.decode("utf-8-sig", errors="replace")
    return [f for f in csv.reader(io.StringIO(text, newline="")) if f]


def sources(rows, loose: bool = True, zips: bool = True):
    """(path, member, records) for loose CSVs directly in delivery folders and top-level zip members."""
    for path, _, _, content in rows:
        if zips and path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for info in archive.infolist():
                if "/" not in info.filename and info.filename.endswith(".csv"):
                    yield path, info.filename, records(archive.read(info))
        elif loose and len(path.split("/")) == 3 and path.endswith(".csv"):
            yield path, None, records(content)


def infer(values: list[str | None], n_rows: int) -> str:
    present = [v for v in values if v is not None]
    if n_rows == 0:
        return "string"
    if not present:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
        return "bigint" if all(-(2**63) <= int(v) < 2**63 for v in present) else "string"
    if all(re.fullmatch(DEC, v) for v in present):
        return "double"
    if all(v.lower() in ("true", "false") for v in present) and len(present) == n_rows:
        return "boolean"
    return "string"


def typed(v: str | None, t: str):
    if t == "string":
        return "unknown" if v is None else v
    if v is None:
        return None
    if t == "bigint":
        return int(v)
    if t == "double":
        return float(v)
    return v.lower() == "true"


def table(recs: list[list[str]], infer_types: bool = True):
    """({column: typed values}, {column: type}, n_rows) of a parsed file, or None for a long row."""
    header, data = recs[0], recs[1:]
    if any(len(f) > len(header) for f in data):
        return None
    values, types = {}, {}
    for i, c in enumerate(header):
        raw = [(f[i] if i < len(f) else None) for f in data]
        raw = [None if (v is None or v in TOKENS) else v for v in raw]
        t = infer(raw, len(data)) if infer_types else "string"
        values.setdefault(c, [typed(v, t) for v in raw])
        types.setdefault(c, t)
    return values, types, len(data)


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if re.fullmatch(DEC, v) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)
