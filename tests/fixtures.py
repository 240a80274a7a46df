"""Small invented inputs: a golden airport/flight pair and helpers to build landing listings."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Invented airports: one code held by two airports (DUP), a null code, the code
# 'NAN' (a real code, not a missing token), 'NA' in State and Country (missing),
# a name with a quoted comma, and same-named cities in two states.
AIRPORTS_CSV = (
    "iata,airport,City,State,Country\r\n"
    "RUH,King Khalid,Riyadh,,Saudi Arabia\r\n"
    "JED,King Abdulaziz,Jeddah,NA,Saudi Arabia\r\n"
    'CAI,"Cairo ""Intl"", T3",Cairo,,Egypt\r\n'
    "PDX,Portland Intl,Portland,OR,USA\r\n"
    "PWM,Portland Jetport,Portland,ME,USA\r\n"
    "NAN,Nadi,Nadi,,Fiji\r\n"
    "DUP,Twin One,Alpha,,Egypt\r\n"
    "DUP,Twin Two,Beta,,Egypt\r\n"
    ",No Code,,,NA\r\n"
    "ZZZ,Unused,Nowhere,,Fiji\r\n"
)

# Invented flights: a repeated row, a missing airline, a missing price, codes
# matching no airport ('XXX', lower-case 'ruh') and a missing origin code.
FLIGHTS_CSV = (
    "Flight,Orgin,Dept,Stops,Price\n"
    "Red Air,RUH,CAI,0,300\n"
    "Red Air,RUH,CAI,0,300\n"
    "Blue Air,JED,PDX,2,1200\n"
    "Blue Air,JED,PWM,1,1000\n"
    ",CAI,RUH,0,250\n"
    "Red Air,RUH,JED,0,\n"
    "Green Air,NAN,NAN,0,50\n"
    "Green Air,RUH,DUP,1,400\n"
    "Green Air,XXX,RUH,0,999\n"
    "Green Air,RUH,XXX,0,999\n"
    "Green Air,ruh,CAI,0,999\n"
    "Blue Air,,CAI,1,100\n"
)

AIRPORT_ROWS = [
    ("RUH", "King Khalid", "Riyadh", None, "Saudi Arabia"),
    ("JED", "King Abdulaziz", "Jeddah", None, "Saudi Arabia"),
    ("CAI", 'Cairo "Intl", T3', "Cairo", None, "Egypt"),
    ("PDX", "Portland Intl", "Portland", "OR", "USA"),
    ("PWM", "Portland Jetport", "Portland", "ME", "USA"),
    ("NAN", "Nadi", "Nadi", None, "Fiji"),
    ("DUP", "Twin One", "Alpha", None, "Egypt"),
    ("DUP", "Twin Two", "Beta", None, "Egypt"),
    (None, "No Code", None, None, None),
    ("ZZZ", "Unused", "Nowhere", None, "Fiji"),
]

FLIGHT_ROWS = [
    ("Red Air", "RUH", "CAI", 0, 300),
    ("Red Air", "RUH", "CAI", 0, 300),
    ("Blue Air", "JED", "PDX", 2, 1200),
    ("Blue Air", "JED", "PWM", 1, 1000),
    (None, "CAI", "RUH", 0, 250),
    ("Red Air", "RUH", "JED", 0, None),
    ("Green Air", "NAN", "NAN", 0, 50),
    ("Green Air", "RUH", "DUP", 1, 400),
    ("Green Air", "XXX", "RUH", 0, 999),
    ("Green Air", "RUH", "XXX", 0, 999),
    ("Green Air", "ruh", "CAI", 0, 999),
    ("Blue Air", None, "CAI", 1, 100),
]


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    airports = spark.createDataFrame(AIRPORT_ROWS, "iata string, airport string, City string, State string, Country string")
    flights = spark.createDataFrame(
        [r + (None,) for r in FLIGHT_ROWS],
        "Flight string, Orgin string, Dept string, Stops bigint, Price bigint, Departed timestamp",
    )
    return airports, flights


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def listing(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    """A landing listing (path, modificationTime, length, content); files land a second apart in order."""
    start = dt.datetime(2024, 1, 1)
    rows = [(p, start + dt.timedelta(seconds=i), len(b), bytearray(b)) for i, (p, b) in enumerate(files.items())]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
