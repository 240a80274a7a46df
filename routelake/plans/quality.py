"""Data-quality jobs over the raw airport and flight tables, with DuckDB SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import quality
from routelake.operators.clean import fill_unknown
from routelake.sources import tables


def fill_unknown_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_unknown(tables.airports(spark, tables_dir))


FILL_UNKNOWN_TEXT_SQL = """
SELECT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
       coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
       coalesce(Country, 'unknown') AS Country
FROM airports"""


def orphan_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_flights(tables.flights(spark, tables_dir), tables.airports(spark, tables_dir))


ORPHAN_FLIGHTS_SQL = """
WITH codes AS (SELECT DISTINCT coalesce(iata, 'unknown') AS iata FROM airports),
f AS (SELECT coalesce(Flight, 'unknown') AS Flight, coalesce(Orgin, 'unknown') AS Orgin,
             coalesce(Dept, 'unknown') AS Dept, Stops, Price, Departed FROM flights),
flagged AS (
  SELECT f.*, o.iata IS NULL AS missing_origin, d.iata IS NULL AS missing_dest
  FROM f LEFT JOIN codes o ON o.iata = f.Orgin LEFT JOIN codes d ON d.iata = f.Dept)
SELECT * FROM flagged WHERE missing_origin OR missing_dest"""


def duplicate_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_airport_codes(tables.airports(spark, tables_dir))


DUPLICATE_AIRPORT_CODES_SQL = """
WITH a AS (SELECT coalesce(iata, 'unknown') AS code, iata, airport, City, State, Country FROM airports),
n AS (SELECT code, count(*) AS n_rows FROM a GROUP BY 1 HAVING count(*) >= 2),
d AS (SELECT code, count(*) AS n_distinct
      FROM (SELECT DISTINCT code, iata, airport, City, State, Country FROM a) GROUP BY 1)
SELECT n.code AS iata, n_rows, n_distinct FROM n JOIN d ON n.code = d.code"""


def unused_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unused_airports(tables.flights(spark, tables_dir), tables.airports(spark, tables_dir))


UNUSED_AIRPORTS_SQL = """
WITH used AS (
  SELECT coalesce(Orgin, 'unknown') AS code FROM flights
  UNION SELECT coalesce(Dept, 'unknown') FROM flights)
SELECT DISTINCT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
       coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
       coalesce(Country, 'unknown') AS Country
FROM airports WHERE coalesce(iata, 'unknown') NOT IN (SELECT code FROM used)"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = quality.null_profile(tables.airports(spark, tables_dir), "airports")
    f = quality.null_profile(
        tables.flights(spark, tables_dir).select("Flight", "Orgin", "Dept", "Stops", "Price", "Departed"), "flights"
    )
    return a.unionByName(f)


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM {table}"
        for c in columns
    )


COLUMN_NULL_PROFILE_SQL = (
    _profile_sql("airports", tables.AIRPORT_COLUMNS) + "\nUNION ALL\n" + _profile_sql("flights", tables.FLIGHT_COLUMNS)
)


def repeated_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_flight_rows(tables.flights(spark, tables_dir))


REPEATED_FLIGHT_ROWS_SQL = """
SELECT Flight, Orgin, Dept, Stops, Price, Departed, count(*) AS n_copies
FROM flights GROUP BY ALL HAVING count(*) >= 2"""
