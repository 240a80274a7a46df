"""Jobs that find spellings which split reports or make joins miss, each with DuckDB SQL stating its result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.operators import spellings
from routelake.sources import tables


def standard_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of an airline, country or airport code with the standard one of its name."""
    flights, airports = tables.flights(spark, tables_dir), tables.airports(spark, tables_dir)
    columns = [("airline", flights, "Flight"), ("country", airports, "Country"), ("code", airports, "iata"), ("code", flights, "Orgin"), ("code", flights, "Dept")]
    uses = [table.select(F.lit(kind).alias("kind"), F.col(c).alias("spelling")) for kind, table, c in columns]
    found = spellings.standard_spellings(reduce(DataFrame.unionByName, uses))
    return found.select("kind", "spelling", "standard", "n_uses")


STANDARD_SPELLINGS_SQL = """
WITH uses AS (
  SELECT 'airline' AS kind, Flight AS spelling FROM flights
  UNION ALL SELECT 'country', Country FROM airports
  UNION ALL SELECT 'code', iata FROM airports
  UNION ALL SELECT 'code', Orgin FROM flights
  UNION ALL SELECT 'code', Dept FROM flights
), counted AS (
  SELECT kind, spelling, count(*) AS n_uses FROM uses WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT kind, spelling,
       first_value(spelling) OVER (PARTITION BY kind, lower(trim(spelling, ' ')) ORDER BY n_uses DESC, spelling) AS standard, n_uses
FROM counted"""


def unmatched_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight codes that match no airport, with the airport codes nearest to them."""
    flights = tables.flights(spark, tables_dir)
    ends = flights.select(F.explode(F.array("Orgin", "Dept")).alias("code")).where("code is not null")
    known = tables.airports(spark, tables_dir).select(F.col("iata").alias("suggestion")).where("suggestion is not null").distinct()
    counts = ends.groupBy("code").agg(F.count(F.lit(1)).alias("n_uses"))
    unmatched = counts.join(known, F.col("code") == F.col("suggestion"), "left_anti")
    return spellings.nearest_codes(unmatched, known).select("code", "suggestion", "distance", "n_uses")


UNMATCHED_CODE_SUGGESTIONS_SQL = """
WITH known AS (
  SELECT DISTINCT iata AS suggestion FROM airports WHERE iata IS NOT NULL
), unmatched AS (
  SELECT code, count(*) AS n_uses
  FROM (SELECT Orgin AS code FROM flights UNION ALL SELECT Dept FROM flights)
  WHERE code IS NOT NULL AND code NOT IN (SELECT suggestion FROM known) GROUP BY code
), pairs AS (
  SELECT code, suggestion, CAST(levenshtein(lower(trim(code, ' ')), lower(trim(suggestion, ' '))) AS INTEGER) AS distance
  FROM unmatched, known
), nearest AS (
  SELECT * FROM pairs WHERE distance <= 1
  QUALIFY distance = min(distance) OVER (PARTITION BY code)
)
SELECT code, suggestion, distance, n_uses FROM unmatched LEFT JOIN nearest USING (code)"""
