"""Data-quality checks on the raw airport and flight tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.functions.text import UNKNOWN
from routelake.operators.clean import fill_unknown
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure

#: Rows that one task counts by their values.
TASK_ROWS = 500_000


def orphan_flights(flights: DataFrame, airports: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Flights the fact join drops: no airport code equals their Orgin, or none equals their Dept.

    Rows keep their repeats and get missing_origin / missing_dest flags. The
    distinct airport codes are the dimension; each flight meets it once per end.
    """
    codes = fill_unknown(airports.select("iata")).distinct()
    small = measure(codes).fits(broadcast_bytes)
    f = fill_unknown(flights.select("Flight", "Orgin", "Dept", "Stops", "Price", "Departed"))
    met = join_dimension(f, codes.select(F.col("iata").alias("_o")), "Orgin", "_o", small, how="left", spread=["Dept"])
    met = join_dimension(met, codes.select(F.col("iata").alias("_d")), "Dept", "_d", small, how="left", spread=["Orgin"], counted=f)
    return (
        met.withColumn("missing_origin", F.col("_o").isNull())
        .withColumn("missing_dest", F.col("_d").isNull())
        .where(F.col("missing_origin") | F.col("missing_dest"))
        .select("Flight", "Orgin", "Dept", "Stops", "Price", "Departed", "missing_origin", "missing_dest")
    )


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    """Codes (after the 'unknown' fill) held by two or more airport rows.

    n_rows counts rows with the code; n_distinct counts distinct raw rows over
    all five columns, nulls equal to nulls.
    """
    whole_row = F.struct("iata", "airport", "City", "State", "Country")
    return (
        airports.groupBy(F.coalesce(F.col("iata"), F.lit(UNKNOWN)).alias("iata"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole_row).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def unused_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct filled airport rows whose code no flight uses as Orgin or Dept."""
    used = fill_unknown(flights.select("Orgin", "Dept")).select(
        F.explode(F.array("Orgin", "Dept")).alias("code")
    ).distinct()
    filled = fill_unknown(airports.select("iata", "airport", "City", "State", "Country"))
    return filled.join(used, filled["iata"] == used["code"], "left_anti").distinct()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column.

    Each column is folded to its values by itself, so a task holds single values
    and not whole rows once per column.
    """

    def profile(name: str) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"), F.count("value").alias("n_distinct"),
        )

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def repeated_flight_rows(flights: DataFrame) -> DataFrame:
    """Distinct flight rows occurring more than once (all six columns, nulls equal), with their copies.

    Most rows are distinct, so they are dealt out before they are counted, to as
    many tasks as keep the rows of one in bounds.
    """
    cols = ["Flight", "Orgin", "Dept", "Stops", "Price", "Departed"]
    dealt = flights.select(*cols).repartition(flights.count() // TASK_ROWS + 1, *cols)
    return dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
