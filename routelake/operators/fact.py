"""The flight fact table: each flight joined to its origin and its destination airport.

Rules: missing text in both inputs first becomes 'unknown' (numbers keep their
nulls); codes are compared exactly, so 'unknown' matches 'unknown'; a flight
with no airport at either end drops; repeated flights and repeated airport
codes multiply rows. ``match_unknown=False`` keeps null codes out of the match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.clean import fill_unknown
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure

FACT_COLUMNS = (
    "flight",
    "origin_airport",
    "origin_iata",
    "origin_country",
    "origin_city",
    "origin_state",
    "dest_airport",
    "dest_iata",
    "dest_country",
    "dest_city",
    "dest_state",
    "stops",
    "price",
)

# Airport columns as they appear in each role of the fact table.
_ROLE_COLUMNS = (("airport", "airport"), ("iata", "iata"), ("Country", "country"), ("City", "city"), ("State", "state"))


def airport_role(airports: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """The airport dimension with its columns renamed for one role ('origin' or 'dest').

    ``keep`` names extra columns passed through unchanged (such as a source key).
    """
    return airports.select(*keep, *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in _ROLE_COLUMNS])


def build_fact(
    flights: DataFrame,
    airports: DataFrame,
    match_unknown: bool = True,
    extra_cols: Sequence[str] = (),
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Fact rows in the 13 fact columns, plus lower-cased ``extra_cols`` of flights.

    ``extra_cols`` carries flight columns such as 'Departed' (as 'departed').
    """
    dims = airports.select("iata", "airport", "City", "State", "Country")
    facts_in = flights
    if not match_unknown:
        dims = dims.where(F.col("iata").isNotNull())
        facts_in = facts_in.where(F.col("Orgin").isNotNull() & F.col("Dept").isNotNull())
    dims = fill_unknown(dims)
    facts_in = fill_unknown(facts_in.select("Flight", "Orgin", "Dept", "Stops", "Price", *extra_cols))

    if measure(dims).fits(broadcast_bytes):
        # Both roles join the same broadcast airports under two aliases, so when they use the
        # same columns Spark ships the dimension once and reuses it for the second join.
        origin, dest = F.broadcast(dims.alias("_origin")), F.broadcast(dims.alias("_dest"))
        joined = facts_in.join(origin, F.col("Orgin") == F.col("_origin.iata")).join(
            dest, F.col("Dept") == F.col("_dest.iata")
        )
        return joined.select(
            F.col("Flight").alias("flight"),
            *[F.col(f"_origin.{src}").alias(f"origin_{dst}") for src, dst in _ROLE_COLUMNS],
            *[F.col(f"_dest.{src}").alias(f"dest_{dst}") for src, dst in _ROLE_COLUMNS],
            F.col("Stops").alias("stops"),
            F.col("Price").alias("price"),
            *[F.col(c).alias(c.lower()) for c in extra_cols],
        )
    joined = join_dimension(facts_in, airport_role(dims, "origin"), "Orgin", "origin_iata", False, spread=["Dept"])
    joined = join_dimension(joined, airport_role(dims, "dest"), "Dept", "dest_iata", False, spread=["Orgin"], counted=facts_in)
    return joined.select(
        F.col("Flight").alias("flight"),
        *FACT_COLUMNS[1:11],
        F.col("Stops").alias("stops"),
        F.col("Price").alias("price"),
        *[F.col(c).alias(c.lower()) for c in extra_cols],
    )


def delivery_fact(flights: DataFrame, airports: DataFrame, key: str, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Fact rows of many deliveries at once: ``key`` and the 13 fact columns.

    Both inputs carry ``key``, the delivery they came in, and have their missing
    text filled. A flight meets only the airports of its own delivery.
    """
    small = measure(airports.select(key, "iata", "airport", "City", "State", "Country")).fits(broadcast_bytes)
    origin = airport_role(airports.withColumnRenamed(key, "_oa"), "origin", keep=("_oa",))
    dest = airport_role(airports.withColumnRenamed(key, "_da"), "dest", keep=("_da",))
    joined = join_dimension(flights, origin, [key, "Orgin"], ["_oa", "origin_iata"], small)
    joined = join_dimension(joined, dest, [key, "Dept"], ["_da", "dest_iata"], small, counted=flights)
    return joined.select(
        key, F.col("Flight").alias("flight"), *FACT_COLUMNS[1:11], F.col("Stops").alias("stops"), F.col("Price").alias("price")
    )
