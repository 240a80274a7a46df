"""When each airport pair was flown: first and last day, and the longest pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.functions.timeparts import utc_day
from routelake.operators.clean import fill_unknown
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.operators.lineage import cut_lineage


def route_lifecycle(flights: DataFrame, airports: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row per flown airport pair: origin_iata, dest_iata, first_day, last_day, n_days, longest_pause and idle_days.

    Flights are folded to the set of days of each pair first, already in the
    tasks that read them, so what is shuffled and compared is days, not
    flights. Only pairs whose codes both belong to an airport count; missing
    codes are 'unknown'. Flights without a departure time are left out.
    """
    named = fill_unknown(flights.where("Departed is not null").select("Orgin", "Dept", "Departed"))
    days = F.sort_array(F.collect_set(utc_day(F.col("Departed"))))
    pairs = named.groupBy(F.col("Orgin").alias("origin_iata"), F.col("Dept").alias("dest_iata")).agg(days.alias("days"))
    codes = fill_unknown(airports.select("iata")).distinct()
    small = measure(codes).fits(broadcast_bytes)
    for end in ("origin_iata", "dest_iata"):
        pairs = join_dimension(pairs, codes.withColumnRenamed("iata", f"_{end}"), end, f"_{end}", small).drop(f"_{end}")
    routes = cut_lineage(pairs)
    latest = routes.agg(F.max(F.element_at("days", -1))).first()[0]
    later = F.slice("days", F.lit(2), F.greatest(F.size("days") - 1, F.lit(0)))
    pauses = F.zip_with(later, F.slice("days", F.lit(1), F.greatest(F.size("days") - 1, F.lit(0))), lambda b, a: F.datediff(b, a))
    return routes.select(
        "origin_iata", "dest_iata", F.element_at("days", 1).alias("first_day"), F.element_at("days", -1).alias("last_day"),
        F.size("days").cast("bigint").alias("n_days"), F.coalesce(F.array_max(pauses), F.lit(0)).alias("longest_pause"),
        F.datediff(F.lit(latest), F.element_at("days", -1)).alias("idle_days"),
    )
