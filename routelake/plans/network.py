"""Route-network jobs over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import graph
from routelake.operators.lineage import cut_lineage
from routelake.plans.dashboard import fact_rows


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.route_edges(fact_rows(spark, tables_dir))


def connected_airport_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_groups(_edges(spark, tables_dir))


def fewest_legs_from_airport(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Fewest legs from ``start``; by default from the airport with the most departures."""
    edges = cut_lineage(_edges(spark, tables_dir))
    start = start if start is not None else graph.busiest_origin(edges)
    return graph.fewest_legs(edges, start)


def cheapest_fares_from_airport(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Cheapest fares from ``start``; by default from the airport with the most departures."""
    edges = cut_lineage(_edges(spark, tables_dir))
    start = start if start is not None else graph.busiest_origin(edges)
    return graph.cheapest_fares(edges, start)


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airport_rank(_edges(spark, tables_dir))
