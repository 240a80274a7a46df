"""Dashboard jobs equal the DuckDB SQL stating their results, on the sample tables and odd rows."""

import os

import pytest

from routelake.plans import dashboard
from tests.conftest import data_root
from tests.oracle import assert_same_bag

JOBS = sorted(
    n[:-4].lower() for n in dir(dashboard) if n.endswith("_SQL") and n != "FACT_ROWS_SQL" and n != "FACT_FLIGHTS_SQL"
)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same_bag(getattr(dashboard, name)(spark, sf001), getattr(dashboard, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["flights_between_countries", "price_by_route", "median_price_by_country",
                                  "busiest_airport_per_country", "cheapest_airline_per_route",
                                  "landings_by_country_year", "top_departure_cities", "fact_flights_strict"])
def test_matches_sql_odd(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_bag(getattr(dashboard, name)(spark, odd), getattr(dashboard, name.upper() + "_SQL"), odd)


def test_reports_sum_to_fact_count(spark, sf001):
    fact = dashboard.fact_rows(spark, sf001)
    n = fact.count()
    from routelake.operators import reports
    for report in (reports.flights_between_countries(fact), reports.airline_popularity(fact),
                   reports.departures_by_airport(fact), reports.traffic_by_city(fact, "dest")):
        assert report.agg({"n_flights": "sum"}).first()[0] == n


def test_chosen_countries(spark, sf001):
    from pyspark.sql import functions as F
    all_pairs = dashboard.flights_between_countries(spark, sf001)
    top = all_pairs.orderBy(F.desc("n_flights")).first()["origin_country"]
    picked = dashboard.flights_from_chosen_countries(spark, sf001, [top])
    assert {r.origin_country for r in picked.collect()} == {top}
    assert picked.count() == all_pairs.where(F.col("origin_country") == top).count()
    assert dashboard.flights_from_chosen_countries(spark, sf001, []).count() == 0


def test_dashboard_one_pass_matches_reports(spark, sf001):
    from routelake.operators import reports
    fact = dashboard.fact_rows(spark, sf001)
    board = reports.origin_country_dashboard(fact).cache()
    q1 = board.where("question = 'flights_between_countries'").select("origin_country", "dest_country", "n_flights")
    assert sorted(q1.collect()) == sorted(reports.flights_between_countries(fact).collect())
    q5 = board.where("question = 'landings_and_prices_by_country'").select(
        "dest_country", "n_flights", "total_price", "avg_price", "min_price", "max_price")
    assert sorted(q5.collect()) == sorted(reports.price_by_country(fact).collect())
    q2 = board.where("question = 'airline_popularity'").select("airline", "n_flights")
    assert sorted(q2.collect()) == sorted(reports.airline_popularity(fact).collect())


def test_dashboard_for_chosen_countries(spark, sf001):
    from pyspark.sql import functions as F

    from routelake.operators import reports
    fact = dashboard.fact_rows(spark, sf001)
    top = reports.departures_by_country(fact).orderBy(F.desc("n_flights")).first()["origin_country"]
    board = reports.origin_country_dashboard(fact, [top]).cache()
    assert {r.origin_country for r in board.where("question = 'flights_between_countries'").collect()} == {top}
    picked = reports.origin_filter(fact, [top])
    for question in ("flights_between_countries", "airline_popularity", "departures_by_airport",
                     "landings_and_prices_by_country"):
        total = board.where(F.col("question") == question).agg(F.sum("n_flights")).first()[0]
        assert total == picked.count()
