"""The golden airport/flight pair: fact rows and every dashboard answer, checked by hand."""

from pyspark.sql import functions as F

from routelake.operators import ranking, reports
from routelake.operators.fact import FACT_COLUMNS, build_fact
from tests.fixtures import golden_tables


def _pairs(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_fact_rows(spark):
    airports, flights = golden_tables(spark)
    fact = build_fact(flights, airports)
    assert tuple(fact.columns) == FACT_COLUMNS
    assert fact.count() == 10
    assert fact.agg(F.sum("price")).first()[0] == 4000
    # The flight with no origin code joins the airport with no code, both 'unknown'.
    assert fact.where("origin_iata = 'unknown'").select("origin_airport").first()[0] == "No Code"
    strict = build_fact(flights, airports, match_unknown=False)
    assert strict.count() == 9 and strict.agg(F.sum("price")).first()[0] == 3900


def test_fact_row_law(spark):
    """Rows = sum over flights of (origin matches x destination matches)."""
    airports, flights = golden_tables(spark)
    filled_codes = [r[0] or "unknown" for r in airports.collect()]
    expected = sum(
        filled_codes.count(r["Orgin"] or "unknown") * filled_codes.count(r["Dept"] or "unknown")
        for r in flights.collect()
    )
    assert build_fact(flights, airports).count() == expected


def test_salted_join_equals_broadcast(spark):
    airports, flights = golden_tables(spark)
    a = build_fact(flights, airports).collect()
    b = build_fact(flights, airports, broadcast_bytes=0).collect()
    assert sorted(a) == sorted(b)


def test_dashboard_answers(spark):
    airports, flights = golden_tables(spark)
    fact = build_fact(flights, airports).cache()
    assert _pairs(reports.flights_between_countries(fact), "origin_country", "dest_country", "n_flights") == {
        ("Saudi Arabia", "Egypt", 4), ("Saudi Arabia", "USA", 2), ("Egypt", "Saudi Arabia", 1),
        ("Fiji", "Fiji", 1), ("Saudi Arabia", "Saudi Arabia", 1), ("unknown", "Egypt", 1),
    }
    assert _pairs(reports.airline_popularity(fact), "airline", "n_flights") == {
        ("Blue Air", 3), ("Green Air", 3), ("Red Air", 3), ("unknown", 1)
    }
    top2 = ranking.top_k(reports.airline_popularity(fact), 2, ["airline"]).collect()
    assert [(r.rank, r.airline) for r in top2] == [(1, "Blue Air"), (2, "Green Air")]
    assert _pairs(reports.departures_by_airport(fact), "origin_iata", "n_flights") == {
        ("RUH", 5), ("JED", 2), ("CAI", 1), ("NAN", 1), ("unknown", 1)
    }
    assert _pairs(reports.most_visited_countries(fact), "dest_country", "n_flights") == {
        ("Egypt", 5), ("Saudi Arabia", 2), ("USA", 2), ("Fiji", 1)
    }
    assert _pairs(reports.price_by_country(fact), "dest_country", "n_flights", "total_price", "avg_price") == {
        ("Egypt", 5, 1500, 300.0), ("Saudi Arabia", 2, 250, 250.0), ("USA", 2, 2200, 1100.0), ("Fiji", 1, 50, 50.0)
    }
    by_city = reports.traffic_by_city(fact, "dest")
    assert by_city.count() == 8
    assert by_city.where("dest_city = 'Cairo'").first()["n_flights"] == 3
    assert by_city.where("dest_city = 'Portland'").count() == 2
    assert reports.origin_filter(fact, ["Saudi Arabia"]).count() == 7


def test_fill_is_idempotent_and_total(spark):
    from routelake.operators.clean import fill_unknown
    airports, _ = golden_tables(spark)
    once = fill_unknown(airports)
    assert sorted(fill_unknown(once).collect()) == sorted(once.collect())
    assert once.count() == airports.count()
    for c in once.columns:
        assert once.where(F.col(c).isNull()).count() == 0
