"""Dashboard jobs over the fact table, each with DuckDB SQL stating its result.

Each job takes (spark, tables_dir), reads ``airports`` and ``flights`` there,
builds the fact rows and returns one report. The ``*_SQL`` constants state the
same results for DuckDB over views named airports and flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import ranking, reports
from routelake.operators.fact import build_fact
from routelake.operators.lifecycle import route_lifecycle as lifecycle_of
from routelake.sources import tables

DEFAULT_TOP_K = 10


def fact_rows(spark: SparkSession, tables_dir: str, with_time: bool = False) -> DataFrame:
    extra = ("Departed",) if with_time else ()
    return build_fact(tables.flights(spark, tables_dir), tables.airports(spark, tables_dir), extra_cols=extra)


# Fact rows as SQL: fill missing text, then join each role exactly.
FACT_ROWS_SQL = """
WITH a AS (
  SELECT coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
         coalesce(City, 'unknown') AS City, coalesce(State, 'unknown') AS State,
         coalesce(Country, 'unknown') AS Country
  FROM airports
), f AS (
  SELECT coalesce(Flight, 'unknown') AS Flight, coalesce(Orgin, 'unknown') AS Orgin,
         coalesce(Dept, 'unknown') AS Dept, Stops, Price, Departed
  FROM flights
), fact AS (
  SELECT f.Flight AS flight,
         o.airport AS origin_airport, o.iata AS origin_iata, o.Country AS origin_country,
         o.City AS origin_city, o.State AS origin_state,
         d.airport AS dest_airport, d.iata AS dest_iata, d.Country AS dest_country,
         d.City AS dest_city, d.State AS dest_state,
         f.Stops AS stops, f.Price AS price, f.Departed AS departed
  FROM f JOIN a AS o ON o.iata = f.Orgin JOIN a AS d ON d.iata = f.Dept
)
"""

_PRICES = """count(*) AS n_flights, CAST(sum(price) AS BIGINT) AS total_price, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price"""

FACT_FLIGHTS_SQL = FACT_ROWS_SQL + """
SELECT flight, origin_airport, origin_iata, origin_country, origin_city, origin_state,
       dest_airport, dest_iata, dest_country, dest_city, dest_state, stops, price FROM fact"""

FACT_FLIGHTS_WITH_TIME_SQL = FACT_ROWS_SQL + "SELECT * FROM fact"

FLIGHTS_BETWEEN_COUNTRIES_SQL = FACT_ROWS_SQL + """
SELECT origin_country, dest_country, count(*) AS n_flights FROM fact GROUP BY 1, 2"""

AIRLINE_POPULARITY_SQL = FACT_ROWS_SQL + """
SELECT flight AS airline, count(*) AS n_flights FROM fact GROUP BY 1"""

DEPARTURES_BY_AIRPORT_SQL = FACT_ROWS_SQL + """
SELECT origin_iata, origin_airport, count(*) AS n_flights FROM fact GROUP BY 1, 2"""

ARRIVALS_BY_AIRPORT_SQL = FACT_ROWS_SQL + """
SELECT dest_iata, dest_airport, count(*) AS n_flights FROM fact GROUP BY 1, 2"""

MOST_VISITED_COUNTRIES_SQL = FACT_ROWS_SQL + """
SELECT dest_country, count(*) AS n_flights FROM fact GROUP BY 1"""

LANDINGS_BY_COUNTRY_YEAR_SQL = FACT_ROWS_SQL + """
SELECT dest_country, CAST(year(timezone('UTC', departed)) AS BIGINT) AS year, count(*) AS n_flights
FROM fact GROUP BY 1, 2"""

PRICE_BY_COUNTRY_SQL = FACT_ROWS_SQL + f"SELECT dest_country, {_PRICES} FROM fact GROUP BY 1"

PRICE_BY_ORIGIN_COUNTRY_SQL = FACT_ROWS_SQL + f"SELECT origin_country, {_PRICES} FROM fact GROUP BY 1"

PRICE_BY_ROUTE_SQL = FACT_ROWS_SQL + f"SELECT origin_country, dest_country, {_PRICES} FROM fact GROUP BY 1, 2"

DEPARTURES_BY_COUNTRY_SQL = FACT_ROWS_SQL + """
SELECT origin_country, count(*) AS n_flights FROM fact GROUP BY 1"""

DEPARTURES_BY_CITY_SQL = FACT_ROWS_SQL + """
SELECT origin_country, origin_state, origin_city, count(*) AS n_flights FROM fact GROUP BY 1, 2, 3"""

ARRIVALS_BY_CITY_SQL = FACT_ROWS_SQL + """
SELECT dest_country, dest_state, dest_city, count(*) AS n_flights FROM fact GROUP BY 1, 2, 3"""

AIRLINE_COUNTRY_REACH_SQL = FACT_ROWS_SQL + """
SELECT flight AS airline, count(DISTINCT origin_country) AS n_origin_countries,
       count(DISTINCT dest_country) AS n_dest_countries, count(*) AS n_flights
FROM fact GROUP BY 1"""

AIRLINE_ROUTE_PRICES_SQL = FACT_ROWS_SQL + f"""
SELECT flight AS airline, origin_country, dest_country, {_PRICES} FROM fact GROUP BY 1, 2, 3"""

AIRLINE_SHARE_BY_ORIGIN_COUNTRY_SQL = FACT_ROWS_SQL + """
SELECT origin_country, flight AS airline, count(*) AS n_flights,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_country) AS share
FROM fact GROUP BY 1, 2"""

AIRPORT_PAIR_PRICES_SQL = FACT_ROWS_SQL + f"SELECT origin_iata, dest_iata, {_PRICES} FROM fact GROUP BY 1, 2"

AIRPORT_TRAFFIC_SUMMARY_SQL = FACT_ROWS_SQL + """
, ends AS (
  SELECT origin_iata AS iata, origin_airport AS airport, 1 AS dep, 0 AS arr FROM fact
  UNION ALL
  SELECT dest_iata, dest_airport, 0, 1 FROM fact
)
SELECT iata, airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS total
FROM ends GROUP BY 1, 2"""

COUNTRY_TRAFFIC_SUMMARY_SQL = FACT_ROWS_SQL + """
, ends AS (
  SELECT origin_country AS country, 1 AS dep, 0 AS arr,
         CASE WHEN origin_country = dest_country THEN 1 ELSE 0 END AS dom FROM fact
  UNION ALL
  SELECT dest_country, 0, 1, 0 FROM fact
)
SELECT country, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dom) AS BIGINT) AS domestic
FROM ends GROUP BY 1"""

BUSIEST_AIRPORT_PER_COUNTRY_SQL = FACT_ROWS_SQL + """
, c AS (SELECT origin_country, origin_iata, origin_airport, count(*) AS n_flights FROM fact GROUP BY 1, 2, 3)
SELECT origin_country, origin_iata, origin_airport, n_flights FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_country
                               ORDER BY n_flights DESC, origin_iata, origin_airport) AS rn FROM c)
WHERE rn = 1"""

CHEAPEST_AIRLINE_PER_ROUTE_SQL = FACT_ROWS_SQL + """
, g AS (SELECT origin_country, dest_country, flight AS airline, avg(price) AS avg_price,
               count(price) AS n_priced
        FROM fact WHERE price IS NOT NULL GROUP BY 1, 2, 3)
SELECT origin_country, dest_country, airline, avg_price, n_priced FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_country, dest_country ORDER BY avg_price, airline) AS rn
  FROM g)
WHERE rn = 1"""

AIRLINE_MARKET_CONCENTRATION_SQL = FACT_ROWS_SQL + """
, s AS (
  SELECT origin_country, flight AS airline, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY origin_country) AS share
  FROM fact GROUP BY 1, 2)
SELECT origin_country, count(*) AS n_airlines, CAST(sum(n) AS BIGINT) AS n_flights,
       arg_min(airline, (-n, airline)) AS top_airline, max(share) AS top_share, sum(share * share) AS hhi
FROM s GROUP BY 1"""

CITY_PAIR_TRAFFIC_SQL = FACT_ROWS_SQL + """
SELECT origin_country, origin_state, origin_city, dest_country, dest_state, dest_city, count(*) AS n_flights
FROM fact GROUP BY 1, 2, 3, 4, 5, 6"""

COUNTRY_MAP_SHARES_SQL = FACT_ROWS_SQL + """
SELECT origin_country, count(*) AS n_flights, count(*) / sum(count(*)) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS dense_rank
FROM fact GROUP BY 1"""

DESTINATIONS_PER_AIRPORT_SQL = FACT_ROWS_SQL + """
SELECT origin_iata, origin_airport, count(DISTINCT dest_iata) AS n_dest_airports,
       count(DISTINCT dest_country) AS n_dest_countries, count(*) AS n_flights
FROM fact GROUP BY 1, 2"""

DOMESTIC_INTERNATIONAL_SPLIT_SQL = FACT_ROWS_SQL + """
SELECT origin_country,
       CAST(sum(CASE WHEN origin_country = dest_country THEN 1 ELSE 0 END) AS BIGINT) AS n_domestic,
       CAST(sum(CASE WHEN origin_country = dest_country THEN 0 ELSE 1 END) AS BIGINT) AS n_international,
       count(*) AS n_flights
FROM fact GROUP BY 1"""

MEDIAN_PRICE_BY_COUNTRY_SQL = FACT_ROWS_SQL + """
SELECT dest_country, count(*) AS n_priced, CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_price
FROM fact WHERE price IS NOT NULL GROUP BY 1"""

MONTHLY_DEPARTURES_BY_COUNTRY_SQL = FACT_ROWS_SQL + """
SELECT origin_country, CAST(date_trunc('month', timezone('UTC', departed)) AS DATE) AS month,
       count(*) AS n_flights
FROM fact GROUP BY 1, 2"""

MONTHLY_PRICE_BY_ROUTE_SQL = FACT_ROWS_SQL + f"""
SELECT origin_country, dest_country, CAST(date_trunc('month', timezone('UTC', departed)) AS DATE) AS month,
       {_PRICES}
FROM fact GROUP BY 1, 2, 3"""

PRICE_BY_STOPS_SQL = FACT_ROWS_SQL + f"SELECT stops, {_PRICES} FROM fact GROUP BY 1"

ROUTE_DIRECTION_BALANCE_SQL = FACT_ROWS_SQL + """
SELECT least(origin_country, dest_country) AS country_a, greatest(origin_country, dest_country) AS country_b,
       CAST(sum(CASE WHEN origin_country < dest_country THEN 1 ELSE 0 END) AS BIGINT) AS a_to_b,
       CAST(sum(CASE WHEN origin_country > dest_country THEN 1 ELSE 0 END) AS BIGINT) AS b_to_a
FROM fact WHERE origin_country <> dest_country GROUP BY 1, 2"""

STOPS_BY_ROUTE_SQL = FACT_ROWS_SQL + """
SELECT origin_country, dest_country, stops, count(*) AS n_flights FROM fact GROUP BY 1, 2, 3"""


def _top_sql(keys: str, select_keys: str, order_keys: str, k: int = DEFAULT_TOP_K) -> str:
    return FACT_ROWS_SQL + f"""
, c AS (SELECT {select_keys}, count(*) AS n_flights FROM fact GROUP BY {keys})
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, {order_keys}) AS INTEGER) AS rank, * FROM c
ORDER BY n_flights DESC, {order_keys} LIMIT {k}"""


TOP_AIRLINES_SQL = _top_sql("1", "flight AS airline", "airline")
TOP_DEPARTURE_AIRPORTS_SQL = _top_sql("1, 2", "origin_iata, origin_airport", "origin_iata, origin_airport")
TOP_ARRIVAL_AIRPORTS_SQL = _top_sql("1, 2", "dest_iata, dest_airport", "dest_iata, dest_airport")
TOP_VISITED_COUNTRIES_SQL = _top_sql("1", "dest_country", "dest_country")
TOP_DEPARTURE_CITIES_SQL = _top_sql(
    "1, 2, 3", "origin_country, origin_state, origin_city", "origin_country, origin_state, origin_city"
)


def fact_flights_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_rows(spark, tables_dir, with_time=True)


def fact_flights_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_fact(tables.flights(spark, tables_dir), tables.airports(spark, tables_dir), match_unknown=False)


FACT_FLIGHTS_STRICT_SQL = """
WITH a AS (
  SELECT iata, coalesce(airport, 'unknown') AS airport, coalesce(City, 'unknown') AS City,
         coalesce(State, 'unknown') AS State, coalesce(Country, 'unknown') AS Country
  FROM airports WHERE iata IS NOT NULL
), f AS (
  SELECT coalesce(Flight, 'unknown') AS Flight, Orgin, Dept, Stops, Price
  FROM flights WHERE Orgin IS NOT NULL AND Dept IS NOT NULL
)
SELECT f.Flight AS flight, o.airport AS origin_airport, o.iata AS origin_iata, o.Country AS origin_country,
       o.City AS origin_city, o.State AS origin_state, d.airport AS dest_airport, d.iata AS dest_iata,
       d.Country AS dest_country, d.City AS dest_city, d.State AS dest_state, f.Stops AS stops, f.Price AS price
FROM f JOIN a AS o ON o.iata = f.Orgin JOIN a AS d ON d.iata = f.Dept"""


def flights_between_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flights_between_countries(fact_rows(spark, tables_dir))


def flights_from_chosen_countries(
    spark: SparkSession, tables_dir: str, origin_countries: list[str] | None = None
) -> DataFrame:
    return reports.flights_between_countries(fact_rows(spark, tables_dir), origin_countries)


def airline_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_popularity(fact_rows(spark, tables_dir))


def departures_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_airport(fact_rows(spark, tables_dir))


def arrivals_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrivals_by_airport(fact_rows(spark, tables_dir))


def most_visited_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_visited_countries(fact_rows(spark, tables_dir))


def landings_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.landings_by_country_year(fact_rows(spark, tables_dir, with_time=True))


def price_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_country(fact_rows(spark, tables_dir), side="dest")


def price_by_origin_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_country(fact_rows(spark, tables_dir), side="origin")


def price_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_route(fact_rows(spark, tables_dir))


def departures_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_country(fact_rows(spark, tables_dir))


def departures_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_by_city(fact_rows(spark, tables_dir), side="origin")


def arrivals_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_by_city(fact_rows(spark, tables_dir), side="dest")


def airline_country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_country_reach(fact_rows(spark, tables_dir))


def airline_route_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_route_prices(fact_rows(spark, tables_dir))


def airline_share_by_origin_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_share_by_origin_country(fact_rows(spark, tables_dir))


def airport_pair_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_pair_prices(fact_rows(spark, tables_dir))


def airport_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_traffic_summary(fact_rows(spark, tables_dir))


def country_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_traffic_summary(fact_rows(spark, tables_dir))


def busiest_airport_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_airport_per_country(fact_rows(spark, tables_dir))


def cheapest_airline_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cheapest_airline_per_route(fact_rows(spark, tables_dir))


def airline_market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_market_concentration(fact_rows(spark, tables_dir))


def city_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_pair_traffic(fact_rows(spark, tables_dir))


def country_map_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_map_shares(fact_rows(spark, tables_dir))


def destinations_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destinations_per_airport(fact_rows(spark, tables_dir))


def domestic_international_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.domestic_international_split(fact_rows(spark, tables_dir))


def median_price_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_price_by_country(fact_rows(spark, tables_dir))


def monthly_departures_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_departures_by_country(fact_rows(spark, tables_dir, with_time=True))


def monthly_price_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_price_by_route(fact_rows(spark, tables_dir, with_time=True))


def price_by_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_stops(fact_rows(spark, tables_dir))


def route_direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_direction_balance(fact_rows(spark, tables_dir))


def stops_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stops_by_route(fact_rows(spark, tables_dir))


def top_airlines(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return ranking.top_k(reports.airline_popularity(fact_rows(spark, tables_dir)), k, ["airline"])


def top_departure_airports(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    report = reports.departures_by_airport(fact_rows(spark, tables_dir))
    return ranking.top_k(report, k, ["origin_iata", "origin_airport"])


def top_arrival_airports(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    report = reports.arrivals_by_airport(fact_rows(spark, tables_dir))
    return ranking.top_k(report, k, ["dest_iata", "dest_airport"])


def top_visited_countries(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return ranking.top_k(reports.most_visited_countries(fact_rows(spark, tables_dir)), k, ["dest_country"])


def top_departure_cities(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    report = reports.traffic_by_city(fact_rows(spark, tables_dir), side="origin")
    return ranking.top_k(report, k, ["origin_country", "origin_state", "origin_city"])


def origin_country_dashboard(
    spark: SparkSession, tables_dir: str, origin_countries: list[str] | None = None
) -> DataFrame:
    return reports.origin_country_dashboard(fact_rows(spark, tables_dir), origin_countries)


def route_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, days flown and longest pause of every airport pair: new, seasonal and dropped routes."""
    return lifecycle_of(tables.flights(spark, tables_dir), tables.airports(spark, tables_dir))


ROUTE_LIFECYCLE_SQL = FACT_ROWS_SQL + """, days AS (
  SELECT DISTINCT origin_iata, dest_iata, CAST(timezone('UTC', departed) AS DATE) AS day FROM fact WHERE departed IS NOT NULL
), gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY origin_iata, dest_iata ORDER BY day) AS pause FROM days
)
SELECT origin_iata, dest_iata, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       CAST(coalesce(max(pause), 0) AS INTEGER) AS longest_pause,
       CAST((SELECT max(day) FROM days) - max(day) AS INTEGER) AS idle_days
FROM gaps GROUP BY 1, 2"""
