"""Dashboard reports over the fact table.

Every report is one group-by over fact rows: Spark aggregates partially inside
the scan-and-join stage, so only one small row per group and task is shuffled,
and a hot airport or airline is combined before it reaches the shuffle.
``n_flights`` always counts fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.functions.timeparts import utc_month, utc_year

N = "n_flights"


def origin_filter(fact: DataFrame, origin_countries: Sequence[str] | None) -> DataFrame:
    """Keep fact rows from the chosen origin countries (exact text); ``None`` keeps all."""
    if origin_countries is None:
        return fact
    return fact.where(F.col("origin_country").isin(list(origin_countries)))


def _count() -> Column:
    return F.count(F.lit(1)).alias(N)


def count_by(fact: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return fact.groupBy(*keys).agg(_count())


def _price_aggs(price: str = "price") -> list[Column]:
    p = F.col(price)
    return [
        _count(),
        F.sum(p).cast("bigint").alias("total_price"),
        F.avg(p).alias("avg_price"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
    ]


def price_summary(fact: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """n_flights and sum, mean, least and greatest of non-null price per group."""
    return fact.groupBy(*keys).agg(*_price_aggs())


# Dashboard question 1 and its country selector.
def flights_between_countries(fact: DataFrame, origin_countries: Sequence[str] | None = None) -> DataFrame:
    return count_by(origin_filter(fact, origin_countries), ["origin_country", "dest_country"])


# Dashboard question 2.
def airline_popularity(fact: DataFrame) -> DataFrame:
    return count_by(fact, [F.col("flight").alias("airline")])


# Dashboard question 3.
def departures_by_airport(fact: DataFrame) -> DataFrame:
    return count_by(fact, ["origin_iata", "origin_airport"])


def arrivals_by_airport(fact: DataFrame) -> DataFrame:
    return count_by(fact, ["dest_iata", "dest_airport"])


# Dashboard question 4, optionally per departure year.
def most_visited_countries(fact: DataFrame, ts_col: str | None = None) -> DataFrame:
    keys: list[str | Column] = ["dest_country"]
    if ts_col is not None:
        keys.append(utc_year(F.col(ts_col)).alias("year"))
    return count_by(fact, keys)


def landings_by_country_year(fact_with_time: DataFrame) -> DataFrame:
    return most_visited_countries(fact_with_time, ts_col="departed").select("dest_country", "year", N)


# Dashboard question 5.
def price_by_country(fact: DataFrame, side: str = "dest") -> DataFrame:
    if side not in ("origin", "dest"):
        raise ValueError("side must be 'origin' or 'dest'")
    return price_summary(fact, [f"{side}_country"])


def price_by_route(fact: DataFrame) -> DataFrame:
    return price_summary(fact, ["origin_country", "dest_country"])


def departures_by_country(fact: DataFrame) -> DataFrame:
    return count_by(fact, ["origin_country"])


def traffic_by_city(fact: DataFrame, side: str = "origin") -> DataFrame:
    """Takeoffs ('origin') or landings ('dest') per city; namesakes in other states or countries stay apart."""
    if side not in ("origin", "dest"):
        raise ValueError("side must be 'origin' or 'dest'")
    return count_by(fact, [f"{side}_country", f"{side}_state", f"{side}_city"])


def airline_country_reach(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("flight").alias("airline")).agg(
        F.count_distinct("origin_country").alias("n_origin_countries"),
        F.count_distinct("dest_country").alias("n_dest_countries"),
        _count(),
    )


def airline_route_prices(fact: DataFrame) -> DataFrame:
    return price_summary(fact, [F.col("flight").alias("airline"), "origin_country", "dest_country"])


def airline_share_by_origin_country(fact: DataFrame) -> DataFrame:
    counts = count_by(fact, ["origin_country", F.col("flight").alias("airline")])
    per_country = Window.partitionBy("origin_country")
    return counts.withColumn("share", F.col(N) / F.sum(N).over(per_country))


def airport_pair_prices(fact: DataFrame) -> DataFrame:
    return price_summary(fact, ["origin_iata", "dest_iata"])


def _sides(
    origin: Sequence[tuple[str, str]],
    dest: Sequence[tuple[str, str]],
    origin_extra: Sequence[tuple[Column, str]] = (),
) -> Column:
    """Each fact row as two rows, one per end, marked as a departure or an arrival.

    ``origin_extra`` adds (value, name) fields to the departure row; the arrival
    row carries 0 for them, so a per-row measure is counted once.
    """
    o = F.struct(
        *[F.col(c).alias(a) for c, a in origin], F.lit(1).alias("dep"), F.lit(0).alias("arr"),
        *[v.alias(n) for v, n in origin_extra],
    )
    d = F.struct(
        *[F.col(c).alias(a) for c, a in dest], F.lit(0).alias("dep"), F.lit(1).alias("arr"),
        *[F.lit(0).cast("int").alias(n) for _, n in origin_extra],
    )
    return F.explode(F.array(o, d)).alias("s")


def airport_traffic_summary(fact: DataFrame) -> DataFrame:
    sides = _sides(
        [("origin_iata", "iata"), ("origin_airport", "airport")],
        [("dest_iata", "iata"), ("dest_airport", "airport")],
    )
    return (
        fact.select(sides)
        .groupBy(F.col("s.iata").alias("iata"), F.col("s.airport").alias("airport"))
        .agg(F.sum("s.dep").cast("bigint").alias("departures"), F.sum("s.arr").cast("bigint").alias("arrivals"))
        .withColumn("total", F.col("departures") + F.col("arrivals"))
    )


def country_traffic_summary(fact: DataFrame) -> DataFrame:
    domestic = (F.col("origin_country") == F.col("dest_country")).cast("int")
    sides = _sides([("origin_country", "country")], [("dest_country", "country")], origin_extra=[(domestic, "dom")])
    return (
        fact.select(sides)
        .groupBy(F.col("s.country").alias("country"))
        .agg(
            F.sum("s.dep").cast("bigint").alias("departures"),
            F.sum("s.arr").cast("bigint").alias("arrivals"),
            F.sum("s.dom").cast("bigint").alias("domestic"),
        )
    )


def busiest_airport_per_country(fact: DataFrame) -> DataFrame:
    """Per origin country the airport with most takeoffs; ties go to the smaller code, then name.

    A min over (-count, code, name) structs, so no window holds a country's rows.
    """
    counts = count_by(fact, ["origin_country", "origin_iata", "origin_airport"])
    best = counts.groupBy("origin_country").agg(
        F.min(F.struct((-F.col(N)).alias("neg"), "origin_iata", "origin_airport")).alias("b")
    )
    return best.select(
        "origin_country", F.col("b.origin_iata").alias("origin_iata"),
        F.col("b.origin_airport").alias("origin_airport"), (-F.col("b.neg")).alias(N),
    )


def cheapest_airline_per_route(fact: DataFrame) -> DataFrame:
    """Per country pair the airline with the least mean price; ties go to the smaller airline text."""
    priced = (
        fact.where(F.col("price").isNotNull())
        .groupBy("origin_country", "dest_country", F.col("flight").alias("airline"))
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_priced"))
    )
    best = priced.groupBy("origin_country", "dest_country").agg(
        F.min(F.struct("avg_price", "airline", "n_priced")).alias("b")
    )
    return best.select("origin_country", "dest_country", "b.airline", "b.avg_price", "b.n_priced")


def airline_market_concentration(fact: DataFrame) -> DataFrame:
    """Per origin country: airlines flying from it, the leading airline and its share, and the
    Herfindahl index of airline shares (1 for a single airline, near 0 for many small ones)."""
    shares = airline_share_by_origin_country(fact)
    return shares.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("n_airlines"),
        F.sum(N).alias(N),
        F.min(F.struct((-F.col(N)).alias("neg"), "airline")).alias("_lead"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    ).select("origin_country", "n_airlines", N, F.col("_lead.airline").alias("top_airline"), "top_share", "hhi")


def city_pair_traffic(fact: DataFrame) -> DataFrame:
    return count_by(
        fact, ["origin_country", "origin_state", "origin_city", "dest_country", "dest_state", "dest_city"]
    )


def country_map_shares(fact: DataFrame) -> DataFrame:
    """Takeoffs per origin country with its share of all takeoffs and its dense rank (1 = most).

    The total is a scalar subquery over the per-country counts; the rank is a
    window over those counts, one row per country.
    """
    counts = departures_by_country(fact)
    total = counts.agg(F.sum(N)).scalar()
    return counts.select(
        "origin_country",
        N,
        (F.col(N) / total).alias("share"),
        F.dense_rank().over(Window.orderBy(F.desc(N))).cast("int").alias("dense_rank"),
    )


def destinations_per_airport(fact: DataFrame) -> DataFrame:
    return fact.groupBy("origin_iata", "origin_airport").agg(
        F.count_distinct("dest_iata").alias("n_dest_airports"),
        F.count_distinct("dest_country").alias("n_dest_countries"),
        _count(),
    )


def domestic_international_split(fact: DataFrame) -> DataFrame:
    dom = (F.col("origin_country") == F.col("dest_country")).cast("int")
    return fact.groupBy("origin_country").agg(
        F.sum(dom).cast("bigint").alias("n_domestic"),
        F.sum(1 - dom).cast("bigint").alias("n_international"),
        _count(),
    )


def median_price_by_country(fact: DataFrame) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest price) per destination country.

    ``percentile_disc`` keeps one counter per distinct price and group and merges
    them map-side, so a country with most of the rows is still spread over tasks.
    """
    return (
        fact.where(F.col("price").isNotNull())
        .groupBy("dest_country")
        .agg(
            F.count(F.lit(1)).alias("n_priced"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast("bigint").alias("median_price"),
        )
    )


def monthly_departures_by_country(fact_with_time: DataFrame) -> DataFrame:
    return count_by(fact_with_time, ["origin_country", utc_month(F.col("departed")).alias("month")])


def monthly_price_by_route(fact_with_time: DataFrame) -> DataFrame:
    """Price summary per country pair and UTC month of departure, for price trends over the year."""
    return price_summary(
        fact_with_time, ["origin_country", "dest_country", utc_month(F.col("departed")).alias("month")]
    )


def price_by_stops(fact: DataFrame) -> DataFrame:
    return price_summary(fact, ["stops"])


def route_direction_balance(fact: DataFrame) -> DataFrame:
    """Traffic both ways between two countries; domestic rows are left out."""
    oc, dc = F.col("origin_country"), F.col("dest_country")
    a = F.least(oc, dc)
    forward = (oc == a).cast("int")
    return (
        fact.where(oc != dc)
        .groupBy(a.alias("country_a"), F.greatest(oc, dc).alias("country_b"))
        .agg(F.sum(forward).cast("bigint").alias("a_to_b"), F.sum(1 - forward).cast("bigint").alias("b_to_a"))
    )


def stops_by_route(fact: DataFrame) -> DataFrame:
    return count_by(fact, ["origin_country", "dest_country", "stops"])


# The five dashboard answers in one pass: one grouping set per question.
DASHBOARD_QUESTIONS = (
    ("flights_between_countries", ("origin_country", "dest_country")),
    ("airline_popularity", ("airline",)),
    ("departures_by_airport", ("origin_iata", "origin_airport")),
    ("landings_and_prices_by_country", ("dest_country",)),
)


def origin_country_dashboard(fact: DataFrame, origin_countries: Sequence[str] | None = None) -> DataFrame:
    """All dashboard answers for the chosen origin countries, in one scan.

    Fact rows are first added up per combination of all keys, so only those
    sums are multiplied by the number of questions.

    One row per question and group: ``question`` names it, the key columns it
    does not use are null, and every row carries the count and price measures
    (questions 4 and 5 share the destination-country grouping).
    """
    picked = origin_filter(fact, origin_countries).withColumnRenamed("flight", "airline")
    key_cols = ["origin_country", "dest_country", "airline", "origin_iata", "origin_airport"]
    sets = [[F.col(c) for c in keys] for _, keys in DASHBOARD_QUESTIONS]
    price = F.col("price")
    parts = picked.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias(N), F.sum(price).cast("bigint").alias("total_price"), F.count(price).alias("_priced"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
    )
    grouped = parts.groupingSets(sets, *key_cols).agg(
        *[F.sum(c).alias(c) for c in (N, "total_price", "_priced")], F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.grouping_id().alias("_gid"),
    ).withColumn("avg_price", F.when(F.col("_priced") > 0, F.col("total_price").cast("double") / F.col("_priced")))
    # grouping_id sets one bit per key column left out, first key column highest.
    question = None
    for name, keys in DASHBOARD_QUESTIONS:
        gid = sum(1 << (len(key_cols) - 1 - i) for i, c in enumerate(key_cols) if c not in keys)
        cond = F.col("_gid") == gid
        question = F.when(cond, F.lit(name)) if question is None else question.when(cond, F.lit(name))
    return grouped.select(question.alias("question"), *key_cols, N, "total_price", "avg_price", "min_price", "max_price")
