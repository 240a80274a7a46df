"""Next month's flights per country pair from a least-squares trend over all months.

Monthly counts come from one group-by. Months without flights count as zero
without materialising a calendar grid: the regression sums over the months
are closed forms in the month index, and only months with flights add to the
sums of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.functions.timeparts import utc_month


def monthly_pair_counts(fact_with_time: DataFrame) -> DataFrame:
    return (
        fact_with_time.where(F.col("departed").isNotNull())
        .groupBy("origin_country", "dest_country", utc_month(F.col("departed")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )


def forecast_next_month(monthly: DataFrame) -> DataFrame:
    """Per country pair: the trend fitted to every month from the first to the last one with any
    flight, and its value one month later, never below zero."""
    first_month, last_month = monthly.agg(F.min("month"), F.max("month")).first()
    if last_month is None:
        return monthly.sparkSession.createDataFrame(
            [], "origin_country string, dest_country string, forecast_month date, months_with_flights bigint, "
            "last_month_flights bigint, avg_monthly_flights double, trend_per_month double, forecast_flights double"
        )
    end = F.lit(last_month).cast("date")
    window = 12 * (last_month.year - first_month.year) + last_month.month - first_month.month + 1
    counted = monthly.withColumn("t", F.months_between(F.col("month"), F.lit(first_month).cast("date")).cast("int"))
    n = float(window)
    sum_t = window * (window - 1) / 2.0
    sum_tt = (window - 1) * window * (2 * window - 1) / 6.0
    sums = counted.groupBy("origin_country", "dest_country").agg(
        F.sum("n_flights").cast("double").alias("sy"),
        F.sum(F.col("t") * F.col("n_flights")).cast("double").alias("sty"),
        F.count(F.lit(1)).alias("months_with_flights"),
        F.coalesce(F.sum(F.when(F.col("month") == end, F.col("n_flights"))), F.lit(0)).cast("bigint").alias("last_month_flights"),
    )
    spread = n * sum_tt - sum_t * sum_t  # 0 for a single month, which has no trend
    slope = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(spread) if spread else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sum_t)) / F.lit(n)
    return sums.select(
        "origin_country",
        "dest_country",
        F.add_months(end, 1).alias("forecast_month"),
        "months_with_flights",
        "last_month_flights",
        (F.col("sy") / F.lit(n)).alias("avg_monthly_flights"),
        slope.alias("trend_per_month"),
        F.greatest(intercept + slope * F.lit(float(window)), F.lit(0.0)).alias("forecast_flights"),
    )
