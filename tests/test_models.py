"""Price model quality (in-sample bar and held-out check), forecast arithmetic and fare flags."""

import pandas as pd
from pyspark.sql import functions as F

from routelake.operators import forecast, model, outliers
from routelake.plans import dashboard, modeling

MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY price)"


def _baseline_mae(rows, median):
    return rows.agg(F.avg(F.abs(F.col("price") - F.lit(median)))).first()[0]


def test_price_model_beats_median_by_10_percent(spark, sf001):
    training = model.training_rows(dashboard.fact_rows(spark, sf001)).cache()
    predictions = modeling.price_model(spark, sf001)
    assert predictions.count() == training.select(*model.FEATURES).distinct().count()
    assert predictions.where(F.isnan("predicted_price") | F.col("predicted_price").isNull()).count() == 0
    median = training.agg(F.expr(MEDIAN)).first()[0]
    assert model.mean_absolute_error(training, predictions) <= 0.9 * _baseline_mae(training, median)


def test_price_model_held_out(spark, sf001):
    """Fitted on 80% of flights, the model predicts the other 20% about as well as their median.

    Fares follow the airport pair, which the model's features (countries,
    airline, stops) do not carry, so out of sample it can only stay close to
    the median; shrinking small groups toward their parents keeps it there.
    """
    training = model.training_rows(dashboard.fact_rows(spark, sf001))
    train, test = training.randomSplit([0.8, 0.2], seed=7)
    fitted = model.fit_predict(train.cache())
    median = train.agg(F.expr(MEDIAN)).first()[0]
    # Held-out combinations never seen in training fall back to the overall median.
    scored = test.join(fitted, list(model.FEATURES), "left").fillna({"predicted_price": float(median)})
    mae = scored.agg(F.avg(F.abs(F.col("price") - F.col("predicted_price")))).first()[0]
    assert mae <= 1.03 * _baseline_mae(test, median)


def test_forecast_matches_least_squares(spark):
    # Invented monthly counts: one pair with a trend, one pair seen in two months only.
    rows = [("A", "B", f"2024-{m:02d}-01", 10 + 2 * m) for m in range(1, 13)] + [
        ("A", "C", "2024-03-01", 5), ("A", "C", "2024-12-01", 7)]
    monthly = spark.createDataFrame(rows, "origin_country string, dest_country string, month string, n_flights bigint")
    monthly = monthly.withColumn("month", F.to_date("month"))
    got = {(r.origin_country, r.dest_country): r for r in forecast.forecast_next_month(monthly).collect()}
    import numpy as np
    for pair, series in {("A", "B"): [10 + 2 * m for m in range(1, 13)],
                         ("A", "C"): [0, 0, 5, 0, 0, 0, 0, 0, 0, 0, 0, 7]}.items():
        slope, intercept = np.polyfit(np.arange(12), np.array(series, dtype=float), 1)
        assert abs(got[pair].forecast_flights - max(intercept + slope * 12, 0)) < 1e-9
        assert str(got[pair].forecast_month) == "2025-01-01"
    assert got[("A", "C")].months_with_flights == 2 and got[("A", "C")].last_month_flights == 7


def test_outlier_flags(spark):
    # Invented fares: a route with typical fares, one zero and one hundred-fold fare.
    base = [("X", "AAA", "BBB", "P", "Q", 0, 100 + i, None) for i in range(30)]
    odd = [("X", "AAA", "BBB", "P", "Q", 0, 0, None), ("X", "AAA", "BBB", "P", "Q", 0, 11500, None)]
    fact = spark.createDataFrame(
        base + odd,
        "flight string, origin_iata string, dest_iata string, origin_country string, dest_country string, "
        "stops bigint, price bigint, departed timestamp",
    )
    flagged = {(r.price, r.reason) for r in outliers.price_outlier_flags(fact).collect()}
    assert flagged == {(0, "zero_or_negative"), (11500, "far_above_usual")}


def test_forecast_job_runs(spark, sf001):
    out = modeling.route_volume_forecast(spark, sf001).toPandas()
    assert len(out) > 0 and (out["forecast_flights"] >= 0).all()
    assert isinstance(out, pd.DataFrame)


def test_forecast_uses_the_whole_history(spark):
    """A pair last flown two years before the last month still gets a forecast."""
    rows = [("A", "B", "2022-01-01", 4), ("A", "C", "2023-12-01", 9)]
    monthly = spark.createDataFrame(rows, "origin_country string, dest_country string, month string, n_flights bigint")
    out = forecast.forecast_next_month(monthly.withColumn("month", F.to_date("month"))).collect()
    assert {(r.dest_country, r.months_with_flights) for r in out} == {("B", 1), ("C", 1)}
    single = monthly.where("dest_country = 'C'").withColumn("month", F.to_date("month"))
    assert forecast.forecast_next_month(single).first().forecast_flights == 9


def test_usual_fare_changes_evenly_with_the_number_of_fares(spark):
    """One more fare on a route, made up for the test, barely moves its usual fare."""
    schema = "flight string, origin_iata string, dest_iata string, origin_country string, dest_country string, stops bigint, price bigint, departed timestamp"
    far = [("X", "CCC", "DDD", "P", "Q", 0, 5000, None)] * 200
    usual = []
    for n in (19, 20, 21):
        route = [("X", "AAA", "BBB", "P", "Q", 0, 100, None)] * n + [("X", "AAA", "BBB", "P", "Q", 0, 0, None)]
        flagged = outliers.price_outlier_flags(spark.createDataFrame(far + route, schema)).where("price = 0")
        usual.append(flagged.first().usual_price)
    assert abs(usual[0] - usual[1]) < 0.1 * usual[0] and abs(usual[1] - usual[2]) < 0.1 * usual[1]


def test_only_flagged_fares_are_joined_to_the_flights(spark, capsys):
    """Made-up fares on more routes than may be broadcast: the flights are not shuffled to meet them."""
    schema = "flight string, origin_iata string, dest_iata string, origin_country string, dest_country string, stops bigint, price bigint, departed timestamp"
    rows = [("X", f"A{n}", "BBB", "P", "Q", 0, 100 + n, None) for n in range(300)] + [("Y", "A7", "BBB", "P", "Q", 0, 0, None)] * 2
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # only broadcasts that the job asks for
    try:
        flagged = outliers.price_outlier_flags(spark.createDataFrame(rows, schema), broadcast_bytes=2000)
        assert [(r.flight, r.price, r.reason) for r in flagged.collect()] == [("Y", 0, "zero_or_negative")] * 2
        flagged.explain()
    finally:
        spark.conf.set(threshold, before)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
