"""Modelling jobs: the price model, the monthly route forecast and fare outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import forecast, model, outliers
from routelake.plans.dashboard import fact_rows


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.fit_predict(model.training_rows(fact_rows(spark, tables_dir)))


def route_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_next_month(forecast.monthly_pair_counts(fact_rows(spark, tables_dir, with_time=True)))


def price_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.price_outlier_flags(fact_rows(spark, tables_dir, with_time=True))
