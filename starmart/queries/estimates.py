"""Estimates and forecasts. These have no exact SQL equivalent; tests measure their error instead."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import estimates, forecasts
from starmart.queries.scenario import LAST_RUN
from starmart.sources.source import ParquetSource

FIRST_FULL_YEAR = 2019


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and product counts per category, by month and by year."""
    return estimates.estimate_distinct_counts(ParquetSource(spark, folder))


def approx_order_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of order value and shipping time per year and ship method."""
    return estimates.estimate_order_percentiles(ParquetSource(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return products and customers on at least 1% of a year's lines, with estimated counts."""
    return estimates.find_heavy_hitters(ParquetSource(spark, folder), least_share=0.01)


def predict_days_to_ship(spark: SparkSession, folder: str) -> DataFrame:
    """Train on prior years to predict shipping time for this year's orders and those missing it."""
    return forecasts.predict_shipping_days(ParquetSource(spark, folder), LAST_RUN.year)


def forecast_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast this year's monthly orders per category from prior years, alongside the actuals."""
    training_years = range(FIRST_FULL_YEAR, LAST_RUN.year)
    return forecasts.forecast_orders(ParquetSource(spark, folder), training_years)
