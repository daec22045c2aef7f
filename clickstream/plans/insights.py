"""Jobs for the shop's planners and buyers over a folder holding ``shop_events.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstream.operators import capacity, products
from clickstream.plans.sessions import session_keys, timed_events
from clickstream.sources.tables import shop_events
from clickstream.workspace import new_work_dir


def price_before_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the product's price just before it, to see whether shoppers wait for price cuts."""
    return products.price_before_purchase(timed_events(spark, tables_dir))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten others that most of its buyers also bought, for recommendations."""
    return products.products_bought_together(shop_events(spark, tables_dir))


def peak_sessions_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at the same moment on each Seoul day, and when, to plan capacity."""
    return capacity.peak_sessions_by_day(session_keys(spark, tables_dir))


def users_in_any_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers for every range of Seoul days, from one saved sketch per day."""
    path = new_work_dir(spark, "daily_users")
    capacity.save_daily_users(timed_events(spark, tables_dir), path)
    return capacity.users_in_any_range(spark.read.schema(capacity.DAILY_USERS).parquet(path))
