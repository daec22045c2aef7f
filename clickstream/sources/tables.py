"""Readers for the Parquet tables a deployment is given, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop events as delivered in the monthly files, with the file each row came from."""
    return read_named_table(spark, tables_dir, "shop_events")


def event_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of daily CSV deliveries: (file_name, line_no, line)."""
    return read_named_table(spark, tables_dir, "event_csv_lines")


def redelivered_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of daily CSV files that the shop delivered again to correct earlier days: (file_name, line_no, line)."""
    return read_named_table(spark, tables_dir, "redelivered_csv_lines")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator's log of load requests."""
    return read_named_table(spark, tables_dir, "load_runs")
