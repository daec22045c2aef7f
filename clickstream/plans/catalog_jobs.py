"""Catalog jobs: publish the shop events, register the folder as a table, and read through it.

A session has one table of a given name, so each job points the name at its own freshly
published folder.  Results read through the table are checkpointed before they are
returned, so a later re-registration of the name cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.operators import checks, reports
from clickstream.plans.loads import OCTOBER_FILE, SEPTEMBER_FILE, load_events
from clickstream.sinks import catalog
from clickstream.sources.tables import shop_events
from clickstream.workspace import materialize, new_work_dir


def _published(spark: SparkSession, tables_dir: str, label: str) -> str:
    root = new_work_dir(spark, label)
    load_events(shop_events(spark, tables_dir), root)
    return root


def _registered(spark: SparkSession, tables_dir: str, label: str, name: str = catalog.DEFAULT_TABLE) -> str:
    root = _published(spark, tables_dir, label)
    catalog.reregister_table(spark, root, name)
    return root


def external_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the registered table: name, type and whether it is the partition column."""
    root = _published(spark, tables_dir, "external_table")
    catalog.drop_table(spark)
    catalog.register_table(spark, root)
    catalog.register_table(spark, root)
    return catalog.table_columns(spark)


def show_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered Seoul days of the table, as ``event_date_kst=<day>``."""
    _registered(spark, tables_dir, "show_partitions")
    return catalog.show_partitions(spark)


def register_and_inspect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day read through the freshly registered table."""
    _registered(spark, tables_dir, "register")
    return materialize(checks.partition_row_counts(spark.table(catalog.DEFAULT_TABLE)))


def reregister_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day read through the table after it was dropped and registered again."""
    root = _registered(spark, tables_dir, "reregister")
    catalog.drop_table(spark)
    catalog.register_table(spark, root)
    catalog.recover_partitions(spark)
    return materialize(checks.partition_row_counts(spark.table(catalog.DEFAULT_TABLE)))


def recover_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day through the table after a later load added days and partitions were recovered."""
    root = new_work_dir(spark, "recover")
    events = shop_events(spark, tables_dir)
    load_events(events.where(F.col("source_file") == SEPTEMBER_FILE), root, "month_2024_09")
    catalog.reregister_table(spark, root)
    load_events(events.where(F.col("source_file") == OCTOBER_FILE), root, "month_2024_10")
    catalog.recover_partitions(spark)
    return materialize(checks.partition_row_counts(spark.table(catalog.DEFAULT_TABLE)))


def catalog_weekly_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly users and sessions read only through the registered table."""
    _registered(spark, tables_dir, "catalog_reports")
    table = spark.table(catalog.DEFAULT_TABLE)
    return materialize(reports.weekly_activity(table, reports.session_starts(table)))
