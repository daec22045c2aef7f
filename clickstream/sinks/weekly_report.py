"""The weekly activity report, saved beside a published table and kept up to date load by load.

The report has one folder per week.  A load can change the weeks of the days it replaced, and weeks in which a
session started that has, or had, rows on those days.  Only these weeks are computed anew and written; the others keep their
files.  Reads are pruned to the days of those weeks, and to rows whose session starts in them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.timecols import week_start
from clickstream.operators import reports
from clickstream.schema import DAY_COLUMN
from clickstream.sinks.publish import PublishResult, backup_rows, read_published

WEEK = "week_start_kst"
REPORT = f"wau_by_user_id BIGINT, wau_by_generated_session_id BIGINT, {WEEK} DATE"


def read_weekly_report(spark: SparkSession, path: str) -> DataFrame:
    """The saved report: users and sessions of every week with a stored row or a session start."""
    # A week that lost all of these has a row without counts.
    return spark.read.schema(REPORT).parquet(path).where("wau_by_user_id IS NOT NULL").select(WEEK, "wau_by_user_id", "wau_by_generated_session_id")


def _save_weeks(report: DataFrame, path: str) -> None:
    report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WEEK).parquet(path)


def save_weekly_report(spark: SparkSession, root: str, path: str) -> None:
    """Compute the report of the whole table at ``root`` and save it."""
    table = read_published(spark, root)
    _save_weeks(reports.weekly_activity(table, reports.session_starts(table)), path)


def weekly_activity_of(table: DataFrame, weeks: Collection[dt.date]) -> DataFrame:
    """The report for the given weeks only."""
    days = [str(week + dt.timedelta(days=k)) for week in weeks for k in range(7)]
    starts = F.lit(False)
    for week in weeks:
        starts |= (F.col("session_start_time_kst") >= F.lit(week).cast("timestamp_ntz")) & (F.col("session_start_time_kst") < F.lit(week + dt.timedelta(days=7)).cast("timestamp_ntz"))
    started = table.where((F.col(DAY_COLUMN) >= min(days)) & starts)  # rows of a session never lie before its start
    return reports.weekly_activity(table.where(F.col(DAY_COLUMN).isin(days)), reports.session_starts(started))


def changed_weeks(spark: SparkSession, root: str, load: PublishResult) -> list[dt.date]:
    """Weeks whose counts the load can have changed, from the rows it replaced and those it wrote."""
    written = read_published(spark, root).where(F.col(DAY_COLUMN).isin(load.partitions))
    rows = written.select(DAY_COLUMN, "session_start_time_kst").union(backup_rows(spark, root, load.run_id).select(DAY_COLUMN, "session_start_time_kst"))
    weeks = rows.select(F.explode(F.array(week_start(DAY_COLUMN), week_start("session_start_time_kst"))).alias(WEEK)).distinct()
    return sorted(r[WEEK] for r in weeks.where(F.col(WEEK).isNotNull()).collect())


def refresh_weekly_report(spark: SparkSession, root: str, path: str, load: PublishResult) -> list[dt.date]:
    """Bring the report up to date after a load; returns the weeks that were computed anew."""
    weeks = changed_weeks(spark, root, load)
    anew = weekly_activity_of(read_published(spark, root), weeks)
    every = spark.createDataFrame([(w,) for w in weeks], f"{WEEK} DATE")
    _save_weeks(every.join(anew, WEEK, "left"), path)
    return weeks
