"""Session jobs over the shop's event table: the sessionized rows, each step of
sessionizing on its own, and the weekly and per-session reports built on them.

Every job takes the session and a folder holding ``shop_events.parquet``, reads all rows
(repeats kept) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstream.functions.timecols import add_time_columns
from clickstream.operators import checks, reports, shop_reports
from clickstream.operators.sessionize import session_keys_only, sessionize
from clickstream.schema import SESSIONIZED_COLUMNS
from clickstream.sources.tables import shop_events

#: Thresholds compared by ``sessions_per_gap_job`` (seconds): around the 300 s rule, and wider.
GAP_THRESHOLDS = (60, 299, 300, 301, 1800, 21600)


def sessionized_events(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """All shop events with their 18 table columns: raw, times, sessions, local day."""
    return sessionize(shop_events(spark, tables_dir), gap_seconds=gap_seconds).select(*SESSIONIZED_COLUMNS)


def session_keys(spark: SparkSession, tables_dir: str, gap_seconds: int = 300, keep=()) -> DataFrame:
    """Session columns of every shop event on a narrow projection (user, times, day, ``keep``),
    for reports that show no raw payload: a much smaller shuffle than full rows."""
    return session_keys_only(shop_events(spark, tables_dir), gap_seconds=gap_seconds, keep=keep)


def timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shop events with their UTC instant, Seoul time and Seoul day."""
    return add_time_columns(shop_events(spark, tables_dir))


def sessionize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop event with its 18 table columns: raw fields, UTC instant, Seoul time,
    previous time, gap, new-session flag, sequence, session start, session id and Seoul day."""
    return sessionized_events(spark, tables_dir)


def _step(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return session_keys(spark, tables_dir).select("user_id", "event_time_kst", column)


def previous_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and the Seoul time of the user's previous event."""
    return _step(spark, tables_dir, "prev_event_time_kst")


def event_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and whole seconds since the user's previous event."""
    return _step(spark, tables_dir, "gap_seconds")


def session_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and 1 where the event starts a session (gap of 300 s or more)."""
    return _step(spark, tables_dir, "is_new_session")


def session_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and the 1-based number of its session within the user."""
    return _step(spark, tables_dir, "session_seq")


def session_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and the Seoul time its session started."""
    return _step(spark, tables_dir, "session_start_time_kst")


def session_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: user, Seoul time and the readable session id."""
    return _step(spark, tables_dir, "generated_session_id")


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four check columns of every published row: user, Seoul time, day and session id."""
    return session_keys(spark, tables_dir).select("user_id", "event_time_kst", "event_date_kst", "generated_session_id")


def to_local_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: the raw time text, its UTC instant and its Seoul wall clock."""
    return timed_events(spark, tables_dir).select("event_time", "event_time_utc", "event_time_kst")


def local_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: the raw time text and its Seoul day (15:00 UTC and later is the next day)."""
    return timed_events(spark, tables_dir).select("event_time", "event_date_kst")


def week_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Seoul day present in the events with the Monday that starts its week."""
    return checks.day_weeks(timed_events(spark, tables_dir))


def user_weeks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (week, user) pairs: the base of weekly active users."""
    return reports.user_weeks(timed_events(spark, tables_dir))


def weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly active users in ascending week order.  Users need no session columns, so
    this reads only the time and user columns."""
    return reports.weekly_active_users(timed_events(spark, tables_dir)).orderBy("week_start_kst")


def ordered_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly active users report, sorted by week as it is printed for readers."""
    return weekly_active_users_job(spark, tables_dir)


def session_starts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session id with its start time."""
    return reports.fresh_session_starts(session_keys(spark, tables_dir))


def weekly_sessions_job(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions per Seoul week in which they start, ascending."""
    starts = reports.fresh_session_starts(session_keys(spark, tables_dir, gap_seconds))
    return reports.weekly_sessions(starts).orderBy("week_start_kst")


def weekly_sessions_gap_21600_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sessions with a six-hour gap, where many sessions cross days and weeks."""
    return weekly_sessions_job(spark, tables_dir, gap_seconds=21600)


def weekly_activity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly active users and weekly sessions side by side, ascending by week."""
    sessions = session_keys(spark, tables_dir)
    return reports.weekly_activity(timed_events(spark, tables_dir), reports.fresh_session_starts(sessions))


def approx_weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly active users estimated with HyperLogLog++ (about 1 % standard error)."""
    return reports.approx_weekly_active_users(timed_events(spark, tables_dir)).orderBy("week_start_kst")


def approx_weekly_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sessions by start week, counted from the flags of their first rows."""
    return reports.approx_weekly_sessions(session_keys(spark, tables_dir)).orderBy("week_start_kst")


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: user, sequence, start, end, events, duration and days."""
    return reports.session_summary(session_keys(spark, tables_dir))


def boundary_crossing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions span more than one Seoul day or week."""
    return reports.boundary_crossing_sessions(session_keys(spark, tables_dir))


def sessions_per_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts for several inactivity thresholds around and beyond 300 s."""
    return reports.sessions_per_gap(session_keys(spark, tables_dir), GAP_THRESHOLDS)


def source_session_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source session id: rows, generated sessions and users it spans."""
    return reports.source_session_splits(session_keys(spark, tables_dir, keep=("user_session",)))


def affected_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted Seoul days a load of every event would replace."""
    return checks.affected_partitions(timed_events(spark, tables_dir))


def partition_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per Seoul day, ascending: the table's completeness check."""
    return checks.partition_row_counts(timed_events(spark, tables_dir))


def null_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lacking a time, a parseable time or a user."""
    return checks.null_key_audit(shop_events(spark, tables_dir))


def duplicate_event_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows, which loads keep on purpose."""
    return checks.duplicate_event_audit(shop_events(spark, tables_dir))


def batch_day_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery file and Seoul day, and whether another file shares the day."""
    return checks.batch_day_coverage(timed_events(spark, tables_dir))


def _sessions_of_first_users(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    events = checks.rows_of_first_users(shop_events(spark, tables_dir), n)
    return sessionize(events).select(*SESSIONIZED_COLUMNS)


def first_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows by user and Seoul time with day and session id."""
    events = checks.rows_of_first_users(shop_events(spark, tables_dir), 20)
    return checks.first_events(session_keys_only(events), 20)


def session_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 rows in session order with gap, flag, sequence and id."""
    return checks.session_preview(_sessions_of_first_users(spark, tables_dir, 50), 50)


def stage_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 rows by Seoul time: raw time, Seoul time, day and user."""
    return checks.stage_preview(timed_events(spark, tables_dir))


def weekly_category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per Seoul week for every level of the category tree."""
    return shop_reports.weekly_category_sales(timed_events(spark, tables_dir))


def weekly_purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul start week, how many sessions view, fill a cart, buy or leave a filled cart behind."""
    return shop_reports.weekly_purchase_funnel(session_keys(spark, tables_dir, keep=("event_type",)))


def weekly_user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first-activity week are active in it and in every later week."""
    return shop_reports.weekly_user_retention(timed_events(spark, tables_dir))


def top_users_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest users of each week and their share of the week's rows."""
    return reports.top_users_by_week(timed_events(spark, tables_dir))


def late_rows_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file, rows that belong to an earlier month than the file's own."""
    return reports.late_rows_by_file(timed_events(spark, tables_dir))


def session_size_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per start week in size bands."""
    return reports.session_size_histogram(session_keys(spark, tables_dir))


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null users per Seoul day, ascending: the daily companion of the weekly report."""
    return reports.daily_active_users(timed_events(spark, tables_dir)).orderBy("event_date_kst")


def session_duration_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul start week: sessions and the approximate median and 90th percentile duration."""
    return reports.session_duration_percentiles(session_keys(spark, tables_dir)).orderBy("week_start_kst")


def exact_duration_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul start week: sessions and their exact 50th, 90th and 99th percentile duration, for figures that must not vary between runs."""
    return reports.exact_duration_percentiles(session_keys(spark, tables_dir)).orderBy("week_start_kst")
