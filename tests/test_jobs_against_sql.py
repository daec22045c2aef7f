"""Every job with an SQL statement of its result returns the same rows as DuckDB over the same tables."""

import pytest

from clickstream.plans import catalog_jobs, csv_files, csv_sql, insights, insights_sql, loads, loads_sql, sessions, sessions_sql
from tests import duck_compare as compare

PAIRS = {
    "sessionize": (sessions.sessionize_job, sessions_sql.SESSIONIZE_SQL),
    "previous_event": (sessions.previous_event_job, sessions_sql.PREVIOUS_EVENT_SQL),
    "event_gap": (sessions.event_gap_job, sessions_sql.EVENT_GAP_SQL),
    "session_flag": (sessions.session_flag_job, sessions_sql.SESSION_FLAG_SQL),
    "session_sequence": (sessions.session_sequence_job, sessions_sql.SESSION_SEQUENCE_SQL),
    "session_start": (sessions.session_start_job, sessions_sql.SESSION_START_SQL),
    "session_id": (sessions.session_id_job, sessions_sql.SESSION_ID_SQL),
    "project_columns": (sessions.project_columns_job, sessions_sql.PROJECT_COLUMNS_SQL),
    "to_local_time": (sessions.to_local_time_job, sessions_sql.TO_LOCAL_TIME_SQL),
    "local_date": (sessions.local_date_job, sessions_sql.LOCAL_DATE_SQL),
    "week_start": (sessions.week_start_job, sessions_sql.WEEK_START_SQL),
    "user_weeks": (sessions.user_weeks_job, sessions_sql.USER_WEEKS_SQL),
    "weekly_active_users": (sessions.weekly_active_users_job, sessions_sql.WEEKLY_ACTIVE_USERS_SQL),
    "session_starts": (sessions.session_starts_job, sessions_sql.SESSION_STARTS_SQL),
    "weekly_sessions": (sessions.weekly_sessions_job, sessions_sql.WEEKLY_SESSIONS_SQL),
    "weekly_sessions_gap_21600": (sessions.weekly_sessions_gap_21600_job, sessions_sql.WEEKLY_SESSIONS_GAP_21600_SQL),
    "weekly_activity_report": (sessions.weekly_activity_report_job, sessions_sql.WEEKLY_ACTIVITY_REPORT_SQL),
    "session_summary": (sessions.session_summary_job, sessions_sql.SESSION_SUMMARY_SQL),
    "boundary_crossing_sessions": (sessions.boundary_crossing_sessions_job, sessions_sql.BOUNDARY_CROSSING_SESSIONS_SQL),
    "sessions_per_gap": (sessions.sessions_per_gap_job, sessions_sql.SESSIONS_PER_GAP_SQL),
    "source_session_splits": (sessions.source_session_splits_job, sessions_sql.SOURCE_SESSION_SPLITS_SQL),
    "affected_partitions": (sessions.affected_partitions_job, sessions_sql.AFFECTED_PARTITIONS_SQL),
    "partition_row_counts": (sessions.partition_row_counts_job, sessions_sql.PARTITION_ROW_COUNTS_SQL),
    "null_key_audit": (sessions.null_key_audit_job, sessions_sql.NULL_KEY_AUDIT_SQL),
    "duplicate_event_audit": (sessions.duplicate_event_audit_job, sessions_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "batch_day_coverage": (sessions.batch_day_coverage_job, sessions_sql.BATCH_DAY_COVERAGE_SQL),
    "first_events": (sessions.first_events_job, sessions_sql.FIRST_EVENTS_SQL),
    "session_preview": (sessions.session_preview_job, sessions_sql.SESSION_PREVIEW_SQL),
    "stage_preview": (sessions.stage_preview_job, sessions_sql.STAGE_PREVIEW_SQL),
    "csv_scan": (csv_files.csv_scan_job, csv_sql.CSV_SCAN_SQL),
    "parse_event_time": (csv_files.parse_event_time_job, csv_sql.PARSE_EVENT_TIME_SQL),
    "validate_batch": (csv_files.validate_batch_job, csv_sql.VALIDATE_BATCH_SQL),
    "csv_line_audit": (csv_files.csv_line_audit_job, csv_sql.CSV_LINE_AUDIT_SQL),
    "load_events": (loads.load_events_job, loads_sql.LOAD_EVENTS_SQL),
    "parquet_sink": (loads.parquet_sink_job, loads_sql.PARQUET_SINK_SQL),
    "stage_batch": (loads.stage_batch_job, loads_sql.STAGE_BATCH_SQL),
    "replace_partitions": (loads.replace_partitions_job, loads_sql.REPLACE_PARTITIONS_SQL),
    "backup_partitions": (loads.backup_partitions_job, loads_sql.BACKUP_PARTITIONS_SQL),
    "reload_same_batch": (loads.reload_same_batch_job, loads_sql.RELOAD_SAME_BATCH_SQL),
    "incremental_file_loads": (loads.incremental_file_loads_job, loads_sql.INCREMENTAL_FILE_LOADS_SQL),
    "seam_loss_by_day": (loads.seam_loss_by_day_job, loads_sql.SEAM_LOSS_BY_DAY_SQL),
    "show_partitions": (catalog_jobs.show_partitions_job, sessions_sql.SHOW_PARTITIONS_SQL),
    "register_and_inspect": (catalog_jobs.register_and_inspect_job, sessions_sql.PARTITION_ROW_COUNTS_SQL),
    "reregister_table": (catalog_jobs.reregister_table_job, sessions_sql.PARTITION_ROW_COUNTS_SQL),
    "recover_partitions": (catalog_jobs.recover_partitions_job, loads_sql.RECOVER_PARTITIONS_SQL),
    "catalog_weekly_reports": (catalog_jobs.catalog_weekly_reports_job, sessions_sql.WEEKLY_ACTIVITY_REPORT_SQL),
    "top_users_by_week": (sessions.top_users_by_week_job, sessions_sql.TOP_USERS_BY_WEEK_SQL),
    "late_rows_by_file": (sessions.late_rows_by_file_job, sessions_sql.LATE_ROWS_BY_FILE_SQL),
    "session_size_histogram": (sessions.session_size_histogram_job, sessions_sql.SESSION_SIZE_HISTOGRAM_SQL),
    "daily_active_users": (sessions.daily_active_users_job, sessions_sql.DAILY_ACTIVE_USERS_SQL),
    "exact_duration_percentiles": (sessions.exact_duration_percentiles_job, sessions_sql.EXACT_DURATION_PERCENTILES_SQL),
    "weekly_category_sales": (sessions.weekly_category_sales_job, sessions_sql.WEEKLY_CATEGORY_SALES_SQL),
    "weekly_purchase_funnel": (sessions.weekly_purchase_funnel_job, sessions_sql.WEEKLY_PURCHASE_FUNNEL_SQL),
    "weekly_user_retention": (sessions.weekly_user_retention_job, sessions_sql.WEEKLY_USER_RETENTION_SQL),
    "load_csv_files": (loads.load_csv_files_job, loads_sql.LOAD_CSV_FILES_SQL),
    "load_accepted_csv_files": (loads.load_accepted_csv_files_job, loads_sql.LOAD_ACCEPTED_CSV_FILES_SQL),
    "load_redelivered_files": (loads.load_redelivered_files_job, loads_sql.LOAD_REDELIVERED_FILES_SQL),
    "redelivery_differences": (loads.redelivery_differences_job, loads_sql.REDELIVERY_DIFFERENCES_SQL),
    "rebuild_sessions": (loads.rebuild_sessions_job, loads_sql.REBUILD_SESSIONS_SQL),
    "refresh_weekly_reports": (loads.refresh_weekly_reports_job, loads_sql.REFRESH_WEEKLY_REPORTS_SQL),
    "price_before_purchase": (insights.price_before_purchase_job, insights_sql.PRICE_BEFORE_PURCHASE_SQL),
    "products_bought_together": (insights.products_bought_together_job, insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "peak_sessions_by_day": (insights.peak_sessions_by_day_job, insights_sql.PEAK_SESSIONS_BY_DAY_SQL),
}

# The full list on the smallest scale; the session queries also on the odd copy (nulls, repeats).
CASES = [("sf0.001", n) for n in PAIRS] + [
    ("odd", n) for n in ("sessionize", "weekly_sessions", "weekly_activity_report", "session_summary",
                         "sessions_per_gap", "csv_line_audit", "validate_batch", "replace_partitions",
                         "top_users_by_week", "late_rows_by_file", "session_size_histogram", "weekly_category_sales",
                         "weekly_purchase_funnel", "weekly_user_retention", "load_redelivered_files",
                         "redelivery_differences", "rebuild_sessions", "refresh_weekly_reports", "price_before_purchase",
                         "products_bought_together", "peak_sessions_by_day", "exact_duration_percentiles")
]


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    return {}


@pytest.mark.parametrize("folder,name", CASES)
def test_job_matches_sql(spark, data_root, duck_by_folder, folder, name):
    tables = data_root / folder
    con = duck_by_folder.setdefault(folder, compare.duck(tables))
    job, sql = PAIRS[name]
    ok, msg = compare.same_bag(compare.spark_rows(job(spark, str(tables))), compare.duck_rows(con, sql))
    assert ok, msg


def test_ordered_reports_come_sorted(spark, data_root):
    weeks = [r[0] for r in sessions.ordered_report_job(spark, str(data_root / "sf0.001")).collect()]
    assert weeks == sorted(weeks)
    days = [r[0] for r in sessions.partition_row_counts_job(spark, str(data_root / "sf0.001")).collect()]
    assert days == sorted(days)
