"""Independent SQL (DuckDB dialect) stating the tables some loads leave, for tests.

A run sessionizes its own batch and replaces the days present in it, so a table built by
the September file's run followed by the October file's run holds the October rows on
October's days and the September rows on every other day.
"""

from clickstream.plans.csv_sql import CSV_FIELDS_WITH
from clickstream.plans.sessions_sql import SESSIONIZE_SQL, sessionized_ctes

_TABLE_COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, "
    "event_time_utc, event_time_kst, prev_event_time_kst, gap_seconds, is_new_session, session_seq, "
    "session_start_time_kst, generated_session_id, event_date_kst"
)

# CTEs: the September file's rows sessionized alone (sep_sessionized), the October file's
# rows sessionized alone (oct_sessionized), and the table after loading them in that order.
_MONTHS_WITH = (
    "WITH sep_rows AS (SELECT * FROM shop_events WHERE source_file = 'events_2024_09.csv'),\n"
    "oct_rows AS (SELECT * FROM shop_events WHERE source_file = 'events_2024_10.csv'),\n"
    + sessionized_ctes("sep_rows", 300, "sep_")
    + ",\n"
    + sessionized_ctes("oct_rows", 300, "oct_")
    + f""",
month_table AS (
  SELECT {_TABLE_COLUMNS} FROM oct_sessionized
  UNION ALL
  SELECT {_TABLE_COLUMNS} FROM sep_sessionized
  WHERE event_date_kst NOT IN (SELECT event_date_kst FROM oct_sessionized)
)
"""
)

LOAD_EVENTS_SQL = SESSIONIZE_SQL
TABLE_SCAN_SQL = SESSIONIZE_SQL
PARQUET_SINK_SQL = SESSIONIZE_SQL
RELOAD_SAME_BATCH_SQL = SESSIONIZE_SQL

STAGE_BATCH_SQL = _MONTHS_WITH + f"SELECT {_TABLE_COLUMNS} FROM sep_sessionized"
REPLACE_PARTITIONS_SQL = _MONTHS_WITH + f"SELECT {_TABLE_COLUMNS} FROM month_table"
INCREMENTAL_FILE_LOADS_SQL = REPLACE_PARTITIONS_SQL
BACKUP_PARTITIONS_SQL = _MONTHS_WITH + f"""
SELECT {_TABLE_COLUMNS} FROM sep_sessionized
WHERE event_date_kst IN (SELECT event_date_kst FROM oct_sessionized)"""

SEAM_LOSS_BY_DAY_SQL = _MONTHS_WITH + """,
joint AS (SELECT event_date_kst, count(*) AS n FROM
          (SELECT event_date_kst FROM sep_sessionized UNION ALL SELECT event_date_kst FROM oct_sessionized)
          GROUP BY 1),
split AS (SELECT event_date_kst, count(*) AS n FROM month_table GROUP BY 1)
SELECT j.event_date_kst, CAST(j.n AS BIGINT) AS joint_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS split_rows,
       CAST(j.n - coalesce(s.n, 0) AS BIGINT) AS lost_rows
FROM joint j LEFT JOIN split s USING (event_date_kst) ORDER BY 1"""

# CTEs: the typed rows of delivered CSV files in the table {lines} (typed), and those of the files in which every
# row has a time (accepted_rows).
_ACCEPTED_CTES = """,
accepted_rows AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM typed WHERE file_name IN (SELECT file_name FROM typed GROUP BY 1 HAVING count(*) = count(event_time_utc))),
"""

LOAD_ACCEPTED_CSV_FILES_SQL = (
    CSV_FIELDS_WITH + _ACCEPTED_CTES + sessionized_ctes("accepted_rows") + f"SELECT {_TABLE_COLUMNS} FROM sessionized"
)

# All files or none: one row without a time rejects the whole batch.
LOAD_CSV_FILES_SQL = LOAD_ACCEPTED_CSV_FILES_SQL + " WHERE (SELECT count(*) = count(event_time_utc) FROM typed)"

# CTEs: all shop events sessionized (old_sessionized), and the accepted redelivered rows alone (new_sessionized).
_REDELIVERED_WITH = (
    CSV_FIELDS_WITH.replace("event_csv_lines", "redelivered_csv_lines")
    + _ACCEPTED_CTES
    + sessionized_ctes("shop_events", 300, "old_")
    + ",\n"
    + sessionized_ctes("accepted_rows", 300, "new_")
)

LOAD_REDELIVERED_FILES_SQL = _REDELIVERED_WITH + f"""
SELECT {_TABLE_COLUMNS} FROM new_sessionized
UNION ALL
SELECT {_TABLE_COLUMNS} FROM old_sessionized
WHERE event_date_kst NOT IN (SELECT event_date_kst FROM new_sessionized)"""

# CTEs: the table that the redelivered files leave (corrected), and all of its rows sessionized together (sessionized).
_CORRECTED_WITH = _REDELIVERED_WITH + f""",
corrected AS (
  SELECT {_TABLE_COLUMNS} FROM new_sessionized
  UNION ALL
  SELECT {_TABLE_COLUMNS} FROM old_sessionized
  WHERE event_date_kst NOT IN (SELECT event_date_kst FROM new_sessionized)),
stored_events AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM corrected),
""" + sessionized_ctes("stored_events", 300, "all_")

REBUILD_SESSIONS_SQL = _CORRECTED_WITH + f"SELECT {_TABLE_COLUMNS} FROM all_sessionized"

REFRESH_WEEKLY_REPORTS_SQL = _CORRECTED_WITH + """,
counted AS (
  SELECT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst, user_id, NULL AS session
  FROM corrected
  UNION ALL
  SELECT CAST(date_trunc('week', session_start_time_kst) AS DATE), NULL, generated_session_id FROM corrected)
SELECT week_start_kst, count(DISTINCT user_id) AS wau_by_user_id, count(DISTINCT session) AS wau_by_generated_session_id
FROM counted GROUP BY 1"""

_EVENT_COLUMNS = (
    "event_date_kst, event_time_utc, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
)

REDELIVERY_DIFFERENCES_SQL = _REDELIVERED_WITH + f""",
sides AS (
  SELECT {_EVENT_COLUMNS}, 1 AS stored_copy, 0 AS new_copy FROM old_sessionized
  WHERE event_date_kst IN (SELECT event_date_kst FROM new_sessionized)
  UNION ALL
  SELECT {_EVENT_COLUMNS}, 0, 1 FROM new_sessionized)
SELECT {_EVENT_COLUMNS}, CAST(sum(stored_copy) AS BIGINT) AS stored_copies, CAST(sum(new_copy) AS BIGINT) AS new_copies
FROM sides GROUP BY {_EVENT_COLUMNS} HAVING sum(stored_copy) <> sum(new_copy)"""

# Rows per day of the table left by the September run followed by the October run.
RECOVER_PARTITIONS_SQL = _MONTHS_WITH + """
SELECT event_date_kst, CAST(count(*) AS BIGINT) AS row_count FROM month_table GROUP BY 1 ORDER BY 1"""
