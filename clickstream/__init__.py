"""Clickstream sessions on Spark.

Reads raw shop event logs, converts their UTC times to a local calendar (Seoul time by
default), splits each shopper's activity into sessions at an inactivity gap, publishes the
result as a day-partitioned Parquet table with staging, backup, rollback and a run manifest,
registers it in the Spark catalog, and reports weekly active users, weekly sessions and
data-quality checks.  Everything runs as DataFrame and SQL operations on Spark.
"""

from clickstream.schema import RAW_EVENTS, SESSIONIZED_EVENTS, DAY_COLUMN
from clickstream.functions.timecols import (
    add_time_columns,
    local_date,
    to_local_time,
    event_instant,
    utc_instant,
    utc_wall_clock,
    week_start,
)
from clickstream.operators.sessionize import (
    add_session_columns,
    continue_sessions,
    last_session_rows,
    session_keys_only,
    sessionize,
)

__all__ = [
    "RAW_EVENTS",
    "SESSIONIZED_EVENTS",
    "DAY_COLUMN",
    "add_time_columns",
    "local_date",
    "to_local_time",
    "event_instant",
    "utc_instant",
    "utc_wall_clock",
    "week_start",
    "sessionize",
    "add_session_columns",
    "continue_sessions",
    "last_session_rows",
    "session_keys_only",
]
