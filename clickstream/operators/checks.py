"""Table checks: day coverage, key audits, repeated rows and small ordered previews.

Previews are top-k queries (``orderBy(...).limit(n)``), which Spark plans as a per-task top-k
followed by a merge of ``n`` rows per task -- never a full sort of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions.timecols import utc_wall_clock, week_start


def affected_partitions(events: DataFrame, day: str = "event_date_kst") -> DataFrame:
    """Sorted distinct local days present in a batch: the days a load replaces."""
    return events.select(day).distinct().orderBy(day)


def partition_row_counts(events: DataFrame, day: str = "event_date_kst") -> DataFrame:
    """Rows per local day, ascending by day."""
    return events.groupBy(day).agg(F.count(F.lit(1)).alias("row_count")).orderBy(day)


def day_weeks(events: DataFrame, day: str = "event_date_kst") -> DataFrame:
    """Each distinct local day with the Monday that starts its week."""
    return events.select(day).distinct().select(day, week_start(day).alias("week_start_kst"))


def null_key_audit(events: DataFrame, time_column: str = "event_time", user: str = "user_id") -> DataFrame:
    """Counts of rows lacking the keys sessions rely on: time text, a valid time, a user."""
    present = F.col(time_column).isNotNull()
    unparsed = present & utc_wall_clock(time_column).isNull()
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~present).alias("null_event_time"),
        F.count_if(unparsed).alias("unparsed_event_time"),
        F.count_if(F.col(user).isNull()).alias("null_user_id"),
    )


def duplicate_event_audit(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows: total, distinct, rows that repeat, and extra copies.

    Rows are told apart by 128 bits of hashes over every column and over which ones are null, so
    memory and shuffle hold a few numbers per distinct row, however wide it is.  The partial
    aggregate folds copies together inside each map task, so even a group of copies holding a
    third of the table shuffles only one row per task.
    """
    cols = [F.col(c) for c in (columns if columns is not None else events.columns)]
    row = [*cols, *[c.isNull() for c in cols]]
    groups = events.groupBy(F.xxhash64(*row), F.xxhash64(F.lit("second"), *row)).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.sum("_copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
    ).select(
        F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"),
        "distinct_rows",
        "repeated_groups",
        F.coalesce("extra_copies", F.lit(0).cast("long")).alias("extra_copies"),
    )


def batch_day_coverage(events: DataFrame, source: str = "source_file", day: str = "event_date_kst") -> DataFrame:
    """Rows per (delivery file, local day), and whether another file also holds that day."""
    per_pair = events.groupBy(source, day).agg(F.count(F.lit(1)).alias("rows"))
    files_on_day = F.count(F.lit(1)).over(Window.partitionBy(day))
    return per_pair.select(source, day, "rows", (files_on_day > 1).alias("shared"))


def rows_of_first_users(events: DataFrame, n: int, user: str = "user_id") -> DataFrame:
    """The events of the users that own the first ``n`` rows in user order (nulls first).

    Sessions are computed per user, so a preview ordered by user first needs the sessions of
    these users only.  Which users they are depends only on how many rows each user has, so
    a top-k on the user column finds them; the at most ``n`` users are broadcast into a
    null-safe semi-join instead of sessionizing the whole table.
    """
    first = events.select(F.col(user).alias("_first_user")).orderBy(F.col("_first_user").asc_nulls_first()).limit(n).distinct()
    return events.join(F.broadcast(first), events[user].eqNullSafe(first["_first_user"]), "left_semi")


def first_events(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by user (nulls first) and local time: user, time, day, session id."""
    return (
        sessions.select("user_id", "event_time_kst", "event_date_kst", "generated_session_id")
        .orderBy(F.col("user_id").asc_nulls_first(), F.col("event_time_kst").asc_nulls_first())
        .limit(n)
    )


def session_preview(sessions: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` sessionized rows in session order with gap, flag, sequence and id.

    Rows equal in every sort key differ at most in previous time, gap and flag; within such a
    run the session's order puts the row with the larger (or null) gap first, so ordering on
    it last keeps the cut consistent with the sessions.
    """
    keys = ["user_id", "event_time_kst", "event_time", "event_type", "product_id", "user_session"]
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("gap_seconds").desc_nulls_first()]
    return (
        sessions.orderBy(*order)
        .limit(n)
        .select(
            "user_id",
            "event_time_kst",
            "prev_event_time_kst",
            "gap_seconds",
            "is_new_session",
            "session_seq",
            "generated_session_id",
        )
    )


def stage_preview(timed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by local time, user and raw time: raw time, local time, day, user."""
    return (
        timed.orderBy(
            F.col("event_time_kst").asc_nulls_first(),
            F.col("user_id").asc_nulls_first(),
            F.col("event_time").asc_nulls_first(),
        )
        .limit(n)
        .select("event_time", "event_time_kst", "event_date_kst", "user_id")
    )
