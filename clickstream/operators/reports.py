"""Weekly activity reports and per-session summaries.

A week runs Monday to Sunday on the local calendar and is labelled by its Monday.  A user
counts in every week with one of their events; a session counts once, in the week it starts.

All reports are exact hash aggregates with a map-side partial step, so a heavy key (a week,
a user, a run of copies) is combined inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions.timecols import local_date, utc_wall_clock, week_start

#: Relative standard deviation asked of the approximate distinct counts (HyperLogLog++).
DEFAULT_APPROX_RSD = 0.01


def user_weeks(events: DataFrame, day: str = "event_date_kst", user: str = "user_id") -> DataFrame:
    """Distinct (week_start_kst, user_id) pairs; a null user gives one pair per week."""
    return events.select(week_start(day).alias("week_start_kst"), F.col(user)).distinct()


def weekly_active_users(events: DataFrame, day: str = "event_date_kst", user: str = "user_id") -> DataFrame:
    """Distinct non-null users with an event in each week, for weeks that have events.

    A week with only anonymous (null-user) events reports 0.  Spark plans the distinct count
    as a dedupe on (week, user) -- shuffled on both keys, so one busy week is spread over
    many tasks -- followed by a tiny count per week.
    """
    return events.groupBy(week_start(day).alias("week_start_kst")).agg(
        F.count_distinct(F.col(user)).alias("wau_by_user_id")
    )


def daily_active_users(events: DataFrame, day: str = "event_date_kst", user: str = "user_id") -> DataFrame:
    """Distinct non-null users with an event on each local day, for days that have events."""
    return events.groupBy(F.col(day)).agg(F.count_distinct(F.col(user)).alias("dau_by_user_id"))


def session_starts(sessions: DataFrame) -> DataFrame:
    """One row per generated session id with its earliest start time.

    Works on any table of session rows, including a published table whose days came from
    different loads: it groups by id rather than trusting the first-row flag.
    """
    return sessions.groupBy("generated_session_id").agg(
        F.min("session_start_time_kst").alias("session_start_time_kst")
    )


def fresh_session_starts(sessions: DataFrame) -> DataFrame:
    """Session starts of a freshly sessionized batch: its rows flagged ``is_new_session``.

    Each session has exactly one such row, so this needs no shuffle at all.
    """
    return sessions.where(F.col("is_new_session") == 1).select(
        "generated_session_id", "session_start_time_kst"
    )


def weekly_sessions(starts: DataFrame) -> DataFrame:
    """Sessions per week of their start, from one row per session (see ``session_starts``)."""
    return starts.groupBy(week_start("session_start_time_kst").alias("week_start_kst")).agg(
        F.count("generated_session_id").alias("wau_by_generated_session_id")
    )


def weekly_activity(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Weekly users and weekly sessions side by side, 0 where a week has none, ascending."""
    users = weekly_active_users(events).select(
        "week_start_kst", "wau_by_user_id", F.lit(0).cast("long").alias("wau_by_generated_session_id")
    )
    sessions = weekly_sessions(starts).select(
        "week_start_kst", F.lit(0).cast("long").alias("wau_by_user_id"), "wau_by_generated_session_id"
    )
    return (
        users.unionByName(sessions)
        .groupBy("week_start_kst")
        .agg(
            F.sum("wau_by_user_id").cast("long").alias("wau_by_user_id"),
            F.sum("wau_by_generated_session_id").cast("long").alias("wau_by_generated_session_id"),
        )
        .orderBy("week_start_kst")
    )


def approx_weekly_active_users(
    events: DataFrame, rsd: float = DEFAULT_APPROX_RSD, day: str = "event_date_kst", user: str = "user_id"
) -> DataFrame:
    """Estimated distinct non-null users per week with a HyperLogLog++ sketch.

    Sketches merge map-side, so nothing but one sketch per week and task is shuffled.
    """
    return events.groupBy(week_start(day).alias("week_start_kst")).agg(
        F.approx_count_distinct(F.col(user), rsd).cast("double").alias("wau_estimate")
    )


def approx_weekly_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per week of their start, counted by the flags of their first rows: no ids to
    compare or sketch, and exact while every session's first row is present."""
    return sessions.groupBy(week_start("session_start_time_kst").alias("week_start_kst")).agg(
        F.count_if(F.col("is_new_session") == 1).cast("double").alias("sessions_estimate")
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per session: user, sequence, start, end, row count, duration and days."""
    return (
        sessions.groupBy("generated_session_id")
        .agg(
            F.first("user_id").alias("user_id"),
            F.first("session_seq").alias("session_seq"),
            F.min("event_time_kst").alias("session_start_time_kst"),
            F.max("event_time_kst").alias("session_end_time_kst"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "generated_session_id",
            "user_id",
            "session_seq",
            "session_start_time_kst",
            "session_end_time_kst",
            "events",
            (F.unix_timestamp("session_end_time_kst") - F.unix_timestamp("session_start_time_kst")).alias(
                "duration_seconds"
            ),
            local_date("session_start_time_kst").alias("start_date_kst"),
            local_date("session_end_time_kst").alias("end_date_kst"),
        )
    )


def boundary_crossing_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, and how many of them span more than one local day or week."""
    per_session = sessions.groupBy("generated_session_id").agg(
        (F.min("event_date_kst") != F.max("event_date_kst")).alias("crosses_day"),
        (F.min(week_start("event_date_kst")) != F.max(week_start("event_date_kst"))).alias("crosses_week"),
    )
    return per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("crosses_day").alias("crossing_day"),
        F.count_if("crosses_week").alias("crossing_week"),
    )


def sessions_per_gap(sessions: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Session counts for several inactivity thresholds from one sessionized pass.

    The gap between a user's consecutive events does not depend on the threshold, so a row
    starts a session under threshold T exactly when it has no previous row or a gap of at
    least T.  One aggregate over ``gap_seconds`` therefore answers every threshold at once
    instead of re-sorting the events once per threshold.
    """
    counts = sessions.agg(
        *[
            F.count_if(F.col("gap_seconds").isNull() | (F.col("gap_seconds") >= F.lit(t))).alias(f"t{i}")
            for i, t in enumerate(thresholds)
        ]
    )
    pairs = ", ".join(f"{int(t)}L, t{i}" for i, t in enumerate(thresholds))
    return counts.selectExpr(f"stack({len(thresholds)}, {pairs}) as (gap_threshold_seconds, sessions)")


def source_session_splits(sessions: DataFrame) -> DataFrame:
    """Per non-null source session id: rows, generated sessions and users it spans."""
    return (
        sessions.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("generated_session_id").alias("generated_sessions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


#: Hash slices a week's users are ranked in before the final ranking of ``top_users_by_week``.
TOP_USER_SLICES = 64


def top_users_by_week(events: DataFrame, k: int = 5, day: str = "event_date_kst", user: str = "user_id",
                      slices: int = TOP_USER_SLICES) -> DataFrame:
    """The ``k`` non-null users with the most events in each week and their share of the
    week's rows -- how automated clients show up.  Ties go to the smaller user id.

    Events are counted per (week, user) with a map-side partial aggregate.  Ranking a whole
    week in one window would put every active user of the week in one task, with only a few
    weeks to spread over; instead each week's users are ranked within ``slices`` hash slices
    and only each slice's top ``k`` go on to the final ranking, which is exact because a
    week's top ``k`` are each in their slice's top ``k``.
    """
    per_user = events.where(F.col(user).isNotNull()).groupBy(
        week_start(day).alias("week_start_kst"), F.col(user)
    ).agg(F.count(F.lit(1)).alias("events"))
    week_rows = events.groupBy(week_start(day).alias("week_start_kst")).agg(F.count(F.lit(1)).alias("_week_rows"))
    ranking = [F.col("events").desc(), F.col(user).asc()]
    sliced = per_user.withColumn("_slice", F.pmod(F.xxhash64(F.col(user)), F.lit(slices)))
    in_slice = F.row_number().over(Window.partitionBy("week_start_kst", "_slice").orderBy(*ranking))
    candidates = sliced.select("*", in_slice.alias("_slice_rank")).where(F.col("_slice_rank") <= k)
    final = F.row_number().over(Window.partitionBy("week_start_kst").orderBy(*ranking))
    ranked = candidates.select("week_start_kst", final.alias("rank"), F.col(user), "events").where(F.col("rank") <= k)
    return ranked.join(week_rows, "week_start_kst").select(
        "week_start_kst", "rank", F.col(user), "events", (F.col("events") / F.col("_week_rows")).alias("share_of_week")
    )


def late_rows_by_file(events: DataFrame, source: str = "source_file") -> DataFrame:
    """Per delivery file: rows, and rows whose UTC time lies before the month the file is
    named for (``..._yyyy_MM...``) with the first and last local day they fall on.

    A monthly file's late rows reach back into the previous month, so loading that file as
    its own run replaces those earlier days too.
    """
    month = F.regexp_extract(F.col(source), r"([0-9]{4})_([0-9]{2})", 0)
    month_start = F.try_to_date(F.concat(F.translate(month, "_", "-"), F.lit("-01")), "yyyy-MM-dd")
    utc_day = F.to_date(utc_wall_clock("event_time"))
    late = F.coalesce(utc_day < month_start, F.lit(False))
    return events.groupBy(source).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("event_date_kst"))).alias("first_late_day_kst"),
        F.max(F.when(late, F.col("event_date_kst"))).alias("last_late_day_kst"),
    )


#: Session sizes (events per session) reported by ``session_size_histogram``: lower bounds.
SESSION_SIZE_BOUNDS = (1, 2, 5, 10, 50)


def session_size_histogram(sessions: DataFrame, bounds=SESSION_SIZE_BOUNDS) -> DataFrame:
    """Sessions per start week and size band (``1``, ``2-4``, ``5-9``, ``10-49``, ``50+``)."""
    per_session = sessions.groupBy("generated_session_id").agg(
        F.count(F.lit(1)).alias("_events"), F.min("session_start_time_kst").alias("_start")
    )
    label = None
    for i, lo in enumerate(bounds):
        hi = bounds[i + 1] - 1 if i + 1 < len(bounds) else None
        text = f"{lo}+" if hi is None else (str(lo) if hi == lo else f"{lo}-{hi}")
        cond = F.col("_events") >= lo if hi is None else F.col("_events").between(lo, hi)
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return per_session.groupBy(week_start("_start").alias("week_start_kst"), label.alias("size_band")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def session_duration_percentiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per start week: sessions, and the approximate median and 90th percentile of their
    duration in seconds.

    ``percentile_approx`` keeps a bounded sketch per week and task (rank error about
    1 / ``accuracy``) instead of gathering every duration of a week into one task.
    """
    per_session = session_summary(sessions)
    return per_session.groupBy(week_start("session_start_time_kst").alias("week_start_kst")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).alias("median_duration_seconds"),
        F.percentile_approx("duration_seconds", 0.9, accuracy).alias("p90_duration_seconds"),
    )


def exact_duration_percentiles(sessions: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per start week: sessions, and the smallest duration in seconds that at least each percentage of them stay within.

    Sessions are counted per week and duration first.  Durations are whole seconds, so what is then sorted is at most as long
    as the calendar, however many sessions a week has.
    """
    durations = session_summary(sessions).groupBy(week_start("session_start_time_kst").alias("week_start_kst"), "duration_seconds").agg(F.count(F.lit(1)).alias("n"))
    week = Window.partitionBy("week_start_kst")
    counted = durations.select(
        "week_start_kst", "duration_seconds", F.sum("n").over(week).alias("total"),
        F.sum("n").over(week.orderBy("duration_seconds")).alias("within"),
    )
    reached = lambda percent: F.when(F.col("within") * 100 >= F.col("total") * percent, F.col("duration_seconds"))
    return counted.groupBy("week_start_kst").agg(
        F.max("total").alias("sessions"), *[F.min(reached(p)).alias(f"p{p}_duration_seconds") for p in percents]
    )
