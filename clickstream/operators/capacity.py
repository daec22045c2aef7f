"""Load on the shop: how many sessions are open at once, and how many shoppers come in any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.schema import DAY_COLUMN
from clickstream.workspace import materialize

#: Sketches of 2**14 registers estimate distinct counts with a standard error of 0.8 percent.
SKETCH_SIZE = 14
DAILY_USERS = f"users BINARY, {DAY_COLUMN} STRING"


def peak_sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Per local day with events: the most sessions open in one second, and the first such second.

    A session is open from its first event to its last, both included.  Its first second adds one to the number of open
    sessions, and the second after its last takes one away.  These changes are summed per second, so what follows is as long as the
    calendar, not as the data.  Each day sums up its own seconds, from the number that the days before it leave open.
    """
    spans = sessions.groupBy("user_id", "session_seq").agg(F.min("event_time_kst").alias("first"), F.max("event_time_kst").alias("last")).where("first is not null")
    change = lambda at, by, is_day: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(is_day).alias("is_day"))
    midnights = F.transform(F.sequence(F.to_date("first"), F.to_date("last")), lambda day: change(day.cast("timestamp_ntz"), 0, True))
    ends = F.array(change(F.col("first"), 1, False), change(F.col("last") + F.expr("INTERVAL 1 SECOND"), -1, False))
    seconds = spans.select(F.inline(F.concat(ends, midnights))).groupBy("at").agg(F.sum("change").alias("change"), F.max("is_day").alias("is_day"))
    seconds = materialize(seconds.withColumn("day", F.to_date("at")))

    days = seconds.groupBy("day").agg(F.sum("change").alias("total"), F.max("is_day").alias("has_events"))
    before = F.sum("total").over(Window.orderBy("day")) - F.col("total")  # one row per calendar day
    open_before = days.select("day", "has_events", before.alias("before")).where("has_events")
    now = F.col("before") + F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    counted = seconds.join(F.broadcast(open_before), "day").select("day", "at", now.alias("sessions"))
    peak = F.min(F.struct((-F.col("sessions")).alias("less"), "at")).alias("peak")
    return counted.groupBy("day").agg(peak).select(
        F.col("day").cast("string").alias(DAY_COLUMN), (-F.col("peak.less")).alias("peak_sessions"), F.col("peak.at").alias("peak_time_kst")
    )


def save_daily_users(events: DataFrame, path: str) -> None:
    """Save a sketch of each day's distinct users in its own folder; the other days saved at ``path`` stay as they are."""
    sketches = events.where(F.col(DAY_COLUMN).isNotNull()).groupBy(DAY_COLUMN).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN).parquet(path)


def users_in_any_range(daily_users: DataFrame) -> DataFrame:
    """Estimated distinct users for every range of saved days, a single day included.

    Each first day merges the sketches of the days after it one by one, and every step answers one range.
    """
    earliest = daily_users.agg(F.min(DAY_COLUMN)).first()[0]
    first_days = F.sequence(F.to_date(F.lit(earliest)), F.to_date(DAY_COLUMN)).cast("array<string>")
    ranges = daily_users.select(F.explode(first_days).alias("first_date_kst"), F.col(DAY_COLUMN).alias("last_date_kst"), "users")
    ranges = ranges.join(daily_users.select(F.col(DAY_COLUMN).alias("first_date_kst")), "first_date_kst", "left_semi")
    so_far = Window.partitionBy("first_date_kst").orderBy("last_date_kst").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("users").over(so_far)
    return ranges.select("first_date_kst", "last_date_kst", F.hll_sketch_estimate(merged).cast("double").alias("users_estimate"))
