"""Sessions as they end: each one is emitted once, for follow-ups that can't be taken back, such as a message to the shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstream.functions.timecols import DEFAULT_ZONE, add_time_columns
from clickstream.operators.sessionize import DEFAULT_GAP_SECONDS

#: How far the newest event may run ahead of one that still arrives.
DEFAULT_LATENESS = "1 hour"

CLOSED_SESSIONS = "user_id LONG, session_start_time_kst TIMESTAMP_NTZ, session_end_time_kst TIMESTAMP_NTZ, events LONG"


def closed_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, lateness: str = DEFAULT_LATENESS, zone: str = DEFAULT_ZONE) -> DataFrame:
    """A stream of sessions that no event within ``lateness`` can change any more: user, first and last event, number of events.

    A session is emitted once the newest event is later than its last one by the inactivity gap and ``lateness``.  Events that
    arrive after that are dropped, and so are events without a time; ``SessionStore`` keeps both.  Null users form one group.
    State holds one row per open session.  If single users send a large share of all events, set
    ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``: their events are then merged before the shuffle.
    """
    # Times are whole seconds.  Just under the gap, a pause of exactly the gap ends the session.
    window = F.session_window("event_time_utc", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (
        add_time_columns(events, zone).withWatermark("event_time_utc", lateness)
        .groupBy("user_id", window)
        .agg(F.min("event_time_kst").alias("session_start_time_kst"), F.max("event_time_kst").alias("session_end_time_kst"), F.count(F.lit(1)).alias("events"))
        .drop("session_window")
    )


def start_closed_sessions(sessions: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream of ``closed_sessions`` to Parquet files, each session exactly once also after failures."""
    writer = sessions.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)
