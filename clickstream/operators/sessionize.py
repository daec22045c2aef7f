"""Split each user's events into sessions at an inactivity gap.

A session is a maximal run of one user's events, in time order, in which every gap between
consecutive events is shorter than the threshold (300 s by default).  A gap of exactly the
threshold starts a new session.  Gaps are differences of whole epoch seconds, so
``00:00:00.9 -> 00:05:00.1`` counts as 300 s.  Null users form one group of their own.

Six columns are added to every row, and no row is removed or merged:

``prev_event_time_kst``     local time of the user's previous event (null on the first)
``gap_seconds``             whole seconds since that event (null on the first)
``is_new_session``          1 on a first event or a gap of at least the threshold, else 0
``session_seq``             1-based running count of sessions of the user
``session_start_time_kst``  local time of the session's first event
``generated_session_id``    ``<user>_<start yyyyMMddHHmmss>_<seq, zero-padded to 6 digits>``

Scale.  The textbook plan is one window partitioned by user: one shuffle and one sort.  It
puts every event of a user in one task, so a single automated client holding a third of a
100 TB table would make one task sort tens of terabytes.  This operator therefore splits
heavy users into time buckets:

1. A partial aggregate counts rows per user (map-side combined, so its shuffle is one row
   per user and map task).  Every user with more than ``rows_per_bucket`` rows is split.
   Their rows are counted per second, and each bucket ends at the second in which it reaches
   ``rows_per_bucket`` rows.  So bursts, quiet years and stray timestamps all give buckets of
   about that size; only a single second is never split.  The bucket starts are broadcast: at
   most one number per ``rows_per_bucket`` rows of the data.  Everyone else keeps one bucket.
2. For the heavy users only, a narrow pass (user, bucket, time) summarises each bucket:
   first and last time, sessions started inside it.  A window over these summaries -- at most
   one per ``rows_per_bucket`` rows of the user -- carries the previous bucket's last event time,
   the number of sessions so far and the current session start into each bucket.
3. The main pass unions one carry row per bucket with the events and runs a single window
   partitioned by (user, bucket): the carry row sorts first, so ``lag`` and the running
   sums pick up where the previous bucket ended.  One full shuffle and one sort, as in the
   textbook plan, with no task holding more than about a bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions.timecols import DEFAULT_ZONE, add_time_columns, compact_time_text, local_date

#: Inactivity threshold in seconds; a gap of exactly this long starts a new session.
DEFAULT_GAP_SECONDS = 300

#: Order of a user's events after the UTC instant: raw time text, type, product, source session.
DEFAULT_TIE_BREAK = ("event_time", "event_type", "product_id", "user_session")

#: Further keys, used when present, that make the order total up to identical rows.  Rows
#: tied on the keys above may take each other's previous time, gap and flag; ordering on
#: the remaining raw columns fixes which one does, so the result does not depend on the
#: order rows arrive in and a reload of the same input reproduces the same table.
STABLE_TIE_BREAK = ("category_id", "category_code", "brand", "price")

#: Target rows per window partition for users that are split into time buckets.
DEFAULT_ROWS_PER_BUCKET = 1_000_000

SESSION_COLUMNS = (
    "prev_event_time_kst",
    "gap_seconds",
    "is_new_session",
    "session_seq",
    "session_start_time_kst",
    "generated_session_id",
)

#: Optional input columns that continue a user's sessions from an earlier state.  Set on the
#: user's first row (a copy of the last row already sessionized, say): ``SEQ_OFFSET`` is added
#: to the running session count from that row on, and ``START_OVERRIDE`` is the start time of
#: the session that row belongs to.  Null elsewhere.
SEQ_OFFSET = "session_seq_offset"
START_OVERRIDE = "session_start_override"

# Bucket of rows without a time: they sort first in a user's order, so their bucket must too.
_NULL_TIME_BUCKET = -(2**62)

# Powers of two in the search for a row's bucket: enough for 2**25 buckets of one user.
_SEARCH_STEPS = 24

_S = "_cs_sec"  # whole epoch seconds of the event
_W = "_cs_starts"  # sorted first seconds of the user's buckets; null for users kept whole
_B = "_cs_bucket"  # time bucket of the event within its user
_M = "_cs_marker"  # 0 for a carry row, 1 for an event
_CSEQ = "_cs_carry_seq"  # sessions started before the bucket
_CSTART = "_cs_carry_start"  # latest session start before the bucket
_HOT = "_cs_hot_user"
_DAY = "_cs_day"  # local day by which the result is dealt out


def sessionize(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    zone: str = DEFAULT_ZONE,
    user: str = "user_id",
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    by_day: bool = False,
) -> DataFrame:
    """Add time and session columns to raw events (``event_time`` text in UTC).

    Returns the input columns followed by ``event_time_utc``, ``event_time_kst``, the six
    session columns and ``event_date_kst`` (the event's own local day).  ``by_day`` is that of
    ``add_session_columns``.
    """
    timed = add_time_columns(events, zone).drop("event_date_kst")
    extra = [c for c in STABLE_TIE_BREAK if c in timed.columns and c not in tie_break]
    out = add_session_columns(
        timed,
        gap_seconds=gap_seconds,
        user=user,
        tie_break=[*tie_break, *extra],
        rows_per_bucket=rows_per_bucket,
        by_day=by_day,
    )
    return out.withColumn("event_date_kst", local_date("event_time_kst"))


def session_keys_only(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    zone: str = DEFAULT_ZONE,
    user: str = "user_id",
    keep: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Session columns of raw events computed on a narrow projection: the user, the times,
    the local day and ``keep``, but none of the other raw columns.

    For reports that never show the raw payload.  Rows of a user at the same instant always
    share a session (the later ones are 0 s after the first), and which of them carries the
    gap and flag does not change any count, so no tie-break column is needed -- and the
    shuffle carries a few dozen bytes per event instead of the whole row.
    """
    timed = add_time_columns(events, zone).select(user, "event_time_utc", "event_time_kst", *keep)
    out = add_session_columns(
        timed,
        gap_seconds=gap_seconds,
        user=user,
        tie_break=(),
        rows_per_bucket=rows_per_bucket,
    )
    return out.withColumn("event_date_kst", local_date("event_time_kst"))


def add_session_columns(
    timed: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    user: str = "user_id",
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    instant: str = "event_time_utc",
    local_time: str = "event_time_kst",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    by_day: bool = False,
) -> DataFrame:
    """Add the six session columns to events that already carry ``instant`` (TIMESTAMP, the
    sort key and gap basis) and ``local_time`` (TIMESTAMP_NTZ, the reported wall clock).

    Rows are ordered per user by ``instant`` and then ``tie_break``, ascending, nulls first.
    Rows equal in all of these may exchange their previous time, gap and flag.

    ``by_day`` deals the result out by local day, for writing day partitions.  The long session ids
    are made after that shuffle, so it need not carry them.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    if rows_per_bucket <= 0:
        raise ValueError("rows_per_bucket must be positive")

    base_columns = timed.columns
    continued = SEQ_OFFSET in base_columns and START_OVERRIDE in base_columns
    timed = timed.withColumn(_S, F.unix_seconds(F.col(instant)))
    keyed = _assign_buckets(timed, user, rows_per_bucket)
    carry = _bucket_carry(keyed, user, instant, local_time, gap_seconds, continued)

    rows = keyed.withColumn(_M, F.lit(1)).unionByName(carry, allowMissingColumns=True)
    order = [F.col(_M)] + [F.col(c).asc_nulls_first() for c in (instant, *tie_break)]
    w = Window.partitionBy(user, _B).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    gap = F.col(_S) - F.lag(_S).over(w)
    is_new = F.coalesce(gap >= F.lit(gap_seconds), F.lit(True))
    own_step = is_new.cast("long")
    start_mark = F.when(F.col(_M) == 0, F.col(_CSTART))
    if continued:
        own_step = own_step + F.coalesce(F.col(SEQ_OFFSET), F.lit(0).cast("long"))
        start_mark = start_mark.when(F.col(START_OVERRIDE).isNotNull(), F.col(START_OVERRIDE))
    seq_step = F.when(F.col(_M) == 0, F.col(_CSEQ)).otherwise(own_step)
    start_mark = start_mark.when(is_new, F.col(local_time))

    sessioned = rows.select(
        *base_columns,
        _M,
        F.lag(local_time).over(w).alias("prev_event_time_kst"),
        gap.alias("gap_seconds"),
        is_new.cast("int").alias("is_new_session"),
        F.sum(seq_step).over(running).alias("session_seq"),
        F.last(start_mark, ignorenulls=True).over(running).alias("session_start_time_kst"),
    ).where(F.col(_M) == 1)
    if by_day:
        sessioned = sessioned.withColumn(_DAY, F.to_date(local_time)).hint("rebalance", _DAY)

    session_id = F.concat_ws(
        "_",
        F.col(user).cast("string"),
        compact_time_text("session_start_time_kst"),
        F.format_string("%06d", F.col("session_seq")),
    )
    return sessioned.select(
        *base_columns,
        "prev_event_time_kst",
        "gap_seconds",
        "is_new_session",
        "session_seq",
        "session_start_time_kst",
        session_id.alias("generated_session_id"),
    )


def _assign_buckets(timed: DataFrame, user: str, rows_per_bucket: int) -> DataFrame:
    """Give each row a time bucket: 0 for ordinary users, else the number of bucket starts of
    its user up to its second."""
    # Counting all rows reads the user column only.
    heavy = timed.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_bucket).select(F.col(user).alias(_HOT))
    # At most one heavy user per rows_per_bucket rows, so both broadcasts stay small.
    busy = timed.select(user, _S).where(F.col(_S).isNotNull()).join(F.broadcast(heavy), F.col(user).eqNullSafe(F.col(_HOT)), "left_semi")
    per_second = busy.groupBy(user, _S).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(user).orderBy(_S)) - F.col("_n")
    starts = per_second.select(user, _S, F.floor(before / rows_per_bucket).alias("_part")).groupBy(user, "_part").agg(F.min(_S).alias("_start"))
    starts = starts.groupBy(F.col(user).alias(_HOT)).agg(F.array_sort(F.collect_list("_start")).alias(_W))

    keyed = timed.join(F.broadcast(starts), timed[user].eqNullSafe(starts[_HOT]), "left").drop(_HOT)
    # Binary search: add each power of two that keeps the bucket start at or before the row.
    steps = F.array(*[F.lit(1 << k) for k in range(_SEARCH_STEPS, -1, -1)])
    reaches = lambda at: (at <= F.size(_W)) & (F.get(F.col(_W), at - 1) <= F.col(_S))
    number = F.aggregate(steps, F.lit(0), lambda at, step: F.when(reaches(at + step), at + step).otherwise(at))
    bucket = (
        F.when(F.col(_W).isNull(), F.lit(0).cast("long"))
        .when(F.col(_S).isNull(), F.lit(_NULL_TIME_BUCKET).cast("long"))
        .otherwise(number.cast("long"))
    )
    return keyed.withColumn(_B, bucket)


def _bucket_carry(keyed: DataFrame, user: str, instant: str, local_time: str, gap_seconds: int,
                  continued: bool = False) -> DataFrame:
    """One carry row per bucket of a split user, except its first bucket.

    The carry row holds the previous bucket's last event time (as ``_S`` and ``local_time``),
    the number of sessions started before the bucket and the latest session start before it.
    """
    offset = F.coalesce(F.col(SEQ_OFFSET), F.lit(0).cast("long")) if continued else F.lit(0).cast("long")
    start_value = F.coalesce(F.col(START_OVERRIDE), F.col(local_time)) if continued else F.col(local_time)
    narrow = keyed.where(F.col(_W).isNotNull()).select(
        user, _B, _S, instant, local_time, offset.alias("_offset"), start_value.alias("_start_value")
    )
    wb = Window.partitionBy(user, _B).orderBy(F.col(instant).asc_nulls_first())
    has_prev_row = F.lag(F.lit(1)).over(wb).isNotNull()
    inner_start = has_prev_row & F.coalesce((F.col(_S) - F.lag(_S).over(wb)) >= F.lit(gap_seconds), F.lit(True))
    flagged = narrow.select(user, _B, _S, instant, local_time, "_offset", "_start_value", inner_start.alias("_inner"))

    summary = flagged.groupBy(user, _B).agg(
        F.min(_S).alias("_first_s"),
        F.min_by("_start_value", instant).alias("_first_local"),
        F.max(_S).alias("_last_s"),
        F.max_by(local_time, instant).alias("_last_local"),
        (F.count_if(F.col("_inner")) + F.sum("_offset")).alias("_inner_starts"),
        F.max_by(local_time, F.when(F.col("_inner"), F.col(instant))).alias("_last_inner_start"),
    )

    ws = Window.partitionBy(user).orderBy(_B)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    has_prev = F.lag(F.lit(1)).over(ws).isNotNull()
    prev_last_s = F.lag("_last_s").over(ws)
    first_starts = ~has_prev | F.coalesce((F.col("_first_s") - prev_last_s) >= F.lit(gap_seconds), F.lit(True))
    with_flags = summary.select(
        "*",
        has_prev.alias("_has_prev"),
        prev_last_s.alias("_prev_last_s"),
        F.lag("_last_local").over(ws).alias("_prev_last_local"),
        first_starts.alias("_first_starts"),
    )
    starts_in_bucket = F.col("_first_starts").cast("long") + F.col("_inner_starts")
    last_start_in_bucket = F.coalesce(
        F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first_local"))
    )
    carried = with_flags.select(
        "*",
        F.coalesce(F.sum(starts_in_bucket).over(before), F.lit(0).cast("long")).alias(_CSEQ),
        F.last(last_start_in_bucket, ignorenulls=True).over(before).alias(_CSTART),
    )
    return carried.where(F.col("_has_prev")).select(
        F.col(user),
        F.col(_B),
        F.lit(0).alias(_M),
        F.col("_prev_last_s").alias(_S),
        F.col("_prev_last_local").alias(local_time),
        F.col(_CSEQ),
        F.col(_CSTART),
    )


def last_session_rows(sessions: DataFrame, user: str = "user_id", order: Sequence[str] | None = None) -> DataFrame:
    """Per user, the last sessionized row in session order: the state to continue from.

    A partial ``max_by`` aggregate, so a heavy user is combined map-side.
    """
    order = order or ("event_time_utc", *DEFAULT_TIE_BREAK, *STABLE_TIE_BREAK)
    others = [c for c in sessions.columns if c != user]
    key = F.struct(*[F.col(c) for c in order if c in sessions.columns])
    return (
        sessions.groupBy(user)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), key).alias("_last"))
        .select(user, "_last.*")
    )


def continue_sessions(
    events: DataFrame,
    last_rows: DataFrame,
    columns: Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    zone: str = DEFAULT_ZONE,
    user: str = "user_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    by_day: bool = False,
) -> DataFrame:
    """Sessionize raw ``events`` that all come after ``last_rows`` (one sessionized row per
    user, see ``last_session_rows``), continuing each user's gaps, sequence and session start
    from where those rows left off.  ``columns`` are the raw columns to carry.

    Each last row joins the new events as the user's first row, carrying its sequence as an
    offset and its session start as an override; it is dropped from the result.  No join
    brings the state to the events, so a heavy user is still split by time.
    """
    carried = last_rows.select(
        *columns,
        (F.col("session_seq") - 1).alias(SEQ_OFFSET),
        F.col("session_start_time_kst").alias(START_OVERRIDE),
        F.lit(True).alias("_carried"),
    )
    fresh = events.select(
        *columns,
        F.lit(None).cast("long").alias(SEQ_OFFSET),
        F.lit(None).cast("timestamp_ntz").alias(START_OVERRIDE),
        F.lit(False).alias("_carried"),
    )
    out = sessionize(
        fresh.unionByName(carried),
        gap_seconds=gap_seconds,
        zone=zone,
        user=user,
        rows_per_bucket=rows_per_bucket,
        by_day=by_day,
    )
    return out.where(~F.col("_carried")).drop(SEQ_OFFSET, START_OVERRIDE, "_carried")
