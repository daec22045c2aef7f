"""Time columns of an event: parse the UTC text, convert it to a local wall clock, and
derive the local day and the Monday that starts its week.

Every function here gives the same result whatever ``spark.sql.session.timeZone`` is:
local times are ``TIMESTAMP_NTZ`` values computed with ``convert_timezone`` from a UTC wall
clock, and text is produced by casts rather than ``date_format`` (which renders through the
session zone and shifts times that fall in that zone's daylight-saving gap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The shop's calendar zone.  Seoul has no daylight saving, so it is UTC + 9 hours.
DEFAULT_ZONE = "Asia/Seoul"

#: Accepted time text once the " UTC" suffix is gone: exactly ``yyyy-MM-dd HH:mm:ss``.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: Suffix the delivered files put after every time (case-sensitive, removed once).
UTC_SUFFIX_PATTERN = r" UTC\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(event_time: Column | str) -> Column:
    """The event time text without one trailing ``" UTC"``."""
    return F.regexp_replace(_col(event_time), UTC_SUFFIX_PATTERN, "")


def is_valid_time_text(event_time: Column | str) -> Column:
    """True where the text, without one trailing ``" UTC"``, is exactly ``yyyy-MM-dd HH:mm:ss``."""
    return time_text(event_time).rlike(TIME_TEXT_PATTERN)


def utc_wall_clock(event_time: Column | str) -> Column:
    """UTC wall clock of the event as ``TIMESTAMP_NTZ``; null unless the text is exactly
    ``yyyy-MM-dd HH:mm:ss`` (optionally followed by ``" UTC"``) with a real date and time.

    The layout is checked with a regular expression; the calendar check (no 30 February, no
    hour 24) is Spark's own string-to-timestamp cast, which involves no time zone.
    """
    text = time_text(event_time)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def event_instant(event_time: Column | str) -> Column:
    """The instant (``TIMESTAMP``) of the event's UTC time text; null where it does not parse.

    The text is cast with an explicit ``Z`` zone, so the session time zone plays no part.
    """
    return F.when(
        is_valid_time_text(event_time), F.concat(time_text(event_time), F.lit("Z")).try_cast("timestamp")
    )


def utc_instant(wall_clock: Column | str) -> Column:
    """The instant (``TIMESTAMP``) of a UTC wall clock given as ``TIMESTAMP_NTZ``."""
    return F.concat(_col(wall_clock).cast("string"), F.lit("Z")).try_cast("timestamp")


def to_local_time(wall_clock: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a UTC wall clock (``TIMESTAMP_NTZ``) to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(wall_clock))


def epoch_seconds(wall_clock: Column | str) -> Column:
    """Whole epoch seconds of a UTC wall clock (fractions cut, as the gap rule needs)."""
    return F.unix_timestamp(_col(wall_clock))


def wall_clock_at(second: Column | str) -> Column:
    """UTC wall clock (``TIMESTAMP_NTZ``) of whole epoch seconds."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=_col(second))


def local_date(local_time: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a local wall clock: the day key of the table."""
    return F.to_date(_col(local_time)).cast("string")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date, a ``yyyy-MM-dd`` text or a timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(day)), "week")


def compact_time_text(local_time: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text of a ``TIMESTAMP_NTZ`` value (fractions dropped)."""
    return F.translate(F.substring(_col(local_time).cast("string"), 1, 19), "- :", "")


def add_time_columns(events: DataFrame, zone: str = DEFAULT_ZONE, time_column: str = "event_time") -> DataFrame:
    """Add ``event_time_utc``, ``event_time_kst`` and ``event_date_kst`` to raw events.

    The text is parsed once, to a UTC wall clock; the instant is its whole epoch seconds
    (the text has no fractions) and the local time its zone conversion.  Unparseable times
    give nulls in all three columns; no row is dropped.
    """
    wall = "_utc_wall_clock"
    return (
        events.withColumn(wall, utc_wall_clock(time_column))
        .withColumn("event_time_utc", F.timestamp_seconds(epoch_seconds(wall)))
        .withColumn("event_time_kst", to_local_time(wall, zone))
        .withColumn("event_date_kst", local_date("event_time_kst"))
        .drop(wall)
    )
