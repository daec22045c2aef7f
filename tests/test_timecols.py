import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstream.functions.timecols import add_time_columns, week_start

RAW = "event_time string, user_id bigint"


def timed(spark, texts):
    return add_time_columns(spark.createDataFrame([(t, 1) for t in texts], RAW))


def test_parses_with_and_without_suffix(spark):
    rows = timed(spark, ["2019-10-01 15:00:00 UTC", "2019-10-01 14:59:59"]).collect()
    assert rows[0]["event_time_utc"] == dt.datetime(2019, 10, 1, 15, 0, 0)
    assert rows[0]["event_time_kst"] == dt.datetime(2019, 10, 2, 0, 0, 0)
    assert rows[0]["event_date_kst"] == "2019-10-02"
    assert rows[1]["event_date_kst"] == "2019-10-01"


@pytest.mark.parametrize(
    "text",
    [
        "oops",
        "2024-02-30 00:00:00",
        "2024-1-2 3:04:05",
        "2024-01-02 03:04:05.5",
        "2024-01-02T03:04:05",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:05 UTC UTC",
        "2024-01-02 03:04:05 utc",
        " 2024-01-02 03:04:05",
        "",
        None,
    ],
)
def test_bad_time_text_gives_nulls(spark, text):
    row = timed(spark, [text]).collect()[0]
    assert row["event_time_utc"] is None
    assert row["event_time_kst"] is None
    assert row["event_date_kst"] is None


def test_result_does_not_depend_on_session_zone(spark):
    texts = ["2024-03-10 02:30:00 UTC", "2024-11-03 01:30:00", "2024-01-01 00:00:00"]
    base = [tuple(r) for r in timed(spark, texts).select("event_time_kst", "event_date_kst", F.unix_seconds("event_time_utc")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [tuple(r) for r in timed(spark, texts).select("event_time_kst", "event_date_kst", F.unix_seconds("event_time_utc")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
    assert base[0][0] == dt.datetime(2024, 3, 10, 11, 30)


def test_week_starts_on_monday(spark):
    days = ["2024-01-01", "2024-01-07", "2024-01-08", "2019-09-30", "2019-10-06"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2019, 9, 30), dt.date(2019, 9, 30)]
