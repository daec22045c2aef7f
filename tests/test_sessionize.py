import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickstream.functions.timecols import local_date, to_local_time, utc_instant
from clickstream.operators.sessionize import add_session_columns, sessionize
from clickstream.schema import RAW_EVENTS

#: Seconds between two events of a user, and whether the second one starts a session.
GAPS = {0: 0, 1: 0, 299: 0, 300: 1, 301: 1, 86_400: 1}


def raw_events(spark, pairs):
    rows = [(t, "view", i, 42, "a.b", "brand", 1.0, u, "sess") for i, (u, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, RAW_EVENTS)


def result(df):
    rows = [
        (r["user_id"], r["gap_seconds"], r["is_new_session"], r["session_seq"], r["generated_session_id"])
        for r in df.collect()
    ]
    return sorted(rows, key=str)


@pytest.mark.parametrize("rows_per_bucket", [1, 1_000_000])
def test_a_gap_of_the_threshold_starts_a_session(spark, rows_per_bucket):
    """A user for each gap, with a third event one second after the second; the first one is at 23:59:30 in Seoul."""
    first = dt.datetime(2021, 6, 30, 14, 59, 30)
    times = {gap: [first, first + dt.timedelta(seconds=gap), first + dt.timedelta(seconds=gap + 1)] for gap in GAPS}
    out = sessionize(raw_events(spark, [(gap, f"{t} UTC") for gap, own in times.items() for t in own]), rows_per_bucket=rows_per_bucket)
    expected = []
    for gap, starts in GAPS.items():
        start = first + dt.timedelta(hours=9, seconds=gap if starts else 0)
        own = f"{gap}_{start:%Y%m%d%H%M%S}_{1 + starts:06d}"
        expected += [(gap, None, 1, 1, f"{gap}_20210630235930_000001"), (gap, gap, starts, 1 + starts, own), (gap, 1, 0, 1 + starts, own)]
    assert result(out) == sorted(expected, key=str)
    assert {r[0] for r in out.where("user_id = 301").select("event_date_kst").collect()} == {"2021-06-30", "2021-07-01"}


# Edge cases on a frame that already has times (fractions allowed); ties break on event_id.
EDGE = [
    (1, 1, "2024-01-03 01:00:00", None, 1, 1, "1_20240103100000_000001"),
    (2, 1, "2024-01-03 01:04:59", 299, 0, 1, "1_20240103100000_000001"),
    (3, 1, "2024-01-03 01:09:59", 300, 1, 2, "1_20240103100959_000002"),
    (4, 1, "2024-01-03 01:15:00", 301, 1, 3, "1_20240103101500_000003"),
    (5, 2, "2024-01-07 14:58:00", None, 1, 1, "2_20240107235800_000001"),
    (6, 2, "2024-01-07 15:01:00", 180, 0, 1, "2_20240107235800_000001"),
    (7, 3, "2024-01-10 00:00:00", None, 1, 1, "3_20240110090000_000001"),
    (8, 3, "2024-01-10 00:00:00", 0, 0, 1, "3_20240110090000_000001"),
    (9, 3, "2024-01-10 00:04:00", 240, 0, 1, "3_20240110090000_000001"),
    (10, 3, "2024-01-10 00:08:00", 240, 0, 1, "3_20240110090000_000001"),
    (11, 4, "2024-01-10 00:00:00.900", None, 1, 1, "4_20240110090000_000001"),
    (12, 4, "2024-01-10 00:05:00.100", 300, 1, 2, "4_20240110090500_000002"),
    (13, None, "2024-01-11 00:00:00", None, 1, 1, "20240111090000_000001"),
    (14, None, "2024-01-11 00:01:00", 60, 0, 1, "20240111090000_000001"),
]


def timed_edge_frame(spark):
    df = spark.createDataFrame([(e[0], e[1], e[2]) for e in EDGE], "event_id bigint, user_id bigint, ts string")
    wall = F.col("ts").cast("timestamp_ntz")
    return df.select(
        "event_id", "user_id",
        utc_instant(wall).alias("event_time_utc"),
        to_local_time(wall).alias("event_time_kst"),
    )


def test_edge_cases(spark):
    for rows_per_bucket in (1_000_000, 1):
        out = add_session_columns(timed_edge_frame(spark), tie_break=["event_id"], rows_per_bucket=rows_per_bucket)
        got = sorted(((r["event_id"], r["gap_seconds"], r["is_new_session"], r["session_seq"], r["generated_session_id"]) for r in out.collect()), key=lambda t: t[0])
        assert got == [(e[0], e[3], e[4], e[5], e[6]) for e in EDGE]


def test_edge_case_weeks(spark):
    out = add_session_columns(timed_edge_frame(spark), tie_break=["event_id"])
    out = out.withColumn("event_date_kst", local_date("event_time_kst"))
    from clickstream.operators import reports

    users = {r[0]: r[1] for r in reports.weekly_active_users(out).collect()}
    sessions = {r[0]: r[1] for r in reports.weekly_sessions(reports.session_starts(out)).collect()}
    assert users == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 8): 3}
    assert sessions == {dt.date(2024, 1, 1): 4, dt.date(2024, 1, 8): 4}


def brute_force(rows, gap):
    """Sessions computed row by row in plain Python, for comparison."""
    out = {}
    by_user = {}
    for i, (u, secs) in enumerate(rows):
        by_user.setdefault(u, []).append((secs, i))
    for u, evs in by_user.items():
        evs.sort()
        seq, prev, start = 0, None, None
        for secs, i in evs:
            g = None if prev is None else secs - prev
            new = g is None or g >= gap
            if new:
                seq += 1
                start = secs
            out[i] = (g, int(new), seq, start)
            prev = secs
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(min_value=0, max_value=5000)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 7, 1000]),
)
def test_matches_brute_force(spark, rows, rows_per_bucket):
    base = dt.datetime(2024, 1, 1)
    pairs = [(u, (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S UTC")) for u, s in rows]
    df = raw_events(spark, pairs).withColumn("product_id", F.monotonically_increasing_id())
    out = sessionize(df, gap_seconds=300, rows_per_bucket=rows_per_bucket)
    expected = brute_force(rows, 300)
    got = {}
    for r in out.collect():
        i = r["product_id"]
        got[i] = r
    # Row ids follow input order within a one-partition frame; map them back by rank.
    ids = sorted(got)
    for rank, pid in enumerate(ids):
        g, new, seq, start = expected[rank]
        r = got[pid]
        assert (r["gap_seconds"], r["is_new_session"], r["session_seq"]) == (g, new, seq)
        assert r["session_start_time_kst"] == base + dt.timedelta(seconds=start, hours=9)


def test_split_equals_unsplit_on_shop_events(spark, data_root):
    for folder in ("sf0.01", "odd"):
        ev = spark.read.parquet(str(data_root / folder / "shop_events.parquet"))
        whole = sessionize(ev)
        split = sessionize(ev, rows_per_bucket=40)
        assert whole.exceptAll(split).count() == 0
        assert split.exceptAll(whole).count() == 0


def test_input_order_does_not_matter(spark, data_root):
    ev = spark.read.parquet(str(data_root / "sf0.001" / "shop_events.parquet"))
    rows = ev.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, ev.schema).repartition(5)
    a, b = sessionize(ev), sessionize(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_session_invariants(spark, data_root):
    ev = spark.read.parquet(str(data_root / "sf0.01" / "shop_events.parquet"))
    out = sessionize(ev, rows_per_bucket=200).cache()
    assert out.count() == ev.count()
    # Sequences are dense from 1 per user.
    per_user = out.groupBy("user_id").agg(F.max("session_seq").alias("m"), F.countDistinct("session_seq").alias("n"))
    assert per_user.where("m != n").count() == 0
    # Inside a session every gap is under the threshold.
    assert out.where("is_new_session = 0 AND gap_seconds >= 300").count() == 0
    # One flagged row per session id.
    flags = out.where("is_new_session = 1").groupBy("generated_session_id").count()
    assert flags.where("count != 1").count() == 0
    assert flags.count() == out.select("generated_session_id").distinct().count()
    # The session start is the earliest time of the session.
    w = Window.partitionBy("generated_session_id")
    earliest = out.withColumn("_first", F.min("event_time_kst").over(w))
    assert earliest.where(F.col("session_start_time_kst") != F.col("_first")).count() == 0
    # Weekly sessions by start week add up to the number of distinct session ids.
    from clickstream.operators import reports

    weekly = reports.weekly_sessions(reports.session_starts(out)).agg(F.sum("wau_by_generated_session_id")).first()[0]
    assert weekly == out.select("generated_session_id").distinct().count()
    out.unpersist()


def test_long_sequences_are_never_cut(spark):
    from clickstream.operators.sessionize import SEQ_OFFSET, START_OVERRIDE

    late = raw_events(spark, [(8, "2021-06-30 10:00:00 UTC")]).withColumn(SEQ_OFFSET, F.lit(1234566).cast("long"))
    out = sessionize(late.withColumn(START_OVERRIDE, F.lit(None).cast("timestamp_ntz")))
    assert out.first()["generated_session_id"].endswith("_1234567")


def test_rows_per_user_are_counted_without_reading_times(spark, tmp_path):
    raw_events(spark, [(1, "2024-09-01 00:00:00 UTC")]).write.parquet(f"{tmp_path}/events")
    plan = sessionize(spark.read.parquet(f"{tmp_path}/events"))._jdf.queryExecution().toString()
    assert "ReadSchema: struct<user_id:bigint>" in plan


def _largest_bucket(spark, pairs, rows_per_bucket):
    from clickstream.operators.sessionize import _B, _S, _assign_buckets

    df = spark.createDataFrame(pairs, f"user_id bigint, {_S} bigint")
    return _assign_buckets(df, "user_id", rows_per_bucket).groupBy("user_id", _B).count().agg(F.max("count")).first()[0]


def test_heavy_users_get_even_buckets_whatever_their_times(spark):
    steady = [(1, 1_700_000_000 + 7 * k) for k in range(4000)]
    assert _largest_bucket(spark, [*steady, (1, 0)], 200) <= 201  # one stray row dated 1970
    burst = [(2, 1_700_000_000 + k // 50) for k in range(4000)]  # 50 rows a second
    assert _largest_bucket(spark, [*steady, *burst, (2, 5)], 200) <= 250
    same_second = [(3, 1_700_000_000)] * 1000
    assert _largest_bucket(spark, [*same_second, (3, 1_700_000_001)], 200) == 1000


def test_split_sessions_with_a_stray_time_equal_unsplit_ones(spark):
    start = dt.datetime(2023, 5, 9)
    times = ["1970-01-01 00:00:00 UTC"] + [f"{start + dt.timedelta(seconds=37 * k + (k // 9) * 400)} UTC" for k in range(300)]
    events = raw_events(spark, [(user, t) for user in (1, 2, 3) for t in times])
    whole, split = sessionize(events), sessionize(events, rows_per_bucket=10)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_continued_sessions_equal_one_pass(spark, data_root):
    from clickstream.operators.sessionize import continue_sessions, last_session_rows
    from clickstream.schema import RAW_COLUMNS

    ev = spark.read.parquet(str(data_root / "odd" / "shop_events.parquet")).select(*RAW_COLUMNS)
    whole = sessionize(ev)
    cut = "2024-10-05 "
    earlier = ev.where(F.col("event_time") < F.lit(cut))
    later = ev.where(~(F.col("event_time") < F.lit(cut)))
    for rows_per_bucket in (1_000_000, 30):
        first = sessionize(earlier, rows_per_bucket=rows_per_bucket)
        rest = continue_sessions(later, last_session_rows(first), RAW_COLUMNS, rows_per_bucket=rows_per_bucket)
        both = first.unionByName(rest)
        assert both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0


def _events_table_sessions(spark, data_root, folder, gap):
    """Sessions of the shared event table (a UTC timestamp without zone, ties by event_id)."""
    events = spark.read.parquet(str(data_root / folder / "events.parquet"))
    timed = events.select(
        "event_id", "user_id",
        utc_instant("ts").alias("event_time_utc"),
        to_local_time("ts").alias("event_time_kst"),
    )
    return add_session_columns(timed, gap_seconds=gap, tie_break=["event_id"])


def _weekly(sessions):
    from clickstream.operators import reports

    rows = reports.weekly_sessions(reports.fresh_session_starts(sessions)).orderBy("week_start_kst").collect()
    return [r[1] for r in rows]


def test_published_counts_on_the_shared_event_table(spark, data_root):
    # Weekly sessions for the five weeks from 2024-01-01, as published for this table.
    assert _weekly(_events_table_sessions(spark, data_root, "sf0.001", 300)) == [230, 250, 231, 201, 78]
    s = _events_table_sessions(spark, data_root, "sf0.01", 300)
    assert _weekly(s) == [2210, 2310, 2300, 2305, 794]
    assert s.where("is_new_session = 1").count() == 9919
    assert _weekly(_events_table_sessions(spark, data_root, "sf0.01", 299)) == [2210, 2310, 2301, 2305, 794]
    assert _weekly(_events_table_sessions(spark, data_root, "sf0.01", 21600)) == [1255, 1375, 1297, 1329, 469]


def test_narrow_projection_gives_the_same_session_columns(spark, data_root):
    from clickstream.operators.sessionize import session_keys_only

    ev = spark.read.parquet(str(data_root / "odd" / "shop_events.parquet"))
    cols = ["user_id", "event_time_kst", "prev_event_time_kst", "gap_seconds", "is_new_session",
            "session_seq", "session_start_time_kst", "generated_session_id", "event_date_kst"]
    full = sessionize(ev).select(*cols)
    for rows_per_bucket in (1_000_000, 50):
        narrow = session_keys_only(ev, rows_per_bucket=rows_per_bucket).select(*cols)
        assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0
