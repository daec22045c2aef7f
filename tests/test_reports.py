"""Reports on small frames built by the tests, with edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from clickstream.functions.timecols import add_time_columns, week_start
from clickstream.operators import checks, reports
from clickstream.operators.sessionize import sessionize
from clickstream.schema import RAW_EVENTS


def raw(spark, pairs, source="events_2024_10.csv"):
    rows = [(t, "view", 1, 2, None, None, 1.0, u, "s") for u, t in pairs]
    return add_time_columns(spark.createDataFrame(rows, RAW_EVENTS)).withColumn("source_file", F.lit(source))


def test_top_users_rank_ties_by_user_and_skip_null_users(spark):
    pairs = [(3, "2024-01-01 00:00:00")] * 2 + [(2, "2024-01-01 00:00:00")] * 2 + [(None, "2024-01-02 00:00:00")] * 5
    out = reports.top_users_by_week(raw(spark, pairs), k=5).orderBy("rank").collect()
    assert [(r["rank"], r["user_id"], r["events"]) for r in out] == [(1, 2, 2), (2, 3, 2)]
    assert abs(out[0]["share_of_week"] - 2 / 9) < 1e-12


def test_session_size_bands(spark):
    times = ["2024-01-01 00:00:%02d" % s for s in range(6)] + ["2024-01-01 05:00:00"]
    sessions = sessionize(spark.createDataFrame([(t, "view", i, 2, None, None, 1.0, 7, "s") for i, t in enumerate(times)], RAW_EVENTS))
    bands = {r["size_band"]: r["sessions"] for r in reports.session_size_histogram(sessions).collect()}
    assert bands == {"5-9": 1, "1": 1}


def test_late_rows_by_file_handles_odd_names(spark):
    df = raw(spark, [(1, "2024-09-30 23:00:00 UTC")]).unionByName(raw(spark, [(1, "2024-10-01 00:00:00")], "misc.csv"))
    out = {r["source_file"]: r for r in reports.late_rows_by_file(df).collect()}
    assert out["events_2024_10.csv"]["late_rows"] == 1 and out["events_2024_10.csv"]["first_late_day_kst"] == "2024-10-01"
    assert out["misc.csv"]["late_rows"] == 0 and out["misc.csv"]["first_late_day_kst"] is None


def test_weekly_activity_fills_missing_counts_with_zero(spark):
    # A null-user week has rows but no active user: it reports 0 users and its sessions.
    df = sessionize(spark.createDataFrame([("2024-01-10 00:00:00", "view", 1, 2, None, None, 1.0, None, "s")], RAW_EVENTS))
    out = reports.weekly_activity(df, reports.session_starts(df)).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [(dt.date(2024, 1, 8), 0, 1)]


def test_duplicate_audit_counts_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "x int, y string")
    r = checks.duplicate_event_audit(df).first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_groups"], r["extra_copies"]) == (6, 3, 2, 3)


def test_duplicate_audit_groups_by_narrow_keys(spark, capsys):
    """Long values stay out of the shuffle and its hash tables, and a value that changes places with a null is another row."""
    audit = checks.duplicate_event_audit(spark.createDataFrame([("a", None), (None, "a"), (None, "a")], "x string, y string"))
    r = audit.first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_groups"], r["extra_copies"]) == (3, 2, 1, 1)
    audit.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(" in plan and "hashpartitioning(x#" not in plan


def test_top_users_slicing_is_exact(spark, data_root):
    events = add_time_columns(spark.read.parquet(str(data_root / "sf0.01" / "shop_events.parquet")))
    one = reports.top_users_by_week(events, k=5, slices=1)
    for slices in (2, 7):
        many = reports.top_users_by_week(events, k=5, slices=slices)
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_duration_percentiles_are_close_to_exact(spark, data_root):
    from clickstream.plans import sessions as jobs

    tables = str(data_root / "sf0.01")
    approx = {r["week_start_kst"]: r for r in jobs.session_duration_percentiles_job(spark, tables).collect()}
    summary = reports.session_summary(jobs.session_keys(spark, tables))
    exact = {}
    for r in summary.select(week_start("session_start_time_kst").alias("w"), "duration_seconds").collect():
        exact.setdefault(r["w"], []).append(r["duration_seconds"])
    assert approx.keys() == exact.keys()
    for week, values in exact.items():
        values.sort()
        n = len(values)
        assert approx[week]["sessions"] == n
        for q, col in ((0.5, "median_duration_seconds"), (0.9, "p90_duration_seconds")):
            lo = values[max(0, int(n * q) - 2)]
            hi = values[min(n - 1, int(n * q) + 2)]
            assert lo <= approx[week][col] <= hi
