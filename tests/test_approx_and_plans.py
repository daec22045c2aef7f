"""Approximate reports stay within 5 %; plans keep to built-in, JVM-side operators."""

from clickstream.plans import sessions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_weekly_reports_within_five_percent(spark, data_root):
    tables = str(data_root / "sf0.01")
    exact_users = {r[0]: r[1] for r in sessions.weekly_active_users_job(spark, tables).collect()}
    approx_users = {r[0]: r[1] for r in sessions.approx_weekly_active_users_job(spark, tables).collect()}
    assert exact_users.keys() == approx_users.keys()
    assert all(abs(approx_users[w] - n) <= 0.05 * n for w, n in exact_users.items())
    exact_sessions = {r[0]: r[1] for r in sessions.weekly_sessions_job(spark, tables).collect()}
    approx_sessions = {r[0]: r[1] for r in sessions.approx_weekly_sessions_job(spark, tables).collect()}
    assert exact_sessions.keys() == approx_sessions.keys()
    assert all(abs(approx_sessions[w] - n) <= 0.05 * n for w, n in exact_sessions.items())


def test_sessionize_plan_has_no_python_and_one_full_row_sort(spark, data_root):
    df = sessions.sessionize_job(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    formatted = df._jdf.queryExecution().simpleString()
    assert formatted.count("Window ") >= 1


def test_reports_read_only_needed_columns(spark, data_root):
    df = sessions.weekly_active_users_job(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().simpleString()
    assert "ReadSchema: struct<event_time:string,user_id:bigint>" in plan


def test_day_filter_prunes_partitions(spark, data_root):
    from clickstream.plans.loads import load_events
    from clickstream.sinks.publish import read_published
    from clickstream.workspace import new_work_dir

    root = new_work_dir(spark, "pruning")
    load_events(spark.read.parquet(str(data_root / "sf0.001" / "shop_events.parquet")), root)
    one_day = read_published(spark, root).where("event_date_kst = '2024-09-10'")
    plan = one_day._jdf.queryExecution().simpleString()
    assert "PartitionFilters: [isnotnull(event_date_kst" in plan
    assert one_day.count() > 0


def test_full_rows_are_sorted_once_for_all_session_windows(spark, data_root):
    df = sessions.sessionize_job(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    full_row_sorts = [line for line in plan.splitlines() if "Sort [" in line and "_cs_marker" in line]
    assert len(full_row_sorts) == 1
    assert sum(1 for line in plan.splitlines() if line.strip().startswith("+- Window") or line.strip().startswith("Window")) >= 2
