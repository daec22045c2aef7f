"""Loads checked against a brute-force replay written independently with DuckDB."""

import re

from clickstream.plans import loads
from clickstream.plans.sessions_sql import sessionized_ctes
from clickstream.sinks.publish import read_published, run_history
from clickstream.workspace import new_work_dir
from tests import duck_compare as compare

SAFE = re.compile(r"[A-Za-z0-9_-]+")


def expected_replay(con):
    """Day -> rows of the last accepted request holding that day, sessionized per request."""
    requests = con.execute("SELECT run_id, input_files FROM load_runs ORDER BY requested_at, run_id").fetchall()
    present = {r[0] for r in con.execute("SELECT DISTINCT source_file FROM shop_events").fetchall()}
    table, manifests = {}, {}
    for run_id, files in requests:
        if not SAFE.fullmatch(run_id) or not files or any(f not in present for f in files):
            continue
        listed = ", ".join("'" + f + "'" for f in files)
        sql = (
            f"WITH batch AS (SELECT * FROM shop_events WHERE source_file IN ({listed})), "
            + sessionized_ctes("batch") + " SELECT * FROM sessionized"
        )
        rows = compare.duck_rows(con, sql)
        by_day = {}
        for r in rows:
            by_day.setdefault(r[-1], []).append(r)
        table.update(by_day)
        manifests.pop(run_id, None)  # a repeated run comes last
        manifests[run_id] = sorted(by_day)
    return [r for day_rows in table.values() for r in day_rows], manifests


def test_replay_matches_brute_force(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = data_root / folder
        con = compare.duck(tables)
        expected_rows, expected_manifests = expected_replay(con)
        base = new_work_dir(spark, "replay_test")
        requests = spark.read.parquet(str(tables / "load_runs.parquet"))
        events = spark.read.parquet(str(tables / "shop_events.parquet"))
        outcomes = loads.replay_requests(events, requests, base)
        root = loads.resolve_table_path(base, requests.first()["output_path"])
        ok, msg = compare.same_bag(compare.spark_rows(read_published(spark, root)), expected_rows)
        assert ok, msg
        history = {r["run_id"]: list(r["partitions"]) for r in run_history(spark, root).collect()}
        assert history == expected_manifests
        assert sum(1 for o in outcomes if not o.succeeded) >= 2


def test_manifest_history_times_increase(spark, data_root):
    rows = loads.run_manifest_history_job(spark, str(data_root / "sf0.001")).collect()
    _, expected = expected_replay(compare.duck(data_root / "sf0.001"))
    times = [r["completed_at_epoch_millis"] for r in rows]
    assert len(set(times)) == len(times)
    assert [r["run_id"] for r in sorted(rows, key=lambda r: r["completed_at_epoch_millis"])] == list(expected)


def test_redelivered_files_back_up_their_days_and_load_twice_alike(spark, data_root):
    from clickstream.sinks.publish import backup_rows

    read = lambda name: spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
    root = new_work_dir(spark, "redelivery_test")
    loads.load_events(read("shop_events"), root, "first")
    before = compare.spark_rows(read_published(spark, root))
    result, held_back = loads.load_accepted_csv(read("redelivered_csv_lines"), root, "second")
    after = compare.spark_rows(read_published(spark, root))
    saved = compare.spark_rows(backup_rows(spark, root, "second"))
    days = {r["run_id"]: set(r["partitions"]) for r in run_history(spark, root).collect()}
    assert result is not None and set(days) == {"first", "second"}
    assert all(r["data_rows"] == 0 or r["null_day_rows"] > 0 for r in held_back.collect())
    ok, msg = compare.same_bag(saved, [r for r in before if r[-1] in days["second"]])
    assert ok, msg
    loads.load_accepted_csv(read("redelivered_csv_lines"), root, "third")
    ok, msg = compare.same_bag(compare.spark_rows(read_published(spark, root)), after)
    assert ok, msg


def test_run_manifest_lists_all_days(spark, data_root):
    tables = str(data_root / "sf0.001")
    row = loads.run_manifest_job(spark, tables).first()
    con = compare.duck(data_root / "sf0.001")
    expected = [r[0] for r in con.execute(
        "SELECT DISTINCT strftime(try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') "
        "+ INTERVAL 9 HOUR, '%Y-%m-%d') AS d FROM shop_events ORDER BY 1").fetchall()]
    assert list(row["partitions"]) == expected


def test_logged_output_paths_stay_below_the_base():
    assert loads.resolve_table_path("/w/base", "warehouse/shop/t") == "/w/base/warehouse/shop/t"
    assert loads.resolve_table_path("/w/base/", "/abs/../../t") == "/w/base/abs/t"
    assert loads.resolve_table_path("/w/base", "s3://bucket/./t") == "/w/base/bucket/t"


def test_reload_backs_up_the_first_table_and_keeps_one_manifest_per_run(spark, data_root):
    from clickstream.sinks.publish import backup_rows

    events = spark.read.parquet(str(data_root / "sf0.001" / "shop_events.parquet"))
    root = new_work_dir(spark, "reload_test")
    loads.load_events(events, root, "run_a")
    first = read_published(spark, root).cache()
    first.count()
    loads.load_events(events, root, "run_b")
    loads.load_events(events, root, "run_a")
    saved = backup_rows(spark, root, "run_b")
    assert saved.exceptAll(first).count() == 0 and first.exceptAll(saved).count() == 0
    after = read_published(spark, root)
    assert after.exceptAll(first).count() == 0 and first.exceptAll(after).count() == 0
    manifests = {r["run_id"]: list(r["partitions"]) for r in run_history(spark, root).collect()}
    assert set(manifests) == {"run_a", "run_b"} and manifests["run_a"] == manifests["run_b"]
    first.unpersist()


def test_rejected_csv_batch_names_its_bad_rows_and_leaves_nothing(spark, data_root):
    import os

    import pytest

    from clickstream.sinks.publish import MissingDayError, TableLayout

    lines = spark.read.parquet(str(data_root / "sf0.001" / "event_csv_lines.parquet"))
    root = new_work_dir(spark, "csv_reject_test")
    with pytest.raises(MissingDayError) as err:
        loads.load_csv_batch(lines, root, "csv_run")
    assert err.value.bad_rows > 0 and str(err.value.bad_rows) in str(err.value)
    assert not os.path.exists(TableLayout(root.removeprefix("file:")).staging("csv_run"))
    assert read_published(spark, root).count() == 0


def test_a_batch_staged_twice_is_sessionized_once(spark, tmp_path, monkeypatch):
    """Made-up views of both months: both stagings read the saved sessions of October, not the events."""
    schema = "event_time string, event_type string, product_id long, category_id long, category_code string, brand string, price double, user_id long, user_session string, source_file string"
    made_up = [(f"2024-{month}-{day} 10:00:00 UTC", "view", 1, 1, None, None, 1.0, 7, "s", f"events_2024_{month}.csv") for month in ("09", "10") for day in (11, 12)]
    spark.createDataFrame(made_up, schema).write.parquet(f"{tmp_path}/shop_events.parquet")
    staged, stage = [], loads.stage_batch

    def note(batch, *args, **options):
        staged.append(batch.inputFiles())
        stats, path = stage(batch, *args, **options)
        assert stats["rows"] == 2 and stats["days"] == ["2024-10-11", "2024-10-12"]
        return stats, path

    monkeypatch.setattr(loads, "stage_batch", note)
    seen = loads.stage_batch_job(spark, str(tmp_path))
    assert sorted(r["event_date_kst"] for r in seen.collect()) == ["2024-09-11", "2024-09-12"]
    assert len(staged) == 2 and staged[0] == staged[1] and not any("shop_events" in file for file in staged[0])
