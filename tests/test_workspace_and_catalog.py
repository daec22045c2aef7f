"""Working folders come from the session's checkpoint folder; post-load table checks."""

from clickstream.plans.catalog_jobs import external_table_job
from clickstream.plans.loads import load_events
from clickstream.sinks import catalog
from clickstream.workspace import checkpoint_root, materialize, new_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_cuts_lineage(spark):
    df = materialize(spark.range(10).selectExpr("id * 2 AS v"))
    assert sorted(r[0] for r in df.collect()) == list(range(0, 20, 2))
    assert "LogicalRDD" in df._jdf.queryExecution().analyzed().toString()


def test_registered_table_has_its_18_columns(spark, data_root):
    found = [tuple(r) for r in external_table_job(spark, str(data_root / "sf0.001")).collect()]
    assert found == [
        ("event_time", "string", False),
        ("event_type", "string", False),
        ("product_id", "bigint", False),
        ("category_id", "bigint", False),
        ("category_code", "string", False),
        ("brand", "string", False),
        ("price", "double", False),
        ("user_id", "bigint", False),
        ("user_session", "string", False),
        ("event_time_utc", "timestamp", False),
        ("event_time_kst", "timestamp_ntz", False),
        ("prev_event_time_kst", "timestamp_ntz", False),
        ("gap_seconds", "bigint", False),
        ("is_new_session", "int", False),
        ("session_seq", "bigint", False),
        ("session_start_time_kst", "timestamp_ntz", False),
        ("generated_session_id", "string", False),
        ("event_date_kst", "string", True),
    ]


def test_inspect_table_after_a_load(spark, data_root):
    root = new_work_dir(spark, "inspect")
    load_events(spark.read.parquet(str(data_root / "sf0.001" / "shop_events.parquet")), root, "inspect_run")
    name = "inspect_db.sessions"
    catalog.reregister_table(spark, root, name)
    checks = catalog.inspect_table(spark, name)
    parts = [r[0] for r in checks["partitions"].collect()]
    counts = checks["row_counts"].collect()
    assert parts == sorted(parts) and len(parts) == len(counts)
    assert [p.split("=", 1)[1] for p in parts] == [r[0] for r in counts]
    first = checks["first_rows"].collect()
    assert len(first) == 20
    keys = [(r["user_id"] is not None, r["user_id"] or 0, r["event_time_kst"]) for r in first]
    assert keys == sorted(keys)
    catalog.drop_table(spark, name)
