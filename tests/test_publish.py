"""Publish scenarios on a small two-column table (v INT, day STRING)."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import types as T

from clickstream.sinks import catalog
from clickstream.sinks.publish import (
    EmptyBatchError,
    InvalidRunIdError,
    MissingDayError,
    TableLayout,
    backup_log,
    publish,
    read_published,
    run_history,
    stage_batch,
)

SCHEMA = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("event_date_kst", T.StringType())])
START = [(1, "2024-01-01"), (2, "2024-01-02")]
BATCH = [(20, "2024-01-02"), (30, "2024-01-03")]


class Boom(RuntimeError):
    pass


@pytest.fixture
def table(spark, tmp_path):
    root = str(tmp_path / "table")
    publish(spark.createDataFrame(START, SCHEMA), root, "start", schema=SCHEMA)
    return root


def rows(spark, root, schema=SCHEMA):
    return sorted(tuple(r) for r in read_published(spark, root, schema).collect())


def test_stage_only_is_invisible(spark, table):
    stats, path = stage_batch(spark.createDataFrame(BATCH, SCHEMA), table, "r1")
    assert stats["rows"] == 2 and stats["days"] == ["2024-01-02", "2024-01-03"]
    assert rows(spark, table) == sorted(START)
    assert rows(spark, path) == sorted(BATCH)
    stage_batch(spark.createDataFrame(BATCH, SCHEMA), table, "r1")
    assert rows(spark, path) == sorted(BATCH)


def test_a_publish_frees_its_shuffle_files(spark, table):
    """Once a batch is published, the files it was shuffled through go, long before the driver's next regular clean-up."""
    folders = [Path(str(d)) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {f for folder in folders for f in folder.glob("*/shuffle_*.data")}
    before = shuffled()
    batch = spark.range(1000).selectExpr("CAST(id AS INT) AS v", "CONCAT('2024-01-0', id % 3 + 1) AS event_date_kst")
    publish(batch, table, "r1", schema=SCHEMA)
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_new_days_are_written_once(spark, table):
    """The staged files of a day that the table lacks become the table's own; a day it has is overwritten."""
    files = {}

    def note(step, days):
        if step == "staged":
            for day in days:
                files[day] = set(os.listdir(f"{TableLayout(table).staging('r1')}/event_date_kst={day}"))

    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", schema=SCHEMA, hook=note)
    assert set(os.listdir(TableLayout(table).day("2024-01-03"))) == files["2024-01-03"]
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02"), (30, "2024-01-03")]


def test_publish_replaces_batch_days_only(spark, table):
    result = publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02"), (30, "2024-01-03")]
    assert rows(spark, TableLayout(table).backup("r1")) == [(2, "2024-01-02")]
    assert result.replaced_days == ["2024-01-02"] and result.added_days == ["2024-01-03"]
    manifest = run_history(spark, table).where("run_id = 'r1'").collect()
    assert len(manifest) == 1 and list(manifest[0]["partitions"]) == ["2024-01-02", "2024-01-03"]
    assert not os.path.exists(TableLayout(table).staging("r1"))
    existed = {r["event_date_kst"]: r["existed_before"] for r in backup_log(spark, table, "r1").collect()}
    assert existed == {"2024-01-02": True, "2024-01-03": False}


def test_publish_twice_is_idempotent(spark, table):
    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", schema=SCHEMA)
    once = rows(spark, table)
    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r2", schema=SCHEMA)
    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", schema=SCHEMA)
    assert rows(spark, table) == once
    assert run_history(spark, table).count() == 3


def test_empty_batch_is_rejected(spark, table):
    with pytest.raises(EmptyBatchError):
        publish(spark.createDataFrame([], SCHEMA), table, "r1", schema=SCHEMA)
    assert rows(spark, table) == sorted(START)
    assert not os.path.exists(TableLayout(table).staging("r1"))


def test_null_day_is_rejected_with_count(spark, table):
    with pytest.raises(MissingDayError) as err:
        publish(spark.createDataFrame(BATCH + [(40, None), (41, None)], SCHEMA), table, "r1", schema=SCHEMA)
    assert err.value.bad_rows == 2 and "2 row(s)" in str(err.value)
    assert rows(spark, table) == sorted(START)
    assert run_history(spark, table).where("run_id = 'r1'").count() == 0


def test_unsafe_run_id_is_rejected(spark, table):
    with pytest.raises(InvalidRunIdError):
        publish(spark.createDataFrame(BATCH, SCHEMA), table, "manual fix 11/05", schema=SCHEMA)
    with pytest.raises(InvalidRunIdError):
        publish(spark.createDataFrame(BATCH, SCHEMA), table, "../escape", schema=SCHEMA)
    assert rows(spark, table) == sorted(START)


def test_failure_after_replacing_rolls_back(spark, table):
    def fail(step, days):
        if step == "replaced":
            raise Boom("injected")

    with pytest.raises(Boom):
        publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", hook=fail, schema=SCHEMA)
    assert rows(spark, table) == sorted(START)
    assert not os.path.exists(TableLayout(table).day("2024-01-03"))
    assert run_history(spark, table).where("run_id = 'r1'").count() == 0
    assert rows(spark, TableLayout(table).backup("r1")) == [(2, "2024-01-02")]


def test_failure_during_backup_leaves_table(spark, table):
    def fail(step, days):
        if step == "staged":
            raise Boom("injected before backup")

    with pytest.raises(Boom):
        publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", hook=fail, schema=SCHEMA)
    assert rows(spark, table) == sorted(START)


def test_cleanup_failure_does_not_roll_back(spark, table):
    def fail(step, days):
        if step == "cleanup":
            raise Boom("injected during cleanup")

    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", hook=fail, schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02"), (30, "2024-01-03")]
    assert run_history(spark, table).where("run_id = 'r1'").count() == 1


class Stop(BaseException):
    """Stands for a driver that stops: not an Exception, so no rollback runs."""


def test_restart_keeps_first_backup(spark, table):
    batch = spark.createDataFrame(BATCH, SCHEMA)

    def stop(step, days):
        if step == "replaced":
            raise Stop()

    with pytest.raises(Stop):
        publish(batch, table, "r1", days_per_job=1, hook=stop, schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02")]
    result = publish(batch, table, "r1", schema=SCHEMA)
    assert result.resumed_backup
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02"), (30, "2024-01-03")]
    assert rows(spark, TableLayout(table).backup("r1")) == [(2, "2024-01-02")]


OTHER = [(77, "2024-01-02"), (78, "2024-01-03")]


@pytest.mark.parametrize("error", [Boom, Stop])
def test_retry_after_another_load_keeps_its_rows(spark, table, error):
    """A first attempt fails or stops midway, another run loads the same days, then the first is retried."""
    batch = spark.createDataFrame(BATCH, SCHEMA)

    def fail(step, days):
        if step == "replaced":
            raise error()

    with pytest.raises(error):
        publish(batch, table, "r1", days_per_job=1, hook=fail, schema=SCHEMA)
    publish(spark.createDataFrame(OTHER, SCHEMA), table, "r2", schema=SCHEMA)
    with pytest.raises(Boom):
        publish(batch, table, "r1", hook=lambda step, days: fail_on_replace(step), schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), *OTHER]
    publish(batch, table, "r1", schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), (20, "2024-01-02"), (30, "2024-01-03")]
    assert rows(spark, TableLayout(table).backup("r1")) == OTHER


@pytest.mark.parametrize("error", [Boom, Stop])
def test_retry_after_a_load_whose_run_id_was_used_again_keeps_its_rows(spark, table, error):
    """As above, but the other run id has loaded another day since, as a stream does with every micro-batch."""
    batch = spark.createDataFrame(BATCH, SCHEMA)

    def fail(step, days):
        if step == "replaced":
            raise error()

    with pytest.raises(error):
        publish(batch, table, "r1", days_per_job=1, hook=fail, schema=SCHEMA)
    for rows_of_a_load in (OTHER, [(90, "2024-01-04")]):
        publish(spark.createDataFrame(rows_of_a_load, SCHEMA), table, "stream", schema=SCHEMA)
    with pytest.raises(Boom):
        publish(batch, table, "r1", hook=lambda step, days: fail_on_replace(step), schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), *OTHER, (90, "2024-01-04")]


def test_retry_keeps_rows_of_a_run_that_stopped_midway(spark, table):
    """Both runs stop after replacing a day; the first is retried and fails, so the second one's rows return."""

    def stop(step, days):
        if step == "replaced":
            raise Stop()

    for run, batch in (("r1", BATCH), ("r2", OTHER)):
        with pytest.raises(Stop):
            publish(spark.createDataFrame(batch, SCHEMA), table, run, days_per_job=1, hook=stop, schema=SCHEMA)
    with pytest.raises(Boom):
        publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", hook=lambda step, days: fail_on_replace(step), schema=SCHEMA)
    assert rows(spark, table) == [(1, "2024-01-01"), OTHER[0]]


def fail_on_replace(step):
    if step == "replaced":
        raise Boom("injected")


def test_drop_and_reregister_keeps_rows(spark, table):
    name = "publish_test_db.small_table"
    catalog.register_table(spark, table, name, schema=SCHEMA)
    catalog.recover_partitions(spark, name)
    before = sorted(tuple(r) for r in spark.table(name).collect())
    parts = [r[0] for r in catalog.show_partitions(spark, name).collect()]
    assert parts == ["event_date_kst=2024-01-01", "event_date_kst=2024-01-02"]
    catalog.drop_table(spark, name)
    assert rows(spark, table) == sorted(START)
    catalog.register_table(spark, table, name, schema=SCHEMA)
    catalog.recover_partitions(spark, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == before == sorted(START)
    props = catalog.table_properties(spark, name)
    assert props["parquet.compress"] == "SNAPPY" and "description" in props
    cols = catalog.table_columns(spark, name).collect()
    assert [(c["col_name"], c["is_partition"]) for c in cols] == [("v", False), ("event_date_kst", True)]
    catalog.drop_table(spark, name)


def test_new_days_need_recovery(spark, table):
    name = "publish_test_db.recovery"
    catalog.register_table(spark, table, name, schema=SCHEMA)
    catalog.recover_partitions(spark, name)
    publish(spark.createDataFrame(BATCH, SCHEMA), table, "r1", schema=SCHEMA)
    spark.catalog.refreshTable(name)
    days_before = {r[0] for r in spark.table(name).select("event_date_kst").distinct().collect()}
    assert "2024-01-03" not in days_before
    catalog.recover_partitions(spark, name)
    days_after = {r[0] for r in spark.table(name).select("event_date_kst").distinct().collect()}
    assert days_after == {"2024-01-01", "2024-01-02", "2024-01-03"}
    catalog.drop_table(spark, name)


def test_written_files_are_snappy_parquet(spark, table):
    files = [f for d, _, fs in os.walk(table) if "/_" not in d for f in fs if f.endswith(".parquet")]
    assert files and all(".snappy." in f for f in files)


def test_registering_an_existing_name_changes_nothing(spark, table, tmp_path):
    name = "publish_test_db.kept"
    catalog.register_table(spark, table, name, schema=SCHEMA)
    catalog.register_table(spark, str(tmp_path / "elsewhere"), name, schema=SCHEMA)
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r["col_name"] == "Location"][0]
    assert location["data_type"].rstrip("/").endswith("table")
    catalog.drop_table(spark, name)
    assert rows(spark, table) == sorted(START)
