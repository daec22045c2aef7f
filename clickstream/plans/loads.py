"""Loads: sessionize a batch of events and publish it into a day-partitioned table.

A run sessionizes its batch alone (sessions never continue across runs) and replaces exactly
the local days present in the batch.  The jobs below reproduce the operator's workflows on
the given tables: one load of everything, a replay of the logged load requests, a monthly
file-by-file load, a reload, and loads from delivered CSV text.  Each writes under a fresh
folder below the session's checkpoint folder and returns the table read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.timecols import DEFAULT_ZONE, add_time_columns
from clickstream.operators import checks
from clickstream.operators.sessionize import (
    DEFAULT_GAP_SECONDS,
    DEFAULT_TIE_BREAK,
    SESSION_COLUMNS,
    STABLE_TIE_BREAK,
    add_session_columns,
    sessionize,
)
from clickstream.plans.csv_files import csv_rows, validate_files
from clickstream.schema import RAW_EVENTS, SESSIONIZED_COLUMNS
from clickstream.sinks.publish import (
    PublishError,
    PublishResult,
    StepHook,
    backup_rows,
    check_run_id,
    default_run_id,
    publish,
    read_published,
    run_history,
    stage_batch,
    write_day_partitions,
)
from clickstream.sinks.weekly_report import read_weekly_report, refresh_weekly_report, save_weekly_report
from clickstream.sources.tables import event_csv_lines, load_runs, redelivered_csv_lines, shop_events
from clickstream.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)

#: Delivery files of the shop's two monthly extracts, oldest first.
SEPTEMBER_FILE = "events_2024_09.csv"
OCTOBER_FILE = "events_2024_10.csv"


def load_events(
    events: DataFrame,
    root: str,
    run_id: str | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    zone: str = DEFAULT_ZONE,
    output_path: str | None = None,
    debug: bool = False,
    days_per_job: int | None = None,
    hook: StepHook | None = None,
) -> PublishResult:
    """The whole load: sessionize raw events and publish them, replacing their days.

    ``debug`` prints the load's previews (time columns and first sessionized rows).
    """
    run_id = check_run_id(run_id or default_run_id())
    sessions = sessionize(events, gap_seconds=gap_seconds, zone=zone, by_day=True).select(*SESSIONIZED_COLUMNS)
    if debug:
        checks.stage_preview(add_time_columns(events, zone)).show(truncate=False)
        first_users = checks.rows_of_first_users(events, 50)
        preview = sessionize(first_users, gap_seconds=gap_seconds, zone=zone)
        checks.session_preview(preview).show(truncate=False)
    return publish(sessions, root, run_id, output_path=output_path, days_per_job=days_per_job, hook=hook, rebalance=False)


@dataclass
class RunOutcome:
    """What happened to one logged load request."""

    run_id: str
    output_path: str
    succeeded: bool
    message: str = ""
    result: PublishResult | None = None


def files_missing(events: DataFrame, files: Sequence[str], source: str = "source_file") -> list[str]:
    """Listed delivery files that have no rows among ``events``."""
    present = {r[0] for r in events.where(F.col(source).isin(list(files))).select(source).distinct().collect()}
    return sorted(set(files) - present)


def resolve_table_path(base_dir: str, output_path: str) -> str:
    """Where a logged output path lives: always below ``base_dir``, never outside it
    (a scheme, empty, ``.`` and ``..`` segments are dropped)."""
    path = output_path.split("://", 1)[-1]
    parts = [p for p in path.split("/") if p not in ("", ".", "..")]
    return "/".join([base_dir.rstrip("/"), *parts])


def replay_requests(events: DataFrame, requests: DataFrame, base_dir: str) -> list[RunOutcome]:
    """Apply logged load requests in order of ``requested_at`` (ties by ``run_id``).

    A request loads every event whose ``source_file`` is in its ``input_files`` as one
    batch.  It is rejected, changing nothing, when its run id holds unsafe characters or a
    listed file has no rows.  The request log is the operator's control data -- a handful
    of rows -- so it is read on the driver; every batch is a distributed Spark job.
    """
    outcomes: list[RunOutcome] = []
    for req in requests.orderBy("requested_at", "run_id").collect():
        run_id, files, out = req["run_id"], list(req["input_files"] or []), req["output_path"]
        try:
            check_run_id(run_id)
            missing = files_missing(events, files)
            if missing:
                raise PublishError(f"run {run_id}: no rows for input file(s) {missing}")
            batch = events.where(F.col("source_file").isin(files))
            result = load_events(batch, resolve_table_path(base_dir, out), run_id, output_path=out, debug=bool(req["debug"]))
            outcomes.append(RunOutcome(run_id, out, True, result=result))
        except PublishError as err:
            log.warning("load request %r rejected: %s", run_id, err)
            outcomes.append(RunOutcome(run_id, out, False, str(err)))
    return outcomes


def _replayed_tables(spark: SparkSession, tables_dir: str) -> tuple[str, list[str]]:
    base = new_work_dir(spark, "replay")
    requests = load_runs(spark, tables_dir)
    replay_requests(shop_events(spark, tables_dir), requests, base)
    paths = sorted({r[0] for r in requests.select("output_path").distinct().collect()})
    return base, [resolve_table_path(base, p) for p in paths]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replay_load_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table left by applying the logged load requests in order, with retries and rejections."""
    _, roots = _replayed_tables(spark, tables_dir)
    return _union_all([read_published(spark, r) for r in roots])


def run_manifest_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log left by replaying the logged requests: one row per successful run id."""
    _, roots = _replayed_tables(spark, tables_dir)
    return _union_all([run_history(spark, r) for r in roots])


def load_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after one load of every shop event into an empty location."""
    root = new_work_dir(spark, "load_events")
    load_events(shop_events(spark, tables_dir), root)
    return read_published(spark, root)


def table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table read back with its declared schema, the day as text."""
    return load_events_job(spark, tables_dir)


def reload_same_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading the same events three times (runs A, B, A): unchanged by reloads."""
    root = new_work_dir(spark, "reload")
    events = shop_events(spark, tables_dir)
    for run_id in ("reload_a", "reload_b", "reload_a"):
        load_events(events, root, run_id)
    return read_published(spark, root)


def run_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest row of one load of every shop event."""
    root = new_work_dir(spark, "manifest")
    run_id = default_run_id()
    load_events(shop_events(spark, tables_dir), root, run_id)
    return run_history(spark, root).where(F.col("run_id") == run_id)


def parquet_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionized events written as Snappy Parquet, one folder per Seoul day, and read back."""
    path = new_work_dir(spark, "parquet_sink")
    rows = sessionize(shop_events(spark, tables_dir), by_day=True).select(*SESSIONIZED_COLUMNS)
    write_day_partitions(rows, path, rebalance=False)
    return read_published(spark, path)


def _month_by_month(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, DataFrame]:
    """A table holding the September file's rows, published as one run, and the October
    file's rows as the next batch."""
    root = new_work_dir(spark, label)
    events = shop_events(spark, tables_dir)
    load_events(events.where(F.col("source_file") == SEPTEMBER_FILE), root, "month_2024_09")
    return root, events.where(F.col("source_file") == OCTOBER_FILE)


def stage_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers see after the October batch is staged (twice) over the September table:
    the September table, unchanged."""
    root, october = _month_by_month(spark, tables_dir, "stage")
    # Saved, so that its events are shuffled and sessionized once for both stagings.
    saved = new_work_dir(spark, "sessions")
    write_day_partitions(sessionize(october, by_day=True).select(*SESSIONIZED_COLUMNS), saved, rebalance=False)
    batch = read_published(spark, saved)
    stage_batch(batch, root, "month_2024_10", rebalance=False)
    stage_batch(batch, root, "month_2024_10", rebalance=False)
    return read_published(spark, root)


def replace_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The September table after the October batch replaces the days it holds."""
    root, october = _month_by_month(spark, tables_dir, "replace")
    load_events(october, root, "month_2024_10")
    return read_published(spark, root)


def backup_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old rows the October run saved from the September days it replaced."""
    root, october = _month_by_month(spark, tables_dir, "backup")
    load_events(october, root, "month_2024_10")
    return backup_rows(spark, root, "month_2024_10")


def incremental_loads(events: DataFrame, root: str, source: str = "source_file") -> list[PublishResult]:
    """Load each delivery file as its own run, in ascending file-name order."""
    files = sorted(r[0] for r in events.select(source).distinct().collect() if r[0] is not None)
    results = []
    for i, name in enumerate(files, start=1):
        results.append(load_events(events.where(F.col(source) == name), root, f"file_{i:04d}"))
    return results


def incremental_file_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading each monthly file as its own run, oldest first."""
    root = new_work_dir(spark, "incremental")
    incremental_loads(shop_events(spark, tables_dir), root)
    return read_published(spark, root)


def seam_loss(events: DataFrame, split_table: DataFrame) -> DataFrame:
    """Per local day: rows of a joint load, rows left by file-by-file loads, and the loss."""
    joint = checks.partition_row_counts(add_time_columns(events)).withColumnRenamed("row_count", "joint_rows")
    split = split_table.groupBy("event_date_kst").agg(F.count(F.lit(1)).alias("split_rows"))
    return (
        joint.join(split, "event_date_kst", "left")
        .select(
            "event_date_kst",
            "joint_rows",
            F.coalesce("split_rows", F.lit(0).cast("long")).alias("split_rows"),
        )
        .withColumn("lost_rows", F.col("joint_rows") - F.col("split_rows"))
        .orderBy("event_date_kst")
    )


def seam_loss_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul day, rows lost by loading the monthly files separately instead of together."""
    return seam_loss(shop_events(spark, tables_dir), incremental_file_loads_job(spark, tables_dir))


def load_csv_batch(lines: DataFrame, root: str, run_id: str | None = None) -> PublishResult:
    """Load every file of CSV text as one batch; a row without a valid time rejects it all."""
    return load_events(csv_rows(lines), root, run_id)


def load_csv_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading all delivered CSV files as one batch; empty when any row lacks
    a valid time, because the batch is then rejected."""
    root = new_work_dir(spark, "load_csv")
    try:
        load_csv_batch(event_csv_lines(spark, tables_dir), root)
    except PublishError as err:
        log.warning("CSV batch rejected: %s", err)
    return read_published(spark, root)


def held_back_files(validation: DataFrame) -> DataFrame:
    """Files that failed validation, with their count of rows lacking a day."""
    return validation.where(~F.col("accepted")).select("file_name", "data_rows", "null_day_rows")


def accepted_csv_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The data rows of the files that pass validation, and the saved validation of every file."""
    validation = materialize(validate_files(lines))
    accepted = validation.where(F.col("accepted")).select("file_name")
    # One row per delivered file; broadcasting them leaves the text where it is.
    return csv_rows(lines).join(F.broadcast(accepted), "file_name", "left_semi"), validation


def load_accepted_csv(lines: DataFrame, root: str, run_id: str | None = None) -> tuple[PublishResult | None, DataFrame]:
    """Validate each file, then load the files that passed as one batch.

    Returns the publish result (None when no file passed) and the held-back files.
    """
    rows, validation = accepted_csv_rows(lines)
    try:
        result = load_events(rows, root, run_id)
    except PublishError as err:
        log.warning("no accepted CSV rows loaded: %s", err)
        result = None
    return result, held_back_files(validation)


def load_accepted_csv_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading only the delivered CSV files that pass validation."""
    root = new_work_dir(spark, "load_accepted_csv")
    load_accepted_csv(event_csv_lines(spark, tables_dir), root)
    return read_published(spark, root)


def _load_redelivered(spark: SparkSession, tables_dir: str, root: str) -> PublishResult | None:
    """Load the redelivered files that pass validation and report the others."""
    result, held_back = load_accepted_csv(redelivered_csv_lines(spark, tables_dir), root, "redelivered_files")
    for row in held_back.orderBy("file_name").toLocalIterator():
        log.warning("held back %s: %d of %d rows have no day", row["file_name"], row["null_day_rows"], row["data_rows"])
    return result


def load_redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of all shop events after the redelivered daily files that pass validation replaced their days."""
    root = new_work_dir(spark, "redelivered")
    load_events(shop_events(spark, tables_dir), root, "monthly_files")
    _load_redelivered(spark, tables_dir, root)
    return read_published(spark, root)


def refresh_weekly_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved weekly activity report after redelivered files replaced some days: only the weeks they touch are computed anew."""
    root, report = new_work_dir(spark, "corrected"), new_work_dir(spark, "weekly_report")
    load_events(shop_events(spark, tables_dir), root, "monthly_files")
    save_weekly_report(spark, root, report)
    load = _load_redelivered(spark, tables_dir, root)
    if load:
        refresh_weekly_report(spark, root, report, load)
    return read_weekly_report(spark, report)


def rebuild_sessions(spark: SparkSession, root: str, run_id: str | None = None, gap_seconds: int = DEFAULT_GAP_SECONDS) -> PublishResult:
    """Sessionize all rows of a published table together and publish them in place.

    A load numbers the sessions of its own batch, so after a correction some are cut, and numbers repeat, at the edges of the
    days it replaced.  The stored times are used as they are; the delivered files are not needed.
    """
    stored = read_published(spark, root).drop(*SESSION_COLUMNS)
    sessions = add_session_columns(stored, gap_seconds, tie_break=(*DEFAULT_TIE_BREAK, *STABLE_TIE_BREAK), by_day=True)
    return publish(sessions.select(*SESSIONIZED_COLUMNS), root, run_id, rebalance=False)


def rebuild_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of all shop events after redelivered files replaced some days and its sessions were made whole again."""
    root = new_work_dir(spark, "rebuilt")
    load_events(shop_events(spark, tables_dir), root, "monthly_files")
    _load_redelivered(spark, tables_dir, root)
    rebuild_sessions(spark, root, "rebuilt_sessions")
    return read_published(spark, root)


def redelivery_differences(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Events that loading redelivered files would add, withdraw or change, with their copies on either side.

    Both sides are counted in one aggregate over the delivered columns, in which nulls equal nulls; only days that
    the accepted files hold are compared.  A changed field gives two rows, one for each version.
    """
    rows, validation = accepted_csv_rows(lines)
    days = validation.where(F.col("accepted")).select(F.explode("days").alias("event_date_kst")).distinct()
    # One row per calendar day.
    stored = add_time_columns(events).join(F.broadcast(days), "event_date_kst", "left_semi")
    event = ["event_date_kst", "event_time_utc", *[c for c in RAW_EVENTS.names if c != "event_time"]]
    sides = stored.select(*event, F.lit(True).alias("is_stored")).unionByName(
        add_time_columns(rows).select(*event, F.lit(False).alias("is_stored"))
    )
    return sides.groupBy(*event).agg(
        F.count_if("is_stored").alias("stored_copies"), F.count_if(~F.col("is_stored")).alias("new_copies")
    ).where(F.col("stored_copies") != F.col("new_copies"))


def redelivery_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the redelivered daily files would change in a table of all shop events."""
    return redelivery_differences(shop_events(spark, tables_dir), redelivered_csv_lines(spark, tables_dir))
