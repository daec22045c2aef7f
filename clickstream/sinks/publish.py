"""Publish a batch of sessionized events into a day-partitioned Parquet table.

A load replaces whole local days: every day present in the batch is replaced by the batch's
rows of that day, days the table did not have are added, and all other days keep their
rows.  Nothing is appended or merged, so loading the same batch again leaves the same table.

Layout under the table folder (Spark's readers skip names starting with ``_``)::

    <root>/event_date_kst=<day>/                          live data
    <root>/_staging/run_id=<id>/event_date_kst=<day>/     the batch, hidden until published
    <root>/_backup/run_id=<id>/event_date_kst=<day>/      old rows of the days the run replaced
    <root>/_backup_log/run_id=<id>/                       per batch day: did it exist before
    <root>/_day_log/event_date_kst=<day>/                 the run that last replaced the day
    <root>/_job_status/run_id=<id>/                       manifest of a finished run

Order of a publish, each step a Spark job:

1. **stage** the batch (rebalanced by day so each day gets a few well-sized files), while an
   ``Observation`` collects its row count, rows without a day and its set of days;
2. **validate**: an empty batch or one with a day-less row is rejected, staging is removed and
   the table is untouched;
3. **back up** the live rows of the batch days (partition-pruned read) and record which days
   existed; finished before any day is replaced.  A retry of an unfinished run keeps the
   backup it already took of days that no other run has replaced since, as they may already hold
   the new rows;
4. **replace** the batch days from staging (optionally a few days per job), after noting in the
   day log which run does so: days the table lacks are moved in, all others are overwritten;
5. write the **manifest** row last, then remove staging (a clean-up error is only reported).

If step 4 or the manifest fails, the replaced days are restored from the backup, days the run
added are removed, and the error is re-raised.  Like any file-based table without a
transaction log, this assumes one writer at a time.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstream.schema import DAY_COLUMN, SESSIONIZED_COLUMNS, SESSIONIZED_EVENTS
from clickstream.workspace import free_shuffle_files

log = logging.getLogger(__name__)

#: A run id names folders that are overwritten, so only these characters are accepted.
RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]+")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("output_path", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("completed_at_epoch_millis", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)

BACKUP_LOG_SCHEMA = T.StructType(
    [
        T.StructField(DAY_COLUMN, T.StringType()),
        T.StructField("existed_before", T.BooleanType()),
        T.StructField("recorded_at_epoch_millis", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)

DAY_LOG_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField(DAY_COLUMN, T.StringType())])

#: Called with a step name and the days concerned; raising from it aborts the publish.
StepHook = Callable[[str, Sequence[str]], None]


class PublishError(RuntimeError):
    """A batch was rejected or a publish failed; the table was left as it was."""


class InvalidRunIdError(PublishError):
    pass


class EmptyBatchError(PublishError):
    pass


class MissingDayError(PublishError):
    """Rows without a local day (their time did not parse)."""

    def __init__(self, bad_rows: int):
        super().__init__(f"batch rejected: {bad_rows} row(s) have no event day (unparseable event_time)")
        self.bad_rows = bad_rows


@dataclass
class PublishResult:
    run_id: str
    output_path: str
    partitions: list[str]
    rows: int
    completed_at_epoch_millis: int
    resumed_backup: bool = False
    replaced_days: list[str] = field(default_factory=list)
    added_days: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class TableLayout:
    """Paths of a published table and its bookkeeping folders, and the table's schema."""

    root: str
    schema: T.StructType = SESSIONIZED_EVENTS

    def staging(self, run_id: str) -> str:
        return f"{self.root}/_staging/run_id={run_id}"

    def backup(self, run_id: str) -> str:
        return f"{self.root}/_backup/run_id={run_id}"

    @property
    def backup_log(self) -> str:
        return f"{self.root}/_backup_log"

    @property
    def day_log(self) -> str:
        return f"{self.root}/_day_log"

    @property
    def manifest(self) -> str:
        return f"{self.root}/_job_status"

    def day(self, day: str) -> str:
        return f"{self.root}/{DAY_COLUMN}={day}"


def check_run_id(run_id: str) -> str:
    """Return ``run_id`` if it holds only letters, digits, ``_`` and ``-``; else raise."""
    if not isinstance(run_id, str) or not RUN_ID_PATTERN.fullmatch(run_id):
        raise InvalidRunIdError(f"run id {run_id!r} may hold only letters, digits, '_' and '-'")
    return run_id


def default_run_id() -> str:
    """``run_<epoch millis>``, the run id used when the caller gives none."""
    return f"run_{int(time.time() * 1000)}"


# ---------------------------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem through the session's JVM; paths we created only)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _move_in_new_days(spark: SparkSession, layout: TableLayout, staging_path: str, days: Sequence[str]) -> list[str]:
    """Move the staged folders of days that the table lacks into it; returns the other days."""
    others = []
    for day in days:
        fs, target = _fs_path(spark, layout.day(day))
        staged = _fs_path(spark, f"{staging_path}/{DAY_COLUMN}={day}")[1]
        if fs.exists(target) or not fs.exists(staged):
            others.append(day)
        elif not fs.rename(staged, target):
            raise PublishError(f"could not move the staged rows of {day} into the table")
    spark.catalog.refreshByPath(layout.root)
    return others


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created (staging of a run, a day a failed run added)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


# ---------------------------------------------------------------------------------------------
# Readers


def read_published(spark: SparkSession, root: str, schema: T.StructType = SESSIONIZED_EVENTS) -> DataFrame:
    """Read a published table with its declared schema; the day stays text.

    An absent or empty folder reads as an empty table.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """The load log of a table: one row per run id with its last successful run."""
    path = TableLayout(root).manifest
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("run_id", "output_path", "partitions", "completed_at_epoch_millis")
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(path)
        .select("run_id", "output_path", "partitions", "completed_at_epoch_millis")
    )


def backup_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Rows a run saved from the days it replaced."""
    return read_published(spark, TableLayout(root).backup(check_run_id(run_id)))


def backup_log(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per run and batch day: whether the day existed in the table before the run."""
    path = TableLayout(root).backup_log
    if not path_exists(spark, path):
        return spark.createDataFrame([], BACKUP_LOG_SCHEMA)
    df = spark.read.schema(BACKUP_LOG_SCHEMA).json(path)
    return df.where(F.col("run_id") == run_id) if run_id is not None else df


# ---------------------------------------------------------------------------------------------
# Writers


def _table_columns(df: DataFrame) -> list[str]:
    """The session table's columns when ``df`` has them all, else all of ``df``'s columns."""
    return SESSIONIZED_COLUMNS if set(SESSIONIZED_COLUMNS) <= set(df.columns) else df.columns


def write_day_partitions(df: DataFrame, path: str, dynamic: bool = False, rebalance: bool = True) -> None:
    """Write rows as Snappy Parquet, one ``event_date_kst=<day>`` folder per day.

    ``dynamic=False`` replaces everything under ``path``; ``dynamic=True`` replaces only the
    days present in ``df``.  ``rebalance`` asks adaptive execution for evenly sized output
    partitions per day (it splits a heavy day instead of sending it to one task).
    """
    out = df.select(*_table_columns(df))
    if rebalance:
        out = out.hint("rebalance", DAY_COLUMN)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", "snappy")
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def stage_batch(batch: DataFrame, root: str, run_id: str, rebalance: bool = True) -> tuple[dict, str]:
    """Write ``batch`` under ``_staging/run_id=<id>``, where table readers cannot see it.

    A second staging with the same run id overwrites the first.  Returns what an observation
    collected during the write -- rows, rows without a day, sorted days -- and the path.
    """
    check_run_id(run_id)
    path = TableLayout(root).staging(run_id)
    obs = Observation(f"stage_{run_id}_{time.time_ns()}")
    observed = batch.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(DAY_COLUMN).isNull()).alias("null_day_rows"),
        F.sort_array(F.collect_set(DAY_COLUMN)).alias("days"),
    )
    write_day_partitions(observed, path, rebalance=rebalance)
    try:
        stats = obs.get
    except Exception:
        # An empty batch runs no task that could report the observation; count the staged copy.
        staged = read_published(batch.sparkSession, path, batch.select(*_table_columns(batch)).schema)
        stats = staged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(DAY_COLUMN).isNull()).alias("null_day_rows"),
            F.sort_array(F.collect_set(DAY_COLUMN)).alias("days"),
        ).first().asDict()
    return {
        "rows": int(stats.get("rows") or 0),
        "null_day_rows": int(stats.get("null_day_rows") or 0),
        "days": list(stats.get("days") or []),
    }, path


def validate_staged(spark: SparkSession, stats: dict, staging_path: str, schema: T.StructType = SESSIONIZED_EVENTS) -> list[str]:
    """Reject an empty batch, one with rows lacking a day, or a staging copy whose days
    differ from those observed while writing it.  Returns the batch's sorted days."""
    if stats["rows"] == 0:
        raise EmptyBatchError("batch rejected: it has no rows")
    if stats["null_day_rows"] > 0:
        raise MissingDayError(stats["null_day_rows"])
    staged = read_published(spark, staging_path, schema)
    staged_days = sorted(r[0] for r in staged.select(DAY_COLUMN).distinct().collect())
    if staged_days != sorted(stats["days"]):
        raise PublishError(f"staged days {staged_days} differ from the batch's days {stats['days']}")
    return staged_days


def _live_days(spark: SparkSession, layout: TableLayout, days: Sequence[str]) -> list[str]:
    """Which of ``days`` the live table holds (a pruned read of the partition column only)."""
    live = read_published(spark, layout.root, layout.schema)
    return sorted(r[0] for r in live.where(F.col(DAY_COLUMN).isin(list(days))).select(DAY_COLUMN).distinct().collect())


def _unfinished_backup(spark: SparkSession, layout: TableLayout, run_id: str) -> DataFrame | None:
    """The backup log of ``run_id`` if it was taken after the run's last completion."""
    log_rows = backup_log(spark, layout.root, run_id)
    recorded = log_rows.agg(F.max("recorded_at_epoch_millis")).first()[0]
    if recorded is None:
        return None
    done = run_history(spark, layout.root).where(F.col("run_id") == run_id).agg(F.max("completed_at_epoch_millis")).first()[0]
    if done is not None and done >= recorded:
        return None
    return log_rows


def _days_replaced_by(spark: SparkSession, layout: TableLayout, run_id: str) -> set[str]:
    """Days that this run was the last to replace, or was about to."""
    if not path_exists(spark, layout.day_log):
        return set()
    log_rows = spark.read.schema(DAY_LOG_SCHEMA).json(layout.day_log)
    return {r[DAY_COLUMN] for r in log_rows.where(F.col("run_id") == run_id).collect()}


def _log_days(spark: SparkSession, layout: TableLayout, run_id: str, days: Sequence[str]) -> None:
    """Note that this run is the last to replace ``days``."""
    rows = spark.createDataFrame([(run_id, d) for d in days], DAY_LOG_SCHEMA).coalesce(1)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN).json(layout.day_log)


def backup_days(spark: SparkSession, layout: TableLayout, run_id: str, days: Sequence[str]) -> tuple[dict[str, bool], bool]:
    """Copy the live rows of ``days`` to the run's backup and record which days existed.

    Returns ({day: existed_before}, resumed).  An unfinished earlier attempt of the same run
    keeps its backup of the days it was the last to replace, because they may already hold this
    run's rows.  All other days hold the rows of other runs, so they are backed up anew.
    """
    previous = _unfinished_backup(spark, layout, run_id)
    if previous is None:
        return _copy_to_backup(spark, layout, run_id, days), False
    logged = {r[DAY_COLUMN]: r for r in previous.collect()}
    own = _days_replaced_by(spark, layout, run_id)
    kept = {d: r for d, r in logged.items() if d in own}
    fresh = [d for d in days if d not in kept]
    if fresh:
        return _copy_to_backup(spark, layout, run_id, fresh, kept), bool(kept)
    return {d: bool(r["existed_before"]) for d, r in kept.items()}, True


def _copy_to_backup(spark: SparkSession, layout: TableLayout, run_id: str, days: Sequence[str], kept: dict | None = None) -> dict[str, bool]:
    """Back up ``days``; ``kept`` holds the log rows of days whose earlier backup stays."""
    present = _live_days(spark, layout, days)
    live = read_published(spark, layout.root, layout.schema).where(F.col(DAY_COLUMN).isin(present))
    path = layout.backup(run_id)
    if present or not kept:
        # A file-to-file copy of whole days: the live files are already sized, so no rebalance.
        # With no live day to save, a fresh run still overwrites the backup with an empty set.
        write_day_partitions(live, path, dynamic=bool(kept), rebalance=False)
    now = int(time.time() * 1000)
    rows = [(d, d in present, now, run_id) for d in days]
    rows += [(d, bool(r["existed_before"]), r["recorded_at_epoch_millis"], run_id) for d, r in (kept or {}).items()]
    (
        spark.createDataFrame(rows, BACKUP_LOG_SCHEMA)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .json(layout.backup_log)
    )
    return {day: existed for day, existed, *_ in rows}


def replace_days(spark: SparkSession, layout: TableLayout, staging_path: str, days: Sequence[str],
                 days_per_job: int | None = None, hook: StepHook | None = None) -> None:
    """Replace ``days`` of the live table with the staged rows.

    Days that the table lacks are moved, so their rows are written once only.  The others are copied by a dynamic
    partition overwrite.
    """
    step = days_per_job or len(days) or 1
    for i in range(0, len(days), step):
        chunk = list(days[i : i + step])
        present = _move_in_new_days(spark, layout, staging_path, chunk)
        if present:
            staged = read_published(spark, staging_path, layout.schema).where(F.col(DAY_COLUMN).isin(present))
            write_day_partitions(staged, layout.root, dynamic=True, rebalance=False)
        if hook:
            hook("replaced", chunk)


def rollback(spark: SparkSession, layout: TableLayout, run_id: str, existed: dict[str, bool]) -> None:
    """Restore the days a run replaced from its backup and remove the days it added."""
    restore = sorted(d for d, e in existed.items() if e)
    if restore:
        saved = read_published(spark, layout.backup(run_id), layout.schema).where(F.col(DAY_COLUMN).isin(restore))
        write_day_partitions(saved, layout.root, dynamic=True, rebalance=False)
    for day in sorted(d for d, e in existed.items() if not e):
        _remove_own_folder(spark, layout.day(day))


def write_manifest(spark: SparkSession, layout: TableLayout, run_id: str, output_path: str, days: Sequence[str]) -> int:
    """Record a finished run; a rerun of the same id replaces its record.  Returns its time."""
    completed = int(time.time() * 1000)
    row = [(output_path, sorted(days), completed, run_id)]
    (
        spark.createDataFrame(row, MANIFEST_SCHEMA)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .json(layout.manifest)
    )
    return completed


def publish(
    batch: DataFrame,
    root: str,
    run_id: str | None = None,
    output_path: str | None = None,
    days_per_job: int | None = None,
    hook: StepHook | None = None,
    schema: T.StructType = SESSIONIZED_EVENTS,
    rebalance: bool = True,
) -> PublishResult:
    """Publish sessionized rows into the table at ``root``, replacing the batch's days.

    ``output_path`` is the path recorded in the manifest (default ``root``).  ``hook`` is
    called after each step (``staged``, ``backed_up``, ``replaced`` per group of days,
    ``cleanup``) for monitoring; an exception it raises is treated like a failure of that
    step.  ``schema`` is the table's declared schema, partition column last.  ``rebalance=False``
    saves a shuffle of the batch if its rows are already dealt out by day.
    """
    spark = batch.sparkSession
    run_id = check_run_id(run_id or default_run_id())
    layout = TableLayout(root.rstrip("/"), schema)
    stats, staging_path = stage_batch(batch, layout.root, run_id, rebalance)
    try:
        days = validate_staged(spark, stats, staging_path, schema)
        if hook:
            hook("staged", days)
    except Exception:
        _remove_own_folder(spark, staging_path)
        raise

    existed, resumed = backup_days(spark, layout, run_id, days)
    if hook:
        hook("backed_up", days)

    try:
        _log_days(spark, layout, run_id, days)
        replace_days(spark, layout, staging_path, days, days_per_job, hook)
        completed = write_manifest(spark, layout, run_id, output_path or layout.root, days)
    except Exception:
        log.exception("publish of run %s failed; rolling back", run_id)
        rollback(spark, layout, run_id, existed)
        raise

    try:
        if hook:
            hook("cleanup", days)
        _remove_own_folder(spark, staging_path)
    except Exception:
        log.warning("could not remove staging folder %s", staging_path, exc_info=True)
    free_shuffle_files(spark)

    return PublishResult(
        run_id=run_id,
        output_path=output_path or layout.root,
        partitions=days,
        rows=stats["rows"],
        completed_at_epoch_millis=completed,
        resumed_backup=resumed,
        replaced_days=[d for d in days if existed.get(d)],
        added_days=[d for d in days if not existed.get(d)],
    )
