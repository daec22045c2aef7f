"""Jobs over delivered CSV text held as lines (file_name, line_no, line).

Each file is one delivery; line 1 is its header, blank lines carry no row, and every other
line -- a header repeated inside the file too -- is a data row.  Parsing is JVM-side
(``from_csv``), so the work spreads over the lines' partitions like any scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.timecols import add_time_columns, event_instant
from clickstream.sinks.publish import EmptyBatchError, MissingDayError
from clickstream.sources import csv_events
from clickstream.sources.tables import event_csv_lines


def csv_rows(lines: DataFrame) -> DataFrame:
    """Data rows of every file, typed: file_name then the nine event fields."""
    return csv_events.parse_csv_lines(lines)


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: data rows, rows without a local day, the sorted days it touches, and
    whether it may be published (it has rows and every row has a day)."""
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    event_time = F.when(is_data, csv_events.text_fields("line")["event_time"])
    timed = add_time_columns(lines.select("file_name", is_data.alias("is_data"), event_time.alias("event_time")))
    return timed.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_rows"),
        F.count_if(F.col("is_data") & F.col("event_date_kst").isNull()).alias("null_day_rows"),
        F.sort_array(F.collect_set("event_date_kst")).alias("days"),
    ).withColumn("accepted", (F.col("data_rows") > 0) & (F.col("null_day_rows") == 0))


def require_publishable(validation: DataFrame) -> None:
    """Raise for the first file that may not be published, naming its count of bad rows."""
    bad = validation.where(~F.col("accepted")).orderBy("file_name").first()
    if bad is None:
        return
    if bad["null_day_rows"] > 0:
        raise MissingDayError(bad["null_day_rows"])
    raise EmptyBatchError(f"batch {bad['file_name']} rejected: it has no data rows")


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of the delivered CSV text, typed, with the file it came from."""
    return csv_rows(event_csv_lines(spark, tables_dir))


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data line: its raw time text and the UTC instant, null where the text is not a valid time."""
    fields = csv_events.data_lines(event_csv_lines(spark, tables_dir)).select(
        "file_name", "line_no", csv_events.text_fields("line")["event_time"].alias("event_time")
    )
    return fields.select(
        "file_name", "line_no", "event_time", event_instant("event_time").alias("event_time_utc")
    )


def validate_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: data rows, rows without a Seoul day, the days it touches, and
    whether it may be published."""
    return validate_files(event_csv_lines(spark, tables_dir))


def csv_line_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, blank lines, data rows, bad times, short and long rows and
    rows with non-numeric numbers."""
    return csv_events.csv_line_audit(event_csv_lines(spark, tables_dir))
