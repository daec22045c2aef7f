"""Delivered CSV event files: read them from storage, or parse their text held as lines.

Both paths bind the nine fields by position (header names are ignored), turn empty and
malformed fields into nulls, drop extra fields and keep every data row.  Parsing happens in
the JVM (Spark's CSV reader and ``from_csv``); no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstream.functions.timecols import utc_wall_clock
from clickstream.schema import RAW_EVENTS

#: CSV dialect of the deliveries: comma separated, double quotes around fields holding a
#: comma, a doubled quote inside quotes stands for one quote, whitespace is kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_TEXT_FIELDS = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_EVENTS.fields])
NUMERIC_FIELDS = tuple(f.name for f in RAW_EVENTS.fields if not isinstance(f.dataType, T.StringType))


def read_events_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV event files as one table with the fixed nine-column schema.

    Adds ``source_file``, the name of the file each row came from.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .schema(RAW_EVENTS)
        .csv(list(paths) if not isinstance(paths, str) else paths)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of files held as (file_name, line_no, line): every line but the
    header (line 1) and blank ones.  A header repeated inside a file is a data line."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def text_fields(line: Column | str = "line") -> Column:
    """The nine fields of a CSV line as text (a struct), bound by position."""
    return F.from_csv(F.col(line) if isinstance(line, str) else line, _TEXT_FIELDS.simpleString(), CSV_OPTIONS)


def field_count(line: Column | str = "line") -> Column:
    """Number of comma-separated fields, not counting commas inside double quotes."""
    text = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def typed_fields(fields: Column) -> list[Column]:
    """The nine raw columns typed as in the event schema; non-numeric numbers become null."""
    out = []
    for f in RAW_EVENTS.fields:
        value = fields[f.name]
        if f.name in NUMERIC_FIELDS:
            value = F.when(~value.rlike(r"^\s|\s$"), value.try_cast(f.dataType))  # as the CSV file reader does
        out.append(value.alias(f.name))
    return out


def parse_csv_lines(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Data rows of CSV text held as lines: ``keep`` columns, then the nine typed fields."""
    parsed = data_lines(lines).select(*keep, text_fields("line").alias("_f"))
    return parsed.select(*keep, *typed_fields(F.col("_f")))


def csv_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, data rows, rows with bad times, short and long rows,
    and rows with a non-empty non-numeric number field."""
    fields = text_fields("line")
    n_fields = field_count("line")
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    bad_number = F.lit(False)
    for name in NUMERIC_FIELDS:
        target = RAW_EVENTS[name].dataType
        raw = fields[name]
        bad_number = bad_number | (raw.isNotNull() & raw.try_cast(target).isNull())
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("blank_lines"),
        F.count_if(is_data).alias("data_rows"),
        F.count_if(is_data & utc_wall_clock(fields["event_time"]).isNull()).alias("null_time_rows"),
        F.count_if(is_data & (n_fields < 9)).alias("short_rows"),
        F.count_if(is_data & (n_fields > 9)).alias("long_rows"),
        F.count_if(is_data & bad_number).alias("bad_number_rows"),
    )
