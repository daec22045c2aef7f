"""Declared schemas of the raw event files and of the published session table.

The schema is declared once here; the catalog DDL and every reader derive from it, so the
files are never read with schema inference (which would turn the day key into a DATE).
"""

from pyspark.sql import types as T

#: Column holding the local calendar day; it is the table's partition column.
DAY_COLUMN = "event_date_kst"

#: The nine comma-separated fields of a delivered event file, bound by position.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

#: Columns the load derives from the raw ones, in table order.
DERIVED_EVENT_COLUMNS = T.StructType(
    [
        T.StructField("event_time_utc", T.TimestampType()),
        T.StructField("event_time_kst", T.TimestampNTZType()),
        T.StructField("prev_event_time_kst", T.TimestampNTZType()),
        T.StructField("gap_seconds", T.LongType()),
        T.StructField("is_new_session", T.IntegerType()),
        T.StructField("session_seq", T.LongType()),
        T.StructField("session_start_time_kst", T.TimestampNTZType()),
        T.StructField("generated_session_id", T.StringType()),
    ]
)

#: The published table: raw columns, derived columns, then the day partition column.
SESSIONIZED_EVENTS = T.StructType(
    RAW_EVENTS.fields
    + DERIVED_EVENT_COLUMNS.fields
    + [T.StructField(DAY_COLUMN, T.StringType())]
)

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]
SESSIONIZED_COLUMNS = [f.name for f in SESSIONIZED_EVENTS.fields]

#: Table properties recorded when the published folder is registered in the catalog.
TABLE_PROPERTIES = {
    "parquet.compress": "SNAPPY",
    "description": "Shop events with session columns, one partition per Seoul calendar day",
}


def ddl_columns(schema: T.StructType) -> str:
    """Column list of ``schema`` as DDL text, e.g. ``event_time STRING, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
