"""Register a published table folder in the Spark catalog and inspect it.

The table is external: it points at the folder the loads write, so dropping it removes only
the definition and keeps the files.  A load adds day folders without telling the catalog;
``recover_partitions`` registers them, and until then new days are invisible through the
table.  These use whichever catalog the session has (in-memory or a Hive metastore).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickstream.operators import checks
from clickstream.schema import DAY_COLUMN, SESSIONIZED_EVENTS, TABLE_PROPERTIES, ddl_columns

#: Database and table the reports read.
DEFAULT_DATABASE = "ecommerce"
DEFAULT_TABLE = "ecommerce.user_activity_sessions"

COLUMN_LISTING = T.StructType(
    [
        T.StructField("col_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_partition", T.BooleanType()),
    ]
)


def _quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_name(database)}")


def register_table(
    spark: SparkSession,
    location: str,
    name: str = DEFAULT_TABLE,
    schema: T.StructType = SESSIONIZED_EVENTS,
    partition_column: str = DAY_COLUMN,
    properties: dict[str, str] | None = None,
) -> None:
    """Register ``location`` as an external Parquet table partitioned by the local day.

    Creates the database when the name has one.  Registering a name that exists changes
    nothing.
    """
    if "." in name:
        create_database(spark, name.rsplit(".", 1)[0])
    props = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in (properties or TABLE_PROPERTIES).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_name(name)} ({ddl_columns(schema)}) "
        f"USING parquet PARTITIONED BY ({partition_column}) "
        f"LOCATION {_sql_text(location)} TBLPROPERTIES ({props})"
    )


def recover_partitions(spark: SparkSession, name: str = DEFAULT_TABLE) -> None:
    """Register the day folders found under the table's location."""
    spark.catalog.recoverPartitions(name)


def show_partitions(spark: SparkSession, name: str = DEFAULT_TABLE) -> DataFrame:
    """Registered days as ``event_date_kst=<day>``, ascending."""
    return spark.sql(f"SHOW PARTITIONS {_quote_name(name)}").orderBy("partition")


def drop_table(spark: SparkSession, name: str = DEFAULT_TABLE) -> None:
    """Drop the table definition; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_name(name)}")


def reregister_table(spark: SparkSession, location: str, name: str = DEFAULT_TABLE) -> None:
    """Drop the definition and register it again at ``location`` with its days."""
    drop_table(spark, name)
    register_table(spark, location, name)
    recover_partitions(spark, name)


def table_columns(spark: SparkSession, name: str = DEFAULT_TABLE) -> DataFrame:
    """The table's columns in table order: name, type and whether it is a partition column."""
    cols = spark.catalog.listColumns(name)
    return spark.createDataFrame([(c.name, c.dataType, bool(c.isPartition)) for c in cols], COLUMN_LISTING)


def table_properties(spark: SparkSession, name: str = DEFAULT_TABLE) -> dict[str, str]:
    """The table's properties as a dict."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote_name(name)}").collect()}


def inspect_table(spark: SparkSession, name: str = DEFAULT_TABLE, first_rows: int = 20) -> dict[str, DataFrame]:
    """The table checks run after a load: registered days, rows per day, and the first rows
    by user and local time with their day and session id."""
    table = spark.table(name)
    return {
        "partitions": show_partitions(spark, name),
        "row_counts": checks.partition_row_counts(table),
        "first_rows": checks.first_events(table, first_rows),
    }
