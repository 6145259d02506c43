"""Read raw tables by catalog name or from a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrank.sources.schemas import REQUIRED_FIELDS, conform_to_schema


@dataclass(frozen=True)
class LogTables:
    """The catalog names of the three raw logs."""

    searches: str = "search_log"
    details: str = "detail_log"
    bookings: str = "bookings"


DEFAULT_TABLES = LogTables()


def scan_catalog_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table or view by name, validating it against ``schema`` if given."""
    df = spark.table(name)
    return df if schema is None else conform_to_schema(df, schema, name)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table: a single Parquet file or an optionally partitioned directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a raw table from ``data_dir``, validating it against ``schema`` or its default required fields."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)),
        schema or REQUIRED_FIELDS[table],
        table,
    )


def register_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a raw table as a temporary view and return the view name."""
    view_name = f"stayrank_{table}"
    spark.read.parquet(table_path(data_dir, table)).createOrReplaceTempView(view_name)
    return view_name


def register_logs(spark: SparkSession, data_dir: str) -> LogTables:
    """Register the three raw logs as temporary views."""
    return LogTables(
        searches=register_table(spark, data_dir, "search_log"),
        details=register_table(spark, data_dir, "detail_log"),
        bookings=register_table(spark, data_dir, "bookings"),
    )
