"""Data quality checks to run on raw logs and external exports before downstream use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.operators import quality, stay_audit
from stayrank.operators.popularity import count_confirmed_stays
from stayrank.sources import csv, schemas
from stayrank.sources.catalog import read_table
from stayrank.sources.scratch import materialize, scratch_folder
from stayrank.sources.tables import VersionedTable

EXTRACT_FIELDS = {
    "search_log": schemas.SEARCH_EXTRACT,
    "detail_log": schemas.DETAIL_LOG,
    "bookings": schemas.BOOKING_EXTRACT,
}


def quarantine_unusable_rows(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that the extracts would drop, with a reason, and count rows per verdict.

    Full rows are written to one table per source under ``quarantine_dir``.
    """
    tables = {
        name: read_table(spark, data_dir, name, fields)
        for name, fields in EXTRACT_FIELDS.items()
    }
    quarantine_dir = quarantine_dir or scratch_folder(spark, "quarantine")
    reports = {}
    for name, table in tables.items():
        quarantine = VersionedTable(spark, f"{quarantine_dir}/{name}")
        quarantine.overwrite(
            quality.with_verdict(table, name).filter(
                F.col("verdict") != quality.VALID_VERDICT
            )
        )
        reports[name] = quality.verdict_shares(table, quarantine.read())
    return _union_with_source_table(reports)


def log_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and redelivered rows per log and load day."""
    logs = ("search_log", "detail_log")
    return _union_with_source_table(
        {
            name: quality.delivery_health(read_table(spark, data_dir, name))
            for name in logs
        }
    )


def audit_stay_export(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    quarantine_dir: str | None = None,
    clean_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Validate a CSV of confirmed stays: quarantine invalid rows and reconcile each city's hotels with bookings.

    Rejected rows are written in full to the table in ``quarantine_dir`` with their ``reject_reason``. Accepted
    hotels are exported as CSV to ``clean_dir``, if given. If ``csv_dir`` is omitted, the stay count table is
    exported first, with spreadsheet-style decimal counts such as 3.0.
    """
    path = csv_dir or _export_with_decimal_counts(spark, data_dir)
    raw_rows = csv.scan_csv_permissive(
        spark, path, schemas.STAY_COUNTS.names, multiline or not csv_dir
    )
    validated = stay_audit.with_reject_reason(materialize(raw_rows))
    quarantine = VersionedTable(
        spark, quarantine_dir or scratch_folder(spark, "quarantine")
    )
    quarantine.overwrite(validated.filter(F.col("reject_reason").isNotNull()))
    if clean_dir:
        csv.export_csv(stay_audit.accepted_counts(validated), clean_dir)
    return stay_audit.audit_cities(
        validated, count_confirmed_stays(read_table(spark, data_dir, "bookings"))
    )


def _export_with_decimal_counts(spark: SparkSession, data_dir: str) -> str:
    path, (city_col, hotel_col, count_col) = (
        f"{scratch_folder(spark, 'stay-counts')}/csv",
        schemas.STAY_COUNTS.names,
    )
    decimal_count = F.col(count_col).cast("decimal(20, 1)").alias(count_col)
    csv.write_csv(
        read_table(spark, data_dir, "stay_counts").select(
            city_col, hotel_col, decimal_count
        ),
        path,
    )
    return path


def _union_with_source_table(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        report.select(F.lit(name).alias("source_table"), "*")
        for name, report in reports.items()
    )
