"""Data quality checks on the raw logs: invalid rows, late arrivals and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import utc_to_local, to_year_month
from stayrank.functions.common import fingerprint
from stayrank.functions.search import has_results

VALID_VERDICT = "ok"


def with_verdict(df: DataFrame, table_name: str) -> DataFrame:
    """Add ``verdict``: the first reason the extracts would reject a raw log row, or ``ok``."""
    checks = {"no_day": F.isnull("day"), **_build_rejection_checks(table_name)}
    reasons = [F.when(condition, reason) for reason, condition in checks.items()]
    return df.withColumn("verdict", F.coalesce(*reasons, F.lit(VALID_VERDICT)))


def _build_rejection_checks(table_name: str) -> dict[str, Column]:
    if table_name == "search_log":
        return {
            "no_city": F.isnull("vcid_key"),
            "untracked": F.isnull("inputData.trackingId"),
            "no_results": ~has_results("outputData.rankList.ranks"),
        }
    if table_name == "detail_log":
        return {
            "no_city": F.isnull("detailsDataLog.cityId"),
            "untracked": F.isnull("detailsDataLog.trackingID"),
        }
    if table_name == "bookings":
        return {
            "wrong_month": ~F.col("month").eqNullSafe(to_year_month("day")),
            "no_city": F.isnull("voyagercityid"),
            "untracked": F.isnull("tid"),
        }
    raise ValueError(f"there are no checks for table {table_name!r}")


def verdict_shares(source_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Compute each verdict's row count and share from the rejected rows. ``source_df`` is only counted."""
    total_rows = source_df.agg(F.count("*")).scalar()
    valid_count = rejected_df.agg(F.count("*").alias("count")).select(
        F.lit(VALID_VERDICT), total_rows - F.col("count")
    )
    counts = (
        rejected_df.groupBy("verdict")
        .agg(F.count("*").alias("n_rows"))
        .union(valid_count)
    )
    return counts.filter(F.col("n_rows") > 0).withColumn(
        "row_share", F.col("n_rows") / total_rows
    )


def delivery_health(log_df: DataFrame) -> DataFrame:
    """Count late rows, rows without an event time and redelivered rows per load day.

    Rows that differ only in ``day`` are duplicates, and the earliest is the original. They are matched by
    fingerprint, so only a few bytes per row are shuffled instead of the whole log.
    """
    dated = log_df.filter(F.col("day").isNotNull())
    row_hash = fingerprint(*(dated[name] for name in log_df.columns if name != "day"))
    original_counts = (
        dated.groupBy(row_hash).agg(F.min("day").alias("day")).groupBy("day").count()
    )
    delay_days = F.datediff("day", utc_to_local("eventTime").cast("date"))
    daily_stats = dated.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay_days > 0).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if(F.isnull("eventTime")).alias("n_untimed"),
    )
    n_redelivered = (F.col("n_rows") - F.coalesce("count", F.lit(0))).alias(
        "n_redelivered"
    )
    return daily_stats.join(original_counts, "day", "left").select(
        "day", "n_rows", n_redelivered, "n_late", "max_delay_days", "n_untimed"
    )
