"""Search outcome jobs: impression labelling, attribution and ranking evaluation.

Labelling dominates the cost of the impression reports. To compute the labels only once, run
``publish_impression_labels`` and pass the same ``labels_dir`` to each report.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators import attribution, evaluation
from stayrank.operators.popularity import stay_count_popularity
from stayrank.plans.inputs import JobInputs
from stayrank.sources.scratch import scratch_folder, scratch_scope
from stayrank.sources.tables import VersionedTable


def impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hotel impression in a session as ignored (0), viewed (1) or booked (2)."""
    return JobInputs(spark, data_dir).outcomes().drop("contextId", "sessionId")


def publish_impression_labels(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Store the labelled impressions for reports and models to share, and count them per search date."""
    table = VersionedTable(spark, labels_dir or scratch_folder(spark, "labels"))
    with scratch_scope():
        table.overwrite(JobInputs(spark, data_dir).outcomes())
    impressions = table.read().withColumn(
        "search_date", F.col("searchTime").cast("date")
    )
    return evaluation.response_counts(impressions, "search_date")


def attribute_detail_views(
    spark: SparkSession, data_dir: str, lookback_minutes: int = 30
) -> DataFrame:
    """Attribute each hotel detail view to the result page and slot that led to it."""
    inputs = JobInputs(spark, data_dir)
    lookback = timedelta(minutes=lookback_minutes)
    return attribution.attribute_detail_views(
        inputs.searches(), inputs.views(), lookback
    )


def attribute_bookings(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Attribute each booking to the first and last result pages that showed its hotel in the lookback window."""
    inputs = JobInputs(spark, data_dir)
    attributed = attribution.attribute_bookings(
        inputs.searches(), inputs.bookings(), timedelta(days=lookback_days)
    )
    return attributed.select("booking_id", *attribution.ATTRIBUTION_COLUMNS)


def revenue_by_algo(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 7,
    rules: RevenueRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare ranking algos by booked nights, gross value and margin, using last-touch attribution."""
    inputs = JobInputs(spark, data_dir)
    attributed = attribution.attribute_bookings(
        inputs.searches(), inputs.economics(rules), timedelta(days=lookback_days)
    )
    return attribution.revenue_by_algo(attributed)


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip conversion funnel per city: search, view, booking and confirmation."""
    inputs = JobInputs(spark, data_dir)
    return attribution.search_funnel(inputs.pages(), inputs.views(), inputs.bookings())


def compare_ranking_algos(
    spark: SparkSession,
    data_dir: str,
    control: str = "v1",
    labels_dir: str | None = None,
) -> DataFrame:
    """Compare each ranking algo's booking rate with the control's using a two-proportion z-test."""
    return evaluation.compare_algos(
        JobInputs(spark, data_dir).outcomes(labels_dir), control
    )


def ranking_quality_by_algo(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Compute NDCG and mean reciprocal rank per algo and sort order."""
    return evaluation.ranking_quality(
        JobInputs(spark, data_dir).outcomes(labels_dir), ["algo", "sort"]
    )


def position_response_rates(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Compute view and booking rates by result position."""
    return evaluation.position_response_rates(
        JobInputs(spark, data_dir).outcomes(labels_dir)
    )


def hotel_views_over_expected(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Compute each hotel's ratio of observed to expected engagement, correcting for position bias."""
    return evaluation.views_over_expected(
        JobInputs(spark, data_dir).outcomes(labels_dir)
    )


def rerank_by_popularity(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Evaluate on logged sessions whether sorting by popularity would rank viewed or booked hotels higher."""
    inputs = JobInputs(spark, data_dir)
    popularity = stay_count_popularity(inputs.raw("stay_counts"))
    return evaluation.rerank_by_popularity(inputs.outcomes(labels_dir), popularity)
