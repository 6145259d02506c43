"""Validate an external export of confirmed stays before it is used for popularity scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.operators.correlation import spearman_by_group
from stayrank.sources.csv import WIDE_DECIMAL_TYPE, MALFORMED_LINE
from stayrank.sources.schemas import STAY_COUNTS
from stayrank.sources.scratch import materialize

CITY, HOTEL, COUNT = STAY_COUNTS.names

AGREEMENT_DECIMALS = 9


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to ``scan_csv_permissive`` output: the first failed check, or null for a valid row."""
    checks = {
        "malformed_line": F.col(MALFORMED_LINE).isNotNull(),
        "missing_city": F.isnull(CITY),
        "missing_hotel": F.isnull(HOTEL),
        "missing_count": F.isnull(COUNT) | (F.trim(COUNT) == ""),
        "count_not_a_number": F.isnull(_count()),
        "negative_count": _count() < 0,
    }
    return df.withColumn(
        "reject_reason",
        F.coalesce(*(F.when(condition, name) for name, condition in checks.items())),
    )


def accepted_counts(checked: DataFrame) -> DataFrame:
    """Deduplicate valid rows for scoring, keeping each hotel's highest count in its original format."""
    return (
        checked.filter(F.isnull("reject_reason"))
        .groupBy(CITY, HOTEL)
        .agg(F.max_by(COUNT, _count()).alias(COUNT))
    )


def audit_cities(checked: DataFrame, booked_counts: DataFrame) -> DataFrame:
    """Reconcile the export with bookings for each city, including null, that has exported rows or booked nights.

    ``n_rows`` and ``n_rejected`` count exported rows, and ``n_hotels`` counts hotels with a valid row. Of these hotels,
    ``n_conflicting`` have conflicting counts and ``n_shared`` also have bookings. ``n_missing`` counts booked hotels
    with no valid row. ``rank_agreement`` is the Spearman correlation between the shared hotels' maximum exported counts
    and their booked counts. It matters more than matching totals because popularity is relative within a city.
    """
    exported = checked.select(
        CITY,
        HOTEL,
        "reject_reason",
        F.when(F.isnull("reject_reason"), _count()).alias("listed"),
    )
    booked_nights = booked_counts.filter(F.col(COUNT) > 0).select(
        CITY, HOTEL, F.col(COUNT).alias("booked")
    )
    hotel_stats = materialize(
        union_by_name([exported, booked_nights])
        .groupBy(CITY, HOTEL)
        .agg(
            F.count("listed").alias("n_accepted"),
            F.count("reject_reason").alias("n_rejected"),
            (F.min("listed") < F.max("listed")).alias("conflicts"),
            F.max("listed").alias("listed"),
            F.max("booked").alias("booked"),
        )
    )
    is_listed = F.col("listed").isNotNull()
    is_booked = F.col("booked").isNotNull()
    city_stats = hotel_stats.groupBy(CITY).agg(
        F.sum(F.col("n_accepted") + F.col("n_rejected")).alias("n_rows"),
        F.sum("n_rejected").alias("n_rejected"),
        F.count_if(is_listed).alias("n_hotels"),
        F.count_if("conflicts").alias("n_conflicting"),
        F.count_if(is_listed & is_booked).alias("n_shared"),
        F.count_if(~is_listed & is_booked).alias("n_missing"),
    )
    joined = city_stats.join(
        spearman_by_group(hotel_stats, [CITY], "listed", "booked"), CITY, "left"
    )
    return joined.select(
        *city_stats.columns,
        F.round("correlation", AGREEMENT_DECIMALS).alias("rank_agreement"),
    )


def _count() -> Column:
    return F.col(COUNT).try_cast(WIDE_DECIMAL_TYPE)
