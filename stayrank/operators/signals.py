"""Per-hotel input signals for the ranker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.operators.economics import hotel_revenue
from stayrank.operators.exposure import impressions
from stayrank.operators.popularity import stay_count_popularity
from stayrank.operators.recency import decayed_popularity

HOTEL_KEY = ("vcid", "vhid")


def booking_signals(
    stay_counts: DataFrame, economics: DataFrame, as_of: date
) -> list[DataFrame]:
    """Return one per-hotel DataFrame each for ``popularity``, ``recent_popularity`` and ``margin_per_night``."""
    return [
        stay_count_popularity(stay_counts),
        decayed_popularity(economics, as_of).select(
            *HOTEL_KEY, F.col("popularity").alias("recent_popularity")
        ),
        hotel_revenue(economics).select(*HOTEL_KEY, "margin_per_night"),
    ]


def traffic_signals(pages: DataFrame, views: DataFrame) -> list[DataFrame]:
    """Return one per-hotel DataFrame each for ``n_shown`` and ``n_views``."""
    return [
        impressions(pages, "vcid")
        .groupBy(*HOTEL_KEY)
        .agg(F.count("*").alias("n_shown")),
        views.groupBy(*HOTEL_KEY).agg(F.count("*").alias("n_views")),
    ]


def combine_signals(signals: list[DataFrame]) -> DataFrame:
    """Merge signals into one row per hotel in any input. A single aggregation avoids a chain of outer joins."""
    unioned = union_by_name(signals)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in HOTEL_KEY
    ]
    return unioned.dropna(subset=list(HOTEL_KEY)).groupBy(*HOTEL_KEY).agg(*agg_exprs)
