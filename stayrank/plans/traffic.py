"""Search traffic reports: visitor behaviour, hotel exposure and demand by stay night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators import behaviour, demand, exposure
from stayrank.operators.filters import filter_tracked
from stayrank.plans.inputs import JobInputs


def sort_and_filter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and empty-result rate for each sort order and filter combination."""
    return behaviour.sort_and_filter_usage(JobInputs(spark, data_dir).searches())


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to city, dates, occupancy, sort or filters between a visitor's consecutive searches."""
    return behaviour.search_refinements(JobInputs(spark, data_dir).searches())


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session depth per platform and ranking algorithm, and how often pagination repeats a hotel."""
    return behaviour.session_depth(JobInputs(spark, data_dir).searches())


def automated_clients(
    spark: SparkSession, data_dir: str, min_burst: int = 10, window_ms: int = 60_000
) -> DataFrame:
    """Detect likely bots by the peak rate of result page requests per tracking ID."""
    return behaviour.automated_clients(
        JobInputs(spark, data_dir).searches(), min_burst, window_ms
    )


def approx_page_gap_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate per-platform quantiles of the time between a visitor's result pages, to validate the session gap."""
    return behaviour.page_gap_quantiles(JobInputs(spark, data_dir).searches(), accuracy)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of impressions across hotels per city and ranking algorithm."""
    return exposure.exposure_concentration(JobInputs(spark, data_dir).pages())


def hotel_position_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each hotel's daily first-page position under the default sort order."""
    return exposure.hotel_position_trend(JobInputs(spark, data_dir).pages())


def hotel_trailing_activity(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count daily and trailing-window impressions, views and bookings per hotel from tracked visitors."""
    inputs = JobInputs(spark, data_dir)
    views = filter_tracked(inputs.views())
    bookings = filter_tracked(inputs.bookings())
    return exposure.hotel_trailing_activity(inputs.pages(), views, bookings, days)


def approx_hotel_reach(
    spark: SparkSession, data_dir: str, precision_bits: int = 12
) -> DataFrame:
    """Estimate the number of distinct visitors each hotel was shown to, per week and overall."""
    return exposure.hotel_reach(JobInputs(spark, data_dir).searches(), precision_bits)


def approx_most_shown_hotels(
    spark: SparkSession, data_dir: str, min_share: float = 1 / 5_000
) -> DataFrame:
    """Find the hotels with the most impressions across all cities, with approximate counts."""
    return exposure.most_shown_hotels(JobInputs(spark, data_dir).searches(), min_share)


def demand_by_stay_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct searchers with confirmed rooms for each city and stay night."""
    inputs = JobInputs(spark, data_dir)
    return demand.demand_by_stay_night(inputs.searches(), inputs.bookings())
