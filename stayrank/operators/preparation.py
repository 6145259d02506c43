"""Extract search sessions, hotel page views and bookings for a run's city and date range."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.functions.search import CONFIG_FIELD, SESSION_GAP_MS
from stayrank.operators.extracts import (
    project_bookings,
    project_details,
    project_searches,
)
from stayrank.operators.filters import (
    filter_city,
    filter_day_range,
    filter_month_range,
    filter_tracked,
)
from stayrank.operators.sessions import sessionize
from stayrank.scope import RunScope


class RankingLogs(NamedTuple):
    """The extracts that ranking models are trained on."""

    searches: DataFrame
    details: DataFrame
    bookings: DataFrame

    def summary(self) -> DataFrame:
        """Return the row count, visitor count and time range of each extract, including empty ones."""
        time_cols = ("searchTime", "detailTime", "bookingTime")
        summaries = [
            extract.agg(
                F.lit(name).alias("extract_name"),
                F.count("*").alias("n_rows"),
                F.count_distinct("trackingId").alias("n_visitors"),
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            )
            for name, extract, time_col in zip(
                self._fields, self, time_cols, strict=True
            )
        ]
        return union_by_name(summaries)


def search_sessions(
    search_log: DataFrame,
    scope: RunScope,
    gap_ms: int = SESSION_GAP_MS,
    config_field: str = CONFIG_FIELD,
) -> DataFrame:
    """Sessionize the searches in scope. Pages are filtered first, so the date range can truncate a session."""
    in_scope = filter_city(
        filter_day_range(search_log, scope.start, scope.end), "vcid_key", scope.city
    )
    return sessionize(project_searches(in_scope, config_field), gap_ms=gap_ms)


def detail_views(detail_log: DataFrame, scope: RunScope) -> DataFrame:
    """Return the tracked hotel page views in scope."""
    return (
        detail_log.transform(filter_day_range, scope.start, scope.end)
        .transform(filter_city, "detailsDataLog.cityId", scope.city)
        .transform(filter_tracked, "detailsDataLog.trackingID")
        .transform(project_details)
    )


def tracked_bookings(bookings: DataFrame, scope: RunScope) -> DataFrame:
    """Return the tracked bookings in scope, regardless of status."""
    return (
        bookings.transform(filter_month_range, scope.start, scope.end)
        .transform(filter_day_range, scope.start, scope.end)
        .transform(filter_city, "voyagercityid", scope.city)
        .transform(filter_tracked, "tid")
        .transform(project_bookings)
    )
