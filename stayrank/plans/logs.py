"""Log preparation jobs: extracts for one city and date range, plus a standalone job for each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.clock import LOCAL_ZONE
from stayrank.functions.search import CONFIG_FIELD
from stayrank.operators import extracts, filters, preparation
from stayrank.operators.preparation import RankingLogs
from stayrank.plans.settings import CITY, END, START
from stayrank.scope import DateLike, RunScope
from stayrank.sources import catalog, schemas
from stayrank.sources.catalog import LogTables, read_table, register_table

PAGE_ID = ("currentTime", "inputData.trackingId")


def prepare_logs(
    spark: SparkSession,
    city: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    tables: LogTables = catalog.DEFAULT_TABLES,
    config_field: str = CONFIG_FIELD,
) -> RankingLogs:
    """Build all three full extracts from catalog tables. This is the entry point for log preparation.

    Both dates default to today in the business time zone and are validated before any table is read.
    ``config_field`` is the path of the field that identifies a page's ranking configuration.
    """
    scope = RunScope.parse(city, start, end)
    searches = catalog.scan_catalog_table(
        spark, tables.searches, schemas.search_log_schema(config_field)
    )
    details = catalog.scan_catalog_table(spark, tables.details, schemas.DETAIL_LOG)
    bookings = catalog.scan_catalog_table(
        spark, tables.bookings, schemas.BOOKING_EXTRACT
    )
    return RankingLogs(
        searches=preparation.search_sessions(
            searches, scope, config_field=config_field
        ),
        details=preparation.detail_views(details, scope),
        bookings=preparation.tracked_bookings(bookings, scope),
    )


def prepare_ranking_logs(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    start: DateLike | None = START,
    end: DateLike | None = END,
) -> DataFrame:
    """Prepare a city's sessions, views and bookings together, and summarize each extract."""
    scope = RunScope.parse(city, start, end)
    tables = catalog.register_logs(spark, data_dir)
    return prepare_logs(spark, scope.city, scope.start, scope.end, tables).summary()


def search_sessions(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    start: DateLike = START,
    end: DateLike = END,
) -> DataFrame:
    """Sessionize one city's tracked searches, listing each session's hotels in display order."""
    scope = RunScope.parse(city, start, end)
    return preparation.search_sessions(
        scan_catalog_table(spark, data_dir, "search_log"), scope
    )


def detail_views(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    start: DateLike = START,
    end: DateLike = END,
) -> DataFrame:
    """Extract and flatten one city's tracked hotel page views, with timestamps in local time."""
    scope = RunScope.parse(city, start, end)
    return preparation.detail_views(
        scan_catalog_table(spark, data_dir, "detail_log"), scope
    )


def tracked_bookings(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    start: DateLike = START,
    end: DateLike = END,
) -> DataFrame:
    """Extract one city's tracked bookings, regardless of status."""
    scope = RunScope.parse(city, start, end)
    table_name = register_table(spark, data_dir, "bookings")
    return preparation.tracked_bookings(
        catalog.scan_catalog_table(spark, table_name, schemas.BOOKING_EXTRACT), scope
    )


def scan_catalog_table(
    spark: SparkSession, data_dir: str, table: str = "bookings"
) -> DataFrame:
    """Register a raw table in the catalog, read it by name and validate its schema."""
    table_name = register_table(spark, data_dir, table)
    return catalog.scan_catalog_table(spark, table_name, schemas.REQUIRED_FIELDS[table])


def filter_day_range(
    spark: SparkSession, data_dir: str, start: DateLike = START, end: DateLike = END
) -> DataFrame:
    """Select the raw page views that were loaded within a date range."""
    return filters.filter_day_range(
        read_table(spark, data_dir, "detail_log"), start, end
    )


def filter_month_range(
    spark: SparkSession, data_dir: str, start: DateLike = START, end: DateLike = END
) -> DataFrame:
    """Select the raw bookings in the month partitions that overlap a date range."""
    return filters.filter_month_range(
        read_table(spark, data_dir, "bookings"), start, end
    )


def filter_city(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Select one city's raw page views."""
    return filters.filter_city(
        read_table(spark, data_dir, "detail_log"), "detailsDataLog.cityId", city
    )


def filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw bookings that have a tracking ID."""
    return filters.filter_tracked(read_table(spark, data_dir, "bookings"), "tid")


def filter_nonempty_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw searches that returned at least one hotel."""
    search_log = read_table(spark, data_dir, "search_log")
    return filters.filter_nonempty_results(search_log, "outputData.rankList.ranks")


def extract_sort_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested sort order from each search's parameters."""
    return extracts.extract_sort_param(
        read_table(spark, data_dir, "search_log")
    ).select(*PAGE_ID, "sort")


def extract_active_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active filters for each search."""
    search_log = read_table(spark, data_dir, "search_log")
    return extracts.extract_active_filters(search_log).select(*PAGE_ID, "filters")


def extract_algo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name of the ranking algorithm that served each search."""
    return extracts.extract_algo(read_table(spark, data_dir, "search_log")).select(
        *PAGE_ID, "algo"
    )


def localize_event_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert each search's event time from UTC to the given time zone."""
    localized = extracts.localize_event_time(
        read_table(spark, data_dir, "search_log"), "searchTime", zone=zone
    )
    return localized.select(*PAGE_ID, "eventTime", "searchTime")


def project_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all tracked, non-empty result pages, with their sort order, filters, algorithm and local time."""
    return extracts.result_pages(read_table(spark, data_dir, "search_log"))


def project_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all hotel page views, casting IDs to strings and converting timestamps to local time."""
    return extracts.project_details(read_table(spark, data_dir, "detail_log"))


def project_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all bookings to the column names and ID types used by the search and detail logs."""
    return extracts.project_bookings(read_table(spark, data_dir, "bookings"))
