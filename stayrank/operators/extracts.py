"""Flattened views of the three raw logs, with string IDs and local timestamps.

These are pure projections, so nested column pruning limits the scan to the fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import LOCAL_ZONE, utc_to_local, to_timestamp_ntz
from stayrank.functions.search import (
    CONFIG_FIELD,
    SORT_PARAM,
    algo_name,
    first_param_value,
    set_field_names,
)
from stayrank.operators.filters import filter_nonempty_results, filter_tracked

# Request fields shared by searches and page views.
REQUEST_FIELDS = ("flavour", "checkIn", "checkOut", "pax", "userId", "email")


def extract_sort_param(
    log: DataFrame, params: str = "inputData.params", key: str = SORT_PARAM
) -> DataFrame:
    """Add ``sort``, the requested sort order, or null for the default order."""
    return log.withColumn("sort", first_param_value(params, key))


def extract_active_filters(
    log: DataFrame, struct: str = "inputData.filterInput"
) -> DataFrame:
    """Add ``filters``, the names of the active filters. Field names are read from the struct's schema."""
    return log.withColumn(
        "filters", set_field_names(struct, log.select(struct).schema[0].dataType)
    )


def extract_algo(log: DataFrame, config_id: str = CONFIG_FIELD) -> DataFrame:
    """Add ``algo``, the ranking algorithm that served the page."""
    return log.withColumn("algo", algo_name(config_id))


def localize_event_time(
    log: DataFrame, output: str, time: str = "eventTime", zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert a UTC time (timestamp, string or epoch seconds) to local time in ``zone`` and add it as ``output``."""
    return log.withColumn(
        output,
        utc_to_local(to_timestamp_ntz(time, log.select(time).schema[0].dataType), zone),
    )


def project_searches(
    search_log: DataFrame, config_field: str = CONFIG_FIELD
) -> DataFrame:
    """Flatten the search log to one row per result page. ``config_field`` is the path to the ranking config name."""
    return (
        search_log.transform(extract_sort_param)
        .transform(extract_active_filters)
        .transform(extract_algo, config_field)
        .transform(localize_event_time, "searchTime")
        .select(
            F.col("day").alias("searchDay"),
            "searchTime",
            F.col("currentTime").alias("currentSearchTime"),
            F.col("vcid_key").alias("vcid"),
            *(f"inputData.{name}" for name in (*REQUEST_FIELDS, "trackingId")),
            "sort",
            "filters",
            "inputData.filterInput",
            "algo",
            "pid",
            "outputData.rankList.ranks",
        )
    )


def result_pages(search_log: DataFrame) -> DataFrame:
    """Return the flattened pages used for sessionization: those with a tracking ID and non-empty results."""
    return (
        project_searches(search_log)
        .transform(filter_tracked)
        .transform(filter_nonempty_results)
    )


def project_details(detail_log: DataFrame) -> DataFrame:
    """Flatten the detail log to one row per hotel page view."""
    view = F.col("detailsDataLog")
    return localize_event_time(detail_log, "detailTime").select(
        "detailTime",
        view["cityId"].cast("string").alias("vcid"),
        *(view[name].alias(name) for name in REQUEST_FIELDS),
        view["trackingID"].alias("trackingId"),
        view["hotelId"].cast("string").alias("vhid"),
    )


def with_log_columns(bookings: DataFrame) -> DataFrame:
    """Add booking time and ID columns whose names and types follow the search and detail logs."""
    return bookings.withColumns(
        {
            "bookingTime": F.col("bookingdate"),
            "vcid": F.col("voyagercityid").cast("string"),
            "vhid": F.col("voyagerhotelid").cast("string"),
            "userId": F.col("uid"),
            "trackingId": F.col("tid"),
        }
    )


def project_bookings(bookings: DataFrame) -> DataFrame:
    """Return one row per booking, without monetary columns. Booking times are already local."""
    stay_cols = ("flavour", "checkin", "checkout", "rooms", "adults", "children")
    guest_cols = ("userId", "email", "trackingId")
    return with_log_columns(bookings).select(
        "bookingTime", "vcid", "vhid", *stay_cols, *guest_cols, "status", "paymode"
    )
