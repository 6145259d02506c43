"""Search and confirmed booking demand per city and stay night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.clock import parse_stay_date
from stayrank.functions.common import is_non_empty, sum_or_zero
from stayrank.functions.revenue import is_confirmed

MEASURES = ("n_searchers", "n_bookings", "n_rooms")


def demand_by_stay_night(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """The distinct searchers, confirmed bookings and rooms that cover each night in each city.

    Stays are never unrolled into nights, so a search for a year costs no more than one for a day. Each stay
    adds to the counts on its first night and takes that back on check-out, and only the running totals are
    unrolled. Every window has at most one row per calendar day.
    """
    searched_stays = _extract_stay_intervals(
        searches.filter(is_non_empty("trackingId")), "checkIn", "checkOut"
    )
    booked_stays = _extract_stay_intervals(
        bookings.filter(is_confirmed()), "checkin", "checkout"
    )
    intervals = _trim_overlapping_stays(searched_stays).unionByName(
        booked_stays.select(
            "vcid",
            "start",
            "end",
            F.lit(1).alias("n_bookings"),
            F.col("rooms").alias("n_rooms"),
        ),
        allowMissingColumns=True,
    )
    sign = 1 - 2 * F.col("leaves").cast("long")
    deltas = (
        intervals.select(
            "*", F.posexplode(F.array("start", "end")).alias("leaves", "day")
        )
        .groupBy("vcid", "day")
        .agg(*(sum_or_zero(sign * F.col(name)).alias(name) for name in MEASURES))
    )
    city_window = Window.partitionBy("vcid").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "until": F.lead("day").over(city_window),
            **{name: F.sum(name).over(city_window) for name in MEASURES},
        }
    )
    active_periods = running_totals.filter(
        F.col("n_searchers") + F.col("n_bookings") > 0
    )
    nights = active_periods.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "day") - 1))
    )
    return nights.select("vcid", F.date_add("day", "offset").alias("night"), *MEASURES)


def _extract_stay_intervals(
    df: DataFrame, check_in_col: str, check_out_col: str
) -> DataFrame:
    intervals = df.withColumns(
        {"start": parse_stay_date(check_in_col), "end": parse_stay_date(check_out_col)}
    )
    return intervals.filter(F.col("vcid").isNotNull() & (F.col("start") < F.col("end")))


def _trim_overlapping_stays(searched_stays: DataFrame) -> DataFrame:
    """Trim overlapping stays per visitor and city so that no night is counted twice."""
    longest_stays = searched_stays.groupBy("vcid", "trackingId", "start").agg(
        F.max("end").alias("end")
    )
    preceding_window = (
        Window.partitionBy("vcid", "trackingId")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = longest_stays.withColumn(
        "start", F.greatest("start", F.max("end").over(preceding_window))
    )
    return trimmed.filter(F.col("start") < F.col("end")).select(
        "vcid", "start", "end", F.lit(1).alias("n_searchers")
    )
