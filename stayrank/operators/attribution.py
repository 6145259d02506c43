"""Attribute page views and bookings to the searches that led to them.

Events are matched on a timeline per visitor and hotel, or against one row per trip. This avoids many-to-many
joins, so the cost stays linear in the row count even for the most active visitor.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import EPOCH, start_of_day
from stayrank.functions.common import is_non_empty, safe_divide, union_by_name
from stayrank.functions.revenue import is_confirmed
from stayrank.operators.economics import revenue_totals
from stayrank.operators.sessions import VISITOR_KEY
from stayrank.operators.skew import COPIES, KeyStrategy, join_summary, apply_per_key
from stayrank.operators.windows import onward, so_far, whole
from stayrank.sources.scratch import materialize

VISITOR_HOTEL_KEY = ("trackingId", "vhid")

ATTRIBUTION_COLUMNS = (
    "n_touches",
    "first_touch",
    "last_touch",
    "first_algo",
    "last_algo",
)

TRIP_KEY = ("trackingId", "vcid", "checkIn", "checkOut")


def attribute_detail_views(
    searches: DataFrame, views: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each view with the ``searchTime``, ``pid``, ``slot`` and ``algo`` of the page that last showed its hotel.

    Timestamp ties are broken by the lowest slot, page index and algo. All four columns are null if no page
    within ``lookback`` showed the hotel.
    """

    def attribute_views(
        strategy: KeyStrategy, visitor_pages: DataFrame, visitor_views: DataFrame
    ) -> DataFrame:
        slots = _explode_candidate_slots(strategy, visitor_pages, visitor_views)
        # The negated time is the first field, so the minimum struct is the latest page with the lowest slot.
        negated_time = start_of_day(EPOCH) - F.col("searchTime")
        page = F.struct(
            negated_time,
            (F.col("index") + 1).alias("slot"),
            "pid",
            "algo",
            "searchTime",
        )
        impressions = slots.select(
            *VISITOR_HOTEL_KEY, F.col("searchTime").alias("time"), page.alias("page")
        )
        view_events = strategy.collapse(
            visitor_views.withColumnRenamed("detailTime", "time")
        )
        timeline = strategy.ordered(
            union_by_name([impressions, view_events]), VISITOR_HOTEL_KEY, ["time"]
        ).measure(last=so_far(F.min, "page"))
        source_page = F.when(
            F.col("last.searchTime") >= F.col("time") - F.lit(lookback), F.col("last")
        )
        return strategy.expand(timeline.rows.filter(F.col(COPIES).isNotNull())).select(
            *VISITOR_HOTEL_KEY,
            F.col("time").alias("detailTime"),
            *(
                source_page[name].alias(name)
                for name in ("searchTime", "pid", "slot", "algo")
            ),
        )

    valid_pages = _filter_timeline_events(searches, "searchTime").select(
        "trackingId", "searchTime", "pid", "algo", "ranks"
    )
    valid_views = _filter_timeline_events(views, "detailTime", "vhid").select(
        *VISITOR_HOTEL_KEY, "detailTime"
    )
    return apply_per_key(VISITOR_KEY, attribute_views, valid_pages, valid_views)


def attribute_bookings(
    searches: DataFrame, bookings: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the bookings whose hotel was shown within ``lookback``, with first-touch and last-touch attribution.

    Each booking adds two timeline events: one at the start of its window to find the first touch, and one at the
    end to find the last. Bookings with the same visitor, hotel and time share these events.
    """
    join_key = (*VISITOR_HOTEL_KEY, "bookingTime")

    def compute_attribution(
        strategy: KeyStrategy, visitor_pages: DataFrame, visitor_bookings: DataFrame
    ) -> DataFrame:
        touches = (
            _explode_candidate_slots(strategy, visitor_pages, visitor_bookings)
            .groupBy(*VISITOR_HOTEL_KEY, F.col("searchTime").alias("time"))
            .agg(F.min("algo").alias("algo"))
        )
        window_bounds = F.posexplode(
            F.array(F.col("bookingTime") - F.lit(lookback), "bookingTime")
        )
        boundary_events = visitor_bookings.distinct().select(
            "*", window_bounds.alias("edge", "time")
        )
        is_touch = F.col("edge").isNull()
        touch = F.when(is_touch, F.struct("time", "algo"))
        touch_flag = is_touch.cast("long")
        timeline = strategy.ordered(
            union_by_name([touches, boundary_events]), VISITOR_HOTEL_KEY, ["time"]
        ).measure(
            n_all=whole(F.sum, touch_flag),
            n_so_far=so_far(F.sum, touch_flag),
            previous=so_far(F.max, touch),
            n_onward=onward(F.sum, touch_flag),
            following=onward(F.min, touch),
        )
        is_start = F.col("edge") == 0
        n_outside = F.col("n_all") - F.when(is_start, F.col("n_onward")).otherwise(
            F.col("n_so_far")
        )
        first_touch = F.min(F.when(is_start, F.col("following")))
        last_touch = F.max(F.when(~is_start, F.col("previous")))
        return (
            timeline.rows.filter(~is_touch)
            .groupBy(*join_key)
            .agg(
                (F.max("n_all") - F.sum(n_outside)).alias("n_touches"),
                first_touch["time"].alias("first_touch"),
                last_touch["time"].alias("last_touch"),
                first_touch["algo"].alias("first_algo"),
                last_touch["algo"].alias("last_algo"),
            )
            .filter(F.col("n_touches") > 0)
        )

    valid_pages = _filter_timeline_events(searches, "searchTime").select(
        "trackingId", "searchTime", "algo", "ranks"
    )
    valid_bookings = _filter_timeline_events(bookings, "bookingTime", "vhid")
    attribution = materialize(
        apply_per_key(
            VISITOR_KEY,
            compute_attribution,
            valid_pages,
            valid_bookings.select(*join_key),
        )
    )
    return join_summary(valid_bookings, attribution, join_key)


def revenue_by_algo(attributed_bookings: DataFrame) -> DataFrame:
    """Aggregate revenue by last-touch algo. The input must have both revenue and attribution columns."""
    totals = attributed_bookings.groupBy(F.col("last_algo").alias("algo")).agg(
        *revenue_totals()
    )
    return totals.withColumn("margin_per_booking", safe_divide("margin", "n_bookings"))


def search_funnel(pages: DataFrame, views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count the trips per city that reached each funnel stage in order: search, view, booking, confirmed booking."""
    searched_trips = materialize(
        _filter_timeline_events(pages, "searchTime", *TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(F.min("searchTime").alias("first_search"))
    )
    viewed_trips = (
        join_summary(
            _filter_timeline_events(views, "detailTime", *TRIP_KEY),
            searched_trips,
            TRIP_KEY,
        )
        .filter(F.col("detailTime") >= F.col("first_search"))
        .groupBy(*TRIP_KEY)
        .agg(F.min("detailTime").alias("first_view"))
    )
    booked_trips = (
        _filter_timeline_events(bookings, "bookingTime")
        .withColumnsRenamed({"checkin": "checkIn", "checkout": "checkOut"})
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("bookingTime").alias("last_booking"),
            F.max(F.when(is_confirmed(), F.col("bookingTime"))).alias("last_confirmed"),
        )
    )
    return (
        searched_trips.join(viewed_trips, list(TRIP_KEY), "left")
        .join(booked_trips, list(TRIP_KEY), "left")
        .groupBy("vcid")
        .agg(
            F.count("*").alias("n_trips"),
            F.count("first_view").alias("n_viewed"),
            F.count_if(F.col("last_booking") >= F.col("first_view")).alias("n_booked"),
            F.count_if(F.col("last_confirmed") >= F.col("first_view")).alias(
                "n_confirmed"
            ),
        )
        .withColumn("conversion", safe_divide("n_booked", "n_trips"))
    )


def build_hotel_bloom_filters(interactions: DataFrame) -> DataFrame:
    """Build ``hotel_bits``, a 64-bit Bloom filter of the hotels each visitor interacted with.

    The filter has no false negatives and few false positives, so it prunes most slots before the timeline is
    sorted. Its size is the same for every visitor.
    """
    return interactions.groupBy("trackingId").agg(
        F.bit_or(_hotel_bit()).alias("hotel_bits")
    )


def passes_hotel_bloom_filter() -> Column:
    """Return whether a row's ``vhid`` may be in its ``hotel_bits`` Bloom filter."""
    return F.col("vhid").isNotNull() & (
        F.col("hotel_bits").bitwiseAND(_hotel_bit()) != 0
    )


def _hotel_bit() -> Column:
    return F.expr("shiftleft(1L, pmod(hash(vhid), 64))")


def _explode_candidate_slots(
    strategy: KeyStrategy, pages: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Explode pages into ``vhid`` and ``index``, dropping most hotels that the visitor never interacted with."""
    joined = strategy.join(
        strategy.collapse(pages), build_hotel_bloom_filters(interactions), VISITOR_KEY
    )
    return joined.select("*", F.posexplode("ranks").alias("index", "vhid")).filter(
        passes_hotel_bloom_filter()
    )


def _filter_timeline_events(
    events: DataFrame, time_col: str, *required_cols: str
) -> DataFrame:
    """Keep events with a non-empty tracking id and no nulls in ``time_col`` or ``required_cols``."""
    return events.filter(is_non_empty("trackingId")).dropna(
        subset=[time_col, *required_cols]
    )
