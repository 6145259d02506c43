"""Learning-to-rank labels: the outcome (ignored, viewed or booked) of each hotel impression in a session."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import start_of_day
from stayrank.functions.common import is_non_empty, union_by_name
from stayrank.operators.attribution import (
    build_hotel_bloom_filters,
    passes_hotel_bloom_filter,
)
from stayrank.operators.interest import INTEREST_SIGNALS, VisitorInterest
from stayrank.operators.locality import PART, PartitionLayout
from stayrank.operators.sessions import VISITOR_KEY, pages_by_session
from stayrank.operators.skew import COPIES, KeyStrategy, apply_per_key
from stayrank.operators.windows import earlier, onward, whole

IGNORED, VIEWED, BOOKED = 0, 1, 2

# Attribution windows: how long after a session's last page a response is still attributed to that session.
VIEW_HORIZON = timedelta(minutes=30)
BOOKING_HORIZON = timedelta(hours=24)

SESSION_ATTRIBUTES = ("vcid", "algo", "sort")

# Pages and responses per task. Each page is exploded into one row per hotel.
EVENTS_PER_TASK = 60_000


def impression_outcomes(
    searches: DataFrame,
    views: DataFrame,
    bookings: DataFrame,
    since: date | None = None,
    view_horizon: timedelta = VIEW_HORIZON,
    booking_horizon: timedelta = BOOKING_HORIZON,
) -> DataFrame:
    """Return one row per session and hotel shown, with the hotel's first ``position`` and its ``outcome``.

    Takes the flattened logs and excludes sessions that started before ``since``.

    Impressions and responses (views and bookings) are unioned, and a time-ordered window per visitor and hotel
    finds each impression's next view and next booking. A join would multiply a high-volume visitor's sessions by
    their responses; this approach stays linear, and pages of non-skewed visitors are shuffled only once. Most
    hotels with no response from the visitor stay in their page's ``ranks`` array until after the window sort.
    """
    return label_impressions(
        searches, views, bookings, since, view_horizon, booking_horizon
    ).drop("sessionEnd")


def label_impressions(
    searches: DataFrame,
    views: DataFrame,
    bookings: DataFrame,
    since: date | None = None,
    view_horizon: timedelta = VIEW_HORIZON,
    booking_horizon: timedelta = BOOKING_HORIZON,
    interest: VisitorInterest | None = None,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Return the ``impression_outcomes`` rows plus ``sessionEnd`` and any ``interest`` signals from the same window.

    If a ``layout`` keyed by ``vcid`` and ``as_of`` (the search date) is given, the output is partitioned according
    to it. Rows are repartitioned before the pages are exploded.
    """
    responses = _extract_responses(views, "detailTime", VIEWED).unionByName(
        _extract_responses(bookings, "bookingTime", BOOKED)
    )
    result_columns = ["outcome", *(INTEREST_SIGNALS if interest else ())]

    def assign_labels(
        strategy: KeyStrategy, visitor_searches: DataFrame, visitor_responses: DataFrame
    ) -> DataFrame:
        pages = _add_page_offsets(strategy, visitor_searches)
        if since is not None:
            pages = pages.filter(F.col("time") >= start_of_day(since))
        slots = _select_candidate_slots(
            strategy.join(
                pages, build_hotel_bloom_filters(visitor_responses), VISITOR_KEY, "left"
            )
        )
        events = visitor_responses.distinct()
        if interest:
            events = interest.with_corners(events, VIEWED)
        timeline = strategy.ordered(
            union_by_name([slots, events]), ["trackingId", "vhid"], ["time"]
        ).measure(
            next_view=onward(F.min, F.when(F.col("response") == VIEWED, F.col("time"))),
            next_booking=onward(
                F.min, F.when(F.col("response") == BOOKED, F.col("time"))
            ),
            **(interest.measures() if interest else {}),
        )
        outcome = (
            F.when(
                F.col("next_booking") <= F.col("session.end") + F.lit(booking_horizon),
                BOOKED,
            )
            .when(
                F.col("next_view") <= F.col("session.end") + F.lit(view_horizon), VIEWED
            )
            .otherwise(IGNORED)
        )
        result_exprs = {"outcome": outcome} | (interest.signals() if interest else {})
        labelled = timeline.rows.filter(F.col("session").isNotNull()).withColumns(
            result_exprs
        )
        return labelled if layout else _expand_impressions(labelled, result_columns)

    tracked_searches = searches.filter(is_non_empty("trackingId"))
    impressions = apply_per_key(
        VISITOR_KEY,
        assign_labels,
        tracked_searches,
        responses,
        rows_per_task=EVENTS_PER_TASK,
    )
    if layout is None:
        return impressions
    with_partition_keys = impressions.withColumns(
        {"vcid": F.col("session.vcid"), "as_of": F.col("time").cast("date")}
    )
    return _expand_impressions(
        layout.deal(with_partition_keys, ["trackingId", "session"]),
        result_columns,
        PART,
    )


def _extract_responses(events: DataFrame, time: str, response_type: int) -> DataFrame:
    is_valid = (
        is_non_empty("trackingId") & F.col("vhid").isNotNull() & F.col(time).isNotNull()
    )
    return events.filter(is_valid).select(
        "trackingId",
        "vhid",
        F.col(time).alias("time"),
        F.lit(response_type).alias("response"),
    )


def _add_page_offsets(strategy: KeyStrategy, searches: DataFrame) -> DataFrame:
    """Compute page offsets as a running sum of page sizes, which avoids collecting a session into one array."""
    session_pages = pages_by_session(
        strategy, searches, *SESSION_ATTRIBUTES, "searchTime"
    ).measure(
        offset=earlier(F.sum, F.size("ranks") * F.col(COPIES)),
        time=whole(F.min, "searchTime"),
        end=whole(F.max, "searchTime"),
    )
    # Build the session struct before exploding the pages, so it is cheaper to copy and hash for each hotel.
    session = F.struct("contextId", "sessionId", *SESSION_ATTRIBUTES, "end")
    offset = F.coalesce("offset", F.lit(0))
    return session_pages.rows.select(
        "trackingId", session.alias("session"), "time", offset.alias("offset"), "ranks"
    )


def _select_candidate_slots(pages: DataFrame) -> DataFrame:
    """Select the slots that may have a response, plus each page's first slot, the only one that retains ``ranks``."""
    slots = pages.select("*", F.posexplode("ranks").alias("index", "vhid"))
    is_first = F.col("index") == 0
    position = F.col("offset") + F.col("index") + 1
    ranks = F.when(is_first, F.col("ranks"))
    candidates = slots.filter(is_first | passes_hotel_bloom_filter())
    return candidates.select(
        "trackingId",
        "session",
        "time",
        "vhid",
        position.alias("position"),
        ranks.alias("ranks"),
    )


def _expand_impressions(
    slots: DataFrame, result_columns: Sequence[str], *kept: str
) -> DataFrame:
    """Explode ``ranks`` and keep each hotel's first position per session.

    The ``result_columns`` default to 0 for hotels with no candidate slot.
    """
    hotels = F.posexplode(F.coalesce("ranks", F.array("vhid"))).alias("index", "vhid")
    position = F.min(F.col("position") + F.col("index")).cast("int")
    result_aggs = [
        F.coalesce(F.max(F.when(F.col("index") == 0, F.col(name))), F.lit(0)).alias(
            name
        )
        for name in result_columns
    ]
    session_columns = [
        f"session.{name}" for name in ("contextId", "sessionId", *SESSION_ATTRIBUTES)
    ]
    time_columns = F.col("time").alias("searchTime"), F.col("session.end").alias(
        "sessionEnd"
    )
    return (
        slots.select(
            "trackingId", "session", "time", "position", *kept, *result_columns, hotels
        )
        .filter(F.col("vhid").isNotNull())
        .groupBy("trackingId", "session", "time", "vhid", *kept)
        .agg(position.alias("position"), *result_aggs)
        .select(
            "trackingId",
            *session_columns,
            *time_columns,
            "vhid",
            "position",
            *result_columns,
            *kept,
        )
    )
