"""Search behaviour metrics: sort and filter usage, refinements, session depth and request rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import is_non_empty, safe_divide
from stayrank.functions.search import SESSION_GAP_MS, has_results, is_first_page
from stayrank.operators.distribution import describe_by_group
from stayrank.operators.filters import filter_tracked
from stayrank.operators.sessions import SESSION_KEY, VISITOR_KEY, pages_by_session
from stayrank.operators.skew import COPIES, KeyStrategy, apply_per_key
from stayrank.operators.windows import earlier, so_far


def sort_and_filter_usage(searches: DataFrame) -> DataFrame:
    """Compute first-page search counts and the empty-result rate for each combination of sort and filters."""
    first_pages = searches.filter(is_first_page())
    usage = first_pages.groupBy(
        "sort", F.array_join("filters", ",").alias("filter_names")
    ).agg(
        F.count("*").alias("n_searches"),
        F.count_distinct(F.nullif(F.col("trackingId"), F.lit(""))).alias("n_visitors"),
        F.count_if(~has_results()).alias("n_empty"),
    )
    return usage.select(
        "sort",
        "filter_names",
        "n_searches",
        (F.col("n_searches") / first_pages.agg(F.count("*")).scalar()).alias(
            "search_share"
        ),
        "n_visitors",
        "n_empty",
        safe_divide("n_empty", "n_searches").alias("empty_rate"),
    )


def search_refinements(searches: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count which criteria change between a visitor's consecutive searches that are at most ``gap_ms`` apart.

    Distinct searches by one visitor in the same millisecond cannot be ordered and are excluded.
    """
    criteria = {
        "city": F.col("vcid"),
        "dates": F.struct("checkIn", "checkOut"),
        "pax": F.col("pax"),
        "sort": F.col("sort"),
        "filters": F.struct("filterInput.*"),
    }
    search = F.struct("time", *(value.alias(name) for name, value in criteria.items()))

    def add_previous_search(strategy: KeyStrategy, df: DataFrame) -> DataFrame:
        searches_by_time = (
            df.distinct()
            .groupBy("trackingId", F.col("search.time").alias("time"))
            .agg(F.count("*").alias("n_searches"), F.min("search").alias("search"))
        )
        timeline = strategy.ordered(
            searches_by_time.filter(F.col("n_searches") == 1), VISITOR_KEY, ["time"]
        )
        return timeline.measure(previous=earlier(F.max, "search")).rows

    first_pages = _get_timed_requests(searches.filter(is_first_page())).select(
        "trackingId", search.alias("search")
    )
    gap = F.try_subtract("time", "previous.time")
    changes = [
        F.when(~F.col("search")[name].eqNullSafe(F.col("previous")[name]), name)
        for name in criteria
    ]
    return (
        apply_per_key(VISITOR_KEY, add_previous_search, first_pages)
        .filter(gap <= gap_ms)
        .groupBy(F.concat_ws(",", *changes).alias("changed"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("trackingId").alias("n_visitors"),
            (F.avg(gap) / 1000).alias("mean_gap_seconds"),
        )
    )


def session_depth(searches: DataFrame) -> DataFrame:
    """Summarize pages and hotels shown per session, and count sessions that repeat a hotel, by platform and algo."""
    group_cols = ("flavour", "algo")

    def aggregate_sessions(strategy: KeyStrategy, df: DataFrame) -> DataFrame:
        session_pages = pages_by_session(strategy, df, *group_cols).rows
        first_slot_count = F.when(F.col("index") == 0, F.col(COPIES))
        hotel_counts = (
            session_pages.select("*", F.posexplode("ranks").alias("index", "vhid"))
            .groupBy(*SESSION_KEY, *group_cols, "vhid")
            .agg(
                F.sum(COPIES).alias("n_shown"),
                F.sum(first_slot_count).alias("n_on_top"),
            )
        )
        return hotel_counts.groupBy(*SESSION_KEY, *group_cols).agg(
            F.sum("n_shown").alias("depth"),
            F.sum("n_on_top").alias("pages"),
            F.bool_or(F.col("vhid").isNotNull() & (F.col("n_shown") > 1)).alias(
                "repeats"
            ),
        )

    percentiles = {"median_depth": 0.5, "p90_depth": 0.9}
    totals = {
        "n_pages": F.col("pages"),
        "n_single_page": (F.col("pages") == 1).cast("long"),
        "n_with_repeats": F.col("repeats").cast("long"),
    }
    sessions = apply_per_key(VISITOR_KEY, aggregate_sessions, filter_tracked(searches))
    return describe_by_group(sessions, group_cols, "depth", percentiles, totals).select(
        *group_cols,
        F.col("n").alias("n_sessions"),
        "n_pages",
        "n_single_page",
        *percentiles,
        F.col("max").cast("int").alias("max_depth"),
        "n_with_repeats",
    )


def automated_clients(searches: DataFrame, min_burst: int, window_ms: int) -> DataFrame:
    """Return the tracking ids that made at least ``min_burst`` distinct requests within any ``window_ms`` window.

    Each request contributes +1 when it is made and -1 when it leaves the window, so a running sum gives the
    burst size. A sliding window frame would instead re-aggregate the whole window for every request.
    """

    def find_peak_bursts(strategy: KeyStrategy, df: DataFrame) -> DataFrame:
        requests = df.select("trackingId", "time").distinct()
        window_bounds = F.posexplode(
            F.array("time", F.try_add("time", F.lit(window_ms)))
        ).alias("leaves", "moment")
        timeline = strategy.ordered(
            requests.select("trackingId", window_bounds).dropna(),
            VISITOR_KEY,
            ["moment"],
        )
        bursts = timeline.measure(burst=so_far(F.sum, 1 - 2 * F.col("leaves"))).rows
        peak = F.min(F.struct((-F.col("burst")).alias("burst"), "moment"))
        peak_bursts = (
            bursts.filter(F.col("leaves") == 0)
            .groupBy("trackingId")
            .agg(
                (-peak["burst"]).alias("peak_requests"),
                peak["moment"].alias("peak_time"),
                F.count("*").alias("n_requests"),
            )
        )
        city_counts = df.groupBy("trackingId").agg(
            F.count_distinct("vcid").alias("n_cities")
        )
        return peak_bursts.filter(F.col("peak_requests") >= min_burst).join(
            city_counts, "trackingId"
        )

    return apply_per_key(
        VISITOR_KEY,
        find_peak_bursts,
        _get_timed_requests(searches).select("trackingId", "time", "vcid"),
    )


def page_gap_quantiles(
    searches: DataFrame, accuracy: int, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute exact counts and approximate percentiles of the gaps between a visitor's requests, per platform."""
    device_key = ("trackingId", "flavour")

    def compute_gaps(strategy: KeyStrategy, df: DataFrame) -> DataFrame:
        lagged = (
            strategy.ordered(df.distinct(), device_key, ["time"])
            .measure(previous=earlier(F.max, "time"))
            .rows
        )
        return lagged.select(
            "flavour", (F.col("time") - F.col("previous")).alias("gap")
        ).dropna(subset="gap")

    percentiles = (50, 90, 99)
    approx_quantiles = F.percentile_approx(
        "gap", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        apply_per_key(
            device_key,
            compute_gaps,
            _get_timed_requests(searches).select(*device_key, "time"),
        )
        .groupBy("flavour")
        .agg(
            F.count("*").alias("n_gaps"),
            F.count_if(F.col("gap") > gap_ms).alias("n_over_timeout"),
            *(
                approx_quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _get_timed_requests(searches: DataFrame) -> DataFrame:
    """Return searches with a non-empty tracking id and a non-null ``time``, in epoch milliseconds."""
    requests = searches.withColumnRenamed("currentSearchTime", "time")
    return requests.filter(is_non_empty("trackingId") & F.col("time").isNotNull())
