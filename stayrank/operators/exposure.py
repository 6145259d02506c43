"""Hotel exposure metrics: impression counts, ranking positions and visitor reach.

Impressions are aggregated map-side, so only per-hotel counts are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import is_non_empty, safe_divide
from stayrank.functions.search import is_first_page
from stayrank.operators.skew import join_summary
from stayrank.session import shuffle_partitions
from stayrank.sources.scratch import materialize

# The error of a frequent-items sketch that tracks m items is at most this factor times total / m.
FREQUENT_ITEMS_ERROR = 3.5


def impressions(pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode pages into one row per non-null hotel (``vhid``), keeping the given page columns."""
    return pages.select(*columns, F.explode("ranks").alias("vhid")).filter(
        F.col("vhid").isNotNull()
    )


def exposure_concentration(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute the top hotels' impression share and the Gini coefficient of impressions per city and algo.

    Hotels with equal impression counts share one histogram bucket. N impressions yield at most sqrt(2N) distinct
    counts, which keeps window partitions small regardless of the number of hotels in a city.
    """
    keys = ("vcid", "algo")
    hotel_counts = (
        impressions(pages.filter(F.col("vcid").isNotNull()), *keys)
        .groupBy(*keys, "vhid")
        .count()
    )
    histogram = hotel_counts.groupBy(*keys, F.col("count").alias("each")).agg(
        F.count("*").alias("width")
    )
    impressions_per_hotel = F.col("each")
    bucket_size = F.col("width")
    n_hotels = F.sum(bucket_size).over(Window.partitionBy(*keys))
    n_below = (
        F.sum(bucket_size).over(
            Window.partitionBy(*keys).orderBy(impressions_per_hotel)
        )
        - bucket_size
    )
    n_above = n_hotels - n_below - bucket_size
    ranked = histogram.withColumns(
        {
            "in_top": F.greatest(F.least(bucket_size, top_n - n_above), F.lit(0)),
            "lead": (n_below - n_above) / n_hotels,
        }
    )
    total = F.sum(impressions_per_hotel * bucket_size)
    return ranked.groupBy(*keys).agg(
        F.sum(bucket_size).alias("n_hotels"),
        total.alias("n_impressions"),
        (F.sum(impressions_per_hotel * F.col("in_top")) / total).alias(
            f"top{top_n}_share"
        ),
        (F.sum(F.col("lead") * impressions_per_hotel * bucket_size) / total).alias(
            "gini"
        ),
    )


def hotel_position_trend(pages: DataFrame) -> DataFrame:
    """Compute each hotel's daily mean slot on default-sorted first pages, alongside its previous observed value."""
    default_order = pages.filter(is_first_page() & F.col("sort").isNull()).dropna(
        subset=["vcid", "searchTime"]
    )
    with_date = default_order.select(
        "vcid", F.col("searchTime").cast("date").alias("search_date"), "ranks"
    )
    slots = with_date.select("*", F.posexplode("ranks").alias("index", "vhid"))
    slot = F.col("index") + 1
    first_slot = F.when(F.array_position("ranks", F.col("vhid")) == slot, slot)
    daily = materialize(
        slots.withColumn("slot", first_slot)
        .groupBy("vcid", "vhid", "search_date")
        .agg(
            F.count("slot").alias("n_pages"),
            F.avg("slot").alias("mean_slot"),
            F.count_if(F.col("index") == 0).alias("n_on_top"),
        )
    )
    city_pages = daily.groupBy("vcid", "search_date").agg(
        F.sum("n_on_top").alias("city_pages")
    )
    # Each hotel has at most one row per day, so window partitions stay small.
    hotel_window = Window.partitionBy("vcid", "vhid").orderBy("search_date")
    return (
        join_summary(daily, city_pages, ["vcid", "search_date"])
        .filter(F.col("vhid").isNotNull())
        .select(
            "vcid",
            "vhid",
            "search_date",
            "n_pages",
            "mean_slot",
            safe_divide("n_pages", "city_pages").alias("page_share"),
            F.lag("search_date").over(hotel_window).alias("previous_date"),
            F.lag("mean_slot").over(hotel_window).alias("previous_mean_slot"),
        )
    )


def hotel_trailing_activity(
    pages: DataFrame, views: DataFrame, bookings: DataFrame, days: int
) -> DataFrame:
    """Count impressions, views and bookings per hotel and active day, with rolling sums over ``days`` days."""
    event_types = ("shown", "views", "bookings")

    def tag_events(df: DataFrame, time_col: str, kind: str) -> DataFrame:
        return df.withColumns(
            {
                "activity_date": F.col(time_col).cast("date"),
                "kind": F.lit(event_types.index(kind)),
            }
        )

    columns = ("activity_date", "kind")
    events = (
        impressions(tag_events(pages, "searchTime", "shown"), *columns)
        .unionByName(tag_events(views, "detailTime", "views").select(*columns, "vhid"))
        .unionByName(
            tag_events(bookings, "bookingTime", "bookings").select(*columns, "vhid")
        )
    )
    counts = [
        F.count_if(F.col("kind") == index).alias(f"n_{kind}")
        for index, kind in enumerate(event_types)
    ]
    daily = events.dropna().groupBy("vhid", "activity_date").agg(*counts)
    # Each hotel has at most one row per day, so window partitions stay small.
    trailing_window = (
        Window.partitionBy("vhid")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.withColumns(
        {
            f"{kind}_{days}d": F.sum(f"n_{kind}").over(trailing_window)
            for kind in event_types
        }
    )


def hotel_reach(searches: DataFrame, precision_bits: int) -> DataFrame:
    """Estimate distinct visitors per hotel, both weekly and overall. Overall rows have a null ``week_start``.

    The overall estimate merges the weekly HyperLogLog sketches to avoid rescanning the log.
    """
    pages = searches.filter(
        is_non_empty("trackingId") & F.col("searchTime").isNotNull()
    ).withColumns(
        {
            "week_start": F.trunc(F.col("searchTime").cast("date"), "week"),
            "visitor": F.xxhash64("trackingId"),
        }
    )
    weekly = (
        impressions(pages, "week_start", "visitor")
        .groupBy("vhid", "week_start")
        .agg(
            F.count("*").alias("n_shown"),
            F.hll_sketch_agg("visitor", precision_bits).alias("visitors"),
        )
    )
    return weekly.groupingSets(
        [["vhid", "week_start"], ["vhid"]], "vhid", "week_start"
    ).agg(
        F.sum("n_shown").alias("n_shown"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("reach"),
    )


def most_shown_hotels(searches: DataFrame, min_share: float) -> DataFrame:
    """Find hotels with at least ``min_share`` of all impressions using fixed-size frequent-items sketches.

    The count error is at most a quarter of that share, so hotels below half of it are never returned. Sketches
    are merged by tree aggregation, because a large scan produces too many for a single task.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    max_items_tracked = F.lit(math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 4)))
    n_partitions = shuffle_partitions(searches.sparkSession)
    sketches = (
        impressions(searches)
        .groupBy((F.spark_partition_id() % n_partitions).alias("shard"))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("vhid"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total_impressions"),
        )
    )
    for n_shards in (math.isqrt(n_partitions), 1):
        sketches = sketches.groupBy((F.col("shard") % n_shards).alias("shard")).agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("total_impressions").alias("total_impressions"),
        )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        sketches.select(F.inline(top_items), "total_impressions")
        .toDF("vhid", "est_impressions", "total_impressions")
        .filter(
            F.col("est_impressions") >= 0.75 * min_share * F.col("total_impressions")
        )
    )
