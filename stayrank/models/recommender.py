"""Recommend unseen hotels based on a user's destinations and hotel popularity there.

A hotel's score for a user is the user's interest in its city times the hotel's share of that city's demand.
A global list of all hotels gets a small interest weight for every user and backfills the recommendations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import age_in_days
from stayrank.functions.common import is_non_empty
from stayrank.functions.decay import Curve, PiecewiseDecay
from stayrank.operators.ranking import number_rows, top_per_group
from stayrank.operators.skew import join_summary
from stayrank.session import shuffle_partitions
from stayrank.sources.scratch import materialize

GLOBAL_LIST_KEY = "*"
GLOBAL_LIST_INTEREST = 0.1

# Recent activity in a city suggests a trip is being planned; older activity still indicates a long-term preference.
DAY_WEIGHT = PiecewiseDecay(((0, 2.0), (14, 1.0)))

# Discount the first active day, since users rarely return to a city that they interacted with on only one day.
ONE_OFF_DISCOUNT = 0.75


def get_interactions_before(
    views: DataFrame, bookings: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct days, as an ``age`` at ``cutoff``, on which a signed-in user viewed or booked a hotel."""
    view_events, booking_events = (
        log.select("userId", "vhid", "vcid", age_in_days(time_col, cutoff).alias("age"))
        for log, time_col in ((views, "detailTime"), (bookings, "bookingTime"))
    )
    is_valid = is_non_empty("userId") & F.col("vhid").isNotNull() & (F.col("age") >= 1)
    return view_events.unionByName(booking_events).filter(is_valid).distinct()


def recommend_hotels(
    interactions: DataFrame, k: int, day_weight: Curve = DAY_WEIGHT
) -> DataFrame:
    """Return up to ``k`` top-scoring hotels per user, excluding those the user has interacted with.

    A list's ranking is the same for all users, so if a user has seen n of its hotels, the best unseen ones are in
    its top n + k. Fetching only those gives the exact top ``k`` without a cross join of users and hotels.
    """
    interactions = materialize(interactions)
    hotel_cities = interactions.groupBy("vhid", "vcid").count()
    hotel_cities = top_per_group(
        hotel_cities, ["vhid"], [F.isnull("vcid"), F.desc("count"), "vcid"], 1
    )
    list_keys = F.array_compact(F.array("vcid", F.lit(GLOBAL_LIST_KEY)))
    memberships = materialize(
        hotel_cities.select("vhid", F.explode(list_keys).alias("list"))
    )
    list_interactions = materialize(interactions.drop("vcid").join(memberships, "vhid"))

    interests = _compute_user_interests(list_interactions, day_weight).repartition(
        shuffle_partitions(interactions.sparkSession), "userId"
    )
    candidate_ranks = materialize(interests).withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("n_known") + k))
    )
    # Every user joins to the top ranks of the global list, so those are hot keys by construction.
    candidates = (
        join_summary(
            candidate_ranks,
            materialize(_rank_hotels_by_list(list_interactions)),
            ["list", "place"],
        )
        .groupBy("userId", "vhid")
        .agg(F.max(F.col("interest") * F.col("share")).alias("score"))
        .join(interactions, ["userId", "vhid"], "anti")
    )
    top_k = top_per_group(candidates, ["userId"], [F.desc("score"), "vhid"], k)
    return top_k.select("userId", "place", "vhid", "score")


def _rank_hotels_by_list(list_interactions: DataFrame) -> DataFrame:
    """Compute each hotel's rank (``place``) and demand ``share`` in each of its lists, by distinct user count."""
    demand = materialize(
        list_interactions.groupBy("list", "vhid").agg(
            F.count_distinct("userId").alias("users")
        )
    )
    totals = demand.groupBy("list").agg(F.sum("users").alias("total"))
    ranked = number_rows(
        materialize(join_summary(demand, totals, ["list"])),
        ["list"],
        F.col("users"),
        "vhid",
    )
    return ranked.select(
        "list", "place", "vhid", (F.col("users") / F.col("total")).alias("share")
    )


def _compute_user_interests(
    list_interactions: DataFrame, day_weight: Curve
) -> DataFrame:
    """Compute each user's ``interest`` and distinct hotel count (``n_known``) for each list they interacted with."""
    active_days = (
        list_interactions.select("userId", "list", "age")
        .distinct()
        .groupBy("userId", "list")
    )
    weights = active_days.agg(
        (F.sum(day_weight("age")) - ONE_OFF_DISCOUNT).alias("weight")
    )
    seen_counts = list_interactions.groupBy("userId", "list").agg(
        F.count_distinct("vhid").alias("n_known")
    )
    city_interest = F.when(F.col("list") != GLOBAL_LIST_KEY, F.round("weight", 9))
    return weights.join(seen_counts, ["userId", "list"]).withColumn(
        "interest", F.greatest(city_interest, F.lit(GLOBAL_LIST_INTEREST))
    )
