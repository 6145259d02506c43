"""Apply time-decay weights to rows and score hotels by recency-weighted confirmed nights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions import decay
from stayrank.functions.clock import age_in_days, days_between, start_of_day
from stayrank.functions.common import ColumnLike, is_non_empty, safe_divide
from stayrank.functions.decay import CURRENT_CURVE, SHORT_CURVE, Anchor, Curve
from stayrank.functions.revenue import is_confirmed
from stayrank.operators.extracts import with_log_columns
from stayrank.operators.popularity import normalize_popularity
from stayrank.operators.ranking import rank_by_scores, top_per_group
from stayrank.operators.skew import join_summary
from stayrank.sources.scratch import materialize

# Compare scores at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6


def score_fixed_decay(
    df: DataFrame, age: ColumnLike, rate: float = CURRENT_CURVE.rate
) -> DataFrame:
    """Add ``weight``, decaying at a fixed rate per whole day."""
    return df.withColumn("weight", decay.FixedDecay(rate)(age))


def score_exponential_decay(
    df: DataFrame, age: ColumnLike, anchor: Anchor
) -> DataFrame:
    """Add ``weight`` using exponential decay through one anchor point."""
    return df.withColumn("weight", decay.ExponentialDecay(anchor)(age))


def score_floored_decay(
    df: DataFrame, age: ColumnLike, anchor: Anchor, floor: float
) -> DataFrame:
    """Add ``weight`` using exponential decay with a lower bound of ``floor``."""
    return df.withColumn("weight", decay.ExponentialDecay(anchor, floor)(age))


def score_logistic_decay(
    df: DataFrame, age: ColumnLike, anchors: Sequence[Anchor]
) -> DataFrame:
    """Add ``weight`` using logistic decay through the anchor points."""
    return df.withColumn("weight", decay.LogisticDecay(anchors)(age))


def score_capped_logistic_decay(
    df: DataFrame, age: ColumnLike, anchors: Sequence[Anchor], max_age: float
) -> DataFrame:
    """Add ``weight`` using logistic decay, held constant beyond ``max_age``."""
    return df.withColumn("weight", decay.LogisticDecay(anchors, max_age)(age))


def score_piecewise_decay(
    df: DataFrame, age: ColumnLike, anchors: Sequence[Anchor]
) -> DataFrame:
    """Add ``weight`` using linear interpolation between the anchor points."""
    return df.withColumn("weight", decay.PiecewiseDecay(anchors)(age))


def score_decay_by_algo(
    df: DataFrame, age: ColumnLike, algo: str | Column
) -> DataFrame:
    """Add ``weight`` using a named decay curve. ``algo`` is one name for all rows, or a column of names."""
    return df.withColumn("weight", decay.weight_by_algo(age, F.lit(algo)))


def confirmed_stays(bookings: DataFrame, cutoff: date) -> DataFrame:
    """Select ``vcid``, ``vhid``, ``bookingTime`` and ``room_nights`` for confirmed stays booked before ``cutoff``."""
    is_eligible = (
        is_confirmed()
        & (F.col("room_nights") > 0)
        & (F.col("bookingdate") < start_of_day(cutoff))
    )
    has_ids = F.col("voyagercityid").isNotNull() & F.col("voyagerhotelid").isNotNull()
    return with_log_columns(bookings.filter(is_eligible & has_ids)).select(
        "vcid", "vhid", "bookingTime", "room_nights"
    )


def weighted_nights(curve: Curve, as_of: date) -> Column:
    """Sum the decay-weighted room nights booked before ``as_of``; null if there are none."""
    age = age_in_days("bookingTime", as_of)
    return F.sum(F.when(age >= 1, F.col("room_nights") * curve(age)))


def hotel_scores(
    bookings: DataFrame, curves: Mapping[str, Curve], as_of: date
) -> DataFrame:
    """Aggregate confirmed stays by ``vcid`` and ``vhid``, with one score column per curve."""
    scores = [
        weighted_nights(curve, as_of).alias(name) for name, curve in curves.items()
    ]
    return confirmed_stays(bookings, as_of).groupBy("vcid", "vhid").agg(*scores)


def decayed_popularity(
    bookings: DataFrame,
    as_of: date,
    curve: Curve = CURRENT_CURVE,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute each hotel's ``decayed_nights`` and normalize it within its city as ``popularity``."""
    hotels = materialize(hotel_scores(bookings, {"decayed_nights": curve}, as_of))
    scored = normalize_popularity(hotels, "vcid", "decayed_nights", accuracy=accuracy)
    return scored.drop("decayed_nights_log2").withColumnRenamed(
        "decayed_nights_norm", "popularity"
    )


def get_top_hotels(
    hotels: DataFrame, group_cols: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` hotels by score with their ``place``, breaking ties by ascending id."""
    return top_per_group(
        hotels, group_cols, [F.round(score_col, SCORE_DECIMALS).desc(), "vhid"], k
    )


def top_hotels_per_city(
    bookings: DataFrame, as_of: date, k: int, curve: Curve = CURRENT_CURVE
) -> DataFrame:
    """Return each city's top ``k`` hotels by ``decayed_nights``, with their share of the city total."""
    hotels = hotel_scores(bookings, {"decayed_nights": curve}, as_of)
    city_totals = hotels.groupBy("vcid").agg(
        F.sum("decayed_nights").alias("city_nights")
    )
    share = safe_divide("decayed_nights", "city_nights").alias("city_share")
    top_hotels = get_top_hotels(hotels, ["vcid"], "decayed_nights", k)
    return top_hotels.join(city_totals, "vcid").select(
        "vcid", "place", "vhid", "decayed_nights", share
    )


def rank_shift(
    bookings: DataFrame, as_of: date, old_algo: str, new_algo: str
) -> DataFrame:
    """Compute each hotel's score and city rank under two algorithms, and its ``rank_gain`` under ``new_algo``."""
    curves = {
        f"{algo}_score": decay.CURVES_BY_ALGO[algo] for algo in (old_algo, new_algo)
    }
    rounded_scores = {
        f"{algo}_rank": F.round(f"{algo}_score", SCORE_DECIMALS)
        for algo in (old_algo, new_algo)
    }
    ranked = rank_by_scores(
        materialize(hotel_scores(bookings, curves, as_of)), ["vcid"], rounded_scores
    )
    return ranked.withColumn(
        "rank_gain", F.col(f"{old_algo}_rank") - F.col(f"{new_algo}_rank")
    )


def score_history(
    bookings: DataFrame, dates: Sequence[date], curve: Curve
) -> DataFrame:
    """Compute each hotel's point-in-time ``n_stays`` and ``score`` for every ``as_of`` date in a single scan."""
    stays = confirmed_stays(bookings, max(dates)).withColumn(
        "as_of", F.explode(F.lit(sorted(set(dates))))
    )
    with_age = stays.withColumn(
        "age", F.datediff("as_of", F.col("bookingTime").cast("date"))
    )
    return (
        with_age.filter(F.col("age") >= 1)
        .groupBy("as_of", "vcid", "vhid")
        .agg(
            F.count("*").alias("n_stays"),
            F.sum(F.col("room_nights") * curve("age")).alias("score"),
        )
    )


def user_hotel_affinity(
    views: DataFrame, as_of: date, curve: Curve = SHORT_CURVE
) -> DataFrame:
    """Sum recency-weighted views per signed-in user and hotel, with each hotel's share of the user's total."""
    is_eligible = (
        is_non_empty("userId")
        & F.col("vhid").isNotNull()
        & (F.col("detailTime") <= start_of_day(as_of))
    )
    affinities = materialize(
        views.filter(is_eligible)
        .select("userId", "vhid", "detailTime")
        .distinct()
        .groupBy("userId", "vhid")
        .agg(
            F.count("*").alias("n_views"),
            F.sum(curve(days_between("detailTime", start_of_day(as_of)))).alias(
                "affinity"
            ),
            F.max("detailTime").alias("last_view"),
        )
    )
    user_totals = affinities.groupBy("userId").agg(
        F.sum("affinity").alias("user_affinity")
    )
    share = safe_divide("affinity", "user_affinity").alias("user_share")
    with_totals = join_summary(affinities, user_totals, ["userId"])
    return with_totals.select(
        "userId", "vhid", "n_views", "affinity", share, "last_view"
    )
