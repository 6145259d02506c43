"""Recency jobs: decay weights for each curve type, recency-weighted hotel scores, and candidate curve backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.clock import age_in_days
from stayrank.functions.decay import (
    CURRENT_CURVE,
    HALF_LIFE_ANCHOR,
    LONG_ANCHORS,
    SEASONAL_ANCHORS,
    Anchor,
    PiecewiseDecay,
)
from stayrank.operators import curve_trials, recency
from stayrank.plans.inputs import JobInputs
from stayrank.plans.settings import AS_OF
from stayrank.scope import DateLike, parse_date
from stayrank.sources.catalog import read_table


def score_decay_by_algo(
    spark: SparkSession, data_dir: str, algo: str | None = None
) -> DataFrame:
    """Weight every signal with the decay curve named in its algo column, unless ``algo`` overrides it for all rows."""
    signals = read_table(spark, data_dir, "signal_ages")
    selected_algo = F.col("algo") if algo is None else algo
    return recency.score_decay_by_algo(signals, "age", selected_algo).select(
        "id", "weight"
    )


def score_exponential_decay(
    spark: SparkSession, data_dir: str, anchor: Anchor = HALF_LIFE_ANCHOR
) -> DataFrame:
    """Weight every signal with the exponential curve through one anchor."""
    signals = read_table(spark, data_dir, "signal_ages")
    return recency.score_exponential_decay(signals, "age", anchor).select(
        "id", "weight"
    )


def score_floored_decay(
    spark: SparkSession,
    data_dir: str,
    anchor: Anchor = HALF_LIFE_ANCHOR,
    floor: float = 0.2,
) -> DataFrame:
    """Weight every signal with an exponential curve bounded below by ``floor``."""
    signals = read_table(spark, data_dir, "signal_ages")
    return recency.score_floored_decay(signals, "age", anchor, floor).select(
        "id", "weight"
    )


def score_fixed_decay(
    spark: SparkSession,
    data_dir: str,
    rate: float = CURRENT_CURVE.rate,
    as_of: DateLike = AS_OF,
) -> DataFrame:
    """Weight every booking by its age at a fixed exponential decay rate."""
    return recency.score_fixed_decay(
        _booking_ages(spark, data_dir, as_of), "age_days", rate
    )


def score_logistic_decay(
    spark: SparkSession,
    data_dir: str,
    anchors: Sequence[Anchor] = LONG_ANCHORS,
    as_of: DateLike = AS_OF,
) -> DataFrame:
    """Weight every booking by its age with a logistic curve through several anchors."""
    return recency.score_logistic_decay(
        _booking_ages(spark, data_dir, as_of), "age_days", anchors
    )


def score_capped_logistic_decay(
    spark: SparkSession,
    data_dir: str,
    anchors: Sequence[Anchor] = LONG_ANCHORS,
    max_age: float = 1000,
    as_of: DateLike = AS_OF,
) -> DataFrame:
    """Weight every booking with a logistic curve that is constant beyond ``max_age``."""
    ages = _booking_ages(spark, data_dir, as_of)
    return recency.score_capped_logistic_decay(ages, "age_days", anchors, max_age)


def score_piecewise_decay(
    spark: SparkSession,
    data_dir: str,
    anchors: Sequence[Anchor] = SEASONAL_ANCHORS,
    as_of: DateLike = AS_OF,
) -> DataFrame:
    """Weight every booking with a piecewise linear curve. The default upweights the same season last year."""
    return recency.score_piecewise_decay(
        _booking_ages(spark, data_dir, as_of), "age_days", anchors
    )


def decayed_popularity(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Score hotels by recency-weighted confirmed nights, log-scaled, then capped and normalized per city."""
    scored = recency.decayed_popularity(
        read_table(spark, data_dir, "bookings"), parse_date(as_of)
    )
    return scored.select("vcid", "vhid", "decayed_nights", "cap", "popularity")


def approx_popularity(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF, accuracy: int = 1_000
) -> DataFrame:
    """Score hotels as ``decayed_popularity`` does, using approximate quartiles."""
    bookings = read_table(spark, data_dir, "bookings")
    scored = recency.decayed_popularity(bookings, parse_date(as_of), accuracy=accuracy)
    return scored.select("vcid", "vhid", "decayed_nights", "q1", "q3", "popularity")


def top_hotels_per_city(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF, k: int = 10
) -> DataFrame:
    """Return the top ``k`` hotels per city by recency-weighted confirmed nights."""
    return recency.top_hotels_per_city(
        read_table(spark, data_dir, "bookings"), parse_date(as_of), k
    )


def decay_algo_rank_shift(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compute each hotel's rank change within its city if the short-term curve replaced the current one."""
    return recency.rank_shift(
        read_table(spark, data_dir, "bookings"), parse_date(as_of), "current", "pld"
    )


def monthly_score_history(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    months: int = 12,
    anchors: Sequence[Anchor] = SEASONAL_ANCHORS,
) -> DataFrame:
    """Backfill month-start snapshots of each hotel's seasonal score for the last ``months`` months."""
    as_of_date = parse_date(as_of)
    month_indexes = (
        12 * as_of_date.year + as_of_date.month - 1 - offset for offset in range(months)
    )
    month_starts = [date(index // 12, index % 12 + 1, 1) for index in month_indexes]
    return recency.score_history(
        read_table(spark, data_dir, "bookings"), month_starts, PiecewiseDecay(anchors)
    )


def hotel_scores_by_curve(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Score every hotel under each valid candidate curve, and log why the others are invalid."""
    curves = curve_trials.validate_curves(read_table(spark, data_dir, "decay_curves"))
    bookings = read_table(spark, data_dir, "bookings")
    return curve_trials.hotel_scores_by_curve(bookings, curves.valid, parse_date(as_of))


def backtest_decay_curves(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-03-31",
    k: int = 10,
) -> DataFrame:
    """Backtest each candidate curve's top ``k`` hotels per city against bookings from ``start`` to ``end``."""
    bookings = read_table(spark, data_dir, "bookings")
    curves = read_table(spark, data_dir, "decay_curves")
    return curve_trials.backtest_curves(
        bookings, curves, parse_date(start), parse_date(end), k
    )


def user_hotel_affinity(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Score each signed-in user's affinity for the hotels they viewed, weighting views by the short-term curve."""
    return recency.user_hotel_affinity(
        JobInputs(spark, data_dir).views(), parse_date(as_of)
    )


def _booking_ages(spark: SparkSession, data_dir: str, as_of: DateLike) -> DataFrame:
    age = age_in_days("bookingdate", parse_date(as_of))
    return read_table(spark, data_dir, "bookings").select(
        "booking_id", age.alias("age_days")
    )
