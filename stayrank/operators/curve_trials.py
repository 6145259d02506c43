"""Backtest a manually maintained table of candidate recency curves against the booking history."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import start_of_day
from stayrank.functions.common import safe_divide, union_by_name, sum_or_zero
from stayrank.functions.decay import Curve, build_curve
from stayrank.operators.recency import confirmed_stays, get_top_hotels, weighted_nights
from stayrank.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Curves are configuration compiled into the query. This is the maximum evaluated in one pass over the bookings.
CURVES_PER_PASS = 100


class CurveSet(NamedTuple):
    """Valid curves and the rejection reasons for invalid ones, both keyed by curve name."""

    valid: dict[str, Curve]
    rejected: dict[str, str]


def validate_curves(definitions: DataFrame) -> CurveSet:
    """Compile a table of curve definitions. Invalid definitions are logged and rejected without raising."""
    curves = CurveSet({}, {})
    for row in definitions.select(
        "curve", "kind", "anchors", "min_weight", "max_age"
    ).collect():
        anchors = [
            (point.age, point.weight) if point else (None, None)
            for point in row.anchors or []
        ]
        try:
            curves.valid[row.curve] = build_curve(
                row.kind, anchors, row.min_weight, row.max_age
            )
        except ValueError as error:
            logger.warning("skipping curve %s: %s", row.curve, error)
            curves.rejected[row.curve] = str(error)
    return curves


def hotel_scores_by_curve(
    bookings: DataFrame, curves: Mapping[str, Curve], as_of: date
) -> DataFrame:
    """Compute weighted confirmed nights for each hotel and curve, using one scan and one shuffle per pass."""
    hotel_scores = _score_hotels(confirmed_stays(bookings, as_of), curves, as_of)
    return hotel_scores.select("vcid", "vhid", F.inline("scores")).select(
        "curve", "vcid", "vhid", "score"
    )


def backtest_curves(
    bookings: DataFrame, definitions: DataFrame, start: date, end: date, k: int
) -> DataFrame:
    """Select each city's top ``k`` hotels per valid curve as of ``start``, then sum their nights booked through ``end``."""
    curves = validate_curves(definitions).valid
    holdout_nights = sum_or_zero(
        F.when(F.col("bookingTime") >= start_of_day(start), F.col("room_nights"))
    )
    stays = confirmed_stays(bookings, end + timedelta(days=1))
    hotel_scores = materialize(
        _score_hotels(stays, curves, start, holdout_nights.alias("nights"))
    )
    scored = hotel_scores.select("vcid", "vhid", "nights", F.inline("scores")).filter(
        F.col("score").isNotNull()
    )
    top_k_totals = (
        get_top_hotels(scored, ["curve", "vcid"], "score", k)
        .groupBy("curve")
        .agg(F.count("*").alias("n_picked"), F.sum("nights").alias("picked_nights"))
    )
    return (
        definitions.select("curve")
        .filter(F.col("curve").isin(*curves))
        .join(top_k_totals, "curve", "left")
        .fillna(0)
        .withColumn(
            "total_nights",
            hotel_scores.filter("is_first_pass").agg(sum_or_zero("nights")).scalar(),
        )
        .withColumn("hit_share", safe_divide("picked_nights", "total_nights"))
    )


def _score_hotels(
    stays: DataFrame, curves: Mapping[str, Curve], as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Return one row per hotel and pass, with the ``scores`` for that pass's curves and any extra aggregates."""
    scores = [
        F.struct(F.lit(name), weighted_nights(curve, as_of))
        for name, curve in curves.items()
    ]

    def score_batch(offset: int) -> DataFrame:
        batch_scores = F.array(*scores[offset : offset + CURVES_PER_PASS]).cast(
            "array<struct<curve:string,score:double>>"
        )
        hotel_scores = stays.groupBy("vcid", "vhid").agg(
            batch_scores.alias("scores"), *extra_aggs
        )
        return hotel_scores.withColumn("is_first_pass", F.lit(offset == 0))

    return union_by_name(
        map(score_batch, range(0, max(len(scores), 1), CURVES_PER_PASS))
    )
