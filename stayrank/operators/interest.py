"""A visitor's time-decayed interest in a hotel, computed from an event timeline in linear time.

Reweighting every earlier view for each search would cost O(views * searches) per visitor. Between two breakpoints
of a piecewise linear decay curve, however, the total weight follows from the view count and the sum of the view
timestamps. Each view is therefore added to the timeline once per breakpoint, and running sums over those rows give
the totals for each segment. The sums are in whole microseconds, so subtracting them causes no rounding error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import EPOCH, SECONDS_PER_DAY, start_of_day
from stayrank.functions.decay import SHORT_CURVE, PiecewiseDecay
from stayrank.operators.windows import WindowAggregate, so_far

INTEREST_SIGNALS = ("n_earlier_views", "visitor_interest")

# Offset added to view timestamps so that a view only counts toward strictly later rows.
TIME_RESOLUTION = timedelta(microseconds=1)


@dataclass(frozen=True)
class VisitorInterest:
    """Builds interest signals for an event timeline partitioned by visitor and hotel and ordered by ``time``."""

    curve: PiecewiseDecay = SHORT_CURVE

    def with_corners(self, events: DataFrame, view_code: int) -> DataFrame:
        """Add a null-response row per breakpoint (``corner``) for each event whose ``response`` is ``view_code``."""
        zero = F.lit(timedelta(0))
        ages = F.array(
            zero,
            *(
                F.lit(timedelta(days=age) + TIME_RESOLUTION)
                for age, _ in self.curve.points
            ),
        )
        offsets = F.posexplode(
            F.when(F.col("response") == view_code, ages).otherwise(F.array(zero))
        ).alias("nth", "age")
        return events.select("*", offsets).select(
            *events.drop("time", "response").columns,
            (F.col("time") + F.col("age")).alias("time"),
            F.when(F.col("nth") == 0, F.col("response")).alias("response"),
            (F.col("nth") - 1).alias("corner"),
            F.col("time").alias("viewed_at"),
        )

    def measures(self) -> dict[str, WindowAggregate]:
        """Return the running count and timestamp sum of the views that have aged past each breakpoint."""
        measures = {}
        for i in range(len(self.curve.points)):
            at_breakpoint = F.col("corner") == i
            measures[f"_views_{i}"] = so_far(F.sum, F.when(at_breakpoint, 1))
            measures[f"_times_{i}"] = so_far(
                F.sum, F.when(at_breakpoint, _epoch_seconds("viewed_at"))
            )
        return measures

    def signals(self) -> dict[str, Column]:
        """Derive ``INTEREST_SIGNALS`` at each row's ``time`` from the measures. Both are null before the first view."""
        points = self.curve.points
        view_counts, time_sums = (
            [F.coalesce(f"_{name}_{i}", F.lit(0)) for i in range(len(points))]
            for name in ("views", "times")
        )
        weight = view_counts[-1] * float(points[-1][1])
        for i, ((age, start_weight), (next_age, end_weight)) in enumerate(
            pairwise(points)
        ):
            count = view_counts[i] - view_counts[i + 1]
            age_seconds = count.cast("decimal(14, 0)") * _epoch_seconds("time") - (
                time_sums[i] - time_sums[i + 1]
            )
            days_into_segment = age_seconds.cast(
                "double"
            ) / SECONDS_PER_DAY - count * float(age)
            weight += count * float(start_weight) + days_into_segment * (
                (end_weight - start_weight) / (next_age - age)
            )
        return dict(
            zip(
                INTEREST_SIGNALS,
                (F.col("_views_0"), F.when(view_counts[0] > 0, weight)),
                strict=True,
            )
        )


def _epoch_seconds(time_col: str) -> Column:
    return (F.col(time_col) - start_of_day(EPOCH)).cast("decimal(20, 6)")
