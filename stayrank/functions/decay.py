"""Recency decay curves that map an age column, in days, to a weight.

Curves are validated on construction and return null for a null or NaN age.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike, as_column

Anchor = tuple[float, float]

# A logistic curve runs from logit -11.5 at age 0 to logit 11.5 at the horizon.
LOGISTIC_HORIZON = 9999.0
LOGISTIC_END_LOGIT = 11.5


class Curve(ABC):
    """Base class for curves that map an age to a weight."""

    def __call__(self, age: ColumnLike) -> Column:
        days = as_column(age).cast("double")
        return F.when(days.isNotNull() & ~F.isnan(days), self._weight(days))

    @abstractmethod
    def _weight(self, days: Column) -> Column:
        """Return the weight for an age that is neither null nor NaN."""


@dataclass(frozen=True)
class FixedDecay(Curve):
    """Fixed-rate decay, ``exp(-rate * whole days)``. It is not clamped, so negative ages give weights above 1."""

    rate: float = 0.001

    def __post_init__(self) -> None:
        _validate_finite("the rate", self.rate)

    def _weight(self, days: Column) -> Column:
        fits_long = (days >= -(2.0**63)) & (days < 2.0**63)
        return F.when(fits_long, F.exp(-self.rate * days.try_cast("long")))


@dataclass(frozen=True)
class ExponentialDecay(Curve):
    """Exponential decay through (0, 1) and one (age, weight) anchor, clamped between ``floor`` and 1."""

    anchor: Anchor
    floor: float = 0.0

    def __post_init__(self) -> None:
        _validate_anchors([self.anchor])
        _validate_finite("the floor", self.floor)
        if min(self.anchor) <= 0:
            raise ValueError("the anchor's age and weight must be above 0")

    @property
    def exponent_per_day(self) -> float:
        age, weight = self.anchor
        return math.log(weight) / age

    def _weight(self, days: Column) -> Column:
        return F.least(
            F.greatest(F.exp(days * self.exponent_per_day), F.lit(self.floor)),
            F.lit(1.0),
        )


@dataclass(frozen=True)
class LogisticDecay(Curve):
    """Logistic decay with the logit linearly interpolated between anchors. It is constant beyond ``max_age``."""

    anchors: Sequence[Anchor]
    max_age: float = LOGISTIC_HORIZON

    def __post_init__(self) -> None:
        _validate_anchors(self.anchors)
        _validate_finite("the maximum age", self.max_age)
        ages = [0.0, *(age for age, _ in self.anchors), LOGISTIC_HORIZON]
        if any(next_age <= prev_age for prev_age, next_age in pairwise(ages)):
            raise ValueError(
                f"anchor ages must increase strictly inside (0, {LOGISTIC_HORIZON:g})"
            )
        if not all(0 < weight < 1 for _, weight in self.anchors):
            raise ValueError("anchor weights must lie strictly inside (0, 1)")
        if self.max_age > LOGISTIC_HORIZON:
            raise ValueError(f"the maximum age must not exceed {LOGISTIC_HORIZON:g}")

    def _weight(self, days: Column) -> Column:
        logits = [(age, math.log(1 / weight - 1)) for age, weight in self.anchors]
        points = [
            (0.0, -LOGISTIC_END_LOGIT),
            *logits,
            (LOGISTIC_HORIZON, LOGISTIC_END_LOGIT),
        ]
        return 1 / (
            1 + F.exp(_interpolate_linear(points, F.least(days, F.lit(self.max_age))))
        )


@dataclass(frozen=True)
class PiecewiseDecay(Curve):
    """Piecewise linear curve through anchors given in any order, starting at (0, 1) unless an anchor has age 0.

    The curve need not be monotonic. It is constant after the last anchor and 0 for negative ages.
    """

    anchors: Sequence[Anchor]

    def __post_init__(self) -> None:
        _validate_anchors(self.anchors)
        ages = [age for age, _ in self.anchors]
        if min(ages) < 0:
            raise ValueError("anchor ages must not be negative")
        if len(set(ages)) < len(ages):
            raise ValueError("anchor ages must be distinct")

    @property
    def points(self) -> list[Anchor]:
        """The curve's breakpoints sorted by age, starting at age 0."""
        return sorted(({0.0: 1.0} | dict(self.anchors)).items())

    def _weight(self, days: Column) -> Column:
        return F.when(days >= 0, _interpolate_linear(self.points, days)).otherwise(0.0)


def anchor_at_logit(age: float, logit: float) -> Anchor:
    """Build a logistic (age, weight) anchor from its logit, defined as ``ln(1 / weight - 1)``."""
    return age, 1 / (1 + math.exp(logit))


def _interpolate_linear(points: Sequence[Anchor], x: Column) -> Column:
    """Interpolate linearly between sorted points, extrapolating before the first and staying flat after the last."""
    segments = [
        F.when(x < x1, y0 + (x - x0) * ((y1 - y0) / (x1 - x0)))
        for (x0, y0), (x1, y1) in pairwise(points)
    ]
    return F.coalesce(*segments, F.lit(float(points[-1][1])))


def _validate_anchors(anchors: Sequence[Anchor]) -> None:
    if not anchors:
        raise ValueError("a curve needs at least one anchor")
    for age, weight in anchors:
        _validate_finite("an anchor's age", age)
        _validate_finite("an anchor's weight", weight)


def _validate_finite(name: str, value: float | None) -> None:
    if value is None or not math.isfinite(value):
        raise ValueError(f"{name} must be a finite number, got {value!r}")


def build_curve(
    kind: str | None,
    anchors: Sequence[Anchor],
    min_weight: float | None = None,
    max_age: float | None = None,
) -> Curve:
    """Build a curve from its stored configuration. Raise ``ValueError`` with the reason if it is invalid."""
    floor = 0.0 if min_weight is None else min_weight
    age_cap = LOGISTIC_HORIZON if max_age is None else max_age
    _validate_finite("min_weight", floor)
    _validate_finite("max_age", age_cap)
    if kind == "exponential":
        if len(anchors) != 1:
            raise ValueError("an exponential curve needs exactly one anchor")
        return ExponentialDecay(anchors[0], floor)
    if kind == "logistic":
        return LogisticDecay(anchors, age_cap)
    if kind == "piecewise":
        return PiecewiseDecay(anchors)
    raise ValueError(f"unknown kind of curve: {kind!r}")


# The (age in days, weight) anchors of the standard curves.
HALF_LIFE_ANCHOR = (2, 0.5)
SHORT_ANCHORS = ((1, 0.95), (2, 0.9), (7, 0.3), (8, 0.01))
SEASONAL_ANCHORS = ((90, 0.99), (180, 0.5), (270, 0.5), (365, 0.75), (366, 0.1))
LONG_ANCHORS = ((365, 0.9), (730, 0.7), (1825, 0.25))

CURRENT_CURVE = FixedDecay()
HALF_LIFE_CURVE = ExponentialDecay(HALF_LIFE_ANCHOR)
SHORT_CURVE = PiecewiseDecay(SHORT_ANCHORS)
SEASONAL_CURVE = PiecewiseDecay(SEASONAL_ANCHORS)

CURVES_BY_ALGO = {"current": CURRENT_CURVE, "pld": SHORT_CURVE}


def weight_by_algo(
    age: ColumnLike,
    algo: Column,
    curves: Mapping[str, Curve] = CURVES_BY_ALGO,
    default: Curve = CURRENT_CURVE,
) -> Column:
    """Apply the curve whose name exactly matches ``algo``, falling back to ``default`` for unknown or null names."""
    weight = default(age)
    for name, curve in curves.items():
        weight = F.when(algo == name, curve(age)).otherwise(weight)
    return weight
