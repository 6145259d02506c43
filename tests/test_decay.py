import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayrank.functions import decay
from stayrank.functions.decay import (
    ExponentialDecay,
    FixedDecay,
    LogisticDecay,
    PiecewiseDecay,
)
from stayrank.operators.curve_trials import validate_curves
from stayrank.operators.recency import score_decay_by_algo
from stayrank.plans import recency
from stayrank.sources.catalog import read_table
from tests.awkward_tables import CURVES
from tests.helpers import column

FLOORED = ExponentialDecay((2, 0.5), floor=0.2)
LOGISTIC = LogisticDecay(decay.LONG_ANCHORS)
FROZEN = LogisticDecay(decay.LONG_ANCHORS, max_age=1000)

EXPECTED_WEIGHTS = [
    (
        FixedDecay(),
        {-10: 1.01005017, 0: 1, 2: 0.998002, 2.9: 0.998002, -0.9: 1, 365: 0.69419665},
    ),
    (decay.HALF_LIFE_CURVE, {-1: 1, 2: 0.5, 10: 0.03125, math.inf: 0}),
    (FLOORED, {1: 0.70710678, 10: 0.2, math.inf: 0.2}),
    (
        LOGISTIC,
        {
            0: 0.99998987,
            180: 0.99900555,
            365: 0.9,
            500: 0.84526505,
            730: 0.7,
            1000: 0.59085098,
        },
    ),
    (
        LOGISTIC,
        {
            1825: 0.25,
            2000: 0.21060222,
            -10: 0.99999215,
            9999: 0.00001013,
            20000: 0.00001013,
        },
    ),
    (FROZEN, {500: 0.84526505, 1000: 0.59085098, 2000: 0.59085098}),
    (
        decay.SEASONAL_CURVE,
        {0: 1, 45: 0.995, 90: 0.99, 100: 0.93555556, 180: 0.5, 300: 0.57894737},
    ),
    (decay.SEASONAL_CURVE, {365: 0.75, 365.5: 0.425, 400: 0.1, -1: 0, math.inf: 0.1}),
    (decay.SHORT_CURVE, {2: 0.9, 2.9: 0.792, 7.5: 0.155, 30: 0.01}),
    (PiecewiseDecay([(10, 0), (0, 2)]), {0: 2, 5: 1, 11: 0}),
    (PiecewiseDecay([(0, 0.5)]), {0: 0.5, 99: 0.5, -1: 0}),
    (LogisticDecay([decay.anchor_at_logit(100, 0)]), {100: 0.5}),
]


def weights(spark, curve, ages):
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(age).cast("double") for age in ages))).alias("age")
    )
    return column(df.withColumn("weight", curve("age")), "weight")


@pytest.mark.parametrize(("curve", "expected"), EXPECTED_WEIGHTS)
def test_curves_return_expected_weights(spark, curve, expected):
    assert weights(spark, curve, expected) == pytest.approx(
        list(expected.values()), abs=1e-8
    )


@pytest.mark.parametrize("curve", [FixedDecay(), FLOORED, FROZEN, decay.SHORT_CURVE])
def test_null_or_nan_age_returns_null_weight(spark, curve):
    assert weights(spark, curve, [None, math.nan]) == [None, None]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 9998), st.floats(0.001, 0.999), min_size=1, max_size=5
    )
)
def test_curves_pass_through_their_anchors(spark, points):
    anchors = sorted(points.items())
    for curve in (LogisticDecay(anchors), PiecewiseDecay(anchors[::-1])):
        assert weights(spark, curve, points) == pytest.approx(list(points.values()))
    assert weights(
        spark, ExponentialDecay(anchors[0]), anchors[0][:1]
    ) == pytest.approx([anchors[0][1]])


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (FixedDecay, [math.nan]),
        (ExponentialDecay, [(0, 0.5)]),
        (ExponentialDecay, [(2, 0)]),
        (ExponentialDecay, [(2, 0.5), math.inf]),
        (LogisticDecay, [[]]),
        (LogisticDecay, [[(0, 0.5)]]),
        (LogisticDecay, [[(9999, 0.5)]]),
        (LogisticDecay, [[(20, 0.5), (10, 0.6)]]),
        (LogisticDecay, [[(10, 1)]]),
        (LogisticDecay, [[(10, 0.5)], 10000]),
        (PiecewiseDecay, [[]]),
        (PiecewiseDecay, [[(-1, 0.5)]]),
        (PiecewiseDecay, [[(3, 0.5), (3, 0.4)]]),
        (PiecewiseDecay, [[(3, None)]]),
    ],
)
def test_invalid_curves_are_rejected(kind, arguments):
    with pytest.raises(ValueError):
        kind(*arguments)


@pytest.mark.parametrize(
    ("algo", "expected"), [("pld", 0.792), ("current", 0.998002), ("other", 0.998002)]
)
def test_algo_accepts_string_or_column(spark, algo, expected):
    signals = spark.range(1).select(F.lit(2.9).alias("age"), F.lit(algo).alias("algo"))
    for algo_arg in (algo, F.col("algo")):
        assert column(
            score_decay_by_algo(signals, "age", algo_arg), "weight"
        ) == pytest.approx([expected])


def test_ages_are_relative_to_as_of_date(spark, awkward_dir):
    earlier_age, later_age = (
        recency.score_fixed_decay(spark, awkward_dir, as_of=day)
        .agg(F.max("age_days"))
        .first()[0]
        for day in ("2024-01-01", date(2024, 1, 31))
    )
    assert later_age - earlier_age == 30


def test_each_invalid_stored_curve_is_reported_with_a_reason(
    spark, awkward_dir, caplog
):
    curves = validate_curves(read_table(spark, awkward_dir, "decay_curves"))
    assert set(curves.rejected) == {
        name for name, *_ in CURVES if name.startswith("bad_")
    }
    assert len(curves.valid) + len(curves.rejected) == len(CURVES)
    assert all(
        f"{name}: {reason}" in caplog.text for name, reason in curves.rejected.items()
    )
