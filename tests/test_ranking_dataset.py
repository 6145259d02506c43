"""Tests for point-in-time signals, their exported datasets and drift, using small synthetic logs."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import groupby
from math import exp, log2, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from stayrank.functions.decay import SEASONAL_CURVE
from stayrank.operators import point_in_time
from stayrank.operators.drift import signal_drift
from stayrank.plans import recency
from stayrank.plans.inputs import JobInputs
from tests import awkward_tables
from tests.helpers import assert_rows, physical_plan, settings
from tests.test_hand_worked import HOUR, LOCAL_NOON, booking, page, view

DAY = timedelta(days=1)
MIDNIGHT = datetime(2024, 3, 5) - LOCAL_NOON


def write_logs(data_dir, pages=(), views=(), bookings=()):
    return awkward_tables.write(
        data_dir, {"search_log": pages, "detail_log": views, "bookings": bookings}
    )


def make_international_booking(
    time_offset, hotel_id, nights, status="manual", grand_total=1_000.0
):
    """Build another visitor's international booking, which earns 8.8% of its grand total."""
    pricing = {
        "room_nights": nights,
        "vendor": "ihg",
        "hotel_country": "France",
        "grand_total": grand_total,
    }
    return booking(time_offset, hotel_id, "somebody", status) | pricing


@pytest.mark.usefixtures("hot_keys")
def test_hot_visitor_is_sliced_and_weighted_by_piecewise_decay_curve(spark, tmp_path):
    rng = random.Random(3)
    search_hours, view_hours = (
        np.array(rng.sample(range(-20_000, 0), 400)) for _ in range(2)
    )
    pages = [page(int(h) * HOUR, [1]) for h in search_hours]
    views = [view(int(h) * HOUR, 1) for h in view_hours]
    inputs = JobInputs(spark, write_logs(tmp_path, pages, views))
    signals = point_in_time.signals_at_search_time(
        inputs.searches(), inputs.views(), inputs.economics(), view_curve=SEASONAL_CURVE
    )
    view_ages = {
        LOCAL_NOON + int(h) * HOUR: (h - view_hours[view_hours < h]) / 24
        for h in search_hours
    }
    breakpoints = list(zip(*SEASONAL_CURVE.points, strict=True))
    expected = [
        (time, len(days), float(np.interp(days, *breakpoints).sum()))
        for time, days in view_ages.items()
    ]
    assert re.search(
        r"hashpartitioning\(trackingId#\d+, vhid#\d+, _slice", physical_plan(signals)
    )
    assert_rows(
        signals.select("searchTime", "n_earlier_views", "visitor_interest"), expected
    )


def test_signal_history_matches_per_date_scores_for_extreme_dates(spark, awkward_dir):
    days = [date(1600, 1, 1), date(2024, 3, 11), date(2024, 4, 1), date(9999, 1, 1)]
    economics = JobInputs(spark, awkward_dir).economics()
    as_of_dates = economics.select("vcid", F.explode(F.lit(days)).alias("as_of"))
    history = point_in_time.hotel_signal_history(economics, as_of_dates).dropna(
        subset="recent_popularity"
    )
    for day in days:
        expected = (
            recency.decayed_popularity(spark, awkward_dir, day)
            .select("vcid", "vhid", "popularity")
            .dropna()
        )
        actual = history.filter(F.col("as_of") == day).select(
            "vcid", "vhid", "recent_popularity"
        )
        assert_rows(actual, expected.collect())


@pytest.mark.parametrize("hot_key_rows", ["1", "100000"])
def test_signal_drift_returns_expected_metrics(spark, hot_key_rows):
    values_by_period = {
        None: [1.0, 2.0, 2.0, 4.0, None],
        "the same twice": [1.0, 2.0, 2.0000001, 4.0] * 2,
        "below": [0.0, nan],
        "widest just below its value": [4.0],
        "tied": [2.0],
        "missing": [None, nan],
    }
    rows = [
        (period, value)
        for period, values in values_by_period.items()
        for value in values
    ]
    df = spark.createDataFrame(rows, "period string, x double")
    expected = [
        ("the same twice", 8, 0.0, 0.2, 0.0),
        ("below", 2, 0.5, 0.2, 1.0),
        ("widest just below its value", 1, 0.0, 0.2, 0.75),
        ("tied", 1, 0.0, 0.2, 0.25),
        ("missing", 2, 1.0, 0.2, None),
    ]
    with settings(spark, {"spark.stayrank.hotKeyRows": hot_key_rows}):
        assert_rows(signal_drift(df, "period", ["x"]).drop("signal"), expected)
        assert_rows(
            signal_drift(df.filter("period = 'tied'"), "period", ["x"]),
            [("tied", "x", 1, 0.0, None, None)],
        )
