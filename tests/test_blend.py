import random
from datetime import date, datetime
from statistics import mean

import pytest

from stayrank.models import blend

CUTOFF = date(2024, 3, 22)
BEFORE = datetime(2024, 3, 1)
AFTER = datetime(2024, 3, 25)

OUTCOMES = """trackingId string, contextId string, sessionId long, vcid string, searchTime timestamp_ntz,
              vhid string, outcome int"""
SIGNALS = "vcid string, vhid string, popularity double, recent_popularity double, margin_per_night double"


def tune(spark, sessions, signals, steps):
    """Tune the blend on (city, time, {hotel: outcome}) sessions and return the result rows keyed by city."""
    rows = [
        ("t", "c", session_id, city, time, hotel, outcome)
        for session_id, (city, time, outcomes) in enumerate(sessions)
        for hotel, outcome in outcomes.items()
    ]
    impressions = spark.createDataFrame(rows, OUTCOMES)
    tuned = blend.tune_blend(
        impressions, spark.createDataFrame(signals, SIGNALS), CUTOFF, steps
    )
    return {row.vcid: row for row in tuned.collect()}


def test_best_blend_matches_brute_force_search(spark):
    rng = random.Random(4)
    # Use margins of 0 and 1, which scaling leaves unchanged.
    hotels = {
        f"h{n}": (rng.choice([None, 0.25, 0.5, 1.0]), rng.random(), float(n % 2))
        for n in range(20)
    }
    sessions = [
        (
            "city",
            time,
            {
                hotel: rng.choice([0, 0, 0, 1, 2])
                for hotel in rng.sample([*hotels, "unknown"], 6)
            },
        )
        for time in [BEFORE, BEFORE, AFTER] * 30
    ]

    def mean_reciprocal_rank(weights, period):
        scores = {
            hotel: sum(
                weight * (value or 0)
                for weight, value in zip(weights, values, strict=True)
            )
            for hotel, values in hotels.items()
        }
        reciprocal_ranks = []
        for _, time, outcomes in sessions:
            if time == period and any(outcomes.values()):
                best = max(
                    scores.get(hotel, 0)
                    for hotel, outcome in outcomes.items()
                    if outcome
                )
                negatives = [
                    scores.get(hotel, 0)
                    for hotel, outcome in outcomes.items()
                    if not outcome
                ]
                reciprocal_ranks.append(
                    1
                    / (
                        1
                        + sum(score > best for score in negatives)
                        + negatives.count(best) / 2
                    )
                )
        return mean(reciprocal_ranks)

    best = max(
        blend.weight_grid(4), key=lambda weights: mean_reciprocal_rank(weights, BEFORE)
    )
    null_sessions = [(None, BEFORE, {"h1": 1}), ("city", None, {"h1": 1})]
    (row,) = tune(
        spark,
        sessions + null_sessions,
        [("city", h, *values) for h, values in hotels.items()],
        4,
    ).values()
    assert [row.popularity_weight, row.recency_weight, row.margin_weight] == best
    assert row.train_mrr == pytest.approx(mean_reciprocal_rank(best, BEFORE))
    assert row.test_mrr == pytest.approx(mean_reciprocal_rank(best, AFTER))
    assert row.baseline_mrr == pytest.approx(mean_reciprocal_rank([1, 0, 0], AFTER))


def test_city_deviates_from_global_blend_only_with_enough_training_data(spark):
    prefers_recent = {"recent": 1, "popular": 0}
    prefers_popular = {"recent": 0, "popular": 1}
    sessions = [("large", BEFORE, prefers_recent)] * 900 + [
        ("contrary", BEFORE, prefers_popular)
    ] * 300
    sessions += [("small", BEFORE, prefers_popular)] * 3 + [
        ("small", AFTER, prefers_popular)
    ] * 900
    values = {"popular": (1.0, 0.0, 0.0), "recent": (0.0, 1.0, 0.0)}
    signals = [
        (city, hotel, *row)
        for city in ("large", "contrary", "small")
        for hotel, row in values.items()
    ]
    tuned = tune(spark, sessions, signals, steps=1)
    assert {city: row.recency_weight for city, row in tuned.items()} == {
        "large": 1,
        "contrary": 0,
        "small": 1,
    }
