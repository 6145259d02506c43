"""Tune the per-city weights of popularity, recency and margin in the hotel ranking.

A grid search replays each blend on logged sessions and scores it by the reciprocal rank it would have given a
hotel that the visitor viewed or booked. Earlier sessions select the weights; later ones are held out for testing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.clock import start_of_day
from stayrank.functions.common import safe_divide, sum_or_zero
from stayrank.operators.evaluation import is_engaged, with_hotel_values
from stayrank.operators.locality import PART
from stayrank.operators.popularity import normalize_popularity
from stayrank.operators.ranking import top_per_group
from stayrank.operators.sessions import SESSION_KEY
from stayrank.sources.scratch import materialize

SIGNALS = ("popularity", "recency", "margin")

# Smooth each city's score with this many average sessions, so small cities shrink toward the global best blend.
PRIOR_SESSIONS = 200


def weight_grid(steps: int) -> list[list[float]]:
    """Return all weight vectors in multiples of ``1 / steps`` that sum to 1. The first is popularity only."""
    if steps < 1:
        raise ValueError("the grid needs at least one step")
    return [
        [(steps - recency - margin) / steps, recency / steps, margin / steps]
        for margin in range(steps + 1)
        for recency in range(steps + 1 - margin)
    ]


def tune_blend(
    outcomes: DataFrame, signals: DataFrame, cutoff: date, steps: int
) -> DataFrame:
    """Return each city's best weights and their train and test mean reciprocal rank. Testing starts at ``cutoff``.

    ``baseline_mrr`` is the test MRR of ranking by popularity alone. The ``signals`` must predate the sessions,
    or they would leak the bookings that they are evaluated on.
    """
    grid = weight_grid(steps)
    reciprocal_rank = F.col("reciprocal_rank")
    is_test = F.col("is_test")
    trials = materialize(
        _compute_reciprocal_ranks(outcomes, _scale_signals(signals), cutoff, grid)
        .groupBy("vcid", "blend")
        .agg(
            F.count_if(~is_test).alias("n_train_sessions"),
            F.count_if(is_test).alias("n_test_sessions"),
            sum_or_zero(F.when(~is_test, reciprocal_rank)).alias("train_sum"),
            F.avg(F.when(is_test, reciprocal_rank)).alias("test_mrr"),
        )
    )
    global_mrr = trials.groupBy("blend").agg(
        safe_divide(F.sum("train_sum"), F.sum("n_train_sessions")).alias("overall")
    )
    smoothed_score = F.round(F.col("train_sum") + PRIOR_SESSIONS * F.col("overall"), 9)
    best_trials = top_per_group(
        trials.join(global_mrr, "blend"), ["vcid"], [smoothed_score.desc(), "blend"], 1
    )
    baseline = trials.filter(F.col("blend") == 0).select(
        "vcid", F.col("test_mrr").alias("baseline_mrr")
    )
    weights = F.get(F.lit(grid), F.col("blend"))
    return best_trials.join(baseline, "vcid").select(
        "vcid",
        *(weights[index].alias(f"{name}_weight") for index, name in enumerate(SIGNALS)),
        "n_train_sessions",
        safe_divide("train_sum", "n_train_sessions").alias("train_mrr"),
        "n_test_sessions",
        "test_mrr",
        "baseline_mrr",
    )


def _scale_signals(signals: DataFrame) -> DataFrame:
    """Normalize margin to [0, 1] to match the other two signals. Negative margins count as zero."""
    scaled = normalize_popularity(materialize(signals), "vcid", "margin_per_night")
    return scaled.withColumnsRenamed(
        {"recent_popularity": "recency", "margin_per_night_norm": "margin"}
    )


def _compute_reciprocal_ranks(
    outcomes: DataFrame, signals: DataFrame, cutoff: date, grid: list[list[float]]
) -> DataFrame:
    """Compute each session's reciprocal rank per blend. Blends are scored as columns to avoid exploding impressions."""
    session_cols = [*SESSION_KEY, "vcid", "is_test", PART]
    is_test = F.col("searchTime") >= start_of_day(cutoff)
    valid_outcomes = outcomes.dropna(subset=["vcid", "searchTime"])
    impressions = with_hotel_values(
        valid_outcomes.select(
            *SESSION_KEY, "vcid", is_test.alias("is_test"), "vhid", "outcome"
        ),
        materialize(signals.select("vcid", "vhid", *SIGNALS)),
    ).fillna(0.0, SIGNALS)
    scores = [
        sum(weight * F.col(name) for weight, name in zip(blend, SIGNALS, strict=True))
        for blend in grid
    ]
    best_scores = F.array(
        *(
            F.max(F.when(is_engaged(), score)).over(Window.partitionBy(session_cols))
            for score in scores
        )
    )
    # An ignored hotel tied with the best engaged hotel counts as 0.5, since it would rank higher half of the time.
    counts_above = [
        sum_or_zero(
            F.when(~is_engaged(), (1 + F.signum(score - F.get("best", index))) / 2)
        )
        for index, score in enumerate(scores)
    ]
    reciprocal_ranks = F.array(*(1 / (1 + count) for count in counts_above))
    with_best_scores = impressions.withColumn("best", best_scores).filter(
        F.get("best", 0).isNotNull()
    )
    sessions = with_best_scores.groupBy(session_cols).agg(
        reciprocal_ranks.alias("ranks")
    )
    return sessions.select(
        "vcid", "is_test", F.posexplode("ranks").alias("blend", "reciprocal_rank")
    )
