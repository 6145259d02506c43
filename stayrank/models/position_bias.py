"""Position-based click model: a visitor engages with a hotel if they examine its position and find it appealing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.evaluation import response_counts
from stayrank.operators.locality import repartition_and_cache
from stayrank.operators.skew import broadcast_if_small
from stayrank.session import shuffle_partitions
from stayrank.sources.scratch import materialize, release, replace_materialized

PRIOR = 0.5


def fit_position_bias(outcomes: DataFrame, iterations: int) -> DataFrame:
    """Estimate each position's examination probability and each hotel's appeal by expectation maximization.

    Impressions are aggregated once into counts per position and hotel, which every iteration reuses. The counts stay
    partitioned by hotel, so each iteration shuffles only the estimates.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    n_partitions = shuffle_partitions(outcomes.sparkSession)
    counts = repartition_and_cache(
        response_counts(outcomes, "position", "vhid").drop("n_booked"),
        n_partitions,
        "vhid",
    )
    estimates = materialize(
        _run_em_iteration(
            counts.withColumns({"examination": F.lit(PRIOR), "appeal": F.lit(PRIOR)})
        )
    )
    for _ in range(iterations - 1):
        positions = estimates.dropna(subset="position").select(
            "position", F.col("estimate").alias("examination")
        )
        hotels = estimates.select("vhid", F.col("estimate").alias("appeal"))
        with_estimates = counts.join(hotels.hint("shuffle_hash"), "vhid").join(
            broadcast_if_small(positions), "position"
        )
        estimates = replace_materialized(estimates, _run_em_iteration(with_estimates))
    counts.unpersist()
    return estimates.select(
        F.when(F.col("vhid").isNull(), "position").otherwise("hotel").alias("kind"),
        F.coalesce("vhid", F.col("position").cast("string")).alias("item"),
        "n_shown",
        "estimate",
    )


def _run_em_iteration(counts: DataFrame) -> DataFrame:
    """Run one EM iteration. Return one row per position (null hotel) and one row per hotel (null position)."""
    examination = F.col("examination")
    appeal = F.col("appeal")
    n_ignored = F.col("n_shown") - F.col("n_engaged")
    ignored_weight = F.when(
        n_ignored > 0, n_ignored / (1 - examination * appeal)
    ).otherwise(0.0)
    expected_counts = counts.withColumns(
        {
            "examined": F.col("n_engaged")
            + ignored_weight * examination * (1 - appeal),
            "appealed": F.col("n_engaged")
            + ignored_weight * appeal * (1 - examination),
        }
    )
    sums = expected_counts.groupingSets(
        [["position"], ["vhid"]], "position", "vhid"
    ).agg(*(F.sum(name).alias(name) for name in ("n_shown", "examined", "appealed")))
    estimate = F.when(F.col("vhid").isNull(), F.col("examined")).otherwise(
        F.col("appealed")
    ) / F.col("n_shown")
    return sums.select("position", "vhid", "n_shown", estimate.alias("estimate"))
