"""Compute PageRank over visitors' transitions between hotel pages.

Plain power iteration needs well over a hundred shuffles to converge. Nearly all transitions stay within a city, so
hotels are partitioned into blocks of bounded size that co-locate each city. Each iteration converges the flow inside
a block in one task and shuffles only cross-block flow. The partitioning affects the number of iterations,
not the result.
"""

from __future__ import annotations

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import is_non_empty, union_by_name, sum_or_zero
from stayrank.operators.locality import repartition_and_cache
from stayrank.operators.sessions import VISITOR_KEY
from stayrank.operators.skew import KeyStrategy, join_summary, apply_per_key
from stayrank.operators.windows import earlier
from stayrank.session import register_pickle_by_value, shuffle_partitions, task_count
from stayrank.sources.scratch import materialize, release, replace_materialized

register_pickle_by_value(__name__)

LINKS_PER_BLOCK = 1_000_000

# Number of recent states used for Anderson acceleration. It is eventually disabled, as plain iteration always converges.
ACCELERATION_HISTORY_SIZE = 10
MAX_ACCELERATED_ITERATIONS = 150


def hotel_browse_rank(
    views: DataFrame,
    damping: float = 0.85,
    max_gap: timedelta = timedelta(minutes=30),
    tolerance: float = 1e-10,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return each viewed hotel's in and out transition counts and its ``score``, to a relative error of ``tolerance``.

    Each hotel starts with one unit of flow and propagates a ``damping`` fraction of what it receives. Normalizing
    the totals to sum to 1 is equivalent to redistributing the score of dangling nodes evenly over all hotels.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and the tolerance above 0")
    transitions = materialize(_count_transitions(views, max_gap))
    hotels = _assign_blocks(transitions, links_per_block)
    sources = hotels.select(F.col("vhid").alias("source"), "block", "n_moves_out")
    targets = hotels.select("vhid", F.col("block").alias("target_block"))
    link_weight = (damping * F.col("n") / F.col("n_moves_out")).alias("share")
    links = transitions.join(sources, "source").join(targets, "vhid")
    links = materialize(
        links.select(
            "block",
            "source",
            "target_block",
            F.col("vhid").alias("target"),
            link_weight,
        )
    )

    flow = _iterate_until_converged(hotels, links, tolerance)
    score = F.col("settled") / flow.agg(F.sum("settled")).scalar()
    scored = hotels.join(flow, "vhid")
    return scored.select(
        F.col("vhid").cast("string"), "n_moves_in", "n_moves_out", score.alias("score")
    )


def _count_transitions(views: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count transitions to each hotel by ``source`` hotel, which is null for views with no source."""

    def add_previous_view(strategy: KeyStrategy, df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy("trackingId", "detailTime", "hotel").agg(
            F.max("city").alias("city")
        )
        ordered = strategy.ordered(deduplicated, VISITOR_KEY, ["detailTime", "hotel"])
        return ordered.measure(
            previous=earlier(F.max, F.struct("detailTime", "hotel"))
        ).rows

    valid_views = views.where(is_non_empty("trackingId")).dropna(
        subset=["detailTime", "vhid"]
    )
    id_cols = [
        F.col("vhid").cast("long").alias("hotel"),
        F.col("vcid").try_cast("long").alias("city"),
    ]
    is_within_gap = F.col("detailTime") <= F.col("previous.detailTime") + F.lit(max_gap)
    source = F.when(is_within_gap, F.nullif(F.col("previous.hotel"), F.col("hotel")))
    return (
        apply_per_key(
            VISITOR_KEY,
            add_previous_view,
            valid_views.select("trackingId", "detailTime", *id_cols),
        )
        .groupBy(source.alias("source"), F.col("hotel").alias("vhid"))
        .agg(F.count("*").alias("n"), F.max("city").alias("city"))
    )


def _assign_blocks(transitions: DataFrame, links_per_block: int) -> DataFrame:
    """Count each hotel's transitions and assign it a ``block``. Cities too large for one block are split by salting."""
    has_source = F.col("source").isNotNull()
    endpoints = transitions.select(
        "vhid", "city", F.when(has_source, F.col("n")).alias("n_in")
    ).unionByName(
        transitions.where(has_source).select(
            F.col("source").alias("vhid"), F.col("n").alias("n_out")
        ),
        allowMissingColumns=True,
    )
    hotels = endpoints.groupBy("vhid").agg(
        sum_or_zero("n_in").alias("n_moves_in"),
        sum_or_zero("n_out").alias("n_moves_out"),
        F.coalesce(F.max("city"), F.lit(0)).alias("city"),
        (F.count("n_out") + 1).alias("size"),
    )
    hotels = materialize(hotels)
    cities = hotels.groupBy("city").agg(
        F.ceil(F.sum("size") / links_per_block).alias("pieces")
    )
    n_blocks = max(
        shuffle_partitions(transitions.sparkSession),
        math.ceil(transitions.count() / links_per_block),
    )
    salt = F.pmod(F.xxhash64("vhid"), F.col("pieces"))
    block = F.pmod(F.hash("city", salt), n_blocks).alias("block")
    return replace_materialized(
        hotels,
        join_summary(hotels, cities, ["city"]).select(
            "vhid", "n_moves_in", "n_moves_out", block
        ),
    )


def _iterate_until_converged(
    hotels: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate until every hotel's residual (its ``pending`` flow, initially 1) is within ``tolerance``.

    Flow that cycles between blocks decays slowly. Any weighted mean of previous states is also a valid state,
    so each iteration starts from the mean that minimizes the residual (Anderson acceleration).

    The links and previous states stay partitioned by block, so each iteration shuffles only its new state.
    """
    n_partitions = task_count(links.sparkSession, links.count(), LINKS_PER_BLOCK)
    links = repartition_and_cache(links, n_partitions, "block")
    flow = hotels.select(
        "block", "vhid", F.lit(0.0).alias("settled"), F.lit(1.0).alias("pending")
    )
    materialized_states = []
    cached_states = []
    gram_matrix = np.empty((0, 0))
    for iteration in itertools.count(1):
        blocks = flow.groupBy("block").cogroup(links.groupBy("block"))
        propagated = blocks.applyInPandas(
            lambda state, out_links: _propagate_block_flow(
                state, out_links, tolerance / 10
            ),
            flow.schema,
        )
        history_size = (
            min(iteration, ACCELERATION_HISTORY_SIZE)
            if iteration < MAX_ACCELERATED_ITERATIONS
            else 1
        )
        materialized_states.insert(
            0, materialize(_sum_weighted_flows(propagated, F.lit(1.0)))
        )
        cached_states.insert(
            0, repartition_and_cache(materialized_states[0], n_partitions, "block")
        )
        while len(cached_states) > history_size:
            cached_states.pop().unpersist()
            release(materialized_states.pop())

        states = union_by_name(
            state.withColumn("age", F.lit(age))
            for age, state in enumerate(cached_states)
        )
        residuals_by_age = F.array(
            *(
                F.sum(F.when(F.col("age") == age, F.col("pending")))
                for age in range(history_size)
            )
        )
        histories, residuals = states.groupBy("block", "vhid").agg(
            residuals_by_age.alias("pending")
        ), F.col("pending")
        inner_products = (
            F.sum(residuals[0] * residuals[age]) for age in range(history_size)
        )
        max_residual, *gram_row = histories.agg(
            F.max(F.abs(residuals[0])), *inner_products
        ).first()
        if max_residual is None or max_residual <= tolerance:
            break
        gram_matrix = np.pad(
            gram_matrix[: history_size - 1, : history_size - 1], (1, 0)
        )
        gram_matrix[0], gram_matrix[:, 0] = gram_row, gram_row
        flow = _sum_weighted_flows(
            states, F.get(F.lit(_solve_min_residual_weights(gram_matrix)), F.col("age"))
        )
    for cached_df in (links, *cached_states):
        cached_df.unpersist()
    release(*materialized_states[1:])
    return materialized_states[0].select("vhid", "settled")


def _sum_weighted_flows(flows: DataFrame, weight: Column) -> DataFrame:
    sums = (F.sum(weight * F.col(name)).alias(name) for name in ("settled", "pending"))
    return flows.groupBy("block", "vhid").agg(*sums)


def _solve_min_residual_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted mean of vectors with this Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return (weights / weights.sum()).tolist()


def _propagate_block_flow(
    state: pd.DataFrame, links: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    """Propagate a block's residual along its internal links to convergence. Return the new state and outgoing flow."""
    hotels = pd.Index(state.vhid)
    source = hotels.get_indexer(links.source)
    target = hotels.get_indexer(links.target)
    is_local = target >= 0
    local_source = source[is_local]
    local_target = target[is_local]
    local_weight = links.share.to_numpy()[is_local]
    propagated = np.zeros(len(state))
    residual = state.pending.to_numpy()
    while np.abs(residual).max() > tolerance:
        propagated += residual
        residual = np.bincount(
            local_target, residual[local_source] * local_weight, minlength=len(state)
        )
    cross_block_links = links[~is_local]
    outgoing_flow = pd.DataFrame(
        {
            "block": cross_block_links.target_block,
            "vhid": cross_block_links.target,
            "settled": 0.0,
            "pending": cross_block_links.share * propagated[source[~is_local]],
        }
    )
    new_state = state.assign(
        settled=state.settled + propagated, pending=residual.astype(float)
    )
    return pd.concat([new_state, outgoing_flow]) if len(outgoing_flow) else new_state
