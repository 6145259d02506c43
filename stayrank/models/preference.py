"""Fit Bradley-Terry strengths from pairwise comparisons of hotels in the same result list.

Each list is truncated at its last engaged position, since the visitor may not have seen the rest. Within a list, a
hotel beats every hotel with a lower outcome. The fit uses Hunter's minorization-maximization, regularized with one
virtual win and one virtual loss against a hotel of strength 1 to keep every strength finite.

Lists are packed once into blocks of bounded size that co-locate each city. Each iteration then shuffles one strength
and one sum per block and hotel, and comparisons are never exploded into rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import fingerprint, union_by_name
from stayrank.operators.evaluation import is_engaged
from stayrank.operators.locality import (
    PART,
    PartitionLayout,
    repartition_and_cache,
    apply_bloom_filter,
)
from stayrank.operators.outcomes import BOOKED, IGNORED, VIEWED
from stayrank.operators.sessions import SESSION_KEY
from stayrank.operators.skew import broadcast_if_small
from stayrank.session import register_pickle_by_value, shuffle_partitions
from stayrank.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    release,
    replace_materialized,
)

register_pickle_by_value(__name__)

OUTCOMES = (IGNORED, VIEWED, BOOKED)

# Only lists with at most MAX_LISTED_WINNERS winners are packed into blocks, which bounds the comparisons per
# impression. Comparisons in oversized lists are summed in tiles of about TILE_HOTELS hotels per side.
MAX_LISTED_WINNERS = 128
TILE_HOTELS = 2_000
TILE = ("list", "winner_strip", "loser_strip")

_BLOCK = "block long, vhids array<string>, hotels array<int>, starts array<int>, n_losses array<int>"
_LOADS = "hotel long, load double"


def fit_preference_strength(
    outcomes: DataFrame, iterations: int, max_listed: int = MAX_LISTED_WINNERS
) -> DataFrame:
    """Return each hotel's ``n_wins``, ``n_losses`` and ``strength``. The sums are exact for any ``max_listed``."""
    impressions = materialize(
        outcomes.select(*SESSION_KEY, "vcid", "vhid", "position", "outcome"),
        HIGH_COMPRESSION_CODEC,
    )
    prefiltered = apply_bloom_filter(
        impressions, impressions.filter(is_engaged()), SESSION_KEY
    )
    layout = PartitionLayout.of(prefiltered.groupBy("vcid").count(), ["vcid"])
    items = materialize(
        _build_comparison_items(layout.deal(prefiltered, SESSION_KEY)),
        HIGH_COMPRESSION_CODEC,
    )
    release(impressions, layout.sizes)
    win_loss_counts = items.groupBy("vhid").agg(
        *(F.sum(name).alias(name) for name in ("n_wins", "n_losses"))
    )
    win_loss_counts = materialize(
        win_loss_counts.withColumn("hotel", F.monotonically_increasing_id())
    )
    hotel_ids = win_loss_counts.select("vhid", "hotel")

    block_items = items.filter(F.col("n_winners") <= max_listed).select(
        PART, "list", "vhid", "n_losses"
    )
    blocks = repartition_and_cache(
        block_items.groupBy(PART).applyInArrow(_pack_block, _BLOCK),
        layout.tasks,
        "block",
    )
    members = blocks.select("block", F.posexplode("vhids").alias("index", "vhid"))
    members = materialize(members.join(hotel_ids, "vhid").drop("vhid"))
    tile_items = items.filter(F.col("n_winners") > max_listed)
    tiles = (
        []
        if tile_items.isEmpty()
        else [materialize(_build_tiles(tile_items.join(hotel_ids, "vhid")))]
    )

    hotels = materialize(
        win_loss_counts.select("hotel", "n_wins", F.lit(1.0).alias("strength"))
    )
    for _ in range(iterations):
        strengths = hotels.select("hotel", "strength")
        loads = [
            _compute_block_loads(blocks, members, strengths),
            *(_compute_tile_loads(df, strengths) for df in tiles),
        ]
        passthrough_aggs = [F.max(name).alias(name) for name in ("n_wins", "strength")]
        totals = (
            union_by_name([hotels, *loads])
            .groupBy("hotel")
            .agg(*passthrough_aggs, F.sum("load").alias("load"))
        )
        strength = (F.col("n_wins") + 1) / (2 / (F.col("strength") + 1) + F.col("load"))
        hotels = replace_materialized(
            hotels, totals.withColumn("strength", strength).drop("load")
        )
    fitted = replace_materialized(
        hotels, win_loss_counts.join(hotels.drop("n_wins"), "hotel").drop("hotel")
    )
    blocks.unpersist()
    release(items, win_loss_counts, members, *tiles)
    return fitted


def _build_comparison_items(impressions: DataFrame) -> DataFrame:
    """Return the impressions in at least one comparison, with their win and loss counts and list size."""
    session_window = Window.partitionBy(*SESSION_KEY, PART)
    last_engaged_position = F.max(F.when(is_engaged(), F.col("position"))).over(
        session_window
    )
    examined = impressions.withColumn("depth", last_engaged_position).filter(
        F.col("position") <= F.col("depth")
    )
    counts = F.array(
        *(
            F.count_if(F.col("outcome") == outcome).over(session_window)
            for outcome in OUTCOMES
        )
    )
    items = examined.withColumn("counts", counts).select(
        PART,
        fingerprint(*SESSION_KEY).alias("list"),
        "vhid",
        "outcome",
        _sum_matching_outcomes("counts", lambda other: F.lit(other > IGNORED)).alias(
            "n_winners"
        ),
        _sum_matching_outcomes("counts", lambda _: F.lit(True)).alias("n_seen"),
        _sum_matching_outcomes("counts", lambda other: other < F.col("outcome")).alias(
            "n_wins"
        ),
        _sum_matching_outcomes("counts", lambda other: other > F.col("outcome")).alias(
            "n_losses"
        ),
    )
    return items.filter(F.col("n_wins") + F.col("n_losses") > 0)


def _sum_matching_outcomes(
    array_col: str, predicate: Callable[[int], Column]
) -> Column:
    """Sum the elements of an outcome-indexed array whose outcome satisfies ``predicate``."""
    return sum(
        F.when(predicate(outcome), F.get(array_col, outcome)).otherwise(0)
        for outcome in OUTCOMES
    )


def _pack_block(entrants: pa.Table) -> pa.Table:
    """Pack a block's lists into one row, winners first. Each item lost to the first ``n_losses`` items of its list."""
    entrants = entrants.sort_by([("list", "ascending"), ("n_losses", "ascending")])
    hotels, lists = (
        entrants[name].combine_chunks().dictionary_encode() for name in ("vhid", "list")
    )
    list_indices = lists.indices.to_numpy()
    arrays = {
        "vhids": hotels.dictionary,
        "hotels": hotels.indices,
        "starts": pa.array(np.searchsorted(list_indices, list_indices), pa.int32()),
        "n_losses": entrants["n_losses"].combine_chunks().cast(pa.int32()),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"block": entrants[PART][:1], **packed})


def _compute_block_loads(
    blocks: DataFrame, members: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Compute each hotel's ``load`` per block: the sum of 1 / (strength + opponent strength) over its comparisons."""
    strengths_by_block = members.join(strengths, "hotel").groupBy("block")
    return strengths_by_block.cogroup(
        blocks.drop("vhids").groupBy("block")
    ).applyInArrow(_sum_block_loads, _LOADS)


def _sum_block_loads(members: pa.Table, block: pa.Table) -> pa.Table:
    members = members.sort_by("index")
    hotels, starts, n_losses = (
        block[name][0].values.to_numpy() for name in ("hotels", "starts", "n_losses")
    )
    strengths = members["strength"].to_numpy()
    loads = np.zeros(len(members))
    loser_indices = np.arange(len(hotels))
    for offset in range(n_losses.max()):
        loser_indices = loser_indices[n_losses[loser_indices] > offset]
        losers = hotels[loser_indices]
        winners = hotels[starts[loser_indices] + offset]
        terms = 1 / (strengths[losers] + strengths[winners])
        loads += np.bincount(losers, terms, len(loads)) + np.bincount(
            winners, terms, len(loads)
        )
    return pa.table({"hotel": members["hotel"], "load": loads})


def _build_tiles(entrants: DataFrame) -> DataFrame:
    """Hash each winner and loser into one bucket on its own side and replicate it across the other side's buckets."""
    sizes = {"winner_strip": F.col("n_winners"), "loser_strip": F.col("n_seen")}

    def replicate_side(
        count_col: str, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64("vhid"), F.ceil(sizes[bucket_col] / TILE_HOTELS)
        ).alias(bucket_col)
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.ceil(sizes[other_bucket_col] / TILE_HOTELS) - 1)
        ).alias(other_bucket_col)
        is_winner = F.lit(count_col == "n_wins").alias("wins")
        return entrants.filter(F.col(count_col) > 0).select(
            "list", bucket, other_buckets, "hotel", "outcome", is_winner
        )

    return union_by_name(
        [
            replicate_side("n_wins", "winner_strip", "loser_strip"),
            replicate_side("n_losses", "loser_strip", "winner_strip"),
        ]
    )


def _compute_tile_loads(tiles: DataFrame, strengths: DataFrame) -> DataFrame:
    """Compute each hotel's ``load`` for oversized lists, summing per tile to avoid exploding pairs into rows."""
    with_strengths = tiles.join(broadcast_if_small(strengths), "hotel")
    repartitioned = with_strengths.repartition(
        shuffle_partitions(tiles.sparkSession), *TILE
    )
    return repartitioned.groupBy(*TILE).applyInArrow(_sum_tile_loads, _LOADS)


def _sum_tile_loads(tile: pa.Table) -> pa.Table:
    is_winner, outcomes, strengths = (
        tile[name].to_numpy() for name in ("wins", "outcome", "strength")
    )
    terms = np.greater.outer(outcomes[is_winner], outcomes[~is_winner]) / np.add.outer(
        strengths[is_winner], strengths[~is_winner]
    )
    loads = np.empty(len(tile))
    loads[is_winner], loads[~is_winner] = terms.sum(axis=1), terms.sum(axis=0)
    return pa.table({"hotel": tile["hotel"], "load": loads})
