"""Hierarchical residual bin packing of pieces into training sequences.

Blocks of pieces are packed in parallel using best-fit decreasing. Bins that reach the fill threshold are final.
Each underfilled bin becomes one item in the next round, which has a fraction of the blocks, so residuals are
merged as in a tree reduction. Each task processes one block at a time, and packing shuffles only numbers.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize

register_pickle_by_value(__name__)

ITEMS_PER_BLOCK = 4_096
FAN_IN = 16
FILL_THRESHOLD = 0.995


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    items_per_block: int = ITEMS_PER_BLOCK,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to every row, so that each sequence is contiguous and fits ``capacity``.

    ``length`` must be between 1 and ``capacity``; any other value, including null, raises ``ValueError``. Other
    columns pass through unchanged, except that existing output columns are overwritten. Duplicate rows are placed
    separately, and equal lengths are placed in input order. Empty input gives empty output.
    """
    row_struct = F.struct("*").alias("row")
    rows = pieces.drop("sequence_id", "offset").select(
        row_struct, F.monotonically_increasing_id().alias("item")
    )
    rows = materialize(rows)
    items = rows.select("item", F.col("row.length").cast("long").alias("length"))
    n_items, n_valid = items.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_blocks = max(math.ceil(n_items / items_per_block), 1)
    rounds = [_pack_blocks(items, n_blocks, capacity, seed=0)]
    while n_blocks > 1:
        underfilled = rounds[-1].filter(
            (F.col("item") == F.col("bin"))
            & (F.col("fill") < fill_threshold * capacity)
        )
        n_items, min_fill = underfilled.agg(F.count("*"), F.min("fill")).first()
        if n_items < 2 or 2 * min_fill > capacity:
            break
        next_n_blocks = math.ceil(max(n_blocks / FAN_IN, n_items / items_per_block))
        items = underfilled.select("item", F.col("fill").alias("length"))
        rounds.append(_pack_blocks(items, next_n_blocks, capacity, seed=len(rounds)))
        if next_n_blocks == n_blocks:
            break
        n_blocks = next_n_blocks
    placements = reduce(_compose_placements, reversed(rounds))
    return rows.join(placements, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and their start ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the fullest bin that fits it. Return bin ids (first item's index) and offsets."""
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bins = []
    offsets = []
    for item, length in enumerate(lengths):
        best_index = bisect_left(free_spaces, length)
        bin_id, free_space = item, capacity
        if best_index < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_blocks(
    items: DataFrame, n_blocks: int, capacity: int, seed: int
) -> DataFrame:
    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = block["item"].to_numpy()
        lengths = block["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": fills[bins],
            }
        )

    partitioned = items.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "item"), F.lit(n_blocks))
    )
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            pack_block, "item long, bin long, offset long, fill long"
        )
    )


def _compose_placements(later: DataFrame, sooner: DataFrame) -> DataFrame:
    """Remap an earlier round's items to the bins and offsets that later rounds assigned to their bins."""
    outer = later.select("item", "bin", "offset").toDF(
        "bin", "outer_bin", "outer_offset"
    )
    return sooner.join(outer, "bin", "left").select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
    )
