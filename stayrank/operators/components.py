"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, replace_materialized

register_pickle_by_value(__name__)

LINKS_PER_BLOCK = 200_000


def connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label every ``node`` in the non-null ``left`` and ``right`` columns with a representative of its ``component``.

    Each iteration draws a new pseudo-random ranking, contracts every node into the lowest-ranked node it is
    connected to within a block of edges, and drops self-loops. The graph shrinks by a constant factor per
    iteration in expectation, even along chains (Bögeholz, Brand and Todor, 2020), until the remaining edges fit
    in one block. The edges of a high-degree node stay distributed across many tasks.
    """
    edges = materialize(edges.select("left", "right"))
    mappings = []
    while edges.count() > links_per_block:
        # Sorting within partitions puts adjacent edges in the same block, so more of them are contracted together.
        local_labels = _merge_in_blocks(
            edges.sortWithinPartitions("left"), links_per_block, seed=len(mappings)
        )
        mapping = materialize(
            local_labels.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            )
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("left", "one"), "left").join(
            mapping.toDF("right", "other"), "right"
        )
        cross_edges = relabelled.filter(F.col("one") != F.col("other"))
        canonical_edges = cross_edges.select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        edges = replace_materialized(edges, canonical_edges.distinct())
    final_labels = _merge_in_blocks(
        edges.coalesce(1), links_per_block, seed=len(mappings)
    )
    return reduce(
        _compose_component_labels,
        reversed(mappings),
        replace_materialized(edges, final_labels.drop("rank")),
    )


def _compose_component_labels(later: DataFrame, sooner: DataFrame) -> DataFrame:
    """Update an iteration's component labels with those from the later iterations."""
    joined = sooner.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _merge_in_blocks(edges: DataFrame, links_per_block: int, seed: int) -> DataFrame:
    node_type = edges.schema["left"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{side}_rank": F.xxhash64(F.lit(seed), side) for side in ("left", "right")}
    )
    return ranked.mapInArrow(
        partial(_merge_blocks, size=links_per_block),
        f"node {node_type}, component {node_type}, rank long",
    )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= size:
            yield _find_local_components(pa.concat_batches(block))
            block = []
    if block:
        yield _find_local_components(pa.concat_batches(block))


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node it is connected to in this batch, using union-find."""
    endpoints = pa.concat_arrays([edges["left"], edges["right"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate([edges["left_rank"], edges["right_rank"]])
    order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(order)
    ranks = ranks[order]
    left, right = np.argsort(order)[node_indices].reshape(2, len(edges))
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes, "component": nodes.take(root), "rank": ranks[root]}
    )
