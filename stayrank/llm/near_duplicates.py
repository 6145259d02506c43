"""Near-duplicate detection: documents are clustered into connected components of verified MinHash matches.

1. Exact duplicates (the same word sequence) are matched by digest, and only one of them is processed further.
2. Overlapping LSH buckets are merged into candidate groups, so that a document is shuffled roughly once instead
   of once per band. Every pair that shares a band is in at least one candidate group.
3. Candidate groups are split into tiles of bounded size. Each tile is pruned on signatures first, and texts are
   joined only for documents that still have a candidate. A tile emits a spanning forest rather than all its pairs.
4. An oversized group, which needs several tiles, is first randomly partitioned twice. This connects a large cluster
   of near duplicates in linear time. An exact prefix filter then regroups the documents that could still match
   another component into small candidate groups, and only these are compared further.

No bucket is capped, and hot keys are either aggregated before a shuffle or joined where Spark can split them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.minhash import SKETCH_SCHEMA, MinHash
from stayrank.llm.prefixes import prefix_buckets
from stayrank.llm.words import map_texts
from stayrank.operators.components import connected_components
from stayrank.operators.skew import broadcast_if_small
from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, release, replace_materialized

register_pickle_by_value(__name__)

DEFAULT_MINHASH = MinHash()

# A tile has one or two blocks. Random partitioning uses small blocks, as does pairwise tiling while the block count
# stays low. The expected size of a block never exceeds these limits.
SMALL_BLOCK_DOCS, MAX_SMALL_BLOCKS = 128, 16
MAX_BLOCK_DOCS = 2_048
MAX_BLOCK_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Texts are ASCII-lowercased and compared by their distinct five-word shingles; a shorter text is a single shingle.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept.

    A null text, or one without words, has no shingles and matches nothing. Rows with the same id count as one
    document, which can match through any of its texts and reports the largest shingle count; ``n_rows`` counts them.
    Rows with a null id are excluded. Columns other than ``doc_id`` and ``text`` are ignored. Long texts are not
    truncated, and empty input gives empty output.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).filter(
        F.col("doc_id").isNotNull()
    )
    sketched = texts.select(
        "doc_id",
        "version",
        map_texts(minhash.sketch, "text", SKETCH_SCHEMA).alias("sketch"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    sketches = materialize(sketched.select(row_id, "doc_id", "version", "sketch.*"))

    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_duplicates = _find_exact_duplicates(non_empty)
    deduplicated = non_empty.join(
        broadcast_if_small(exact_duplicates.select("row")), "row", "left_anti"
    )
    members = _assign_candidate_groups(
        deduplicated.select("row", F.explode("bands").alias("bucket"))
    )
    candidates = materialize(
        sketches.drop("digest", "bands").join(members, "row", "left_semi")
    )
    candidate_keys = broadcast_if_small(candidates.select("doc_id", "version", "row"))
    # Duplicate input rows match the same join key several times; each tile deduplicates them.
    candidate_texts = materialize(
        texts.join(candidate_keys, ["doc_id", "version"]).select("row", "text")
    )
    members = members.join(
        candidates.select(
            "row", F.col("doc_id").alias("component"), "n_shingles", "signature"
        ),
        "row",
    )
    components = _find_duplicate_components(
        materialize(members),
        candidate_texts,
        exact_duplicates.select("left", "right"),
        minhash,
    )

    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labels = components.join(component_ids, "component").select(
        F.col("node").alias("doc_id"), "component_id"
    )
    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_canonical = (component_id == F.col("doc_id")).alias("kept")
    labelled = doc_stats.join(labels, "doc_id", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with all its columns unchanged, and every row with a null id."""
    clusters = find_near_duplicates(docs, minhash)
    duplicate_ids = materialize(
        clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id", "kept")
    )
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "left_anti"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    repeated_id_rows = docs.join(
        duplicate_ids.filter("kept"), join_condition, "left_semi"
    ).select(F.struct("*").alias("row"))
    deduplicated = repeated_id_rows.groupBy("row.doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return every ``row`` except the first per digest, with an edge from the first row's ``doc_id`` to its own."""
    first_row_aggs = F.min("row").alias("first"), F.min_by("doc_id", "row").alias(
        "left"
    )
    first_rows = materialize(
        sketches.groupBy("digest")
        .agg(*first_row_aggs, F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = sketches.join(first_rows, "digest").filter(
        F.col("row") != F.col("first")
    )
    return materialize(duplicates.select("row", "left", F.col("doc_id").alias("right")))


def _assign_candidate_groups(bucketed: DataFrame) -> DataFrame:
    """Merge overlapping buckets into candidate groups and return pairs of ``home`` (the group id) and ``row``.

    A ``bucket``'s leader is its smallest row, and its group id is the smallest leader among that row's buckets.
    """
    buckets = bucketed.groupBy("bucket").agg(
        F.min("row").alias("leader"), F.max("row").alias("last")
    )
    buckets = materialize(buckets.filter("leader < last").drop("last"))
    row_leaders = materialize(
        bucketed.join(buckets, "bucket").select("leader", "row").distinct()
    )
    leader_groups = materialize(
        row_leaders.groupBy("row").agg(F.min("leader")).toDF("leader", "home")
    )
    members = materialize(
        row_leaders.join(leader_groups, "leader").select("home", "row").distinct()
    )
    release(buckets, row_leaders, leader_groups)
    return members


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, known_edges: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``node`` and ``component`` of every matched document, given the members of all candidate groups."""
    n_large_blocks = _count_required_blocks(F.lit(True))
    n_small_blocks = F.greatest(F.ceil(F.count("*") / SMALL_BLOCK_DOCS), n_large_blocks)
    block_counts = members.groupBy("home").agg(
        n_small_blocks.alias("blocks"), n_large_blocks.alias("large_blocks")
    )
    oversized_groups = materialize(block_counts.filter("blocks > 1"))
    random_tiles = F.array(
        *(_tile_key(F.lit(seed), _assign_block("blocks", seed=seed)) for seed in (0, 1))
    )
    tiles = F.when(
        F.col("blocks").isNull(), F.array(_tile_key(F.lit(0), F.lit(0)))
    ).otherwise(random_tiles)
    tiled = members.join(
        broadcast_if_small(oversized_groups), "home", "left"
    ).withColumn("tile", F.explode(tiles))
    edges = _test_tiles(tiled.withColumn("side", F.col("row")), texts, minhash)
    components = connected_components(edges.union(known_edges))
    if oversized_groups.isEmpty():
        return components

    # Prefix-filter each row once, co-located with members of its first candidate group, which share its shingles.
    block = F.min_by(F.xxhash64("home", _assign_block("large_blocks")), "home").alias(
        "block"
    )
    candidates = members.join(
        broadcast_if_small(oversized_groups), "home"
    ).withColumnRenamed("component", "node")
    candidates = candidates.groupBy("row", "node", "n_shingles", "signature").agg(block)
    candidates = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    regrouped = _regroup_by_prefix(materialize(candidates), texts, minhash)
    edges = _test_tiles(_tiles_between_components(regrouped), texts, minhash)
    return connected_components(edges.union(components.select("node", "component")))


def _regroup_by_prefix(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Apply the prefix filter and regroup the remaining members by the rare shingles they share."""
    bucketed = prefix_buckets(members, texts, minhash)
    smaller_flags = bucketed.groupBy("row").agg(
        F.max("may_be_smaller").alias("may_be_smaller")
    )
    return replace_materialized(
        bucketed,
        _assign_candidate_groups(bucketed)
        .join(smaller_flags, "row")
        .join(members, "row"),
    )


def _tiles_between_components(members: DataFrame) -> DataFrame:
    """Assign tiles covering every pair in a candidate group, except within an inner set that can yield no new edges.

    The inner set is the group's largest component or, if there are more of them, the members that can only match
    smaller documents.
    """
    sizes = members.groupBy("home", "component").agg(
        F.count("*").alias("size"),
        F.count_if(~F.col("may_be_smaller")).alias("n_larger"),
    )
    largest = F.max(F.struct("size", "component"))
    inner_sets = sizes.groupBy("home").agg(
        F.when(largest["size"] >= F.sum("n_larger"), largest).alias("largest")
    )
    members = members.join(broadcast_if_small(materialize(inner_sets)), "home")
    is_outer = F.coalesce(
        F.col("component") != F.col("largest.component"), "may_be_smaller"
    )
    n_outer_blocks = F.col("outer")
    n_inner_blocks = F.col("inner")
    block_counts = members.groupBy("home").agg(
        _count_required_blocks(is_outer).alias("outer"),
        _count_required_blocks(~is_outer).alias("inner"),
    )
    members = members.join(
        broadcast_if_small(materialize(block_counts.filter(n_outer_blocks > 0))), "home"
    )

    own_block = F.when(is_outer, _assign_block("outer")).otherwise(
        n_outer_blocks + _assign_block("inner")
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_outer, n_outer_blocks + n_inner_blocks).otherwise(n_outer_blocks) - 1,
    )
    paired = members.withColumn("own", own_block).withColumn(
        "other", F.explode(other_blocks)
    )
    side = F.when(F.col("own") == F.col("other"), F.col("row")).otherwise(F.col("own"))
    return paired.withColumns(
        {
            "tile": _tile_key(F.least("own", "other"), F.greatest("own", "other")),
            "side": side,
        }
    )


def _test_tiles(dealt: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between matching components in each ``tile``, comparing only pairs that differ in ``side``."""

    def prune_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("row")
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        candidate_lists = minhash.survivors(
            signatures, [tile["component"].to_numpy(), tile["side"].to_numpy()]
        )
        has_candidate = np.array(
            [len(candidates) > 0 for candidates in candidate_lists]
        )
        has_candidate[np.concatenate(candidate_lists)] = True
        row_ids = tile["row"].to_numpy()
        candidate_ids = pa.array(
            [row_ids[candidates] for candidates in candidate_lists],
            pa.list_(pa.int64()),
        )
        return (
            tile.select(["tile", "row", "component"])
            .append_column("partners", candidate_ids)
            .filter(has_candidate)
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        row_ids, first_indices = np.unique(tile["row"].to_numpy(), return_index=True)
        tile = tile.take(first_indices)
        components = tile["component"].combine_chunks().dictionary_encode()
        candidate_lists = [
            row_ids.searchsorted(candidate_ids)
            for candidate_ids in tile["partners"].to_numpy()
        ]
        labels = components.indices.to_numpy()
        merged_labels = np.empty(len(components.dictionary), labels.dtype)
        merged_labels[labels] = minhash.confirm(
            tile["text"].combine_chunks(), candidate_lists, labels
        )
        edges = pa.table(
            {
                "left": components.dictionary.take(merged_labels),
                "right": components.dictionary,
            }
        )
        return edges.filter(merged_labels != np.arange(len(merged_labels)))

    id_type = dealt.schema["component"].dataType.simpleString()
    tiles = dealt.select("tile", "row", "component", "side", "signature").groupBy(
        "tile"
    )
    candidate_rows = tiles.applyInArrow(
        prune_candidates,
        f"tile string, row long, component {id_type}, partners array<long>",
    )
    return (
        candidate_rows.join(texts, "row")
        .groupBy("tile")
        .applyInArrow(verify_candidates, f"left {id_type}, right {id_type}")
    )


def _count_required_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
    n_docs = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    n_small_blocks = F.least(n_docs / SMALL_BLOCK_DOCS, F.lit(MAX_SMALL_BLOCKS))
    return F.least(
        F.ceil(
            F.greatest(
                n_small_blocks, n_docs / MAX_BLOCK_DOCS, n_shingles / MAX_BLOCK_SHINGLES
            )
        ),
        n_docs,
    )


def _assign_block(blocks: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "row"), F.col(blocks))


def _tile_key(first: Column, second: Column) -> Column:
    return F.concat_ws("/", "home", first, second)
