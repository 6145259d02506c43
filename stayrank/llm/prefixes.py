"""An exact prefix filter (Xiao et al., 2008) that finds candidate matches in a large group of documents.

Every document's shingles are sorted in the same global order, rarest first. The overlap of two documents is bounded by
the number of shingles remaining in either one from their first shared shingle. A match therefore needs a shared shingle
in roughly the rarest quarter of both, and the later that shingle appears, the smaller the other document must be. Texts
that share only a template are all pruned by this test.

Shingle frequencies are pre-aggregated per block and summed in hash partitions (slices) to avoid hot keys. The hashes of
the components containing each shingle are also summed. This signature identifies shingles exclusive to one component,
and lets shingles found in the same components, such as those of a template, share one bucket.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import sum_or_zero
from stayrank.llm.minhash import MinHash
from stayrank.llm.tiles import pack_matrix, unpack_matrix
from stayrank.llm.words import lengths_to_bounds, segment_sums, sanitize_text
from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, replace_materialized

register_pickle_by_value(__name__)

SHINGLES_PER_SLICE = 1_000_000


def prefix_buckets(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize a table of ``row`` and ``bucket`` in which matching rows from different components share a bucket.

    At least one row of each such pair has ``may_be_smaller`` set in that bucket. ``members`` has each ``row`` with its
    ``component``, its ``n_shingles`` and a ``block`` of bounded size, and ``texts`` has each row's ``text``.
    """
    n_slices = max(
        math.ceil(
            members.agg(sum_or_zero("n_shingles")).first()[0] / SHINGLES_PER_SLICE
        ),
        1,
    )
    component_hash = F.xxhash64("component").alias("holder")
    text = sanitize_text("text").alias("text")
    docs = materialize(
        members.join(texts, "row").select("block", "row", component_hash, text)
    )
    partial_counts = docs.groupBy("block").applyInArrow(
        lambda block: _partition_shingle_counts(block, minhash, n_slices),
        "slice long, block long, tally binary",
    )
    other_counts = partial_counts.groupBy("slice").applyInArrow(
        _sum_other_block_counts, "block long, tally binary"
    )
    prefixes = (
        docs.groupBy("block")
        .cogroup(other_counts.groupBy("block"))
        .applyInArrow(
            partial(_extract_prefixes, minhash=minhash),
            "row long, holder long, bucket long, size long, reach long",
        )
    )
    prefixes = replace_materialized(docs, prefixes)
    buckets = prefixes.groupBy("bucket").agg(
        (F.min("holder") < F.max("holder")).alias("is_mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    size_filter = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("greatest_reach")
    )
    candidates = prefixes.join(
        materialize(buckets.filter("is_mixed")), "bucket"
    ).filter(size_filter)
    may_be_smaller = (F.col("size") <= F.col("reach")).alias("may_be_smaller")
    return replace_materialized(
        prefixes, candidates.select("row", "bucket", may_be_smaller)
    )


def _partition_shingle_counts(
    block: pa.Table, minhash: MinHash, n_slices: int
) -> pa.Table:
    counts = _count_shingles(
        block, minhash.hashed_shingles(block["text"].combine_chunks())
    )
    order = np.argsort(counts[0] % n_slices, kind="stable")
    slices, starts = np.unique(counts[0, order] % n_slices, return_index=True)
    packed = [
        pack_matrix(counts[:, indices]) for indices in np.split(order, starts)[1:]
    ]
    return pa.table(
        {
            "slice": slices,
            "block": pa.repeat(block["block"][0], len(slices)),
            "tally": packed,
        }
    )


def _sum_other_block_counts(of_slice: pa.Table) -> pa.Table:
    """For each block's shingles, sum the counts and component hashes from all other blocks."""
    partials = [unpack_matrix(packed, 3) for packed in of_slice["tally"].to_pylist()]
    totals = _sum_by_shingle(np.hstack(partials))
    results = []
    for block_counts in partials:
        other_counts = (
            totals[1:, totals[0].searchsorted(block_counts[0])] - block_counts[1:]
        )
        results.append(
            pack_matrix(
                np.vstack([block_counts[0], other_counts])[:, other_counts[0] > 0]
            )
        )
    return pa.table({"block": of_slice["block"], "tally": results})


def _extract_prefixes(
    block: pa.Table, elsewhere: pa.Table, minhash: MinHash
) -> pa.Table:
    """Return the buckets of each document's shared prefix shingles, with the maximum size of a match in each."""
    block = block.take(np.unique(block["row"].to_numpy(), return_index=True)[1])
    sets = minhash.hashed_shingles(block["text"].combine_chunks())
    partials = [
        _count_shingles(block, sets),
        *(unpack_matrix(packed, 3) for packed in elsewhere["tally"].to_pylist()),
    ]
    totals = _sum_by_shingle(np.hstack(partials))
    doc_idx = sets.value_parent_indices().to_numpy()
    counts, buckets = totals[1:, totals[0].searchsorted(sets.flatten())]
    counts[buckets == counts * block["holder"].to_numpy()[doc_idx]] = 0

    order = np.lexsort([buckets, counts, doc_idx])
    offsets = sets.offsets.to_numpy().astype(np.int64)
    counts, buckets = counts[order], buckets[order]
    sizes = np.diff(offsets)[doc_idx]
    remaining = offsets[doc_idx + 1] - np.arange(len(doc_idx))
    is_first = np.diff([doc_idx, counts, buckets], prepend=-1).any(axis=0)
    percent = minhash.threshold_percent
    prefix_columns = {
        "bucket": buckets,
        "size": sizes,
        "reach": remaining * (100 + percent) // percent - sizes,
    }
    doc_columns = {name: block[name].to_numpy()[doc_idx] for name in ("row", "holder")}
    return pa.table(doc_columns | prefix_columns).filter(
        is_first & (counts > 0) & (100 * remaining >= percent * sizes)
    )


def _count_shingles(block: pa.Table, sets: pa.ListArray) -> np.ndarray:
    """Return the block's distinct shingles, with the count and hash sum of the components containing each."""
    occurrences = pa.table(
        {
            "shingle": sets.flatten(),
            "holder": block["holder"].take(sets.value_parent_indices()),
        }
    )
    shingles, component_hashes = (
        occurrences.group_by(occurrences.column_names, use_threads=False)
        .aggregate([])
        .columns
    )
    return _sum_by_shingle(
        np.stack([shingles, np.ones(len(component_hashes), np.int64), component_hashes])
    )


def _sum_by_shingle(partials: np.ndarray) -> np.ndarray:
    partials = partials[:, partials[0].argsort()]
    shingles, counts = np.unique(partials[0], return_counts=True)
    return np.vstack([shingles, segment_sums(partials[1:], lengths_to_bounds(counts))])
