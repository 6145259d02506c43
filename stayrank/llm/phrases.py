"""Exact counts of all frequent phrases (n-grams) in a corpus, computed level by level.

The texts are read once and stored as blocks of word ids. Frequent words are ranked by descending count, and each
block counts its pairs of adjacent ranks in tiles. The frequent pairs are then ranked and replace the words at the next
level: two overlapping bigrams form a trigram, and so on. A phrase can only be frequent if its subphrases are (the
Apriori property), so this pruning loses nothing.

The rank tables grow with the corpus and are never broadcast. Each block receives only the ranks of its own words and
phrases. A pair is shuffled once per block and hash-partitioned into shards, which spreads the hottest tile across all
tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name, sum_or_zero
from stayrank.llm.tiles import count_pairs, pack_matrix, sort_pairs, unpack_matrix
from stayrank.llm.words import (
    Words,
    blocks,
    lengths_to_bounds,
    rebatch_by_text_size,
    hash_columns,
    rows_as_binary,
    sanitize_text,
)
from stayrank.operators.ranking import number_in_order
from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, release

register_pickle_by_value(__name__)

BLOCK_BYTES, PART_BYTES = 16 << 20, 1 << 20
PAIRS_PER_SHARD = 2_000_000

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters. Between them, words are separated by spaces and tabs.
PHRASE_BREAKS = ".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    f"{ascii_uppercase}\t{PHRASE_BREAKS}".encode(),
    f"{ascii_lowercase} {'.' * len(PHRASE_BREAKS)}".encode(),
)

# Sentinel rank for phrase breaks and for infrequent words and phrases.
NO_RANK = -1


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int
) -> tuple[list[DataFrame], DataFrame]:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    The first result is one materialized table per phrase length, each with a ``count``. Single words have ``lang`` and
    ``word``. A longer phrase is identified by ``left`` and ``right``: the ``rank``, in the previous table, of the
    phrase without its last word and without its first word. The second result has each ``lang`` with its total word
    count ``n``.
    """
    lang = sanitize_text(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    schema = "size long, numbers binary, vocabulary array<struct<lang string, word string, count long>>"
    encoded = texts.mapInArrow(
        partial(_encode_word_batches, block_bytes=BLOCK_BYTES), schema
    )
    encoded = materialize(encoded.withColumn("block", F.monotonically_increasing_id()))
    n_shards = math.ceil(encoded.agg(sum_or_zero("size")).first()[0] / PAIRS_PER_SHARD)

    entries = encoded.select(
        "block", F.posexplode("vocabulary").alias("number", "entry")
    )
    entries = entries.select("block", "number", "entry.*").filter(F.col("word") != ".")
    totals = materialize(
        entries.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    language_totals = materialize(totals.groupBy("lang").agg(F.sum("count").alias("n")))
    levels = [
        number_in_order(
            totals.filter(F.col("count") >= min_count),
            [F.desc("count"), "lang", "word"],
            "rank",
        )
    ]
    ranked = entries.join(levels[0], ["lang", "word"]).select("block", "number", "rank")
    ranks = [
        materialize(
            ranked.groupBy("block").applyInArrow(
                _pack_word_ranks, "block long, ranks binary"
            )
        )
    ]

    while len(levels) < max_words:
        has_next = len(levels) + 1 < max_words
        known = union_by_name(
            level_df.withColumn("level", F.lit(level))
            for level, level_df in enumerate(ranks)
        )
        counts = _aggregate_pair_counts(
            _count_in_blocks(encoded, known, len(levels), n_shards), min_count, has_next
        )
        pairs = counts.filter(F.col("count").isNotNull()).select(
            "shard", "entry", "left", "right", "count"
        )
        if has_next:
            pairs = number_in_order(pairs, [F.desc("count"), "left", "right"], "rank")
            ranks.append(
                _ranks_by_block(
                    counts.select("shard", "block", "entries").dropna(), pairs
                )
            )
            release(counts)
        levels.append(pairs.drop("shard", "entry"))
    release(encoded, totals, *ranks)
    return levels, language_totals


def _encode_word_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with ids assigned to (language, word) pairs by descending count.

    Every phrase break is encoded as the word ".".
    """
    yield from map(_encode_block, rebatch_by_text_size(batches, block_bytes))
    pa.default_memory_pool().release_unused()


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode the words of one block.

    Splitting text takes many times its size in memory, so it is done in parts and only their vocabularies are merged.
    """
    docs = docs.set_column(0, "lang", languages := docs["lang"].dictionary_encode())
    word_ids, entries = zip(
        *map(_encode_part, blocks(docs, pc.binary_length(docs["text"]), PART_BYTES)),
        strict=True,
    )
    bounds = lengths_to_bounds([*map(len, entries)])
    entries = pa.concat_tables(entries)
    words = entries["word"].combine_chunks().dictionary_encode()
    merged_ids, language, word = _encode_per_language(
        entries["language"].to_numpy(), words.indices, words.dictionary
    )
    counts = np.bincount(merged_ids, entries["count"].to_numpy()).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    id_mappings = np.split(order.argsort().astype(np.int32)[merged_ids], bounds[1:-1])
    word_ids = np.concatenate([*map(np.take, id_mappings, word_ids)])
    vocab_columns = languages.dictionary.take(language[order]), word.take(order).cast(
        pa.string()
    )
    vocabulary = pa.StructArray.from_arrays(
        [*vocab_columns, counts[order]], ["lang", "word", "count"]
    )
    vocab_list = pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary)
    return pa.record_batch(
        {
            "size": [len(word_ids)],
            "numbers": [pack_matrix(word_ids)],
            "vocabulary": vocab_list,
        }
    )


def _encode_part(docs: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
    """Return the texts' word ids and the vocabulary they index, with ``language``, ``word`` and ``count`` columns."""
    texts = docs["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    normalized = pa.array(
        (text.translate(_PLAIN).replace(b".", b" . ") + b" ." for text in texts),
        pa.large_string(),
    )
    tokens = pc.split_pattern(normalized, " ")
    words = Words.among(tokens, pc.binary_length(tokens.flatten()).to_numpy() > 0)
    language_ids = docs["lang"].indices.to_numpy().repeat(words.counts)
    word_ids, language, word = _encode_per_language(
        language_ids, words.ids, words.vocabulary
    )
    return word_ids, pa.table(
        {"language": language, "word": word, "count": np.bincount(word_ids)}
    )


def _encode_per_language(
    language_ids: np.ndarray, ids: np.ndarray | pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode (language, word) pairs, returning the indices and each entry's language and word."""
    encoded = pa.array(
        language_ids * np.int64(len(vocabulary)) + np.asarray(ids)
    ).dictionary_encode()
    language, word = np.divmod(encoded.dictionary.to_numpy(), len(vocabulary))
    return encoded.indices.to_numpy(), language.astype(np.int32), vocabulary.take(word)


def _pack_word_ranks(words: pa.Table) -> pa.Table:
    words = words.sort_by("number")
    return pa.table(
        {
            "block": words["block"][:1],
            "ranks": [pack_matrix(np.stack([words["number"], words["rank"]]))],
        }
    )


def _count_in_blocks(
    encoded: DataFrame, known: DataFrame, n_levels: int, n_shards: int
) -> DataFrame:
    """Count adjacent phrases of ``n_levels`` words in each block, returning packed ``pairs`` per ``shard``."""

    def count_block(block: pa.Table, ranks: pa.Table) -> pa.Table:
        pairs = count_pairs(
            *_adjacent_ranks(block["numbers"][0].as_py(), ranks, n_levels)
        )
        shards = (hash_columns(pairs[:2].view(np.uint64)) % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        shard_ids, starts = np.unique(shards[order], return_index=True)
        packed = pa.array(
            [pack_matrix(pairs[:, indices]) for indices in np.split(order, starts)[1:]],
            pa.binary(),
        )
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {"shard": shard_ids.astype(np.int64), "block": block_ids, "pairs": packed}
        )

    cogrouped = (
        encoded.select("block", "numbers")
        .groupBy("block")
        .cogroup(known.groupBy("block"))
    )
    return cogrouped.applyInArrow(count_block, "shard long, block long, pairs binary")


def _adjacent_ranks(numbers: bytes, ranks: pa.Table, n_levels: int) -> np.ndarray:
    """Return a two-row rank matrix with a column wherever frequent ``n_levels``-word phrases start one word apart."""
    keys = unpack_matrix(numbers, 1)
    positions = np.arange(keys.shape[1], dtype=np.int32)
    for level in range(n_levels):
        key_ranks = _lookup_ranks(
            keys,
            _unpack_all(
                ranks["ranks"].filter(pc.equal(ranks["level"], level)), len(keys) + 1
            )[0],
        )
        pa.default_memory_pool().release_unused()
        is_pair = (
            (key_ranks[:-1] != NO_RANK)
            & (key_ranks[1:] != NO_RANK)
            & (np.diff(positions) == 1)
        )
        keys = np.stack([key_ranks[:-1][is_pair], key_ranks[1:][is_pair]])
        positions = positions[:-1][is_pair]
    return keys


def _aggregate_pair_counts(
    counts: DataFrame, min_count: int, track_blocks: bool
) -> DataFrame:
    """Sum the partial counts and materialize each shard's frequent pairs, indexed by ``entry``.

    With ``track_blocks``, additional rows list the ``entries`` that occur in each block.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        (left, right, partial_counts), bounds = _unpack_all(shard["pairs"], 3)
        order, starts = sort_pairs(left, right)
        totals = np.add.reduceat(partial_counts[order], starts, dtype=np.int64)
        is_frequent = totals >= min_count
        first_idx = order[starts[is_frequent]]
        frequent = np.stack(
            [
                np.arange(len(first_idx)),
                left[first_idx],
                right[first_idx],
                totals[is_frequent],
            ]
        )
        pairs = pa.table([*frequent], ["entry", "left", "right", "count"])
        entries = np.empty(len(order), np.int64)
        entries[order] = np.where(is_frequent, is_frequent.cumsum() - 1, -1).repeat(
            np.diff(starts, append=len(order))
        )
        entries_by_block = (
            [ids[ids >= 0] for ids in np.split(entries, bounds[1:-1])]
            if track_blocks
            else []
        )
        packed = pa.array(
            [
                pack_matrix(np.sort(ids)) if len(ids) else None
                for ids in entries_by_block
            ],
            pa.binary(),
        )
        block_entries = pa.table(
            {"block": shard["block"][: len(entries_by_block)], "entries": packed}
        ).drop_null()
        combined = pa.concat_tables([pairs, block_entries], promote_options="default")
        return combined.append_column(
            "shard", pa.repeat(shard["shard"][0], len(combined))
        )

    schema = "entry long, left long, right long, count long, block long, entries binary, shard long"
    return materialize(counts.groupBy("shard").applyInArrow(aggregate_shard, schema))


def _ranks_by_block(block_entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return a materialized table with the packed ``ranks`` of the frequent pairs in each ``block``."""

    def lookup_block_ranks(requests: pa.Table, ranked: pa.Table) -> pa.Table:
        by_entry = np.stack(
            ranked.sort_by("entry").select(["left", "right", "rank"]).columns
        )
        packed = [
            pack_matrix(by_entry[:, unpack_matrix(entries, 1)[0]])
            for entries in requests["entries"].to_pylist()
        ]
        return pa.table({"block": requests["block"], "ranks": packed})

    cogrouped = block_entries.groupBy("shard").cogroup(
        pairs.drop("count").groupBy("shard")
    )
    return materialize(
        cogrouped.applyInArrow(lookup_block_ranks, "block long, ranks binary")
    )


def _lookup_ranks(keys: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Look up the rank of each column of ``keys`` in a matrix of known keys whose last row holds their ranks."""
    dtype = np.result_type(keys, lookup)
    query_keys, known_keys = (
        rows_as_binary(np.ascontiguousarray(matrix.T, dtype))
        for matrix in (keys, lookup[:-1])
    )
    return np.append(lookup[-1], np.int32(NO_RANK))[
        pc.index_in(query_keys, known_keys).fill_null(-1).to_numpy()
    ]


def _unpack_all(packed: pa.ChunkedArray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and horizontally stack the matrices, returning the result and their column bounds."""
    parts = [unpack_matrix(part, n_rows) for part in packed.to_pylist()]
    return np.hstack([np.empty((n_rows, 0), np.int32), *parts]), lengths_to_bounds(
        [part.shape[1] for part in parts]
    )
