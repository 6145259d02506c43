import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayrank.llm import jobs, packing, pieces
from tests.llm.corpus import table


def assert_gapless(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def reference_chunks(docs, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc in docs.collect():
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), capacity)):
            yield doc.doc_id, index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@pytest.mark.parametrize("which", ["sample", "odd", "empty"])
def test_plan_packs_each_piece_once_near_optimally(
    spark, sample_dir, odd_docs, no_docs, tokenizer_dir, which
):
    docs = {
        "sample": jobs.read(spark, sample_dir, "documents"),
        "odd": odd_docs,
        "empty": no_docs,
    }[which]
    rows = jobs.build_packing_plan(docs).collect()
    expected = reference_chunks(docs, f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}", 4096)
    assert Counter(row[:5] for row in rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        assert_gapless(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_pieces_match_reference_for_whitespace_preserving_tokenizer(
    odd_docs, tokenizer_dir
):
    tokenizer_file = f"{tokenizer_dir}/byte_bpe_50k.json"
    actual = pieces.split_into_pieces(
        odd_docs, tokenizer_file, 1_000, end_id=1
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_chunks(odd_docs, tokenizer_file, 1_000)
    )


def test_document_is_split_only_if_it_exceeds_sequence_capacity(spark, tokenizer_dir):
    docs = table(
        spark,
        [(n_words, "a " * n_words) for n_words in (2, 3, 4, 7)],
        "doc_id long, text string",
    )
    pieces_df = pieces.split_into_pieces(
        docs, f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}", 4, end_id=1
    )
    assert [(row.doc_id, row.length) for row in pieces_df.collect()] == [
        (2, 3),
        (3, 4),
        (4, 4),
        (4, 1),
        (7, 4),
        (7, 4),
    ]
    packed_df = packing.pack_pieces(pieces_df, 4)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == 5
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *packing.best_fit(lengths, 20), strict=True
    ):
        feasible_loads = [load for load in bin_loads.values() if load + length <= 20]
        assert offset == bin_loads.get(bin_id, 0) == max(feasible_loads, default=0)
        bin_loads[bin_id] = offset + length


def test_partial_bins_are_merged_hierarchically_across_blocks(spark):
    lengths = [random.Random(seed).randint(1, 60) for seed in range(3_000)]
    conflicting_columns = dict.fromkeys(["item", "bin", "row"], F.lit(0))
    items = table(spark, enumerate(lengths), "id long, length long").withColumns(
        conflicting_columns
    )
    rows = packing.pack_pieces(items, 1_000, items_per_block=10).collect()
    assert sorted(row.id for row in rows) == list(range(3_000))
    # Without merging, each of the 300 blocks would produce its own sequence.
    assert assert_gapless(rows, 1_000) <= 1.1 * sum(lengths) / 1_000


def test_merging_terminates_when_no_two_bins_fit_together(spark):
    rows = packing.pack_pieces(
        table(spark, [(6,)] * 100, "length long"), 10, items_per_block=5
    ).collect()
    assert assert_gapless(rows, 10) == 100


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(table(spark, [(length,)], "length long"), 10)
