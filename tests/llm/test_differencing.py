import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayrank.llm import differencing, jobs
from stayrank.llm.differencing import (
    balance_windows,
    partition_by_differencing,
    pack_windows,
    explode_pieces,
    plan_windows,
)
from tests.helpers import count_shuffles
from tests.llm.corpus import documents
from tests.llm.test_packing import assert_gapless


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.WINDOW_TOKENIZER}"


def reference_token_ids(docs, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    return [
        (doc.doc_id, [*encode(doc.text or "", add_special_tokens=False).ids, 1])
        for doc in docs.collect()
    ]


def sorted_window_lengths(lengths, windows):
    return sorted(sum(lengths[index] for index in window) for window in windows)


def padding_ratio(sizes, capacity):
    padding = sum(capacity - size for size in sizes if size.bit_count() > 1)
    return padding / (padding + sum(sizes))


def test_differencing_matches_hand_computed_partitions():
    # 8, 7 and 6 form one three-way partition and 5 and 4 another. Merging them gives 8 + 0, 7 + 4 and 6 + 5.
    lengths = [8, 7, 6, 5, 4]
    assert sorted(map(sorted, partition_by_differencing(lengths, 3))) == [
        [0],
        [1, 4],
        [2, 3],
    ]
    assert sorted_window_lengths(lengths, partition_by_differencing(lengths, 2)) == [
        14,
        16,
    ]


def test_window_count_increases_only_on_overflow():
    lengths = [8, 7, 6, 5, 4]
    assert [
        sorted_window_lengths(lengths, balance_windows(lengths, capacity))
        for capacity in (16, 15)
    ] == [[14, 16], [8, 11, 11]]


@given(
    st.lists(st.integers(1, 10**9), min_size=1, max_size=40, unique=True),
    st.integers(2, 8),
)
def test_differencing_matches_dense_reference(lengths, n_windows):
    partitions = [[length] + [0] * (n_windows - 1) for length in lengths]
    while len(partitions) > 1:
        assume(
            len({max(partition) - min(partition) for partition in partitions})
            == len(partitions)
        )
        *partitions, left, right = sorted(
            partitions, key=lambda partition: max(partition) - min(partition)
        )
        partitions.append(
            [*map(sum, zip(sorted(left), sorted(right, reverse=True), strict=True))]
        )
    assert sorted_window_lengths(
        lengths, partition_by_differencing(lengths, n_windows)
    ) == sorted(filter(None, partitions[0]))


@given(st.lists(st.integers(1, 100)), st.integers(1, 40), st.integers(1, 40))
def test_every_token_is_placed_once_within_capacity(lengths, capacity, min_gap):
    windows = plan_windows(lengths, capacity, min_gap)
    placed = [
        (doc, start + offset)
        for window in windows
        for doc, start, length in window
        for offset in range(length)
    ]
    assert sorted(placed) == [
        (doc, token) for doc, length in enumerate(lengths) for token in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    assert all(piece.length for window in windows for piece in window)


@given(st.lists(st.integers(1, 100)))
def test_min_gap_extremes_minimize_windows_or_splits(lengths):
    assert len(plan_windows(lengths, 32, min_gap=1)) == -(-sum(lengths) // 32)
    assert sum(map(len, plan_windows(lengths, 32, min_gap=32))) == sum(
        -(-length // 32) for length in lengths
    )


def test_documents_over_half_capacity_need_little_padding():
    windows = plan_windows([1_100] * 500, 2_048)
    assert (
        padding_ratio(
            [sum(piece.length for piece in window) for window in windows], 2_048
        )
        < 0.005
    )


def test_packs_sample_with_little_padding_and_few_splits(
    spark, sample_dir, tokenizer_file
):
    result = jobs.balance_windows(spark, sample_dir)
    sizes = Counter()
    doc_offsets = Counter()
    rows = result.collect()
    expected = dict(
        reference_token_ids(jobs.read(spark, sample_dir, "documents"), tokenizer_file)
    )
    for row in sorted(rows):
        ids = np.array(expected[row.doc_id], "<u4")
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
        doc_offsets[row.doc_id] += row.length
        sizes[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_gapless(rows, 2_048)
    assert padding_ratio(sizes.values(), 2_048) < 0.005 and count_shuffles(result) == 0
    assert len(
        {row.doc_id for row in rows if row.length < row.doc_tokens <= 2_048}
    ) < 0.03 * len(expected)


def test_packs_edge_case_rows_across_multiple_blocks(
    odd_docs, no_docs, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(differencing, "PACKED_BYTES", 500)
    pieces = explode_pieces(
        pack_windows(odd_docs, tokenizer_file, 100, end_id=1)
    ).collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id, piece.doc_tokens].update(
            zip(count(piece.start), np.frombuffer(piece.ids, "<u4").tolist())
        )
    for doc_id, ids in reference_token_ids(odd_docs, tokenizer_file):
        expected[doc_id, len(ids)].update(enumerate(ids))
    assert actual == expected
    assert_gapless(pieces, 100)
    assert pack_windows(no_docs, tokenizer_file, 100, end_id=1).collect() == []


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a a a", [64, 257, 257, 1]), ("a a", [64, 257, 1, 9, 9, 9, 9, 9])],
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, text, ids
):
    (row,) = pack_windows(
        documents(spark, [text]), tokenizer_file, 8, end_id=1, pad_id=9
    ).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == ids
    assert (row.n_tokens, row.n_padding) == (len(ids) - ids.count(9), ids.count(9))
