import base64
import hashlib
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrank.llm import byte_pairs, jobs
from stayrank.llm.byte_pairs import SPLIT_PATTERN, MergeTable
from tests.helpers import assert_rows, column
from tests.llm.corpus import table

BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def merges(tokenizer_dir):
    return MergeTable.read(f"{tokenizer_dir}/{jobs.BYTE_PAIR_RANKS}")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    lines = map(
        bytes.split, Path(tokenizer_dir, jobs.BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc.text or "")
        hash_inputs = (" ".join(map(str, ids)), doc.text or "")
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    docs = jobs.read(spark, sample_dir, "documents").collect()
    assert_rows(jobs.encode_documents(spark, sample_dir), map(build_expected_row, docs))


def test_edge_case_rows_round_trip(odd_docs, no_docs, merges, library):
    rows = byte_pairs.decode_ids(
        byte_pairs.encode_texts(odd_docs, merges), merges
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )
    assert byte_pairs.round_trip(no_docs, merges).collect() == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aab e\n\t'st.=-0é世\x1c\x85\xa0") | st.text(), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(merges, library, texts):
    assert merges.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # "a", "1" and "!" merge with any following byte, so the token IDs show whether a character
    # continues a run of letters, digits or punctuation.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTES | {pair: rank for rank, pair in enumerate(pairs, len(BYTES))}
    reference = tiktoken.Encoding(
        "classes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    merges = MergeTable.from_ranks(ranks)
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    for start in range(0, len(code_points), 50_000):
        text = "".join(
            f"a{code_point:c}\n1{code_point:c}\n!{code_point:c}\n"
            for code_point in code_points[start : start + 50_000]
        )
        assert (
            merges.encode(pa.array([text]))
            .flatten()
            .equals(pa.array(reference.encode_ordinary(text), pa.int32()))
        )


def test_recently_added_unicode_letters_match_tiktoken(merges, library):
    texts = ["\U000323b0's", "a\u0558b", "plain"]
    assert merges.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_overlapping_pairs_merge_left_to_right_in_rank_order():
    merges = MergeTable.from_ranks(BYTES | {b"aa": 256, b"ab": 257, b"aaaa": 258})
    assert merges.encode(pa.array(["aaaaa", "aaab", "aab"])).to_pylist() == [
        [258, 97],
        [256, 257],
        [256, 98],
    ]


def test_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        MergeTable.from_ranks(BYTES | {b"abc": 256})


def test_null_arrays_decode_as_empty_and_unknown_ids_raise(spark, merges):
    ids_df = table(spark, [(None,), ([],), ([64],)], "ids array<int>")
    assert column(byte_pairs.decode_ids(ids_df, merges), "decoded") == [b"", b"", b"a"]
    with pytest.raises(IndexError):
        merges.decode(pa.array([[10**6]]))
