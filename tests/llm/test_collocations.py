import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayrank.llm import collocations, jobs, jobs_sql, phrases
from stayrank.llm.collocations import mine_collocations, score_phrases
from stayrank.llm.tiles import count_pairs, pack_matrix, unpack_matrix
from tests.helpers import assert_rows
from tests.llm.corpus import DOCUMENTS, documents, query_documents, table
from tests.test_lost_executors import simulate_executor_loss

RANKS = st.integers(0, 20) | st.integers(0, 5_000) | st.integers(0, 2**40)


def brute_force_collocations(docs, max_words, min_count):
    counts, total_words = Counter(), Counter()
    for doc in docs.collect():
        lang, text = "und" if doc.lang is None else doc.lang, (
            doc.text or ""
        ).encode().lower().decode()
        for words in (
            tuple(re.findall("[^ \t]+", segment))
            for segment in re.split("[.,;:!?\x0a-\x0d]", text)
        ):
            total_words[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    frequent = {
        (lang, " ".join(words)): count
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    for (lang, phrase), count in frequent.items():
        containing_counts = (
            freq
            for (other_lang, other_phrase), freq in frequent.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        )
        if sum(2 * freq >= count for freq in containing_counts) == 1:
            words = tuple(phrase.split(" "))
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            scored = [
                (left, right, 10**6 * count * count // (left * right))
                for left, right in splits
            ]
            yield lang, phrase, count, *min(
                scored, key=lambda split: split[-1]
            ), total_words[lang]


@given(st.lists(st.tuples(RANKS, RANKS), max_size=300), st.sampled_from([1, 4, 7, 256]))
def test_dense_and_sparse_tiles_count_every_pair_once(pairs, tile_size):
    pair_counts = count_pairs(
        *np.array(pairs * 2, np.int64).reshape(-1, 2).T, tile_size
    )
    assert sorted(pair_counts.T.tolist()) == sorted(
        [*pair, 2 * count] for pair, count in Counter(pairs).items()
    )
    assert np.array_equal(unpack_matrix(pack_matrix(pair_counts), 3), pair_counts)


@pytest.mark.parametrize("largest", [2**31 - 1, 2**31])
def test_packs_counts_and_looks_up_ranks_at_int32_boundary(largest):
    keys = unpack_matrix(
        pack_matrix(
            np.array([[largest, 1, largest, largest], [largest, largest, 0, largest]])
        ),
        2,
    )
    assert keys.itemsize == (4 if largest < 2**31 else 8)
    assert count_pairs(*keys).T.tolist() == [
        [1, largest, 1],
        [largest, 0, 1],
        [largest, largest, 2],
    ]
    ranked = unpack_matrix(pack_matrix(np.array([[largest], [0], [2**40]])), 3)
    assert phrases._lookup_ranks(keys, ranked).tolist() == [-1, -1, 2**40, -1]


def test_sample_matches_reference_sql_after_executor_loss(spark, sample_dir):
    result = jobs.mine_collocations(spark, sample_dir)
    assert {
        field.dataType.simpleString() for field in result.drop("lang", "phrase").schema
    } == {"bigint"}
    assert len(result.collect()) > 500
    simulate_executor_loss(spark)
    assert_rows(
        result,
        query_documents(
            jobs.read(spark, sample_dir, "documents"), jobs_sql.MINE_COLLOCATIONS
        ),
    )


def test_scores_ties_and_subsumed_phrases_match_known_values(spark):
    texts = ["New\tYork  City"] * 2 + [
        "new york, city. New York!",
        "new",
        "É ç",
        "É ç; z y",
        "z y",
        "é ç",
        "o o o",
    ]
    result = mine_collocations(documents(spark, texts), top=3, min_count=2)
    # "new york" is subsumed by "new york city", which has exactly half its count.
    # The longer phrase scores 4 / (5 * 2) and ranks fourth.
    expected = [
        (1, "z y", 2, 2, 2, 1_000_000),
        (2, "É ç", 2, 2, 3, 666_666),
        (3, "o o", 2, 3, 3, 444_444),
    ]
    assert_rows(
        result.select("rank", "phrase", "count", "left_count", "right_count", "score"),
        expected,
    )


@pytest.mark.usefixtures("hot_keys")
def test_long_phrases_in_edge_case_rows_match_brute_force_across_blocks_and_shards(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(phrases, "PART_BYTES", 200)
    monkeypatch.setattr(phrases, "PAIRS_PER_SHARD", 10_000)
    rng = random.Random(1)
    fragments = ["a", "A", "b", "c", "é", "d e", "d e f g", "h\x00", ".", "\x0b", "\t"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    random_docs = table(
        spark,
        [(0, text, rng.choice(["en", "en", "und", None, ""]), "", 0) for text in texts],
        DOCUMENTS,
    )
    docs = odd_docs.unionByName(random_docs, allowMissingColumns=True)
    assert_rows(
        score_phrases(docs, max_words=4, min_count=4),
        brute_force_collocations(docs, 4, 4),
    )


@pytest.mark.parametrize("texts", [[], [None, "", "no phrase is frequent"]])
def test_returns_no_rows_without_frequent_words(spark, texts):
    assert mine_collocations(documents(spark, texts)).collect() == []


def test_scores_are_exact_when_products_exceed_int64(spark):
    count = 10**14 - 1
    left = 10**14
    right = 10**14 - 1
    counts_df = table(
        spark,
        [(count, [left, count], [count, right])],
        "count long, heads array<long>, tails array<long>",
    )
    assert (
        counts_df.select(collocations._score_split(F.lit(1))["score"]).first()[0]
        == 999_999
    )
