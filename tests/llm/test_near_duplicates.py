import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayrank.llm import jobs, jobs_sql, near_duplicates, prefixes
from stayrank.llm.minhash import COLLISION_PROBABILITY, MinHash
from stayrank.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows, column, settings
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    generate_text,
    shingles_of,
    query_documents,
    table,
)
from tests.test_lost_executors import simulate_executor_loss


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(docs):
    result = find_near_duplicates(docs)
    assert_rows(
        result,
        query_documents(docs.select("doc_id", "text"), jobs_sql.GROUP_NEAR_DUPLICATES),
    )
    return result


def test_sample_components_match_brute_force_and_survive_executor_loss(
    spark, sample_dir
):
    result = assert_matches_brute_force(jobs.read(spark, sample_dir, "documents"))
    before = collect_by_id(result)
    simulate_executor_loss(spark)
    assert collect_by_id(result) == before and not all(
        row.kept for row in before.values()
    )


def test_components_match_hand_computed_groups(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts_and_groups = [
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        (make_text("a", 0, 104), 0),
        (make_text("a", 0, 79), 0),
        (make_text("b", 0, 104), 2),
        (make_text("b", 0, 78), 3),
        # The first two texts are below the threshold but are connected transitively through the third.
        (make_text("c", 0, 104), 4),
        (make_text("c", 20, 124), 4),
        (make_text("c", 10, 114), 4),
        # Only ASCII letters are lowercased, and a short text is a single shingle.
        ("Hello \n WORLD", 7),
        ("hello world", 7),
        ("hello", 9),
        ("Über", 10),
        ("über", 11),
        (None, 12),
        ("", 13),
        (VERY_LONG_TEXT, 14),
        (apply_random_edits(VERY_LONG_TEXT, 0, 500), 14),
        (VERY_LONG_TEXT[: len(VERY_LONG_TEXT) // 2], 16),
    ]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, (text for text, _ in texts_and_groups)))
    )
    assert [actual[id_].component_id for id_ in sorted(actual)] == [
        group for _, group in texts_and_groups
    ]
    assert [actual[id_].n_shingles for id_ in (0, 1, 7, 12, 13)] == [100, 75, 1, 0, 0]


def test_tiling_large_blocks_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK_DOCS", 8)
    original = generate_text("original", 200)
    passage = generate_text("passage", 100)
    texts = [original] * 60 + [
        apply_random_edits(original, seed, 1 + seed % 7) for seed in range(150)
    ]
    texts += [f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(120)]
    texts += [apply_random_edits(text, text, 1) for text in texts[-20:]]
    random.Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(documents(spark, texts))


def test_prefix_filter_preserves_matches_across_block_and_slice_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(prefixes, "SHINGLES_PER_SLICE", 500)
    texts = [
        apply_random_edits(
            f"{generate_text(row % 3, 60)} {generate_text(row % 47 + 3, row % 23)}",
            row,
            row % 2,
        )
        for row in range(150)
    ]
    shingles = [*map(shingles_of, texts)]
    components = [min(row // 2, 60) for row in range(150)]
    rows = [
        (row, row % 7, components[row], texts[row], len(shingles[row]))
        for row in range(150)
    ]
    members = table(
        spark,
        rows,
        "row long, block long, component long, text string, n_shingles long",
    )
    buckets = defaultdict(dict)
    for entry in prefixes.prefix_buckets(
        members.drop("text"), members.select("row", "text"), MinHash()
    ).collect():
        buckets[entry.row][entry.bucket] = entry.may_be_smaller
    pairs = [
        (a, b) for a, b in combinations(range(150), 2) if components[a] != components[b]
    ]
    matches = {
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }
    candidates = {
        (a, b)
        for a, b in pairs
        for key in buckets[a].keys() & buckets[b]
        if buckets[a][key] or buckets[b][key]
    }
    assert len(matches) > 100 and matches <= candidates
    assert 2 * len(candidates) < sum(bool(shingles[a] & shingles[b]) for a, b in pairs)


def test_comparisons_scale_linearly_for_templated_texts(spark, monkeypatch):
    original_test_tiles = near_duplicates._test_tiles
    comparison_counts = []

    def spy_test_tiles(tiled_df, *args):
        comparison_counts[-1] += sum(
            math.comb(size, 2)
            for size in column(tiled_df.groupBy("tile").count(), "count")
        )
        return original_test_tiles(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_test_tiles", spy_test_tiles)
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK_DOCS", 16)
    for size in (600, 1_200):
        # Every text has one near-duplicate and a Jaccard similarity of 0.66 to all other texts.
        texts = [
            f"{generate_text('template', 240)} {generate_text(i // 2, 59)} end{i}"
            for i in range(size)
        ]
        comparison_counts.append(0)
        actual = find_near_duplicates(documents(spark, texts)).select(
            "doc_id", "component_id"
        )
        assert_rows(actual, [(i, i - i % 2) for i in range(size)])
    assert (
        comparison_counts[1] < 2.3 * comparison_counts[0]
        and comparison_counts[1] < math.comb(1_200, 2) / 5
    )


def test_deduplicates_edge_case_rows(odd_docs, no_docs):
    assert_matches_brute_force(odd_docs)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == dict.fromkeys(
        [*range(10), 100, 101], 1
    ) | {None: 2}
    assert drop_near_duplicates(no_docs).collect() == []


def test_sequential_pruning_has_low_false_negative_rate_at_threshold():
    minhash = MinHash()
    p_match = 0.75 + 0.25 * COLLISION_PROBABILITY
    batch_size = minhash.batch_hashes
    batch_pmf = [
        math.comb(batch_size, k) * p_match**k * (1 - p_match) ** (batch_size - k)
        for k in range(batch_size + 1)
    ]
    survival_probs = np.ones(1)
    for min_matches in minhash.least_agreements:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert 1 - survival_probs.sum() < 10 * minhash.miss_probability


def test_candidates_far_below_threshold_are_pruned_by_signature_alone():
    minhash = MinHash()
    passage = generate_text("passage", 100)
    texts = [f"{passage} {generate_text(seed, 70)}" for seed in range(30)]
    sketches = minhash.sketch(pa.array([*texts, f"{texts[0]} more"])).to_pylist()
    assert (
        sum(bool(set(sketches[0]["bands"]) & set(other["bands"])) for other in sketches)
        > 5
    )
    signatures = np.array([list(sketch["signature"]) for sketch in sketches], np.uint8)
    assert [
        candidates.tolist() for candidates in minhash.survivors(signatures, [])
    ] == [[30]] + [[]] * 30


@pytest.mark.parametrize(
    "setting",
    [{"threshold_percent": 0}, {"miss_probability": 1}, {"batch_hashes": 100}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MinHash(**setting)
