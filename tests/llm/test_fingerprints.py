import pytest

from stayrank.llm import fingerprints
from stayrank.llm.fingerprints import SKETCH_SIZE, fingerprint_documents, sketch
from tests.helpers import column, count_shuffles
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    documents,
    generate_text,
    shingles_of,
    table,
    uses_python,
)


def estimate_similarities(spark, pairs):
    sketches = table(spark, pairs, "a string, b string").withColumns(
        {"a": sketch("a"), "b": sketch("b")}
    )
    return sketches.select(
        fingerprints.estimate_jaccard("a", "b"),
        fingerprints.estimate_containment("a", "b"),
    ).collect()


def test_sketch_contains_bottom_k_hashes_of_full_text(spark):
    all_hashes, bottom_k = (
        documents(spark, [VERY_LONG_TEXT])
        .select(sketch("text", k=10**6), sketch("text"))
        .first()
    )
    assert len(all_hashes) == len(shingles_of(VERY_LONG_TEXT))
    assert bottom_k == sorted(all_hashes)[:SKETCH_SIZE]


@pytest.mark.parametrize(("n_words", "tolerance"), [(40, 1e-12), (3_000, 0.13)])
def test_estimates_approximate_exact_jaccard_and_containment(spark, n_words, tolerance):
    words = generate_text("base", n_words).split()
    variants = (
        [*words[: n_words * quarters // 4], generate_text(quarters, n_words // 4)]
        for quarters in range(5)
    )
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    for (jaccard, containment), texts in zip(
        estimate_similarities(spark, pairs), pairs, strict=True
    ):
        left, right = map(shingles_of, texts)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert containment == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )


def test_similarity_of_empty_short_and_reformatted_texts(spark):
    pairs = [
        (None, " "),
        ("", "a b"),
        ("a b", ""),
        ("A  b", "a\nb"),
        ("a b", "b a"),
        ("ab", "a b"),
    ]
    assert list(map(tuple, estimate_similarities(spark, pairs))) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text("book", 2_004).split()
    chunks = [
        ("book", " ".join(words[start : start + 104])) for start in range(0, 2_000, 100)
    ] + [(None, None)]
    merged = fingerprints.merge_sketches(
        fingerprint_documents(table(spark, chunks, "hash string, text string")),
        ["hash"],
    )
    full_sketch = column(
        fingerprint_documents(documents(spark, [" ".join(words)])), "sketch"
    )[0]
    assert dict(merged.collect()) == {"book": full_sketch, None: []}


def test_fingerprints_round_trip_for_edge_case_rows(odd_docs, no_docs):
    result = fingerprint_documents(odd_docs)
    assert count_shuffles(result) == 0 and not uses_python(result)
    rows = result.withColumn(
        "read_back", fingerprints.from_hex("fingerprint")
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        n_shingles = len(shingles_of(row.text))
        assert row.read_back == row.sketch and len(row.sketch) == min(
            n_shingles, SKETCH_SIZE
        )
        assert row.estimated_shingles == pytest.approx(
            n_shingles, rel=0 if n_shingles < SKETCH_SIZE else 0.25
        )
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert fingerprint_documents(no_docs).collect() == []
