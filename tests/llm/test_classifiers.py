"""Tests for the quality and toxicity classifiers and training data sampling."""

import copy
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayrank.llm import jobs, quality, toxicity
from stayrank.llm.recurrent import AttentiveGru
from stayrank.llm.training import draw_sample
from stayrank.llm.words import Words
from tests.helpers import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    table,
)
from tests.llm.scores_by_hand import quality_by_hand, toxicity_by_hand

LABELS = "doc_id long, quality int, toxic int"

# Made-up insults.
INSULTS = ["grumbleworts", "snarfblatter", "dunkelmuff"]

CLASSIFIERS = {
    "quality": (quality.fit_quality_model, quality.quality_score),
    "toxicity": (toxicity.fit_toxicity_model, toxicity.toxicity_score),
}


@pytest.fixture(scope="module")
def models(spark):
    """Fit both classifiers on a corpus where every fourth text contains insults and is labelled low quality."""

    def make_text(doc_id):
        infix = (
            f" {INSULTS[doc_id % 3]} {generate_text(-doc_id, 5)} {INSULTS[doc_id % 2]} "
            if doc_id % 4 == 0
            else " "
        )
        return generate_text(doc_id, 15) + infix + generate_text(doc_id + 0.5, 15)

    docs = documents(spark, map(make_text, range(200)))
    labels = table(
        spark,
        [(id_, int(id_ % 4 > 0), int(id_ % 4 == 0)) for id_ in range(200)],
        LABELS,
    )
    return {name: fit(docs, labels) for name, (fit, _) in CLASSIFIERS.items()}


def scores(name, model, docs):
    return column(docs.withColumn("score", CLASSIFIERS[name][1](docs, model)), "score")


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.score_quality, "quality", 0.97), (jobs.score_toxicity, "toxic", 0.9)],
)
def test_held_out_f1_meets_threshold(spark, large_dir, job, label, least):
    scored = job(spark, large_dir).toPandas()
    assert len(scored) == jobs.read(spark, large_dir, "documents").count()
    assert (
        scored["score"].between(0, 1).all()
        and (scored["predicted"] == (scored["score"] >= 0.3)).all()
    )
    held_out = scored[scored["held_out"]].merge(
        jobs.read(spark, large_dir, "labels").toPandas()
    )
    for value in (0, 1):
        predicted = held_out["predicted"] == value
        actual = held_out[label] == value
        assert (
            2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least
        )


@pytest.mark.parametrize(
    ("job", "label", "hold_out"),
    [
        (jobs.score_quality, "quality", jobs.QUALITY_HOLD_OUT),
        (jobs.score_toxicity, "toxic", jobs.TOXICITY_HOLD_OUT),
    ],
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, tmp_path, job, label, hold_out
):
    docs, labels = (
        jobs.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(jobs.is_held_out(*hold_out), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.withColumns({"lang": F.lit("xx"), "source": F.lit("other")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        job(spark, data_dir).sort("doc_id") for data_dir in (sample_dir, str(tmp_path))
    )
    assert column(after, "score") == pytest.approx(column(before, "score"), abs=1e-6)


@pytest.mark.parametrize(
    ("name", "by_hand"), [("quality", quality_by_hand), ("toxicity", toxicity_by_hand)]
)
def test_scores_match_reference_implementation(spark, models, name, by_hand):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *EDGE_CASE_TEXTS[7:9],
        "12 GO GO go!",
        f"{generate_text(1, 290)} Dunkelmuffs, {generate_text(2, 30)}",
    ]
    texts += [
        f"{generate_text(3, 127)} {INSULTS[0][:size]} {generate_text(4, 1)}"
        for size in (4, 6, 12)
    ]
    expected = [by_hand(models[name], text or "") for text in texts]
    assert len({round(score, 3) for score in expected}) > 3
    assert scores(name, models[name], documents(spark, texts)) == pytest.approx(
        expected, abs=1e-5
    )


def test_embedding_gradients_match_reference_finite_differences(models):
    model = copy.deepcopy(models["toxicity"])
    text = f"{generate_text(1, 9)} {INSULTS[0][:5]} {generate_text(1, 3)}"
    model.prior_logit = 0.0
    for name, gradient in toxicity._compute_gradients(
        model, pa.array([text]), np.array([1])
    )[1].items():
        embedding = getattr(model, name)
        base_loss = -math.log(toxicity_by_hand(model, text))
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        embedding.vectors = embedding.vectors.astype(float)
        embedding.vectors[max_index] += 1e-7
        numerical_gradient = (
            -math.log(toxicity_by_hand(model, text)) - base_loss
        ) / 1e-7
        assert gradient[max_index] - toxicity.SPARSITY == pytest.approx(
            numerical_gradient, rel=1e-2
        )


def test_factorisation_machine_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(
        0.3, rng.normal(size=20), rng.normal(size=(4, 20))
    )
    rows = quality.SparseRows(
        rng.permutation(20)[:12], rng.random(12), np.array([0, 7, 7, 8, 12])
    )
    for logit, (start, end) in zip(
        model.logits(rows), itertools.pairwise(rows.bounds), strict=True
    ):
        features = list(zip(rows.slots[start:end], rows.values[start:end], strict=True))
        linear = sum(model.weights[slot] * value for slot, value in features)
        pairs = itertools.combinations(features, 2)
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in pairs
        )
        assert logit == pytest.approx(0.3 + linear + interactions)


def test_feature_interactions_learn_xor_pattern(spark):
    cases = list(itertools.product(["salt", "sugar"], ["soup", "cake"])) * 10
    docs = table(
        spark,
        [(id_, *case) for id_, case in enumerate(cases)],
        "doc_id long, text string, dish string",
    )
    expected = [int(case in (("salt", "soup"), ("sugar", "cake"))) for case in cases]
    labels = table(spark, enumerate(expected), "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels, metadata=["dish"])
    assert [round(score) for score in scores("quality", model, docs)] == expected


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    initial_params = AttentiveGru.initial(3, 2, rng).parameters
    network = AttentiveGru(
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in initial_params.items()
        }
    )
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = (np.arange(5)[:, None] < [5, 3, 1, 4]).astype(float)

    def compute_loss():
        logits = network.logits(inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    param_gradients, input_gradients = network.gradients(inputs, mask, labels)
    for name, gradient in (param_gradients | {"inputs": input_gradients}).items():
        values = network.parameters.get(name, inputs)
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


@pytest.mark.parametrize("n_words", [1, 127, 128, 129, 224, 225, 1_000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = toxicity.Windows.of(
        Words.split(pa.array([" ".join(map(str, range(n_words)))]))
    )
    window_entries = [set(window) - {-1} for window in windows.entries.T.tolist()]
    assert set().union(*window_entries) == set(range(n_words))
    overlap = toxicity.WINDOW_WORDS - toxicity.WINDOW_STRIDE
    assert all(
        len(left & right) >= overlap
        for left, right in itertools.pairwise(window_entries)
    )


def test_detects_insults_at_any_position_and_in_unseen_spellings(spark, models):
    insult = "Grumbleworts, snarfblatter!"
    texts = [
        f"{VERY_LONG_TEXT} {insult}",
        f"{insult} {VERY_LONG_TEXT}",
        f"{generate_text('new', 20)} grumblewortish snarfblatting",
    ]
    *toxic_scores, clean_score = scores(
        "toxicity", models["toxicity"], documents(spark, [*texts, VERY_LONG_TEXT])
    )
    assert min(toxic_scores) >= jobs.SCORE_THRESHOLD > clean_score


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_rows_are_scored_independently(
    spark, models, odd_docs, no_docs, name
):
    texts = column(odd_docs, "text")
    actual = scores(name, models[name], odd_docs)
    assert len(actual) == len(texts) and all(0 <= score <= 1 for score in actual)
    assert actual[texts.index(None)] == actual[texts.index("")]
    assert scores(name, models[name], documents(spark, texts[::-1]))[
        ::-1
    ] == pytest.approx(actual, abs=1e-5)
    assert scores(name, models[name], no_docs) == []


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fits_and_scores_when_all_texts_are_empty(spark, models, name):
    docs = documents(spark, [None, "", " "])
    fitted = CLASSIFIERS[name][0](
        docs, table(spark, [(0, 0, 0), (1, 0, 0), (2, 1, 1)], LABELS)
    )
    for model in (fitted, models[name]):
        assert all(0 <= score <= 1 for score in scores(name, model, docs))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_predicts_base_rate_when_a_class_is_missing(spark, odd_docs, no_docs, name):
    fit = CLASSIFIERS[name][0]
    positive_labels = table(spark, [(3, 1, 1), (4, 1, 1)], LABELS)
    assert scores(name, fit(odd_docs, positive_labels), odd_docs) == pytest.approx(
        [0.75] * odd_docs.count()
    )
    assert set(scores(name, fit(no_docs, positive_labels), odd_docs)) == {0.5}


def test_sample_drops_invalid_labels_and_resolves_duplicates(spark, odd_docs):
    rows = [
        (0, 0),
        (3, None),
        (4, 0),
        (4, 1),
        (100, 1),
        (100, 1),
        (101, 0),
        (None, 1),
        (999, 1),
    ]
    sample, sampled_rows = draw_sample(
        odd_docs.select("doc_id", "text"), table(spark, rows, "doc_id long, y int"), "y"
    )
    assert list(
        zip(sampled_rows["doc_id"].to_pylist(), sample.labels, strict=True)
    ) == [(0, 0), (4, 1), (100, 1), (101, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, (generate_text(seed, 20) for seed in range(300)))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).alias("y"))
    sample, _ = draw_sample(docs, labels, "y", max_rows=40)
    assert np.bincount(sample.labels).tolist() == [20, 20]
    assert (
        draw_sample(docs.repartition(7), labels, "y", max_rows=40)[0].texts
        == sample.texts
    )
    assert (
        800
        < sum(
            map(
                len,
                draw_sample(docs, labels, "y", max_bytes=1_000)[0].texts.to_pylist(),
            )
        )
        <= 1_000
    )
