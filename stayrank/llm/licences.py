"""Licence detection with a trained paragraph classifier, using only built-in Spark expressions.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph to a licence family, to
``unknown`` for a notice of any other licence, or to ``none``. It is trained on the families' templates, augmented
with random word dropout and context from the corpus. Held-out examples, including licences unseen in training,
calibrate its temperature and the logit offset of ``unknown``. A predicted family is confirmed only if one of its
templates aligns with a span of the paragraph, and a paragraph can have several such spans.

The model's size depends only on the templates. It is compiled into the query plan, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike, let
from stayrank.llm.licence_spans import SPAN_SCHEMA, TemplateAligner, nested_literal
from stayrank.llm.licence_texts import (
    CONJUNCTIONS,
    LEGAL_TEXTS,
    NON_GRANT_MENTIONS,
    NO_LICENCE,
    OTHER_NAMES,
    SUBJECTS,
    TEMPLATES,
    UNKNOWN,
    UNSEEN_NAMES,
    expand_grants,
)
from stayrank.sources.scratch import materialize, scratch_scope

# Matches a line break after the end of a sentence, or a blank line, so hard-wrapped sentences are not split.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)\s*+|[^\S\n]*+\n\s*+)"

MAX_BACKGROUND_PARAGRAPHS = 2_000
EXAMPLES_PER_CLASS = 400
HELD_OUT_PERCENT = 20
DROPPED_WORD_PERCENT = 6

# Also train on long clauses truncated to this many words after the name; strictness is left to template alignment.
SHORTENED_WORDS = 4

# Corpus paragraphs are unlabelled, so possible notices are excluded from the ``none`` examples.
NOTICE_CANDIDATE_PATTERN = (
    "(?i)licen[sc]|copyright|rights|permission|public domain|redistribut"
)

TEMPERATURES = (0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
UNKNOWN_OFFSETS = (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier and its template aligner. The bias and n-gram weights follow the order of ``classes``."""

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    aligner: TemplateAligner
    temperature: float = 1.0
    unknown_offset: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        """Return the bias plus the summed weights of the distinct in-vocabulary n-grams."""
        # Spark map lookups are linear scans, so hash the weights into many small maps.
        buckets = [{} for _ in self.weights]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        lookup = nested_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(logits: Column, ngram: Column) -> Column:
            return F.zip_with(
                logits,
                lookup[F.crc32(ngram) % len(buckets)][ngram],
                lambda acc, weight: acc + weight,
            )

        known_ngrams = F.array_distinct(
            F.filter(
                ngrams,
                lambda ngram: lookup[F.crc32(ngram) % len(buckets)][ngram].isNotNull(),
            )
        )
        return F.aggregate(
            known_ngrams, nested_literal(self.bias, "array<double>"), add_weights
        )


def scan_licences(
    docs: DataFrame, model: LicenceModel, text_col: str = "text"
) -> DataFrame:
    """Classify every paragraph of each document and add ``notices``, ``families`` and ``licence`` columns.

    A notice holds its zero-based ``paragraph`` index, the calibrated ``probability`` of its family against the classes
    not confirmed in that paragraph, and the fields of ``TemplateAligner.spans``. A paragraph yields one notice per
    confirmed span, or else one for its unconfirmed prediction. ``families`` lists the confirmed families, excluding
    those only mentioned by a full licence text in the document. ``licence`` is the single such family, or ``mixed``
    if there are several. If there are none, it is ``unknown`` when that class was predicted and ``none`` otherwise.

    Null or empty texts have no notices, and long texts are not truncated. Ties resolve to the first class.
    Rows are scanned independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    paragraphs = F.split(F.coalesce(text_col, F.lit("")), PARAGRAPH_BREAK)
    notices = F.transform(
        paragraphs, lambda paragraph, index: _detect_notices(model, paragraph, index)
    )
    scanned = docs.withColumn("notices", F.flatten(F.array_compact(notices)))
    scanned = scanned.withColumn(
        "families",
        _granted_families(F.filter("notices", lambda notice: notice["confirmed"])),
    )
    fallback = F.when(F.array_contains("notices.family", UNKNOWN), UNKNOWN).otherwise(
        NO_LICENCE
    )
    licence = F.coalesce(
        F.when(F.size("families") > 1, "mixed"), F.get("families", 0), fallback
    )
    return scanned.withColumn("licence", licence)


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    text_col: str = "text",
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train and calibrate the classifier for the families in ``templates``.

    Up to ``max_background`` paragraphs are sampled as background text. ``docs`` needs no labels and may be empty.
    """
    aligner = TemplateAligner.compile(docs.sparkSession, templates)
    unknown_sentences = _build_unknown_sentences(OTHER_NAMES)
    class_sentences = {NO_LICENCE: NON_GRANT_MENTIONS, UNKNOWN: unknown_sentences} | {
        family: _build_training_sentences(family_templates)
        for family, family_templates in templates.items()
    }
    # Exclude other licences' names from the vocabulary, so that unknown is learnt as the absence of a known name.
    known_sentences = nested_literal(
        [
            sentence
            for name, sentences in class_sentences.items()
            if name != UNKNOWN
            for sentence in sentences
        ],
        "array<string>",
    )
    ngrams = F.array_distinct(
        F.flatten(
            F.transform(
                known_sentences, lambda sentence: _extract_ngrams(_tokenize(sentence))
            )
        )
    )
    vocabulary = sorted(docs.sparkSession.range(1).select(ngrams).first()[0])
    with scratch_scope():
        examples = materialize(
            _build_examples(
                _sample_background(docs, text_col, max_background), class_sentences
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", maxIter=25, regParam=1e-4, standardization=False
        )
        lr_model = estimator.fit(
            vectorizer.transform(examples.filter(~F.col("held_out")).coalesce(1))
        )
        weights = dict(
            zip(
                vocabulary,
                lr_model.coefficientMatrix.toArray().T.round(3).tolist(),
                strict=True,
            )
        )
        model = LicenceModel(
            list(class_sentences), lr_model.interceptVector.tolist(), weights, aligner
        )
        return _calibrate(model, examples.filter("held_out"))


def _detect_notices(
    model: LicenceModel, paragraph: Column, paragraph_index: Column
) -> Column:
    """Return a paragraph's notices, or null. Any family that scores higher than ``none`` counts as predicted."""
    classes = F.lit(model.classes)

    def build_notices(logits: Column) -> Column:
        top_class = classes[F.array_position(logits, F.array_max(logits)) - 1]

        def get_logit(family: Column) -> Column:
            return logits[F.array_position(classes, family) - 1]

        def select_spans(spans: Column) -> Column:
            none_logit = logits[model.classes.index(NO_LICENCE)]
            confirmed = F.filter(
                spans,
                lambda span: span["confirmed"]
                & (get_logit(span["family"]) > none_logit),
            )
            best_span = F.array_max(
                F.filter(spans, lambda span: span["family"] == top_class)
            )
            fallback_span = nested_literal({"confirmed": False}, SPAN_SCHEMA).withField(
                "family", top_class
            )
            return F.when(F.size(confirmed) > 0, confirmed).otherwise(
                F.array(F.coalesce(best_span, fallback_span))
            )

        def with_probabilities(spans: Column) -> Column:
            def to_notice(families: Column, span: Column) -> Column:
                other_families = F.array_remove(families, span["family"])
                competing_logits = F.filter(
                    logits, lambda _, i: ~F.array_contains(other_families, classes[i])
                )
                probability = F.exp(
                    get_logit(span["family"]) - _log_sum_exp(competing_logits)
                )
                return span.withField("paragraph", paragraph_index).withField(
                    "probability", probability
                )

            families = F.array_distinct(spans["family"])
            return let(
                families,
                lambda families: F.transform(
                    spans, lambda span: to_notice(families, span)
                ),
            )

        return F.when(
            top_class != NO_LICENCE,
            let(let(model.aligner.spans(paragraph), select_spans), with_probabilities),
        )

    logits = model.logits(_extract_ngrams(_tokenize(paragraph)))
    return let(
        _apply_calibration(model, logits, model.temperature, model.unknown_offset),
        build_notices,
    )


def _granted_families(confirmed: Column) -> Column:
    """Return the families of a document's confirmed notices, excluding those its full licence texts only mention."""
    mentions = nested_literal(
        {line: names for line, (_, names) in LEGAL_TEXTS.items()},
        "map<string, array<string>>",
    )
    mentioned = F.flatten(
        F.array_compact(
            F.transform(F.array_distinct(confirmed["template"]), mentions.__getitem__)
        )
    )

    def exclude_notices(names: Column) -> Column:
        return F.filter(
            confirmed,
            lambda notice: ~F.arrays_overlap(
                names, F.array(notice.family, notice.template)
            ),
        )

    return F.sort_array(F.array_distinct(let(mentioned, exclude_notices)["family"]))


def _build_training_sentences(templates: Sequence[str]) -> list[str]:
    """Build training sentences, oversampling each by its rarest word to balance clauses against expanded grants."""
    # Conjunction templates only extend another notice and are not notices on their own.
    notices = [
        template for template in templates if template.split()[0] not in CONJUNCTIONS
    ]
    truncated = [
        re.sub(rf"(](\W+\w+){{{SHORTENED_WORDS}}}\b).+", r"\1", template)
        for template in notices
    ]
    sentences = [
        re.sub(r"[\[\]]", "", template)
        for template in dict.fromkeys(notices + truncated)
    ]
    word_counts = Counter(
        word for sentence in sentences for word in set(sentence.split())
    )
    repeats = (
        math.ceil(3 * len(SUBJECTS) / min(map(word_counts.get, sentence.split())))
        for sentence in sentences
    )
    oversampled = (
        sentence
        for sentence, count in zip(sentences, repeats, strict=True)
        for _ in range(count)
    )
    return [
        f"{subject} {sentence}"
        for subject, sentence in zip(cycle(SUBJECTS), oversampled)
    ]


def _build_unknown_sentences(names: Sequence[str]) -> list[str]:
    return _build_training_sentences(expand_grants(names))


def _sample_background(docs: DataFrame, text_col: str, max_docs: int) -> DataFrame:
    """Sample one tokenized ``context`` paragraph from each of up to ``max_docs`` documents, plus one empty context."""
    sampled = docs.filter(
        F.xxhash64(text_col) % max(math.ceil(docs.count() / max_docs), 1) == 0
    )
    paragraphs = sampled.select(
        _pick_by_modulo(F.split(text_col, PARAGRAPH_BREAK), F.hash(text_col)).alias(
            "paragraph"
        )
    )
    non_notices = paragraphs.filter(~F.col("paragraph").rlike(NOTICE_CANDIDATE_PATTERN))
    contexts = non_notices.select(_tokenize("paragraph").alias("context")).distinct()
    empty_context = docs.sparkSession.range(1).select(F.array().cast("array<string>"))
    return materialize(
        contexts.orderBy(F.xxhash64("context")).limit(max_docs).union(empty_context)
    )


def _build_examples(
    background: DataFrame, class_sentences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build ``grams`` and ``label`` rows from bare contexts and from random sentences, alone or after a context."""

    def random_int(salt: str, upper_bound: int, *extra_cols: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "seed", *extra_cols), F.lit(upper_bound))

    n_variants = math.ceil(
        EXAMPLES_PER_CLASS * len(class_sentences) / background.count()
    )
    variants = background.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(n_variants)))
    )
    variants = variants.withColumn("seed", F.xxhash64("context", "variant"))
    is_background = F.col("variant") == 0
    label = F.when(is_background, list(class_sentences).index(NO_LICENCE)).otherwise(
        random_int("class", len(class_sentences))
    )
    is_held_out = random_int("fold", 100) < HELD_OUT_PERCENT
    held_out_sentences = {
        **class_sentences,
        UNKNOWN: _build_unknown_sentences(UNSEEN_NAMES),
    }
    choices = F.when(
        is_held_out, _class_sentences_literal(held_out_sentences)
    ).otherwise(_class_sentences_literal(class_sentences))[
        F.lit(list(class_sentences))[label]
    ]
    sentence_words = _tokenize(_pick_by_modulo(choices, F.col("seed")))
    augmented = F.filter(
        sentence_words,
        lambda _, i: ~is_background
        & (random_int("drop", 100, i) >= DROPPED_WORD_PERCENT),
    )
    words = F.when(
        is_background | (random_int("context", 2) == 0), F.concat("context", augmented)
    ).otherwise(augmented)
    examples = variants.select(
        label.alias("label"),
        is_held_out.alias("held_out"),
        _extract_ngrams(words).alias("grams"),
        "seed",
    )
    return examples.coalesce(1).sortWithinPartitions("seed")


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the temperature and ``unknown`` offset that minimize log loss on the held-out examples."""
    grid = nested_literal(
        list(product(TEMPERATURES, UNKNOWN_OFFSETS)), "array<array<double>>"
    )
    trials = held_out.select(
        "label", model.logits(F.col("grams")).alias("logits")
    ).withColumn("trial", F.explode(grid))
    calibrated = _apply_calibration(
        model, F.col("logits"), F.col("trial")[0], F.col("trial")[1]
    )
    loss = let(calibrated, lambda logits: _log_sum_exp(logits) - logits[F.col("label")])
    losses = trials.coalesce(1).groupBy("trial").agg(F.avg(loss).alias("loss"))
    temperature, offset = losses.orderBy("loss", "trial").first()["trial"]
    return replace(model, temperature=temperature, unknown_offset=offset)


def _apply_calibration(
    model: LicenceModel,
    logits: Column,
    temperature: Column | float,
    offset: Column | float,
) -> Column:
    unknown_index = model.classes.index(UNKNOWN)
    return F.transform(
        logits,
        lambda logit, i: logit / temperature
        + F.when(i == unknown_index, offset).otherwise(0),
    )


def _log_sum_exp(logits: Column) -> Column:
    """Compute log-sum-exp, shifting by the maximum logit to avoid overflow."""

    def compute_shifted(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(
                logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            )
        )

    return let(F.array_max(logits), compute_shifted)


def _tokenize(paragraph: ColumnLike) -> Column:
    """Split into lowercase words with normalized spelling, dropping version numbers as they don't affect the family."""
    normalized = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}[\p{L}0-9]*+"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return all unigrams and bigrams, including duplicates."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word)),
        )

    return let(words, append_bigrams)


def _pick_by_modulo(choices: Column, index: Column) -> Column:
    return let(
        choices,
        lambda choices: F.get(choices, F.pmod(index, F.size(choices)).cast("int")),
    )


def _class_sentences_literal(class_sentences: Mapping[str, Sequence[str]]) -> Column:
    return nested_literal(class_sentences, "map<string, array<string>>")
