"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Every feature has a weight and a latent vector, and every pair of features contributes the dot product of their vectors
(Rendle, 2010). The sum over all pairs is half the difference between the squared sum and the sum of squares, so scoring
a text takes time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayrank.llm.text_statistics import compute_statistics
from stayrank.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    TrainingSample,
    draw_sample,
    sigmoid,
)
from stayrank.llm.words import (
    BLOCK_BYTES,
    Words,
    blocks,
    lengths_to_bounds,
    hash_strings,
    concat_ranges,
    segment_sums,
    sanitize_text,
)
from stayrank.session import register_pickle_by_value, share

register_pickle_by_value(__name__)

# Words, metadata values and statistics use separate ranges of feature indices (slots), in this order.
WORD_SLOTS = 1 << 17
METADATA_SLOTS = 1 << 12
STATISTIC_SLOTS = 1 << 8
SLOTS = WORD_SLOTS + METADATA_SLOTS + STATISTIC_SLOTS
BINS_PER_STATISTIC = 8

STEPS, BATCH_ROWS = 500, 32
LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-3
INITIAL_SCALE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` has features ``slots[bounds[i]:bounds[i + 1]]`` and the same slice of ``values``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence[SparseRows]) -> SparseRows:
        slots, values, lengths = zip(
            *((part.slots, part.values, np.diff(part.bounds)) for part in parts),
            strict=True,
        )
        return cls(
            np.concatenate(slots),
            np.concatenate(values),
            lengths_to_bounds(np.concatenate(lengths)),
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.slots[indices], self.values[indices], lengths_to_bounds(lengths)
        )


@dataclass
class FactorisationMachine:
    """A model with a bias, a weight per slot, and latent ``factors`` of shape (rank, slots)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def descend(self, rows: SparseRows, labels: np.ndarray, lr: float) -> None:
        """Take one gradient step on the mean log loss of these rows."""
        logits, terms, sums = self._forward(rows)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        lengths = np.diff(rows.bounds)
        weight_grad = np.repeat(errors, lengths) * rows.values
        factor_grads = weight_grad * (np.repeat(sums, lengths, axis=1) - terms)
        self.bias -= lr * float(errors.sum())
        for vector, gradient in zip(
            [self.weights, *self.factors], [weight_grad, *factor_grads], strict=True
        ):
            np.subtract.at(
                vector,
                rows.slots,
                lr * (gradient + WEIGHT_DECAY / len(labels) * vector[rows.slots]),
            )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.slots, axis=1) * rows.values
        sums = segment_sums(terms, rows.bounds)
        pairwise = 0.5 * (
            np.square(sums).sum(axis=0)
            - segment_sums(np.square(terms).sum(axis=0), rows.bounds)
        )
        return (
            self.bias
            + segment_sums(self.weights[rows.slots] * rows.values, rows.bounds)
            + pairwise,
            terms,
            sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> FactorisationMachine:
    """Fit a model of the 0/1 ``label`` on ``text`` and the ``metadata`` columns of a sample of labelled documents.

    ``max_rows`` and ``max_bytes`` bound the sample; see ``draw_sample``. Training is class-balanced, so a score is the
    probability under equal class priors. If either class is missing, every text gets the smoothed base rate.
    """
    inputs = docs.select(
        "doc_id", "text", _metadata_slots(docs, metadata).alias("metadata")
    )
    sample, table = draw_sample(inputs, labels, label, max_rows, max_bytes)
    weights = np.zeros(SLOTS, np.float32)
    factors = np.zeros((rank, SLOTS), np.float32)
    if not sample.has_both_labels:
        return FactorisationMachine(
            sample.prior_logit, weights, factors, tuple(metadata)
        )
    model = FactorisationMachine(0.0, weights, factors, tuple(metadata))
    _train(
        model,
        SparseRows.concatenate(
            [*_iter_feature_blocks(sample.texts, table["metadata"].combine_chunks())]
        ),
        sample,
    )
    return model


def quality_score(
    docs: DataFrame, model: FactorisationMachine, text: str = "text"
) -> Column:
    """Return a column with the quality score, from 0 to 1, of each text in ``docs``.

    A null text is scored as an empty one, and null metadata is a separate category. Rows are scored independently, so
    identical rows get identical scores, other columns are ignored, and an empty table stays empty. Long texts are not
    truncated. The model's size is fixed by ``SLOTS``.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [
                broadcast_model.value.logits(rows)
                for rows in _iter_feature_blocks(texts, metadata)
            ]
        )
        return pa.array(sigmoid(logits.astype(np.float64)))

    return F.arrow_udf(score, "double")(
        sanitize_text(text), _metadata_slots(docs, model.metadata)
    )


def _train(
    model: FactorisationMachine, features: SparseRows, sample: TrainingSample
) -> None:
    rng = np.random.default_rng(0)
    model.factors += rng.normal(0, INITIAL_SCALE, model.factors.shape).astype(
        np.float32
    )
    for step in range(STEPS):
        batch = sample.balanced_batch(rng, BATCH_ROWS)
        model.descend(
            features.take(batch),
            sample.labels[batch],
            LEARNING_RATE * (1 - step / STEPS),
        )


def _metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a slot. Numbers are binned by order of magnitude; other types are categorical."""
    slots = []
    for name in columns:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = (
            F.rint(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if is_numeric
            else F.col(name).cast("string")
        )
        slots.append(
            WORD_SLOTS + F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_SLOTS))
        )
    return F.array(*slots).cast("array<int>")


def _iter_feature_blocks(
    texts: pa.Array, metadata: pa.ListArray
) -> Iterator[SparseRows]:
    slots = metadata.flatten().to_numpy().reshape(len(texts), -1)
    offset = 0
    for block in blocks(texts, pc.binary_length(texts), BLOCK_BYTES):
        yield _extract_features(block, slots[offset : offset + len(block)])
        offset += len(block)


def _extract_features(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Build sparse features from words, statistics and metadata.

    Words are weighted by the square root of their relative frequency, giving unit L2 norm regardless of text length.
    """
    words = Words.split(texts)
    distinct, occurrences = words.distinct()
    word_slots = (hash_strings(words.vocabulary) % WORD_SLOTS).astype(np.int32)[
        distinct.ids
    ]
    word_values = np.sqrt(occurrences / words.counts[distinct.owners], dtype=np.float32)

    # Encode each statistic as both a number and a one-hot bin, so that its effect need not be monotonic.
    statistics = _compute_statistics(texts, words, distinct.counts)
    statistic_slots = (
        SLOTS
        - STATISTIC_SLOTS
        + (BINS_PER_STATISTIC + 1) * np.arange(statistics.shape[1])
    )
    bins = np.minimum(statistics * BINS_PER_STATISTIC, BINS_PER_STATISTIC - 1).astype(
        int
    )
    slots = np.hstack(
        [
            np.broadcast_to(statistic_slots, bins.shape),
            statistic_slots + 1 + bins,
            metadata,
        ]
    )
    n_indicators = slots.shape[1] - statistics.shape[1]
    values = np.hstack(
        [statistics, np.full((len(texts), n_indicators), n_indicators**-0.5)]
    )

    ends = np.repeat(distinct.bounds[1:], slots.shape[1])
    bounds = lengths_to_bounds(distinct.counts + slots.shape[1])
    return SparseRows(
        np.insert(word_slots, ends, slots.ravel()),
        np.insert(word_values, ends, values.ravel()),
        bounds,
    )


def _compute_statistics(
    texts: pa.Array, words: Words, n_distinct: np.ndarray
) -> np.ndarray:
    """Return one row of structural statistics per text, each scaled to [0, 1]."""
    counts = compute_statistics(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    statistics = [
        np.log2(n_words) / 16,
        np.log2(1 + n_words / n_lines) / 12,
        counts["word_chars"] / n_words / 16,
        counts["n_symbols"] / n_words,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        n_distinct / n_words,
        segment_sums(repeats_previous.astype(np.int32), words.bounds) / n_words,
        words.total(pc.utf8_is_upper(words.vocabulary)) / n_words,
        words.total(pc.utf8_is_alpha(words.vocabulary)) / n_words,
        words.total(pc.utf8_is_numeric(words.vocabulary)) / n_words,
    ]
    return np.clip(np.column_stack(statistics), 0, 1)
