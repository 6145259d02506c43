"""Toxicity classifier that scores overlapping windows of a text with a recurrent network and takes the maximum.

Each word is represented by its own embedding concatenated with the sum of its character n-gram embeddings, so unseen
inflections and spellings stay close to their base words. Labels are per document, so training backpropagates through
one window of each. All parameters are learned by gradient descent. Embeddings are zero-initialized, non-negative and
L1-regularized, so only features shared by several toxic texts move away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from stayrank.llm.recurrent import Adam, AttentiveGru, Parameters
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
    hash_columns,
    hash_strings,
    map_texts,
    concat_ranges,
)
from stayrank.session import register_pickle_by_value, share

register_pickle_by_value(__name__)

WINDOW_WORDS, WINDOW_STRIDE = 128, 96
WINDOWS_PER_PASS = 512
GRAM_SIZES = (3, 4, 5, 6)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Words and n-grams are each hashed into SLOTS slots. A slot needs MIN_SIGHTINGS sample occurrences to get an embedding.
SLOTS, MIN_SIGHTINGS = 1 << 22, 5
EMBEDDING_SIZE, HIDDEN_SIZE = 4, 8

STEPS, BATCH_ROWS = 200, 32
NETWORK_RATE = 0.01
EMBEDDING_RATE = 0.02
SPARSITY = 3e-5

# Fraction of steps spent exploring, so that insults learned early do not mask the others. These steps train on a random
# window of each toxic text instead of the highest-scoring one, and zero out WORD_DROPOUT of the distinct words.
EXPLORING_SHARE, WORD_DROPOUT = 0.7, 0.3


@dataclass(frozen=True)
class Windows:
    """Sliding windows of vocabulary ids, padded with -1 for short texts, and the vocabulary's hash slots."""

    entries: np.ndarray
    bounds: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Windows:
        """Build windows covering every word, aligning the last to the text's end. Texts without words have none."""
        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        n_windows = np.where(words.counts > 0, -(-max_starts // WINDOW_STRIDE) + 1, 0)
        text_ids = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = np.minimum(
            concat_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_STRIDE,
            max_starts[text_ids],
        )
        positions = words.bounds[text_ids] + starts + np.arange(WINDOW_WORDS)[:, None]
        word_ids = np.append(words.ids, -1)[
            np.where(positions < words.bounds[text_ids + 1], positions, -1)
        ]
        return cls(
            word_ids,
            lengths_to_bounds(n_windows),
            _hashes_to_slots(hash_strings(words.vocabulary)),
            *_char_ngram_slots(words.vocabulary),
        )


@dataclass
class Embedding:
    """Embedding table. ``rows`` maps each hash slot to a row of ``vectors``. Rare slots share the all-zero row 0."""

    rows: np.ndarray
    vectors: np.ndarray

    @classmethod
    def initial(cls, slot_counts: np.ndarray) -> Embedding:
        is_frequent = slot_counts >= MIN_SIGHTINGS
        vectors = np.zeros((1 + is_frequent.sum(), EMBEDDING_SIZE), np.float32)
        return cls(is_frequent.cumsum(dtype=np.int32) * is_frequent, vectors)

    def gradient(self, slots: np.ndarray, lookup_grads: np.ndarray) -> np.ndarray:
        """Accumulate per-lookup loss gradients into the gradient of ``vectors``, including the L1 penalty."""
        gradient = np.full_like(self.vectors, SPARSITY)
        for column, column_grads in zip(gradient.T, lookup_grads.T, strict=True):
            column[1:] += np.bincount(self.rows[slots], column_grads, len(column))[1:]
        return gradient


@dataclass
class ToxicityModel:
    """Word and n-gram embeddings with a recurrent network. Without a network, every text gets ``prior_logit``."""

    prior_logit: float
    words: Embedding | None = None
    grams: Embedding | None = None
    network: AttentiveGru | None = None

    def scores(self, texts: pa.Array) -> pa.Array:
        if self.network is None:
            return pa.array(sigmoid(np.full(len(texts), self.prior_logit)))
        windows = Windows.of(_tokenize(texts))
        max_logits = np.full(len(texts), -np.inf)
        has_windows = np.diff(windows.bounds) > 0
        logits = self.window_logits(windows, self.embed(windows))
        max_logits[has_windows] = np.maximum.reduceat(
            logits, windows.bounds[:-1][has_windows]
        )
        return pa.array(sigmoid(max_logits + self.prior_logit))

    def window_logits(self, windows: Windows, embeddings: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.entries.shape[1])
        for start in range(0, len(logits), WINDOWS_PER_PASS):
            batch_slice = slice(start, start + WINDOWS_PER_PASS)
            logits[batch_slice] = self.network.logits(
                *_lookup_embeddings(embeddings, windows.entries[:, batch_slice])
            )
        return logits

    def embed(self, windows: Windows) -> np.ndarray:
        """Return the input vector of each vocabulary entry, followed by a zero row for the padding id -1."""
        ngram_vectors = self.grams.vectors.take(
            self.grams.rows[windows.gram_slots], axis=0
        )
        ngram_sums = [
            np.add.reduceat(column, windows.gram_bounds[:-1])
            for column in ngram_vectors.T
        ]
        embeddings = np.column_stack(
            [self.words.vectors[self.words.rows[windows.word_slots]], *ngram_sums]
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model that predicts the 0/1 ``label`` from ``text``, on a sample capped by ``max_rows`` and ``max_bytes``.

    See ``draw_sample`` for label edge cases. Unless both classes are present, every text gets the smoothed base rate.
    """
    return train(
        draw_sample(docs.select("doc_id", "text"), labels, label, max_rows, max_bytes)[
            0
        ]
    )


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Return a column with the toxicity score, from 0 to 1, of each text in ``docs``.

    Null texts and texts without words have no windows and score 0. Rows are scored independently, so identical texts
    get the same score up to rounding, other columns have no effect, and an empty DataFrame stays empty. Long texts
    are scored over all their windows, without truncation. The model size is bounded by ``SLOTS``.
    """
    broadcast_model = share(docs.sparkSession, model)
    return map_texts(
        lambda texts: broadcast_model.value.scores(texts),
        text,
        "double",
        2 * BLOCK_BYTES,
    )


def train(sample: TrainingSample) -> ToxicityModel:
    """Fit the model on class-balanced batches. The true prior log odds are added back at scoring time."""
    sample = sample.without_copies()
    if not sample.has_both_labels:
        return ToxicityModel(sample.prior_logit)
    rng = np.random.default_rng(0)
    word_embedding, ngram_embedding = map(
        Embedding.initial, _count_slot_occurrences(sample.texts)
    )
    network = AttentiveGru.initial(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    model = ToxicityModel(sample.prior_logit, word_embedding, ngram_embedding, network)
    optimizers = Adam(network.parameters), Adam(
        {"words": word_embedding.vectors, "grams": ngram_embedding.vectors}
    )
    for progress in np.linspace(0, 1, STEPS, endpoint=False).tolist():
        batch = sample.balanced_batch(rng, BATCH_ROWS)
        explore_rng = rng if progress < EXPLORING_SHARE else None
        gradients = _compute_gradients(
            model, sample.texts.take(batch), sample.labels[batch], explore_rng
        )
        for optimizer, gradient, rate in zip(
            optimizers, gradients, (NETWORK_RATE, EMBEDDING_RATE), strict=True
        ):
            optimizer.step(gradient, rate * (1 - progress))
        for embedding in (word_embedding, ngram_embedding):
            np.maximum(embedding.vectors, 0, out=embedding.vectors)
    return model


def _compute_gradients(
    model: ToxicityModel,
    texts: pa.Array,
    labels: np.ndarray,
    explore_rng: np.random.Generator | None = None,
) -> tuple[Parameters, Parameters]:
    """Return the network and embedding gradients of the mean log loss. Pass ``explore_rng`` to enable exploration."""
    windows = Windows.of(_tokenize(texts))
    n_windows = np.diff(windows.bounds)
    if not n_windows.any():
        return {}, {}
    embeddings = model.embed(windows)
    keep_mask = (
        explore_rng.random(len(embeddings)) >= WORD_DROPOUT
        if explore_rng
        else np.ones(len(embeddings), bool)
    )
    keep_mask[-1] = False
    embeddings[~keep_mask] = 0
    sort_keys = model.window_logits(windows, embeddings)
    if explore_rng:
        sort_keys = np.where(
            labels.repeat(n_windows), explore_rng.random(len(sort_keys)), sort_keys
        )
    window_order = np.lexsort([sort_keys, np.arange(len(texts)).repeat(n_windows)])
    selected = windows.entries[:, window_order[windows.bounds[1:][n_windows > 0] - 1]]
    gru_grads, input_grads = model.network.gradients(
        *_lookup_embeddings(embeddings, selected), labels[n_windows > 0]
    )

    word_ids = selected[keep_mask[selected]]
    word_grads, ngram_sum_grads = np.hsplit(
        input_grads.transpose(0, 2, 1)[keep_mask[selected]], 2
    )
    ngram_counts = np.diff(windows.gram_bounds)[word_ids]
    ngram_slots = windows.gram_slots[
        concat_ranges(windows.gram_bounds[word_ids], ngram_counts)
    ]
    ngram_grads = model.grams.gradient(
        ngram_slots, ngram_sum_grads.repeat(ngram_counts, axis=0)
    )
    return gru_grads, {
        "words": model.words.gradient(windows.word_slots[word_ids], word_grads),
        "grams": ngram_grads,
    }


def _count_slot_occurrences(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each word slot and n-gram slot, counting each distinct word once per text."""
    totals = np.zeros((2, SLOTS), np.int32)
    for block in blocks(texts, pc.binary_length(texts), BLOCK_BYTES):
        words = _tokenize(block)
        windows = Windows.of(words)
        doc_freqs = np.bincount(words.distinct()[0].ids).astype(np.int32)
        np.add.at(totals[0], windows.word_slots, doc_freqs)
        np.add.at(
            totals[1],
            windows.gram_slots,
            doc_freqs.repeat(np.diff(windows.gram_bounds)),
        )
    return totals


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = Words.split(texts)
    normalized = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, PUNCTUATION)
    ).dictionary_encode()
    return Words(
        normalized.indices.to_numpy()[words.ids], words.bounds, normalized.dictionary
    )


def _char_ngram_slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of the n-grams starting at each word's leading space and characters, and the per-word bounds."""
    padding = " " * max(GRAM_SIZES)
    joined = f" {padding.join(vocabulary.to_numpy(zero_copy_only=False))}{padding}"
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    starts = concat_ranges(lengths_to_bounds(lengths + len(padding))[:-1], lengths + 1)
    hashes = np.zeros(len(starts), np.uint64)
    slots = []
    for size in range(1, max(GRAM_SIZES) + 1):
        hashes = hash_columns((hashes + code_points[starts + size - 1])[None])
        if size in GRAM_SIZES:
            slots.append(_hashes_to_slots(hashes))
    return np.column_stack(slots).ravel(), lengths_to_bounds(
        (lengths + 1) * len(GRAM_SIZES)
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int32)


def _lookup_embeddings(
    embeddings: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.ascontiguousarray(embeddings.take(ids, axis=0).transpose(0, 2, 1)), (
        ids >= 0
    ).astype(np.float32)
