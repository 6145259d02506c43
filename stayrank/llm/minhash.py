"""MinHash signatures and two-stage verification of candidate pairs within a task.

The first stage is a sequential Bayesian test (Satuluri and Parthasarathy, 2012). It compares two signatures a batch
at a time and prunes the pair as soon as its posterior probability of reaching the threshold is too small.
The second computes the exact Jaccard similarity of the remaining pairs from their full shingle sets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayrank.llm.words import (
    Words,
    lengths_to_bounds,
    first_occurrence_mask,
    hash_columns,
    hash_strings,
    factorize_rows,
    concat_ranges,
    rows_as_binary,
    segment_sums,
)
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"

# Signatures store one byte per min-hash, so different min-hashes collide with this probability.
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that set the similarity threshold and recall of near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 1e-6. A candidate is pruned
    once its posterior probability of reaching the threshold is below ``miss_probability``.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    n_hashes: int = 256
    band_hashes: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie strictly inside their ranges"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.band_hashes <= self.n_hashes
            or self.n_hashes % self.batch_hashes
        ):
            raise ValueError(
                "shingles need a word, and a signature at least one band and a whole number of batches"
            )

    @cached_property
    def least_agreements(self) -> list[int]:
        """Minimum matching hashes needed to avoid pruning after each batch, under a uniform prior on similarity."""
        similarity = (np.arange(2_000) + 0.5) / 2_000
        p_match = similarity + (1 - similarity) * COLLISION_PROBABILITY
        min_matches = []
        for n_compared in range(
            self.batch_hashes, self.n_hashes + 1, self.batch_hashes
        ):
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(p_match) + (
                n_compared - n_matches
            ) * np.log1p(-p_match)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, 100 * similarity >= self.threshold_percent].sum(
                axis=1
            ) / density.sum(axis=1)
            min_matches.append(int(np.argmax(posterior >= self.miss_probability)))
        return min_matches

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH_SCHEMA`` struct per text. Texts with the same word sequence have the same digest."""
        words = Words.split(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)
        shingles, bounds = self._shingle_sets(words)
        min_hashes = self._minima(
            _hash_shingles(shingles, word_hashes).astype(np.uint32), bounds
        )
        hashed_texts = np.split(word_hashes[words.ids], words.bounds[1:-1])
        digests = [
            hashlib.blake2b(hashed_text, digest_size=16).digest()
            for hashed_text in hashed_texts
        ]
        bands = self._bands(min_hashes).view(np.int64)
        columns = {
            "n_shingles": np.diff(bounds),
            "digest": digests,
            "signature": rows_as_binary(min_hashes.astype(np.uint8)).cast(pa.binary()),
            "bands": pa.FixedSizeListArray.from_arrays(
                bands.ravel(), bands.shape[1]
            ).cast(pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    def hashed_shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        words = Words.split(pc.ascii_lower(texts))
        shingles, bounds = self._shingle_sets(words)
        hashes = _hash_shingles(shingles, hash_strings(words.vocabulary)).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes)

    def survivors(
        self, signatures: np.ndarray, groupings: list[np.ndarray]
    ) -> list[np.ndarray]:
        """For each signature, return the indices of later ones that share a band with it and pass the sequential test.

        Pairs with the same label in any of the ``groupings`` are skipped.
        """
        bands = self._bands(signatures)
        candidate_lists = []
        batches = np.split(signatures, len(self.least_agreements), axis=1)
        for i in range(len(signatures)):
            is_candidate = (bands[i + 1 :] == bands[i]).any(axis=1)
            for labels in groupings:
                is_candidate &= labels[i + 1 :] != labels[i]
            candidates = i + 1 + np.flatnonzero(is_candidate)
            n_matches = 0
            for batch, min_matches in zip(batches, self.least_agreements, strict=True):
                if not len(candidates):
                    break
                n_matches = n_matches + (batch[candidates] == batch[i]).sum(axis=1)
                candidates = candidates[n_matches >= min_matches]
                n_matches = n_matches[n_matches >= min_matches]
            candidate_lists.append(candidates)
        return candidate_lists

    def confirm(
        self, texts: pa.Array, candidate_lists: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the groups of candidate pairs whose Jaccard similarity reaches the threshold and return the new labels.

        Shingles are compared by their words, not by hashes. Pairs that are already connected are skipped.
        """
        shingles, bounds = self._shingle_sets(Words.split(pc.ascii_lower(texts)))
        shingle_ids = factorize_rows(shingles)
        sizes = np.diff(bounds)
        labels = labels.copy()
        last_seen_in = np.full(len(shingle_ids), -1)
        for i, candidates in enumerate(candidate_lists):
            candidates = candidates[labels[candidates] != labels[i]]
            if len(candidates):
                last_seen_in[shingle_ids[bounds[i] : bounds[i + 1]]] = i
                is_shared = (
                    last_seen_in[
                        shingle_ids[
                            concat_ranges(bounds[candidates], sizes[candidates])
                        ]
                    ]
                    == i
                )
                overlap = segment_sums(
                    is_shared.astype(np.int64), lengths_to_bounds(sizes[candidates])
                )
                matches = candidates[
                    100 * overlap
                    >= self.threshold_percent * (sizes[i] + sizes[candidates] - overlap)
                ]
                labels[np.isin(labels, labels[matches])] = labels[i]
        return labels

    def _shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as rows of word ids, and the row bounds of each text."""
        shingles, starts = words.shingles(self.shingle_words)
        text_ids = words.owners[starts]
        is_first = first_occurrence_mask(
            factorize_rows(np.column_stack([text_ids, shingles]))
        )
        return shingles[is_first], lengths_to_bounds(
            np.bincount(text_ids[is_first], minlength=len(words.counts))
        )

    def _minima(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per text with its minimum hash under each affine permutation of the 32-bit integers."""
        seeds = (
            hash_strings(pa.array(map(str, range(2 * self.n_hashes))))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        min_hashes = np.zeros((len(bounds) - 1, self.n_hashes), np.uint32)
        permuted = np.empty_like(hashes)
        for i, (multiplier, offset) in enumerate(seeds):
            np.multiply(hashes, multiplier | np.uint32(1), out=permuted)
            permuted += offset
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, bounds[non_empty])
        return min_hashes

    def _bands(self, signatures: np.ndarray) -> np.ndarray:
        n_bands = self.n_hashes // self.band_hashes
        banded = signatures[:, : n_bands * self.band_hashes].reshape(
            len(signatures), n_bands, self.band_hashes
        )
        return hash_columns(np.moveaxis(banded, 2, 0))


def _hash_shingles(shingles: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    # Short texts are padded with -1, which indexes the appended zero.
    return hash_columns(np.append(word_hashes, np.uint64(0))[shingles.T])
