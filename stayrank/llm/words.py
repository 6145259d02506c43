"""Splitting blocks of texts into numbered words inside tasks, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task works on about this much text at a time, or on one longer text.
BLOCK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64


def map_texts(
    compute: Callable[[pa.Array], pa.Array],
    text: ColumnLike,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """The column that ``compute`` makes of bounded blocks of whole texts, in which null stands as empty."""

    def over_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(compute, blocks(texts, pc.binary_length(texts), block_bytes))

    return F.arrow_udf(over_blocks, result_type)(sanitize_text(text))


def sanitize_text(text: ColumnLike) -> Column:
    """The text with null as empty and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def blocks(values: pa.Array, sizes: pa.Array, block_size: int) -> Iterator[pa.Array]:
    """Consecutive slices whose sizes add up to about ``block_size``. No value is cut."""
    block_of = lengths_to_bounds(sizes.to_numpy())[:-1] // block_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_of, prepend=-1)), len(values)]
    ):
        yield values[start:end]
    # Workers outlive their tasks, and would otherwise keep the most memory that any block has needed.
    pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into those with about this much ``text``. Each row also counts for itself."""
    gathered, size = [], 0
    for batch in batches:
        for part in blocks(
            batch,
            pc.add(pc.binary_length(batch["text"]), ROW_OVERHEAD_BYTES),
            max(block_bytes // 16, 1),
        ):
            gathered.append(part)
            if (
                size := size + part["text"].nbytes + ROW_OVERHEAD_BYTES * len(part)
            ) >= block_bytes:
                block = pa.concat_batches(gathered)
                gathered = []
                size = 0
                yield block
    if gathered:
        yield pa.concat_batches(gathered)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after another."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the last axis between consecutive bounds. An empty run gives 0."""
    filled = np.diff(bounds) > 0
    partial_sums = np.add.reduceat(values, bounds[:-1][filled], axis=-1)
    sums = np.zeros((*values.shape[:-1], len(filled)), partial_sums.dtype)
    sums[..., filled] = partial_sums
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Unsigned 64-bit hashes that are the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Fold the first axis of unsigned numbers, in order, into 64-bit hashes."""
    hashes = np.zeros(columns.shape[1:], np.uint64)
    for column in columns:
        hashes = (hashes + column) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def rows_as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one value of fixed size."""
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        kind, len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    )


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Give equal rows of a matrix, and only those, equal numbers, counted from 0 in order of appearance."""
    return rows_as_binary(rows).dictionary_encode().indices.to_numpy()


def first_occurrence_mask(numbers: np.ndarray) -> np.ndarray:
    """Mark the first of each number in a result of ``number_rows``."""
    return np.diff(np.maximum.accumulate(numbers), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """The words of some texts. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split at runs of the characters 9 to 13 and the space."""
        pieces = pc.ascii_split_whitespace(texts)
        return cls.among(pieces, pc.binary_length(pieces.flatten()).to_numpy() > 0)

    @classmethod
    def among(cls, pieces: pa.ListArray, is_word: np.ndarray) -> Words:
        """Number those pieces of each text that count as words."""
        numbered = pieces.flatten().filter(is_word).dictionary_encode()
        bounds = lengths_to_bounds(is_word)[
            lengths_to_bounds(pieces.value_lengths().to_numpy())
        ]
        return cls(numbered.indices.to_numpy(), bounds, numbered.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def total(self, per_entry: pa.Array) -> np.ndarray:
        """Sum a number that is given for each vocabulary entry over the words of each text."""
        return segment_sums(np.asarray(per_entry, np.int64)[self.ids], self.bounds)

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Each text's different words, and how often each occurs there."""
        width = max(len(self.vocabulary), 1)
        keys, occurrences = np.unique(
            self.owners.astype(np.int64) * width + self.ids, return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(self.bounds)) * width)
        return Words(keys % width, bounds, self.vocabulary), occurrences

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``width`` words as a row of word ids, and the position of its first word.

        A shorter text that has words gives one row, filled up with -1.
        """
        per_text = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        starts = concat_ranges(self.bounds[:-1], per_text)
        padded = np.concatenate([self.ids, np.full(width, -1, self.ids.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        short = np.flatnonzero((self.counts > 0) & (self.counts < width))
        only = lengths_to_bounds(per_text)[short]
        rows[only] = np.where(
            np.arange(width) < self.counts[short, None], rows[only], -1
        )
        return rows, starts

    def spell(self, per_entry: pa.ListArray) -> pa.ListArray:
        """Replace each word by the list given for its vocabulary entry, and join the lists of each text."""
        per_word = per_entry.take(self.ids)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self.bounds), per_word.values
        )
