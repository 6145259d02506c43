"""Structural text statistics for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayrank.llm.words import Words, map_texts, factorize_rows, segment_sums
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5


def add_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the following counts over each full text, replacing any existing columns with the same names.

    - ``n_words``: runs of characters other than ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters matching ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs at least twice, including its first occurrence.

    All counts are 0 for a null or empty text. Rows are processed independently, so duplicate rows are preserved and an
    empty table stays empty.
    """
    counts = map_texts(
        _compute_statistics_struct,
        text_col,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    return docs.withColumns({name: counts[name] for name in STATISTICS})


def compute_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a block of texts that has already been split into words."""
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    return pa.record_batch(
        compute_statistics(texts, Words.split(texts))
    ).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    raw_lines = pc.split_pattern(texts, "\n")
    lines = Words.among(
        raw_lines,
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten())).to_numpy() > 0,
    )
    return lines.counts - lines.distinct()[0].counts


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles, starts = words.shingles(REPEAT_WORDS)
    shingle_ids = factorize_rows(np.column_stack([words.owners[starts], shingles]))
    repeated_starts = starts[np.bincount(shingle_ids)[shingle_ids] > 1]
    covered = np.zeros(len(words.ids), np.int64)
    for offset in range(REPEAT_WORDS):
        covered[repeated_starts + offset] = 1
    return segment_sums(covered, words.bounds)
