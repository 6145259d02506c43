"""Document fingerprinting with bottom-k sketches, using only built-in expressions.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles (Broder, 1997). The k
smallest hashes of a union always appear in the input sketches, so merging is exact. The merged sketch is a uniform
sample of the union, which gives Jaccard similarity and containment estimates. The spacing of the hashes estimates
the distinct shingle count (Beyer et al., 2007). All estimates are exact for sketches with fewer than k hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike, as_column, let

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 2_048

# Hashes are non-negative, so their hex encoding preserves sort order.
HASH_BITS = 60
HEX_DIGITS = HASH_BITS // 4


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", k: int = SKETCH_SIZE
) -> DataFrame:
    """Add the ``sketch`` of each full text, its hex-encoded ``fingerprint`` and ``estimated_shingles``.

    Case and whitespace are normalised, and a text with fewer than five words is a single shingle. Null or blank text
    produces an empty sketch and fingerprint. Results are deterministic, duplicate rows are preserved, and empty
    input produces empty output. Existing columns with the output names are replaced.
    """
    sketched = docs.withColumn("sketch", sketch(text_col, k))
    return sketched.withColumns(
        {
            "fingerprint": to_hex("sketch"),
            "estimated_shingles": estimate_distinct_shingles("sketch", k),
        }
    )


def sketch(
    text: ColumnLike, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch in chunks, so that only one chunk's hashes are held in memory at a time."""

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - HASH_BITS)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + SHINGLES_PER_PART - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(SHINGLES_PER_PART))
        empty = F.array().cast("array<long>")
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return let(
        F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), ""), sketch_words
    )


def merge(left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per key, for example across a book's chapters or a host's pages.

    Each task emits at most k hashes per key, so a key can have any number of rows.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard(
    left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty texts have similarity 1."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            n_shared, _count_comparable(F.array_union(left, right), left, right, k)
        ),
        F.lit(1.0),
    )


def estimate_containment(
    query: ColumnLike, reference: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``.

    Return 1 for an empty query, and null if the reference is so much larger that all query hashes exceed its cutoff.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_comparable(query, query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about 1 / sqrt(k)."""
    return F.coalesce(
        F.try_divide(F.lit((k - 1) * 2.0**HASH_BITS), F.get(hashes, k - 1)),
        F.size(hashes),
    )


def to_hex(hashes: ColumnLike) -> Column:
    """Encode a sketch as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")), ""
        )
    )


def from_hex(fingerprint: ColumnLike) -> Column:
    """Decode a fingerprint produced by ``to_hex`` back into a sketch."""
    values = F.regexp_extract_all(fingerprint, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(values, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _count_comparable(
    hashes: ColumnLike, left: ColumnLike, right: ColumnLike, k: int
) -> Column:
    """Count the hashes at or below the lower of the two sketches' cutoffs, the range where both are complete."""
    cutoff = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**HASH_BITS))
    return let(
        cutoff,
        lambda limit: F.size(F.filter(as_column(hashes), lambda value: value <= limit)),
    )
