"""General-purpose Column and DataFrame helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# Fingerprints are persisted, so their JSON must keep microseconds and be independent of session settings.
CANONICAL_JSON = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` by binary search in an ascending array of up to ``max_size`` elements."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(max_size.bit_length()))]),
        F.lit(0),
        advance,
    )


def is_non_empty(text: ColumnLike) -> Column:
    """Return a filter condition that excludes null and empty strings, such as missing identifiers."""
    return as_column(text) != ""


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters only, so locale-specific case rules cannot make distinct strings collide."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def equals_ignoring_case(text: ColumnLike, expected: str) -> Column:
    """Return whether ``text`` equals ``expected``, ignoring ASCII case. Null input gives null."""
    return as_column(text).rlike(rf"(?i)\A{re.escape(expected)}\z")


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(
        as_column(denominator) > 0, as_column(numerator) / as_column(denominator)
    )


def sum_or_zero(value: ColumnLike) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def fingerprint(*columns: ColumnLike) -> Column:
    """Hash the columns with SHA-256 truncated to 128 bits, to avoid shuffling wide values.

    Unlike Spark's built-in hashes, this distinguishes which field is null, and a null struct from a struct of nulls.
    """
    return F.unhex(
        F.substring(F.sha2(F.to_json(F.struct(*columns), CANONICAL_JSON), 256), 1, 32)
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build an equi-join condition in which null keys match, as they do in a ``groupBy``."""
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
