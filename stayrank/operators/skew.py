"""Skew-aware per-key processing for data in which one key, such as a crawler, accounts for many of the rows.

``apply_per_key`` detects hot keys and runs the same computation with two strategies. Regular keys are shuffled once,
by key, and subsequent windows and aggregations reuse that partitioning. Hot keys stay spread across partitions:
their duplicate rows are pre-aggregated into counts, their windows are sliced, and their joins are broadcast joins.
Hot key detection affects only performance: each row is processed by one strategy, and both give exact results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.operators.windows import OrderedGroups, SlicedGroups
from stayrank.session import shuffle_partitions, task_count
from stayrank.sources.scratch import materialize

# A key with fewer rows than this is cheap to process in one task, regardless of its share of the data.
HOT_KEY_ROWS_SETTING = "spark.stayrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A hot key must also have at least half the rows of an average shuffle partition, which bounds the hot key count.
MAX_HOT_KEYS_PER_PARTITION = 2

# Expected number of sampled rows for a key at the hot key row threshold. Determines the sampling fraction.
SIGHTINGS_AT_THRESHOLD = 100

# Row limit for broadcasting narrow tables (a few numbers or short keys per row), roughly tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

COPIES, COPY = "_copies", "_copy"
COPIES_PER_CHUNK = 10_000


class KeyStrategy:
    """Execution strategy for regular keys, whose rows are already co-located in one partition."""

    def ordered(
        self, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Prepare rows for window aggregations. ``keys`` should include the partition key."""
        return OrderedGroups(rows, keys, order_cols)

    def join(
        self,
        rows: DataFrame,
        summary: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join rows with a summary that has at most one row per partition key."""
        return rows.join(summary, list(keys), how)

    def collapse(self, rows: DataFrame) -> DataFrame:
        """Add ``COPIES``, the number of identical input rows that each output row represents."""
        return rows.withColumn(COPIES, F.lit(1).cast("long"))

    def expand(self, rows: DataFrame) -> DataFrame:
        """Reverse ``collapse``, adding each duplicate's 1-based index as ``COPY``."""
        return rows.withColumnRenamed(COPIES, COPY)

    def list_of(self, value: Column) -> Column:
        """Collect ``value`` from collapsed rows into an array, with one element per original row."""
        return F.collect_list(value)


class HotKeyStrategy(KeyStrategy):
    """Execution strategy for hot keys, which have too many rows for one task."""

    def ordered(
        self, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        # Recheck for skew: a hot visitor key may still split into small groups, such as one per hotel.
        rows = materialize(rows)
        is_large, _ = _sample_keys(keys, [rows])
        if is_large is None:
            return OrderedGroups(rows, keys, order_cols)
        return SlicedGroups.cut(rows, keys, order_cols, is_large)

    def join(
        self,
        rows: DataFrame,
        summary: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        # Safe to broadcast: the summary has one row per hot key, and the hot key count does not grow with the data.
        return rows.join(F.broadcast(summary), list(keys), how)

    def collapse(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES))

    def expand(self, rows: DataFrame) -> DataFrame:
        chunks = rows.withColumn(
            "_from", F.explode(F.sequence(F.lit(1), COPIES, F.lit(COPIES_PER_CHUNK)))
        )
        copy_indices = F.sequence(
            "_from", F.least(F.col("_from") + (COPIES_PER_CHUNK - 1), COPIES)
        )
        repartitioned = chunks.repartition(shuffle_partitions(rows.sparkSession))
        return repartitioned.withColumn(COPY, F.explode(copy_indices)).drop(
            "_from", COPIES
        )

    def list_of(self, value: Column) -> Column:
        return F.flatten(
            F.collect_list(F.array_repeat(value, F.col(COPIES).cast("int")))
        )


def apply_per_key(
    keys: Sequence[str],
    transform_fn: Callable[..., DataFrame],
    *inputs: DataFrame,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run ``transform_fn(strategy, *inputs)`` on regular and hot keys. It must process each key independently.

    Hot key detection needs an extra scan, so the inputs should be materialized tables or projections of them.
    Put filters on wide columns in ``transform_fn``; Spark still pushes them down to the scan.

    Spark sizes tasks by input bytes. If ``transform_fn`` explodes its rows into many more, set ``rows_per_task``
    to keep tasks small enough to fit in memory.
    """
    spark, partitioning = inputs[0].sparkSession, list(keys)
    is_hot, n_rows = _profile_keys(keys, inputs)
    if rows_per_task and n_rows > rows_per_task * min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        partitioning = [task_count(spark, n_rows, rows_per_task), *keys]
    if is_hot is None:
        return transform_fn(
            KeyStrategy(), *(rows.repartition(*partitioning) for rows in inputs)
        )
    regular_df = transform_fn(
        KeyStrategy(),
        *(rows.filter(~is_hot).repartition(*partitioning) for rows in inputs),
    )
    return regular_df.unionByName(
        transform_fn(HotKeyStrategy(), *(rows.filter(is_hot) for rows in inputs))
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join materialized rows to a summary with one row per key, using a broadcast join for hot keys.

    Spark's built-in skew join optimization does not apply when the other side is an aggregate on the same key.
    """
    return make_summary_join(rows, keys, how)(summary)


def make_summary_join(
    rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_summary`` for loops with a new summary per iteration. Hot keys are detected once."""
    is_hot = find_hot_keys(keys, [rows])

    def join(summary: DataFrame) -> DataFrame:
        if is_hot is None:
            return KeyStrategy().join(rows, summary, keys, how)
        regular_df = KeyStrategy().join(
            rows.filter(~is_hot), summary.filter(~is_hot), keys, how
        )
        return regular_df.unionByName(
            HotKeyStrategy().join(
                rows.filter(is_hot), summary.filter(is_hot), keys, how
            )
        )

    return join


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join materialized DataFrames many-to-many, salting hot keys on both sides to spread them across tasks."""
    is_hot = find_hot_keys(keys, [left, right])
    if is_hot is None:
        return left.join(right, list(keys))
    n_salts = F.when(
        is_hot, 2 * math.isqrt(shuffle_partitions(left.sparkSession))
    ).otherwise(1)

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = rows.withColumn(salt_col, F.pmod(F.hash(*rows.columns), n_salts))
        return salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    salt_cols = ["_left_strip", "_right_strip"]
    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow, materialized DataFrame for broadcast if within the row limit. Larger ones use a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def find_hot_keys(keys: Sequence[str], inputs: Sequence[DataFrame]) -> Column | None:
    """Return a predicate matching keys that would each fill much of a shuffle partition, or None if there are none.

    A composite key can be hot only if its first column is, so usually only that column is read.
    """
    return _profile_keys(keys, inputs)[0]


def _profile_keys(
    keys: Sequence[str], inputs: Sequence[DataFrame]
) -> tuple[Column | None, float]:
    """Return the ``find_hot_keys`` predicate and the row count estimated from the same sample."""
    is_hot, n_rows = _sample_keys(keys[:1], inputs)
    return (
        (is_hot, n_rows)
        if is_hot is None or len(keys) == 1
        else _sample_keys(keys, inputs)
    )


def _sample_keys(
    keys: Sequence[str], inputs: Sequence[DataFrame]
) -> tuple[Column | None, float]:
    spark = inputs[0].sparkSession
    max_hot_keys = MAX_HOT_KEYS_PER_PARTITION * shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_samples = min(SIGHTINGS_AT_THRESHOLD, min_rows)
    hashes = union_by_name(
        rows.select(F.xxhash64(*keys).alias("hash")) for rows in inputs
    )
    # The rollup's grand total row has a null hash and gives the sample size.
    counts = hashes.sample(min_samples / min_rows, seed=0).rollup("hash").count()
    top_keys = dict(
        counts.filter(F.col("count") >= min_samples)
        .orderBy(F.desc("count"), "hash")
        .take(max_hot_keys + 1)
    )
    sample_size = top_keys.pop(None, 0)
    hot_hashes = [
        key_hash
        for key_hash, count in top_keys.items()
        if count * max_hot_keys >= sample_size
    ]
    return (
        F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None
    ), sample_size * min_rows / min_samples
