"""Bloom filter and partitioning helpers that reduce the number and size of shuffles on large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name, sum_or_zero
from stayrank.session import task_count
from stayrank.sources.scratch import materialize

PART, MAY_MATCH = "_part", "_may_match"

# A task can sort this many rows of a few hundred bytes in memory. Buckets are smaller, to balance load across tasks.
ROWS_PER_TASK = 500_000
ROWS_PER_PART = 200_000

BLOOM_FILTER_WORDS = 1 << 20


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``MAY_MATCH``, true for rows whose keys may be in ``build_df``, without shuffling ``df``.

    Uses a fixed-size Bloom filter. There are no false negatives, but the false positive rate grows as it fills up.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), BLOOM_FILTER_WORDS)
    one = F.lit(1).cast("long")
    offsets = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, offset) for offset in offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *df.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(MAY_MATCH)
    )


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``build_df``, to shrink the shuffle of a later exact match."""
    return flag_bloom_matches(df, build_df, keys).filter(MAY_MATCH).drop(MAY_MATCH)


def repartition_and_cache(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and cache, so later steps on those keys avoid a shuffle. The caller must unpersist."""
    cached = df.repartition(n_partitions, *keys).persist()
    # Spark only knows a cached table's partitioning once it has been materialized.
    cached.count()
    return cached


@dataclass(frozen=True)
class PartitionLayout:
    """Co-locates each group, such as a city, in a bucket of bounded size. Large groups are salted across buckets.

    Adjacent rows stay adjacent when shuffled by bucket, so their shared column values compress very well.
    The layout only affects performance.
    """

    group: Sequence[str]
    sizes: DataFrame
    part_rows: int
    tasks: int

    @classmethod
    def of(
        cls,
        sizes: DataFrame,
        group_keys: Sequence[str],
        lookup_df: DataFrame | None = None,
    ) -> PartitionLayout:
        """Plan a layout from the estimated ``count`` per group in ``sizes``, optionally for a join with ``lookup_df``.

        A group's lookup rows are replicated to each of its buckets. A group is only split into buckets at least as
        large as that replica, so the replicated rows never outnumber its input rows.
        """
        group_hash = F.xxhash64(*group_keys).alias("_group")
        counts = [sizes.select(group_hash, "count", F.lit(0).alias("copied"))]
        if lookup_df is not None:
            counts.append(lookup_df.select(group_hash, F.lit(1).alias("copied")))
        sums = (sum_or_zero(name).alias(name) for name in ("count", "copied"))
        group_sizes = materialize(union_by_name(counts).groupBy("_group").agg(*sums))
        total_rows = group_sizes.agg(
            sum_or_zero(F.col("count") + F.col("copied"))
        ).first()[0]
        n_tasks = task_count(sizes.sparkSession, total_rows, ROWS_PER_TASK)
        return cls(
            group_keys,
            group_sizes,
            min(ROWS_PER_PART, math.ceil((total_rows + 1) / n_tasks)),
            n_tasks,
        )

    def deal(self, df: DataFrame, salt_keys: Sequence[str]) -> DataFrame:
        """Repartition by a new bucket column, ``PART``. Rows with the same group and ``salt_keys`` share a bucket."""
        return self._placed(df, salt_keys).repartition(self.tasks, PART)

    def look_up(
        self, partitioned_df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Left join the output of ``deal``, without reshuffling it, to a table with one row per group and join key."""
        keys = [*self.group, join_key]
        values = F.struct(*lookup_df.drop(*keys).columns).alias("_values")
        replicated = self._placed(
            lookup_df.dropna(subset=keys).select(*keys, values), None
        )
        unioned = union_by_name(
            [partitioned_df, replicated.repartition(self.tasks, PART)]
        )
        # Sort on a hash first so that the full keys rarely need to be compared.
        unioned = unioned.withColumns(
            {"_hash": F.xxhash64(PART, *keys), "_asks": F.isnull("_values")}
        )
        lookup_first_window = Window.partitionBy("_hash", PART, *keys).orderBy("_asks")
        matched_values = F.first("_values").over(
            lookup_first_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            unioned.withColumn("_values", matched_values)
            .filter("_asks")
            .select(*partitioned_df.columns, "_values.*")
        )

    def _placed(self, df: DataFrame, salt_keys: Sequence[str] | None) -> DataFrame:
        """Assign each row to one of its group's buckets. Without ``salt_keys``, replicate it to all of them."""
        required_salts = F.floor(
            F.col("count") / F.greatest("copied", F.lit(self.part_rows))
        ).alias("_pieces")
        large_groups = self.sizes.select("_group", required_salts).filter(
            F.col("_pieces") > 1
        )
        joined = df.withColumn("_group", F.xxhash64(*self.group)).join(
            F.broadcast(large_groups), "_group", "left"
        )
        n_salts = F.coalesce("_pieces", F.lit(1))
        salt = (
            F.pmod(F.xxhash64(*salt_keys), n_salts)
            if salt_keys
            else F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return joined.withColumn("_piece", salt).select(
            F.xxhash64("_group", "_piece").alias(PART), *df.columns
        )
