"""Ranking and top-k selection within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike
from stayrank.operators.skew import KeyStrategy, apply_per_key
from stayrank.operators.windows import earlier, so_far, whole
from stayrank.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based row number, ``place``.

    Spark applies the limit in each map task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], score: Column, tie_break_col: str
) -> DataFrame:
    """Add ``place``, the 1-based row number per group, by descending score and then ascending ``tie_break_col``."""

    def add_row_number(strategy: KeyStrategy, subset_df: DataFrame) -> DataFrame:
        groups = strategy.ordered(
            subset_df.withColumn("_behind", -score),
            group_cols,
            ["_behind", tie_break_col],
        )
        with_counts = groups.measure(_ahead=earlier(F.sum, F.lit(1))).rows
        return with_counts.select(
            *subset_df.columns, (F.coalesce("_ahead", F.lit(0)) + 1).alias("place")
        )

    return apply_per_key(group_cols, add_row_number, df)


def number_in_order(
    df: DataFrame, order_cols: Sequence[ColumnLike], id_col: str
) -> DataFrame:
    """Assign consecutive 0-based ids to a materialized DataFrame in sort order. Tied rows get distinct ids.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the preceding partitions.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id], n_preceding = n_preceding - min_id, n_preceding + n_rows
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_range")]
    return indexed.withColumn(id_col, F.col(id_col) + offset).drop("_range")


def rank_by_scores(
    df: DataFrame, group_cols: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add one rank column per score: 1 plus the number of rows in the group with a higher score."""

    def add_ranks(strategy: KeyStrategy, subset_df: DataFrame) -> DataFrame:
        for name, score in scores.items():
            groups = strategy.ordered(
                subset_df.withColumn("_score", score), group_cols, ["_score"]
            )
            with_counts = groups.measure(
                _all=whole(F.sum, F.lit(1)), _not_higher=so_far(F.sum, F.lit(1))
            ).rows
            rank = (F.col("_all") - F.col("_not_higher") + 1).cast("int")
            subset_df = with_counts.select(*subset_df.columns, rank.alias(name))
        return subset_df

    return apply_per_key(group_cols, add_ranks, df)
