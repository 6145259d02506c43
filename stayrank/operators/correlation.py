"""Rank correlation within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import safe_divide
from stayrank.operators.skew import KeyStrategy, apply_per_key
from stayrank.operators.windows import onward, so_far
from stayrank.sources.scratch import materialize

# Sums of squared ranks overflow 64 bits at about three million rows. This decimal type keeps the products exact.
_RANK_DECIMAL_TYPE = "decimal(12, 0)"


def spearman_by_group(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute the Spearman ``correlation`` of two columns per group, assigning tied values their average rank.

    Rows with a null or NaN in either column are dropped. The result is null if either column is constant. Duplicate
    value pairs are pre-aggregated before ranking, and large groups are ranked in slices.
    """
    pairs = df.dropna(subset=[x_col, y_col]).groupBy(
        *group_cols, F.col(x_col).alias("_x"), F.col(y_col).alias("_y")
    )

    def compute_correlation(strategy: KeyStrategy, pair_counts: DataFrame) -> DataFrame:
        for name in ("_x", "_y"):
            groups = strategy.ordered(pair_counts, group_cols, [name])
            cumulative = groups.measure(
                _up_to=so_far(F.sum, "_count"), _from=onward(F.sum, "_count")
            ).rows
            # The difference is twice the value's centred average rank, which is always an integer.
            pair_counts = cumulative.withColumn(
                name, F.col("_up_to") - F.col("_from")
            ).drop("_up_to", "_from")
        count, x_rank, y_rank = (
            F.col(name).cast(_RANK_DECIMAL_TYPE) for name in ("_count", "_x", "_y")
        )
        sum_xy, *sum_squares = (
            F.sum(count * a * b).cast("double")
            for a, b in ((x_rank, y_rank), (x_rank, x_rank), (y_rank, y_rank))
        )
        return pair_counts.groupBy(*group_cols).agg(
            safe_divide(sum_xy, F.sqrt(sum_squares[0] * sum_squares[1])).alias(
                "correlation"
            )
        )

    return apply_per_key(
        group_cols,
        compute_correlation,
        materialize(pairs.agg(F.count("*").alias("_count"))),
    )
