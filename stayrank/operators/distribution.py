"""Exact per-group statistics and percentiles, computed without holding a group in memory.

Spark's ``percentile`` keeps all of a group's distinct values in one aggregation buffer. This module builds a
histogram first and uses cumulative counts to find the values at the requested positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import safe_divide
from stayrank.operators.skew import KeyStrategy, apply_per_key
from stayrank.operators.windows import so_far, whole
from stayrank.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float] = QUARTILES,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, the sample ``std``, ``min``, the named percentiles and ``max`` for each group.

    Null and NaN values are ignored, but their group is retained. Percentiles use linear interpolation. Each
    expression in ``totals`` is summed over all of the group's rows in the same pass.
    """
    if not all(0 <= quantile <= 1 for quantile in percentiles.values()):
        raise ValueError("percentiles must lie between 0 and 1")
    totals = totals or {}
    numeric_value = F.nanvl(F.col(value_col).cast("double"), F.lit(None))
    histogram = df.withColumn("_x", numeric_value).groupBy(*group_cols, "_x")
    histogram = histogram.agg(
        F.count("_x").alias("_count"), *(F.sum(c).alias(n) for n, c in totals.items())
    )
    x = F.col("_x")
    count = F.col("_count")
    n = F.col("_n")

    def compute_statistics(strategy: KeyStrategy, bins: DataFrame) -> DataFrame:
        cumulative = strategy.ordered(bins, group_cols, ["_x"]).measure(
            _through=so_far(F.sum, count),
            _n=whole(F.sum, count),
            _sum=whole(F.sum, x * count),
        )
        mean = safe_divide("_sum", n)
        sum_squares = F.when(F.min(x) == F.max(x), 0.0).otherwise(
            F.sum(count * (x - mean) * (x - mean))
        )
        return cumulative.rows.groupBy(*group_cols).agg(
            F.sum(count).alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(safe_divide(sum_squares, F.sum(count) - 1)).alias("std"),
            F.min(x).alias("min"),
            *(
                _interpolate_value_at(quantile * (n - 1)).alias(name)
                for name, quantile in percentiles.items()
            ),
            F.max(x).alias("max"),
            *(F.sum(name).alias(name) for name in totals),
        )

    return apply_per_key(group_cols, compute_statistics, materialize(histogram))


def with_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Add group percentiles to each row. Intended for finite or null values, with each group already in one partition."""
    group_window = Window.partitionBy(*group_cols)
    row_index = (
        F.row_number().over(group_window.orderBy(F.asc_nulls_last(value_col))) - 1
    )
    ranked = df.withColumns(
        {"_place": row_index, "_n": F.count(value_col).over(group_window)}
    )
    percentile_cols = {}
    for name, quantile in percentiles.items():
        position = quantile * (F.col("_n") - 1)
        lower, upper = (
            F.max(F.when(F.col("_place") == round_fn(position), F.col(value_col))).over(
                group_window
            )
            for round_fn in (F.floor, F.ceil)
        )
        percentile_cols[name] = lower + (upper - lower) * (position - F.floor(position))
    return ranked.withColumns(percentile_cols).drop("_place", "_n")


def _interpolate_value_at(position: Column) -> Column:
    """Aggregate a group's bins to interpolate the value at a fractional, zero-based position in sorted order."""
    first_position = F.col("_through") - F.col("_count")
    lower = F.max(F.when(first_position <= F.floor(position), F.col("_x")))
    upper = F.max(F.when(first_position <= F.ceil(position), F.col("_x")))
    fraction = F.max(position - F.floor(position))
    return F.when(upper == lower, lower).otherwise(lower + (upper - lower) * fraction)
