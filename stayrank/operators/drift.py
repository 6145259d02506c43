"""Measure the drift of numeric signals from a baseline using the exact Kolmogorov-Smirnov distance.

A period's empirical CDF is constant between its own values, while the baseline's can only increase. The maximum
difference therefore occurs at or just below one of those values, so the baseline is sorted once, not once per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import safe_divide
from stayrank.operators.recency import SCORE_DECIMALS
from stayrank.operators.skew import KeyStrategy, apply_per_key
from stayrank.operators.windows import earlier, so_far, whole
from stayrank.sources.scratch import materialize


def signal_drift(
    df: DataFrame,
    period_col: str,
    signal_cols: Sequence[str],
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Compute ``n_rows``, ``missing_share``, ``base_missing_share`` and ``distance`` per period and ``signal``.

    Rows with a null period form the baseline. Null and NaN values count as missing, and the rest are rounded to
    ``decimals`` places. ``distance`` ranges from 0 to 1, and is null if the period or the baseline has no values.

    Values are pre-aggregated into counts before sorting, and high-cardinality signals are split into slices.
    """
    numeric_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in signal_cols
    ]
    raw_values = df.select(period_col, *numeric_cols).unpivot(
        period_col, list(signal_cols), "signal", "value"
    )
    raw_values = raw_values.groupBy("signal", period_col, "value").count()
    # Rounding is slow, so apply it once per distinct value.
    histogram = raw_values.groupBy(
        "signal", period_col, F.round("value", decimals).alias("value")
    )
    histogram = histogram.agg(F.sum("count").alias("count")).withColumn(
        "is_base", F.isnull(period_col)
    )

    def compare_to_baseline(strategy: KeyStrategy, bins: DataFrame) -> DataFrame:
        non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
        is_base = F.col("is_base")
        # Baseline bins sort last among equal values, so those preceding a period's bin have strictly smaller values.
        with_baseline = strategy.ordered(
            bins, ["signal"], ["value", "is_base"]
        ).measure(
            base_below=earlier(F.sum, F.when(is_base, non_null_count)),
            base_through=so_far(F.sum, F.when(is_base, non_null_count)),
            base_known=whole(F.sum, F.when(is_base, non_null_count)),
            base_rows=whole(F.sum, F.when(is_base, F.col("count"))),
        )
        cumulative = with_baseline.within(period_col).measure(
            through=so_far(F.sum, non_null_count), known=whole(F.sum, non_null_count)
        )
        cdf_difference = F.greatest(
            _abs_share_difference(F.col("through"), "base_through"),
            _abs_share_difference(F.col("through") - non_null_count, "base_below"),
        )
        return (
            cumulative.rows.filter(~is_base)
            .groupBy(period_col, "signal")
            .agg(
                F.sum("count").alias("n_rows"),
                (F.sum(F.col("count") - non_null_count) / F.sum("count")).alias(
                    "missing_share"
                ),
                F.max(
                    safe_divide(F.col("base_rows") - F.col("base_known"), "base_rows")
                ).alias("base_missing_share"),
                F.max(cdf_difference).alias("distance"),
            )
        )

    return apply_per_key(["signal"], compare_to_baseline, materialize(histogram))


def _abs_share_difference(period_count: Column, base_count_col: str) -> Column:
    return F.abs(
        safe_divide(period_count, "known")
        - safe_divide(F.coalesce(base_count_col, F.lit(0)), "base_known")
    )
