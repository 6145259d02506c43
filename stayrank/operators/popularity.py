"""Popularity scores from 0 to 1 per group: log-transform counts, cap upper outliers and divide by the cap.

Without the cap, one very popular hotel would push the other scores in its city toward 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import sum_or_zero
from stayrank.functions.revenue import is_confirmed, nights_if
from stayrank.operators.distribution import describe_by_group, with_percentiles
from stayrank.operators.skew import join_summary

# Tukey's upper fence is this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 1.5


def count_confirmed_stays(bookings: DataFrame) -> DataFrame:
    """Sum confirmed room nights per booked hotel, using the stay count export's columns."""
    return (
        bookings.dropna(subset=["voyagercityid", "voyagerhotelid"])
        .groupBy("voyagercityid", "voyagerhotelid")
        .agg(sum_or_zero(nights_if(is_confirmed())).alias("confirmedbookings"))
        .select(
            F.col("voyagercityid").cast("string"),
            F.col("voyagerhotelid").cast("string").alias("hotel"),
            "confirmedbookings",
        )
    )


def log_scale_counts(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``<value_col>_log2 = log2(count + 1)``, which is null for null, NaN or negative counts."""
    count = F.col(value_col).cast("double")
    return df.withColumn(
        f"{value_col}_log2", F.when((count >= 0) & ~F.isnan(count), F.log2(count + 1))
    )


def iqr_upper_fence(
    df: DataFrame,
    group_col: str,
    value_col: str,
    k: float = IQR_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute the count ``n``, quartiles ``q1`` and ``q3``, and outlier ``cap`` for each non-null group.

    The cap is the lesser of the upper fence and the group maximum. If ``accuracy`` is set, the quartiles are
    approximated in a single pass with a rank error of ``n / accuracy``.
    """
    if not k >= 0:
        raise ValueError("the fence width must not be negative")
    df = df.filter(F.col(group_col).isNotNull())
    if accuracy is None:
        summary = describe_by_group(
            df, [group_col], value_col, {"q1": 0.25, "q3": 0.75}
        )
    else:
        value = F.nanvl(F.col(value_col).cast("double"), F.lit(None))
        quartiles = F.percentile_approx(value, [0.25, 0.75], accuracy)
        summary = df.groupBy(group_col).agg(
            F.count(value).alias("n"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
            F.max(value).alias("max"),
        )
    upper_fence = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    return summary.select(
        group_col, "n", "q1", "q3", F.least(upper_fence, "max").alias("cap")
    )


def cap_upper_outliers(
    df: DataFrame,
    group_col: str,
    value_col: str,
    k: float = IQR_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Clip values to their group's cap, and add ``q1``, ``q3`` and ``cap``.

    Rows with a null group key have no cap and are dropped.
    """
    fences = iqr_upper_fence(df, group_col, value_col, k, accuracy).drop("n")
    capped = F.when(F.col(value_col) > F.col("cap"), F.col("cap")).otherwise(
        F.col(value_col)
    )
    joined = join_summary(df.dropna(subset=group_col), fences, [group_col])
    return joined.select(*df.columns, "q1", "q3", "cap").withColumn(value_col, capped)


def count_capped(
    df: DataFrame, group_col: str, value_col: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's fence statistics and ``n_capped``, the count above the cap, ignoring rounding error."""
    exceeds_cap = F.col(value_col) - F.col("cap") > 1e-9
    fences = iqr_upper_fence(df, group_col, value_col, k)
    joined = join_summary(
        df.select(group_col, value_col).dropna(subset=group_col), fences, [group_col]
    )
    return joined.groupBy(*fences.columns).agg(
        F.count_if(exceeds_cap).alias("n_capped")
    )


def normalize_popularity(
    df: DataFrame,
    group_col: str,
    value_col: str,
    k: float = IQR_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Add the capped ``<value_col>_log2``, the score ``<value_col>_norm``, and the group's ``q1``, ``q3`` and ``cap``.

    The score is null if the cap is 0, which happens when nearly all counts in the group are 0.
    """
    capped = cap_upper_outliers(
        log_scale_counts(df, value_col), group_col, f"{value_col}_log2", k, accuracy
    )
    return capped.withColumn(
        f"{value_col}_norm", F.try_divide(f"{value_col}_log2", "cap")
    )


def normalize_within_partition(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``<value_col>_norm`` as in ``normalize_popularity``, for input already partitioned by group."""
    log_col = f"{value_col}_log2"
    stats_df = with_percentiles(
        log_scale_counts(df, value_col),
        group_cols,
        log_col,
        {"q1": 0.25, "q3": 0.75, "max": 1.0},
    )
    cap = F.least(F.col("q3") + IQR_MULTIPLIER * (F.col("q3") - F.col("q1")), "max")
    capped = F.when(F.col(log_col) > cap, cap).otherwise(F.col(log_col))
    return stats_df.select(
        *df.columns, F.try_divide(capped, cap).alias(f"{value_col}_norm")
    )


def stay_count_popularity(stay_counts: DataFrame) -> DataFrame:
    """Compute ``popularity`` per ``vcid`` and ``vhid`` from stay counts, keeping the maximum for duplicates."""
    hotels = stay_counts.select(
        _id_or_null("voyagercityid").alias("vcid"),
        _id_or_null("hotel").alias("vhid"),
        "confirmedbookings",
    )
    scored = normalize_popularity(hotels, "vcid", "confirmedbookings").filter(
        F.col("vhid").isNotNull()
    )
    return scored.groupBy("vcid", "vhid").agg(
        F.max("confirmedbookings_norm").alias("popularity")
    )


def _id_or_null(col_name: str) -> Column:
    """Convert empty ids to null, matching how the table is read from CSV."""
    return F.nullif(F.col(col_name), F.lit(""))
