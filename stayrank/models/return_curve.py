"""Fit a recency decay curve to the rate at which visitors return to a hotel."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import is_non_empty, safe_divide
from stayrank.sources.scratch import materialize


def fit_decay_anchors(views: DataFrame, as_of: date, max_age: int) -> DataFrame:
    """Fit a non-increasing return rate and its normalized ``weight`` for each age up to ``max_age`` days.

    The (``age_days``, ``weight``) pairs are anchors for a piecewise curve. A visit counts at an age only if
    that day is before ``as_of``, so right-censoring at the end of the log is not mistaken for lost interest.
    """
    # The set of dates per visitor and hotel is bounded by the number of calendar days in the log.
    histories = (
        views.filter(is_non_empty("trackingId"))
        .dropna(subset=["vhid", "detailTime"])
        .groupBy("trackingId", "vhid")
        .agg(F.collect_set(F.col("detailTime").cast("date")).alias("dates"))
    )
    ages = F.explode(F.sequence(F.lit(1), F.lit(max_age)))
    return_date = F.date_add("visited", "age_days")
    counts = materialize(
        histories.withColumn("visited", F.explode("dates"))
        .withColumn("age_days", ages)
        .filter(return_date < as_of)
        .groupBy("age_days")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.array_contains("dates", return_date)).alias("n_returns"),
        )
    )
    rates = counts.withColumns(
        {
            "rate": safe_divide("n_returns", "n_cases"),
            "age": F.col("age_days").cast("double"),
        }
    )
    if counts.isEmpty():
        fitted = rates.withColumn("fitted_rate", F.col("rate"))
    else:
        regressor = IsotonicRegression(
            featuresCol="age",
            labelCol="rate",
            weightCol="n_cases",
            predictionCol="fitted_rate",
            isotonic=False,
        )
        fitted = regressor.fit(rates).transform(rates)
    max_rate = fitted.agg(F.max("fitted_rate")).scalar()
    return fitted.select(
        *counts.columns,
        "fitted_rate",
        safe_divide("fitted_rate", max_rate).alias("weight"),
    )
