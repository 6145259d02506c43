"""Point-in-time ranking signals, computed as of each search to prevent data leakage in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import safe_divide, union_by_name, sum_or_zero
from stayrank.functions.decay import (
    CURRENT_CURVE,
    SHORT_CURVE,
    FixedDecay,
    PiecewiseDecay,
)
from stayrank.operators.interest import INTEREST_SIGNALS, VisitorInterest
from stayrank.operators.locality import (
    PART,
    ROWS_PER_PART,
    ROWS_PER_TASK,
    PartitionLayout,
)
from stayrank.operators.outcomes import label_impressions
from stayrank.operators.popularity import normalize_within_partition
from stayrank.operators.signals import HOTEL_KEY
from stayrank.operators.skew import MAX_BROADCAST_ROWS, join_summary
from stayrank.session import task_count
from stayrank.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

HOTEL_SIGNALS = ("recent_popularity", "margin_per_night", "cancel_rate")
SIGNALS = (*HOTEL_SIGNALS, *INTEREST_SIGNALS)

# Dates whose weight ratio exceeds exp(MAX_EXPONENT), centuries apart at the usual rate, get separate running sums.
MAX_EXPONENT = 300

# Used to size tasks from the page count without reading the ``ranks`` arrays.
TYPICAL_PAGE_LENGTH = 15


def signals_at_search_time(
    searches: DataFrame,
    views: DataFrame,
    economics: DataFrame,
    stay_curve: FixedDecay = CURRENT_CURVE,
    view_curve: PiecewiseDecay = SHORT_CURVE,
) -> DataFrame:
    """Return the output of ``label_impressions`` with the five ``SIGNALS``, which are null if ``searchTime`` is null.

    Takes the flattened logs and bookings with their revenue measures. Hotel signals only use bookings made before
    the search date. ``n_earlier_views`` counts the distinct timestamps, strictly before the search, at which the
    visitor viewed the hotel's page, and ``visitor_interest`` weights those views by age.
    """
    search_date = F.col("searchTime").cast("date")
    page_counts = materialize(
        searches.groupBy("vcid", search_date.alias("as_of")).count()
    )
    history = materialize(
        hotel_signal_history(economics, page_counts, stay_curve), HIGH_COMPRESSION_CODEC
    )
    sizes = page_counts.withColumn("count", F.col("count") * TYPICAL_PAGE_LENGTH)
    layout = (
        PartitionLayout.of(sizes, ["vcid", "as_of"], history)
        if history.count() > MAX_BROADCAST_ROWS
        else None
    )
    impressions = label_impressions(
        searches, views, economics, interest=VisitorInterest(view_curve), layout=layout
    )
    with_date = impressions.withColumn("as_of", search_date)
    if layout:
        joined = layout.look_up(with_date, history, "vhid")
    else:
        joined = with_date.join(F.broadcast(history), [*HOTEL_KEY, "as_of"], "left")
    signal_cols = [
        F.when(F.col("searchTime").isNotNull(), F.col(name)).alias(name)
        for name in SIGNALS
    ]
    return joined.select(*impressions.drop(PART, *SIGNALS).columns, *signal_cols)


def hotel_signal_history(
    economics: DataFrame, dates: DataFrame, curve: FixedDecay = CURRENT_CURVE
) -> DataFrame:
    """Compute ``HOTEL_SIGNALS`` per ``vcid`` and ``as_of`` in ``dates`` for every hotel booked there before that date.

    Popularity is normalized by the city's exact quartile cap on that date. Bookings are scanned once into running
    sums, so cost scales with the output size rather than bookings * dates. Null and duplicate dates are ignored.
    """
    dates = materialize(dates.select("vcid", "as_of").dropna().distinct())
    totals = (
        _running_totals(economics, dates, curve, *date_range)
        for date_range in _split_date_ranges(dates, curve)
    )
    return union_by_name(
        normalize_within_partition(df, [PART, "vcid", "as_of"], "decayed_nights")
        for df in totals
    ).select(
        *HOTEL_KEY,
        "as_of",
        F.col("decayed_nights_norm").alias("recent_popularity"),
        safe_divide("margin", "confirmed_nights").alias("margin_per_night"),
        safe_divide(
            "cancelled_nights", F.col("confirmed_nights") + F.col("cancelled_nights")
        ).alias("cancel_rate"),
    )


def _split_date_ranges(dates: DataFrame, curve: FixedDecay) -> list[list[Column]]:
    """Return inclusive date ranges within which decay weights cannot overflow. There is almost always just one."""
    day = F.unix_date("as_of")
    ranges = (
        dates.groupBy(F.floor(day * (curve.rate / MAX_EXPONENT)))
        .agg(F.min(day), F.max(day))
        .collect()
    )
    return [
        [F.date_from_unix_date(F.lit(bound)) for bound in bounds]
        for _, *bounds in ranges or [(0, 0, 0)]
    ]


def _running_totals(
    economics: DataFrame,
    dates: DataFrame,
    curve: FixedDecay,
    start: Column,
    end: Column,
) -> DataFrame:
    """Compute each hotel's running totals on its city's dates from ``start`` to ``end``.

    Stays are weighted as of ``start``. Since decay is exponential, one factor rescales their sum to any other date.
    Each hotel's window partition has at most one row per date, regardless of its number of bookings.
    """
    measures = ("confirmed_nights", "cancelled_nights", "margin")
    booked_on = F.col("bookingTime").cast("date")
    weighted = F.when(
        F.col("confirmed_nights") > 0,
        F.col("confirmed_nights") * curve(F.datediff(start, booked_on)),
    )
    effective_date = F.greatest(F.date_add(booked_on, 1), start)
    daily_deltas = materialize(
        economics.filter(F.col("bookingTime") < end.cast("timestamp_ntz"))
        .dropna(subset=list(HOTEL_KEY))
        .groupBy(*HOTEL_KEY, effective_date.alias("as_of"))
        .agg(
            F.sum(weighted).alias("decayed_nights"),
            *(sum_or_zero(name).alias(name) for name in measures),
        )
    )
    hotel_window = Window.partitionBy(*HOTEL_KEY).orderBy("as_of")
    running_totals = daily_deltas.select(
        *HOTEL_KEY,
        F.col("as_of").alias("since"),
        F.coalesce(F.date_sub(F.lead("as_of").over(hotel_window), 1), end).alias(
            "until"
        ),
        *(
            F.sum(name).over(hotel_window).alias(name)
            for name in ("decayed_nights", *measures)
        ),
    )
    daily = _expand_totals_by_date(
        materialize(running_totals), dates.filter(F.col("as_of").between(start, end))
    )
    decayed_nights = F.col("decayed_nights") * curve(F.datediff("as_of", start))
    return daily.select(
        PART, *HOTEL_KEY, "as_of", decayed_nights.alias("decayed_nights"), *measures
    )


def _expand_totals_by_date(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Explode materialized totals over their city's dates from ``since`` to ``until``.

    Rows with the same city and date share a bucket (``PART``). Totals are shuffled before they are exploded, and a
    large city's dates are salted across several buckets.
    """
    city_dates = dates.groupBy("vcid").agg(
        F.sort_array(F.collect_list("as_of")).alias("dates")
    )
    hotel_counts = totals.groupBy("vcid").agg(
        F.count_distinct("vhid").alias("n_hotels")
    )
    cities = materialize(city_dates.join(hotel_counts, "vcid"))
    rows_per_city = F.col("n_hotels") * F.size("dates")
    n_rows = cities.agg(sum_or_zero(rows_per_city)).first()[0]
    n_tasks = task_count(totals.sparkSession, n_rows, ROWS_PER_TASK)
    n_salts = F.least(
        F.size("dates"),
        F.ceil(rows_per_city / min(ROWS_PER_PART, n_rows // n_tasks + 1)),
    )
    replicated = join_summary(totals, cities.withColumn("pieces", n_salts), ["vcid"])
    replicated = replicated.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    bucket_dates = F.filter(
        "dates",
        lambda day, i: (i % F.col("pieces") == F.col("piece"))
        & day.between(totals.since, totals.until),
    )
    passthrough_cols = totals.drop("since", "until").columns
    salted = replicated.select(
        F.xxhash64("vcid", "piece").alias(PART),
        *passthrough_cols,
        bucket_dates.alias("dates"),
    )
    partitioned = salted.filter(F.size("dates") > 0).repartition(n_tasks, PART)
    return partitioned.select(
        PART, *passthrough_cols, F.explode("dates").alias("as_of")
    )
