"""Per-booking revenue measures and their aggregates by hotel, month, market and vendor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions import revenue
from stayrank.functions.clock import to_year_month
from stayrank.functions.common import safe_divide, sum_or_zero
from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators.extracts import with_log_columns
from stayrank.operators.skew import join_summary
from stayrank.sources.scratch import materialize

# ID prefixes of hotels that get a vendor's lower rate, as a list or a DataFrame with a ``prefix`` column.
ListedHotels = Sequence[str] | DataFrame

ADDITIVE_MEASURES = ("confirmed_nights", "cancelled_nights", "gmv", "margin")
ALL_MEASURES = ("supply_margin", "final_amt", "final_net_amt", *ADDITIVE_MEASURES)


def booking_supply_margin(
    bookings: DataFrame, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``supply_margin``, the margin on supply under the vendor's terms."""
    return bookings.withColumn("supply_margin", revenue.supply_margin(rules))


def booking_final_amount(
    bookings: DataFrame, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``final_amt``, the amount owed to the supplier."""
    return bookings.withColumn("final_amt", revenue.final_amount(rules))


def booking_final_net_amount(
    bookings: DataFrame, listed: ListedHotels = (), rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``final_net_amt``, the net cost after applying the vendor's rate."""
    prefix = F.substring(
        F.col("voyagerhotelid").cast("string"), 1, rules.listed_prefix_length
    )
    is_listed = prefix.isin(
        listed.select("prefix") if isinstance(listed, DataFrame) else list(listed)
    )
    net_cost = revenue.final_net_amount(rules, F.col("_is_listed"))
    return (
        bookings.withColumn("_is_listed", is_listed)
        .withColumn("final_net_amt", net_cost)
        .drop("_is_listed")
    )


def booking_confirmed_nights(bookings: DataFrame) -> DataFrame:
    """Add ``confirmed_nights``: the room nights of a confirmed booking, else 0."""
    return bookings.withColumn(
        "confirmed_nights", revenue.nights_if(revenue.is_confirmed())
    )


def booking_cancelled_nights(bookings: DataFrame) -> DataFrame:
    """Add ``cancelled_nights``: the room nights of a cancelled booking, else 0."""
    return bookings.withColumn(
        "cancelled_nights", revenue.nights_if(revenue.is_cancelled())
    )


def booking_gmv(bookings: DataFrame, rules: RevenueRules = DEFAULT_RULES) -> DataFrame:
    """Add ``gmv``, the gross value of a confirmed booking."""
    return bookings.withColumn("gmv", revenue.gross_value(rules))


def booking_margin(
    bookings: DataFrame, listed: ListedHotels = (), rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``margin``, earned on a confirmed booking, and the ``final_net_amt`` it is derived from."""
    with_net_cost = booking_final_net_amount(bookings, listed, rules)
    return with_net_cost.withColumn(
        "margin", revenue.margin(rules, F.col("final_net_amt"))
    )


def booking_economics(
    bookings: DataFrame, listed: ListedHotels = (), rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Add all seven revenue measures in one pass."""
    return (
        bookings.transform(booking_margin, listed, rules)
        .transform(booking_supply_margin, rules)
        .transform(booking_final_amount, rules)
        .transform(booking_confirmed_nights)
        .transform(booking_cancelled_nights)
        .transform(booking_gmv, rules)
    )


def revenue_totals() -> list[Column]:
    """Return aggregate expressions for ``n_bookings`` and the additive measures of ``booking_economics``."""
    return [
        F.count("*").alias("n_bookings"),
        *(sum_or_zero(name).alias(name) for name in ADDITIVE_MEASURES),
    ]


def revenue_rollup(
    economics: DataFrame, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up revenue by month, market and vendor. ``depth`` is the number of dimensions a row is grouped by."""
    is_home = revenue.is_home(rules)
    dimensions = {
        "booking_month": to_year_month("bookingdate"),
        "market": F.when(is_home, "home").when(~is_home, "abroad"),
        "vendor": F.col("vendor"),
    }
    measures = ("n_bookings", *ADDITIVE_MEASURES)
    depth = len(dimensions) - sum(
        F.grouping(dimension).cast("int") for dimension in dimensions
    )
    # Pre-aggregate to the finest grain, because rollup replicates each input row once per grouping set.
    base_totals = (
        economics.withColumns(dimensions).groupBy(*dimensions).agg(*revenue_totals())
    )
    totals = base_totals.rollup(*dimensions).agg(
        depth.alias("depth"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("depth", *dimensions, *measures)


def hotel_revenue(economics: DataFrame) -> DataFrame:
    """Compute revenue totals and ``margin_per_night`` for each ``vcid`` and ``vhid``."""
    by_hotel = (
        with_log_columns(economics)
        .dropna(subset=["vcid", "vhid"])
        .groupBy("vcid", "vhid")
    )
    return by_hotel.agg(*revenue_totals()).withColumn(
        "margin_per_night", safe_divide("margin", "confirmed_nights")
    )


def with_cancel_rates(hotels: DataFrame) -> DataFrame:
    """Add hotel and city cancellation rates (the share of nights cancelled) to the output of ``hotel_revenue``."""
    hotels = materialize(hotels)
    cancelled = F.col("cancelled_nights")
    nights = F.col("confirmed_nights") + F.col("cancelled_nights")
    city_rates = hotels.groupBy("vcid").agg(
        safe_divide(F.sum(cancelled), F.sum(nights)).alias("city_cancel_rate")
    )
    return join_summary(
        hotels.withColumn("cancel_rate", safe_divide(cancelled, nights)),
        city_rates,
        ["vcid"],
    )
