"""Booking status and revenue expressions over the raw booking table.

Values are not trimmed or rounded, and a null amount propagates only to the formulas that use it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike, as_column, equals_ignoring_case


@dataclass(frozen=True)
class RevenueRules:
    """Commercial terms for revenue calculations. The defaults are the current rates and vendor codes."""

    # Vendors that pay a fixed percentage of what the guest paid.
    commission_percent: Mapping[str, float] = field(
        default_factory=lambda: {"bkg": 6.36, "ihg": 8.8}
    )
    # Fraction of the markup we retain, for vendors that take a share of it.
    markup_share: Mapping[str, float] = field(default_factory=lambda: {"exp": 0.65})
    # Fraction of the vendor's price, before commission, that we are charged.
    net_rate: Mapping[str, float] = field(
        default_factory=lambda: {
            "bkg": 0.95,
            "ihg": 0.90,
            "tbo": 0.90,
            "exp": 0.91,
            "trust": 0.90,
        }
    )
    # Lower rates for listed hotels, which are matched by id prefix.
    listed_net_rate: Mapping[str, float] = field(
        default_factory=lambda: {"trust": 0.85}
    )
    listed_prefix_length: int = 15
    direct_vendor: str = "direct"
    pay_at_hotel_modes: tuple[int, ...] = (1, 5)
    # Margins are reported net of 18% tax.
    tax_divisor: float = 1.18
    home_country: str = "india"

    def __post_init__(self) -> None:
        for rates in (
            self.commission_percent,
            self.markup_share,
            self.net_rate,
            self.listed_net_rate,
        ):
            for vendor, rate in rates.items():
                if not (math.isfinite(rate) and rate >= 0):
                    raise ValueError(
                        f"the rate of vendor {vendor!r} must be a number from 0 up, got {rate}"
                    )
        if not self.tax_divisor > 0:
            raise ValueError("the tax divisor must be above 0")


DEFAULT_RULES = RevenueRules()


def is_confirmed(status: ColumnLike = "status") -> Column:
    """Return whether the status indicates a confirmed booking (case-sensitive)."""
    return as_column(status).isin("to deliver", "manual") | as_column(status).endswith(
        "reserved"
    )


def is_cancelled(status: ColumnLike = "status") -> Column:
    """Return whether the status indicates a cancellation (case-sensitive). It may also match ``is_confirmed``."""
    return as_column(status).contains("cancel") | as_column(status).endswith("refund")


def nights_if(condition: Column) -> Column:
    """Return the booking's room nights if it meets the condition, otherwise 0."""
    return F.when(condition, F.col("room_nights")).otherwise(0)


def is_home(rules: RevenueRules) -> Column:
    """Return whether the hotel is domestic, or null if its country is unknown."""
    return equals_ignoring_case("hotel_country", rules.home_country)


def is_paid_at_hotel(rules: RevenueRules) -> Column:
    """Return whether the booking uses a pay-at-hotel payment mode."""
    return F.col("paymode").isin(*rules.pay_at_hotel_modes)


def final_amount(rules: RevenueRules) -> Column:
    """Return the amount payable to the supplier, including tax for pay-at-hotel bookings."""
    hotel_tax = F.when(is_paid_at_hotel(rules), F.col("totaltaxcharges_pah"))
    return F.col("netamt") + F.coalesce(hotel_tax, F.lit(0.0))


def supply_margin(rules: RevenueRules) -> Column:
    """Return the commission if the vendor pays one, otherwise our share of the markup net of tax."""
    percent = _vendor_rate(rules.commission_percent)
    is_direct = equals_ignoring_case("vendor", rules.direct_vendor)
    amount_payable = F.when(is_direct, final_amount(rules)).otherwise(F.col("netamt"))
    markup = F.col("grand_total") - (amount_payable + F.col("bookingcharges"))
    net_markup = (
        markup
        * F.coalesce(_vendor_rate(rules.markup_share), F.lit(1.0))
        / rules.tax_divisor
    )
    return F.when(percent.isNotNull(), F.col("grand_total") * percent / 100).otherwise(
        net_markup
    )


def final_net_amount(rules: RevenueRules, is_listed: Column) -> Column:
    """Return the net cost: the vendor's price at its net rate, with the commission portion undiscounted.

    Vendors without a net rate fall back to ``final_amount``.
    """
    rate = F.coalesce(
        F.when(is_listed, _vendor_rate(rules.listed_net_rate)),
        _vendor_rate(rules.net_rate),
    )
    commission = F.col("totaltaxcharges") - F.col("bookingcharges")
    discounted = (F.col("vendor_amount") - commission) * rate + commission
    return F.when(rate.isNotNull(), discounted).otherwise(final_amount(rules))


def gross_value(rules: RevenueRules) -> Column:
    """Return the gross value of a confirmed booking."""
    charges = F.col("bookingcharges")
    return _select_by_market(
        rules,
        home=F.col("vendor_amount") + charges,
        abroad=F.col("grand_total") - charges,
    )


def margin(rules: RevenueRules, net_cost: Column) -> Column:
    """Return a confirmed booking's margin: price minus net cost if domestic, the supply margin if international."""
    domestic_margin = F.when(
        F.col("is_akb") == 0, (F.col("vendor_amount") - net_cost) / rules.tax_divisor
    )
    return _select_by_market(
        rules, home=domestic_margin.otherwise(0.0), abroad=supply_margin(rules)
    )


def _select_by_market(rules: RevenueRules, home: Column, abroad: Column) -> Column:
    """Select the domestic or international formula. Return 0 if there are no confirmed nights or no country."""
    is_eligible = (nights_if(is_confirmed()) > 0) & F.col("hotel_country").isNotNull()
    return F.when(
        is_eligible, F.when(is_home(rules), home).otherwise(abroad)
    ).otherwise(0.0)


def _vendor_rate(rates: Mapping[str, float]) -> Column:
    """Look up the rate for the booking's vendor by exact match. Return null if there is none."""
    matches = [
        F.when(F.col("vendor") == vendor, float(rate)) for vendor, rate in rates.items()
    ]
    return F.coalesce(*matches, F.lit(None).cast("double"))
