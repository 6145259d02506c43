"""Booking revenue jobs: per-booking measures, aggregate reports and booking table upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.clock import start_of_day
from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators import economics, ledger
from stayrank.plans.inputs import JobInputs
from stayrank.plans.settings import STATEMENT_DATE
from stayrank.scope import DateLike, parse_date
from stayrank.sources.catalog import read_table
from stayrank.sources.scratch import scratch_folder
from stayrank.stores.bookings import BookingStore


def booking_supply_margin(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each booking's supply margin under its vendor's terms."""
    bookings = read_table(spark, data_dir, "bookings")
    return economics.booking_supply_margin(bookings, rules).select(
        "booking_id", "supply_margin"
    )


def booking_final_amount(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the amount owed to the supplier for each booking, including tax for pay-at-hotel bookings."""
    bookings = read_table(spark, data_dir, "bookings")
    return economics.booking_final_amount(bookings, rules).select(
        "booking_id", "final_amt"
    )


def booking_final_net_amount(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each booking's net cost at its vendor's rate, which is lower for hotels in ``trust_prefixes``."""
    bookings = read_table(spark, data_dir, "bookings")
    trust_prefixes = read_table(spark, data_dir, "trust_prefixes")
    return economics.booking_final_net_amount(bookings, trust_prefixes, rules).select(
        "booking_id", "final_net_amt"
    )


def booking_confirmed_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each booking's confirmed room nights."""
    bookings = read_table(spark, data_dir, "bookings")
    return economics.booking_confirmed_nights(bookings).select(
        "booking_id", "confirmed_nights"
    )


def booking_cancelled_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each booking's cancelled room nights."""
    bookings = read_table(spark, data_dir, "bookings")
    return economics.booking_cancelled_nights(bookings).select(
        "booking_id", "cancelled_nights"
    )


def booking_gmv(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the gross merchandise value (GMV) of each confirmed booking, domestic or international."""
    return economics.booking_gmv(read_table(spark, data_dir, "bookings"), rules).select(
        "booking_id", "gmv"
    )


def booking_margin(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the margin earned on each confirmed booking."""
    bookings = read_table(spark, data_dir, "bookings")
    trust_prefixes = read_table(spark, data_dir, "trust_prefixes")
    return economics.booking_margin(bookings, trust_prefixes, rules).select(
        "booking_id", "margin"
    )


def booking_economics(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute all seven revenue measures for each booking in one pass."""
    return (
        JobInputs(spark, data_dir)
        .economics(rules)
        .select("booking_id", *economics.ALL_MEASURES)
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate room nights, GMV and margin by month, market and vendor, with subtotals."""
    return economics.revenue_rollup(JobInputs(spark, data_dir).economics(rules), rules)


def hotel_economics(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each hotel's room nights, GMV and margin per night, with hotel and city cancellation rates."""
    hotel_revenue = economics.hotel_revenue(JobInputs(spark, data_dir).economics(rules))
    return economics.with_cancel_rates(hotel_revenue)


def merge_booking_updates(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert the feed of changed and new bookings into a stored booking table."""
    store = BookingStore(spark, table_dir or scratch_folder(spark, "bookings"))
    store.seed(read_table(spark, data_dir, "bookings"))
    store.upsert(read_table(spark, data_dir, "booking_updates"))
    return store.read()


def booking_revenue_ledger(
    spark: SparkSession, data_dir: str, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Build a ledger of room nights, GMV and margin per booking version, with reversals for superseded versions."""
    inputs = JobInputs(spark, data_dir)
    return ledger.revenue_ledger(
        *map(inputs.raw, ("bookings", "booking_updates", "trust_prefixes")), rules
    )


def hotel_revenue_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = STATEMENT_DATE,
    rules: RevenueRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each hotel's revenue at the start of the ``as_of`` date, and the restatements from later updates."""
    entries = booking_revenue_ledger(spark, data_dir, rules)
    return ledger.compute_revenue_as_of(
        entries, ["vcid", "vhid"], start_of_day(parse_date(as_of))
    )
