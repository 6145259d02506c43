"""Tests for the revenue ledger, using synthetic bookings."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stayrank.operators.economics import (
    ADDITIVE_MEASURES,
    booking_economics,
    revenue_totals,
)
from stayrank.operators.extracts import with_log_columns
from stayrank.operators.ledger import revenue_ledger
from stayrank.plans import economics
from stayrank.sources.catalog import read_table
from stayrank.stores.bookings import as_initial_versions, latest_versions
from tests import awkward_tables
from tests.helpers import assert_rows, column, count_shuffles, physical_plan

MONDAY = datetime(2024, 4, 1)
TUESDAY = datetime(2024, 4, 2)


def version(booking_id, hotel_id, status, grand_total, update_id=None, updated_at=None):
    """Build a version of a two-night international booking, which earns 8.8% of its grand total."""
    ids = {
        "booking_id": booking_id,
        "update_id": update_id,
        "voyagercityid": 1,
        "voyagerhotelid": hotel_id,
    }
    pricing = {
        "vendor": "ihg",
        "hotel_country": "France",
        "grand_total": grand_total,
        "bookingcharges": 0.0,
    }
    return (
        ids | pricing | {"updated_at": updated_at, "status": status, "room_nights": 2}
    )


def test_ledger_handles_duplicate_updates_timestamp_ties_and_hotel_changes(
    spark, tmp_path
):
    bookings = [version(1, 10, "manual", 1_000.0), version(2, None, "manual", None)]
    moved = version(1, 11, "manual", 500.0, 9, MONDAY)
    updates = [
        version(1, 11, "cancelled", 500.0, 3, TUESDAY),
        moved,
        moved,
        version(1, 10, "manual", 1e3, 8, MONDAY),
    ]
    updates += [version(3, 12, None, 1.0, 4, TUESDAY)]
    data_dir = awkward_tables.write(
        tmp_path, {"bookings": bookings, "booking_updates": updates}
    )
    expected = [
        (1, 1, "post", None, "1", "10", 2, 0, 1_000.0, 88.0),
        (1, 1, "reverse", MONDAY, "1", "10", -2, 0, -1_000.0, -88.0),
        (1, 2, "post", MONDAY, "1", "10", 2, 0, 1_000.0, 88.0),
        (1, 2, "reverse", MONDAY, "1", "10", -2, 0, -1_000.0, -88.0),
        (1, 3, "post", MONDAY, "1", "11", 2, 0, 500.0, 44.0),
        (1, 3, "reverse", TUESDAY, "1", "11", -2, 0, -500.0, -44.0),
        (1, 4, "post", TUESDAY, "1", "11", 0, 2, 0.0, 0.0),
        (2, 1, "post", None, "1", None, 2, 0, 0.0, 0.0),
        (3, 1, "post", TUESDAY, "1", "12", 0, 0, 0.0, 0.0),
    ]
    assert_rows(economics.booking_revenue_ledger(spark, data_dir), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_ledger_totals_match_merged_bookings_in_any_arrival_order(
    spark, awkward_dir, seed
):
    bookings, updates, prefixes = (
        read_table(spark, awkward_dir, name)
        for name in ("bookings", "booking_updates", "trust_prefixes")
    )
    ledger = revenue_ledger(
        bookings,
        updates.union(updates.sample(0.5, seed)).orderBy(F.rand(seed)),
        prefixes,
    )
    merged = booking_economics(
        economics.merge_booking_updates(spark, awkward_dir), prefixes
    )
    expected = {
        row[0]: row[1:]
        for row in merged.select("booking_id", *ADDITIVE_MEASURES).fillna(0).collect()
    }
    totals = ledger.groupBy("booking_id").sum(*ADDITIVE_MEASURES).collect()
    assert {row[0]: pytest.approx(row[1:], abs=1e-9) for row in totals} == expected


@pytest.mark.parametrize("as_of", ["2024-04-01", "2024-04-03", "2024-05-01"])
def test_as_of_revenue_matches_bookings_snapshot(spark, awkward_dir, as_of):
    updates = read_table(spark, awkward_dir, "booking_updates").filter(
        f"updated_at < TIMESTAMP_NTZ '{as_of}'"
    )
    snapshot = latest_versions(
        as_initial_versions(read_table(spark, awkward_dir, "bookings")).unionByName(
            updates
        )
    )
    priced = with_log_columns(
        booking_economics(snapshot, read_table(spark, awkward_dir, "trust_prefixes"))
    )
    expected = priced.groupBy("vcid", "vhid").agg(*revenue_totals())
    actual = economics.hotel_revenue_as_of(spark, awkward_dir, as_of).filter(
        "n_bookings > 0"
    )
    assert_rows(actual.select(*expected.columns), expected.collect(), tolerance=1e-6)


def test_ledger_uses_one_shuffle(spark, sample_dir):
    assert count_shuffles(economics.booking_revenue_ledger(spark, sample_dir)) == 1


@pytest.mark.usefixtures("hot_keys")
def test_hot_booking_with_tied_updates_is_versioned_across_slices(spark, tmp_path):
    updates = [version(1, i, "manual", 1.0, i, MONDAY) for i in range(3_000, 0, -1)]
    ledger = economics.booking_revenue_ledger(
        spark, awkward_tables.write(tmp_path, {"booking_updates": updates})
    )
    assert re.search(
        r"hashpartitioning\(booking_id#\d+L, _slice", physical_plan(ledger)
    )
    assert (
        column(
            ledger.select(F.col("version") - F.col("vhid").cast("int")).toDF("gap"),
            "gap",
        )
        == [0] * 5_999
    )
