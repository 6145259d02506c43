"""Check that incremental load I/O scales with the batch size rather than the stored data size."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stayrank.operators.extracts import project_details, result_pages
from stayrank.operators.sessions import CONTEXT_COLUMNS
from stayrank.sources.catalog import read_table
from stayrank.sources.tables import Load
from stayrank.stores.sessions import SessionStore
from stayrank.streaming.bookings import ConfirmedStays
from stayrank.streaming.views import HotelInterest, ViewConversions

HISTORY = Load("feed", 0)
SMALL_LOAD = Load("feed", 1)


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(file).num_rows for file in directory.glob("**/*.parquet")
    )


def pushed_filters(plans, table):
    return " ".join(
        re.findall(rf"{table}/batch=.*PushedFilters: (.*), ReadSchema", "".join(plans))
    )


@pytest.mark.parametrize(
    ("sink_type", "table", "touched"),
    [
        (
            SessionStore,
            "search_log",
            lambda log: result_pages(log).select(*CONTEXT_COLUMNS),
        ),
        (HotelInterest, "detail_log", lambda log: project_details(log).select("vhid")),
    ],
)
def test_incremental_load_writes_only_affected_keys(
    spark, sample_dir, tmp_path, sink_type, table, touched
):
    log = read_table(spark, sample_dir, table)
    sink = sink_type(spark, str(tmp_path))
    is_late = F.pmod(F.hash("eventTime"), 100) == 0
    sink.merge(log.filter(~is_late), HISTORY)
    before = count_stored_rows(tmp_path)
    sink.merge(log.filter(is_late), SMALL_LOAD)
    assert (
        0
        < count_stored_rows(tmp_path) - before
        <= min(3 * touched(log.filter(is_late)).distinct().count(), before / 10)
    )


def test_merging_new_contexts_does_not_scan_stored_pages(
    spark, awkward_dir, tmp_path, written
):
    log = read_table(spark, awkward_dir, "search_log")
    store = SessionStore(spark, str(tmp_path / "sessions"))
    for batch_id, tracking_id in enumerate(["a", "b"]):
        store.merge(
            log.filter(F.col("inputData.trackingId") == tracking_id),
            Load("feed", batch_id),
        )
    assert not re.search(r"sessions/batch=.*ReadSchema: \S+pages:", "".join(written))
    store.merge(log.filter("inputData.trackingId = 'b'"), Load("feed", 2))
    assert "EqualTo(revision,2)" in pushed_filters(written, "sessions")


def test_small_merge_limits_io_to_affected_bookings_and_hotels(
    spark, sample_dir, tmp_path, written
):
    stays = ConfirmedStays(spark, str(tmp_path))
    bookings = read_table(spark, sample_dir, "bookings")
    stays.seed(bookings)
    before = count_stored_rows(tmp_path)
    stays.merge(
        read_table(spark, sample_dir, "booking_updates").sort("update_id").limit(10),
        SMALL_LOAD,
    )
    assert 0 < count_stored_rows(tmp_path) - before <= 3 * 10
    pattern = (
        r"GreaterThanOrEqual\(booking_id,(\d+)\),LessThanOrEqual\(booking_id,(\d+)\)"
    )
    id_ranges = re.findall(pattern, pushed_filters(written, "versions"))
    scanned = bookings.filter(
        " OR ".join(
            f"booking_id BETWEEN {min_id} AND {max_id}" for min_id, max_id in id_ranges
        )
    )
    assert scanned.count() < bookings.count() / 4


def test_merging_views_scans_only_same_day_and_next_day_bookings(
    spark, awkward_dir, tmp_path, written
):
    events = ViewConversions.events(
        *(read_table(spark, awkward_dir, name) for name in ("detail_log", "bookings"))
    )
    conversions = ViewConversions(spark, str(tmp_path))
    is_late = F.expr("DATE(detailTime) <=> DATE '2024-03-17'")
    conversions.merge(events.filter(~is_late), HISTORY)
    written.clear()
    conversions.merge(events.filter(is_late), SMALL_LOAD)
    assert "In(booking_date, [2024-03-17,2024-03-18])" in pushed_filters(
        written, "bookings"
    )
    assert "matches/batch=" not in "".join(written)
