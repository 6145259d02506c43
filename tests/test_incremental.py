"""Incremental loads produce the same tables regardless of batching, replays or interruptions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stayrank.plans import (
    economics_sql,
    popularity,
    popularity_sql,
    responses,
    responses_sql,
    sessions,
    sessions_sql,
)
from stayrank.sources.catalog import read_table
from stayrank.sources.schemas import SEARCH_LOG
from stayrank.sources.tables import Load, VersionedTable
from stayrank.stores.bookings import BookingStore
from stayrank.stores.sessions import DailySessionTable, SessionStore
from tests import awkward_tables
from tests.helpers import assert_matches_sql, assert_rows, interrupted_at_commit

MINUTE = 60_000


@pytest.fixture
def search_log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "search_log")


def page(minute, pid, hotel, visitor="t", check_in="20240401"):
    return {
        "currentTime": minute * MINUTE,
        "pid": pid,
        "inputData": {"trackingId": visitor, "checkIn": check_in},
        "outputData": {"rankList": {"ranks": [hotel]}},
    }


def test_backfill_resumes_and_rebuild_overwrites_only_target_partition(
    spark, awkward_dir, search_log, tmp_path
):
    days = sorted(
        row.day for row in search_log.select("day").dropna().distinct().collect()
    )
    with interrupted_at_commit(2):
        DailySessionTable(spark, str(tmp_path)).backfill(search_log, days_per_commit=5)
    daily_table = DailySessionTable(spark, str(tmp_path))
    assert daily_table.backfill(search_log) == days[5:]
    assert daily_table.backfill(search_log) == []

    day = date(2024, 3, 10)
    original_files = set(daily_table.read().inputFiles())
    daily_table.rebuild(search_log, [day])
    changed_files = original_files ^ set(daily_table.read().inputFiles())
    assert changed_files and all(f"searchDay={day}" in file for file in changed_files)
    assert_matches_sql(
        daily_table.read(), awkward_dir, sessions_sql.DAILY_SESSION_BACKFILL
    )

    daily_table.rebuild(search_log.filter(F.col("day") != day), [day])
    assert daily_table.read().filter(F.col("searchDay") == day).isEmpty()


def test_late_pages_merge_and_split_sessions_without_rewriting_other_partitions(
    spark, tmp_path
):
    store = SessionStore(spark, str(tmp_path))

    def merge(batch_id, *pages):
        store.merge(
            spark.createDataFrame(list(pages), SEARCH_LOG), Load("feed", batch_id)
        )
        return store.read().select("sessionId", F.array_join("hotels", ""))

    unrelated_pages = page(0, 0, "x", visitor="other"), page(
        0, 0, "y", check_in="20240101"
    )
    unchanged_rows = [(1, "x"), (1, "y")]
    assert_rows(
        merge(0, page(0, 0, "a"), page(50, 2, "d"), *unrelated_pages),
        [(1, "a"), (2, "d"), *unchanged_rows],
    )
    january_files = store.table.read([202401]).inputFiles()
    assert_rows(merge(1, page(25, 1, "b")), [(1, "abd"), *unchanged_rows])
    assert_rows(merge(2, page(30, 0, "c")), [(1, "ab"), (2, "cd"), *unchanged_rows])
    assert january_files and store.table.read([202401]).inputFiles() == january_files


def test_interrupted_and_replayed_loads_are_applied_exactly_once(
    spark, awkward_dir, search_log, tmp_path
):
    for batch_id in (0, 1):
        batch = search_log.filter(F.pmod(F.hash("day", "pid"), 2) == batch_id)
        load = Load("feed", batch_id)
        with interrupted_at_commit(1):
            SessionStore(spark, str(tmp_path)).merge(batch, load)
        for _ in range(2):
            SessionStore(spark, str(tmp_path)).merge(batch, load)
    assert_matches_sql(
        SessionStore(spark, str(tmp_path)).read(),
        awkward_dir,
        sessions_sql.MERGE_NEW_SEARCH_PAGES,
    )


def test_catch_up_loads_each_day_once_regardless_of_batch_boundaries(
    spark, awkward_dir, search_log, tmp_path
):
    SessionStore(spark, str(tmp_path)).catch_up(
        search_log.filter(F.col("day") >= date(2024, 3, 20))
    )
    store = SessionStore(spark, str(tmp_path))
    store.catch_up(search_log, [date(2024, 3, 10), date(2024, 3, 26)])
    store.catch_up(search_log)
    assert_matches_sql(store.read(), awkward_dir, sessions_sql.MERGE_NEW_SEARCH_PAGES)


def test_merges_late_arriving_rows_for_processed_or_null_days(
    spark, awkward_dir, tmp_path
):
    rows = awkward_tables.generate()["search_log"]
    log_dir = tmp_path / "search_log.parquet"
    log_dir.mkdir()
    assert all(
        {None, date(2024, 3, 31)} <= {row["day"] for row in rows[part::3]}
        for part in range(3)
    )
    # Add a second file to the log, then overwrite that file with more rows.
    for name, content in [
        ("first", rows[0::3]),
        ("second", rows[1::3]),
        ("second", rows[1::3] + rows[2::3]),
    ]:
        awkward_tables.write_rows(log_dir / f"{name}.parquet", "search_log", content)
        merged = sessions.merge_new_search_pages(
            spark, str(tmp_path), str(tmp_path / "table"), load_starts=[]
        )
    assert_matches_sql(merged, awkward_dir, sessions_sql.MERGE_NEW_SEARCH_PAGES)
    sessions.merge_new_search_pages(spark, str(tmp_path), str(tmp_path / "table"))
    assert VersionedTable(spark, str(tmp_path / "table")).version == 3


def test_upsert_ignores_stale_and_duplicate_booking_updates(
    spark, awkward_dir, tmp_path
):
    bookings, updates = (
        read_table(spark, awkward_dir, name) for name in ("bookings", "booking_updates")
    )
    is_odd = F.col("update_id") % 2 == 1
    for batch in (
        updates.filter(is_odd),
        updates.filter(~is_odd),
        updates.filter(F.dayofmonth("updated_at") == 1),
    ):
        store = BookingStore(spark, str(tmp_path))
        store.seed(bookings)
        store.upsert(batch)
    assert_matches_sql(store.read(), awkward_dir, economics_sql.MERGE_BOOKING_UPDATES)


def test_failed_run_preserves_published_signals(
    spark, awkward_dir, empty_dir, tmp_path
):
    popularity.hotel_signal_table(spark, awkward_dir, str(tmp_path))
    with interrupted_at_commit(1):
        popularity.hotel_signal_table(spark, empty_dir, str(tmp_path))
    assert_matches_sql(
        VersionedTable(spark, str(tmp_path)).read(),
        awkward_dir,
        popularity_sql.HOTEL_SIGNAL_TABLE,
    )
    assert popularity.hotel_signal_table(spark, empty_dir, str(tmp_path)).isEmpty()


def test_reports_read_published_labels_instead_of_raw_logs(
    spark, awkward_dir, empty_dir, tmp_path
):
    responses.publish_impression_labels(spark, awkward_dir, str(tmp_path))
    quality = responses.ranking_quality_by_algo(
        spark, empty_dir, labels_dir=str(tmp_path)
    )
    assert_matches_sql(quality, awkward_dir, responses_sql.RANKING_QUALITY_BY_ALGO)
