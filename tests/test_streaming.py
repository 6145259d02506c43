"""Streams interrupted between commits and restarted with more input must still produce exact results."""

import os
import random

import pytest

from stayrank.plans import streams, streams_sql
from stayrank.sources.catalog import read_table, table_path
from stayrank.sources.schemas import DETAIL_LOG
from stayrank.stores.sessions import SessionStore
from stayrank.streaming import runner
from stayrank.streaming.bookings import ConfirmedStays
from stayrank.streaming.searches import SearchTraffic
from stayrank.streaming.views import HotelInterest, ViewConversions, ViewTable
from tests import awkward_tables
from tests.helpers import (
    Interrupted,
    assert_matches_sql,
    interrupted_at_commit,
    get_reference_sql,
)

PARTS = 3

# (sink class, input tables, commits per micro-batch, reference SQL for the expected result)
STREAMS = [
    (SessionStore, ["search_log"], 1, streams_sql.STREAM_SEARCH_SESSIONS),
    (SearchTraffic, ["search_log"], 1, streams_sql.STREAM_SEARCH_TRAFFIC),
    (ViewTable, ["detail_log"], 1, streams_sql.STREAM_DETAIL_VIEWS),
    (HotelInterest, ["detail_log"], 1, streams_sql.STREAM_HOTEL_INTEREST),
    (
        ViewConversions,
        ["detail_log", "bookings"],
        3,
        streams_sql.STREAM_VIEW_CONVERSIONS,
    ),
    (ConfirmedStays, ["booking_updates"], 2, streams_sql.STREAM_CONFIRMED_STAYS),
]


class FailAfterMergeSink:
    """Sink wrapper that fails after merging a batch but before the checkpoint commit, forcing redelivery."""

    def __init__(self, sink):
        self.sink = sink

    def merge(self, batch_df, load):
        self.sink.merge(batch_df, load)
        raise Interrupted("Interrupted")


@pytest.mark.parametrize(
    ("sink_type", "tables", "commits", "sql"),
    STREAMS,
    ids=[s[0].__name__ for s in STREAMS],
)
def test_processes_rows_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, sink_type, tables, commits, sql
):
    rows_by_table = awkward_tables.generate()
    for table in tables:
        random.Random(11).shuffle(rows_by_table[table])
        (tmp_path / table).mkdir()

    def write_input_part(part):
        for table in tables:
            awkward_tables.write_rows(
                tmp_path / table / f"{part}.parquet",
                table,
                rows_by_table[table][part::PARTS],
            )

    def open_sink():
        return sink_type(spark, str(tmp_path / "output"))

    def run_stream(sink):
        input_dfs = [
            runner.read_stream(spark, str(tmp_path / t), awkward_tables.SCHEMAS[t], 1)
            for t in tables
        ]
        stream_df = (
            ViewConversions.events(*input_dfs)
            if sink_type is ViewConversions
            else input_dfs[0]
        )
        runner.start(stream_df, sink, str(tmp_path / "checkpoint")).awaitTermination()

    if sink_type is ConfirmedStays:
        open_sink().seed(read_table(spark, awkward_dir, "bookings"))
    write_input_part(0)
    write_input_part(1)
    with interrupted_at_commit(2 * commits):
        run_stream(open_sink())
    with pytest.raises(Exception, match="Interrupted"):
        run_stream(FailAfterMergeSink(open_sink()))
    write_input_part(2)
    run_stream(open_sink())
    assert_matches_sql(open_sink().read(), awkward_dir, sql)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streams.stream_search_sessions, ["search_log"]),
        (streams.stream_search_traffic, ["search_log"]),
        (streams.stream_detail_views, ["detail_log"]),
        (streams.stream_hotel_interest, ["detail_log"]),
        (streams.stream_view_conversions, ["detail_log", "bookings"]),
        (streams.stream_confirmed_stays, ["booking_updates"]),
    ],
)
def test_ingests_files_added_to_single_file_directory(
    spark, awkward_dir, tmp_path, monkeypatch, job, tables
):
    # Trigger compaction on every batch.
    monkeypatch.setattr("stayrank.sources.tables.MAX_BATCHES_PER_PARTITION", 1)
    rows_by_table = awkward_tables.generate()
    work_dir = tmp_path / "work"

    def write_input_file(table, name, row_slice):
        path = tmp_path / f"{table}.parquet" / f"{name}.parquet"
        path.parent.mkdir(exist_ok=True)
        awkward_tables.write_rows(path, table, rows_by_table[table][row_slice])
        return path

    write_input_file("bookings", "first", slice(None))
    for table in tables:
        write_input_file(table, "first", slice(0, None, 2))
    job(spark, str(tmp_path), str(work_dir))
    for table in tables:
        # A copied file may retain an old modification time.
        os.utime(write_input_file(table, "second", slice(1, None, 2)), (10**9, 10**9))
    assert_matches_sql(
        job(spark, str(tmp_path), str(work_dir)), awkward_dir, get_reference_sql(job)
    )
    files_before_rerun = set(work_dir.glob("output/**/*"))
    job(spark, str(tmp_path), str(work_dir))
    assert set(work_dir.glob("output/**/*")) == files_before_rerun


def test_resume_raises_if_single_file_source_changed(spark, tmp_path):
    views = awkward_tables.generate()["detail_log"]
    path = table_path(tmp_path, "detail_log")
    awkward_tables.write_rows(path, "detail_log", views[:10])
    streams.stream_hotel_interest(
        spark, str(tmp_path), str(tmp_path / "work"), batches=1
    )
    awkward_tables.write_rows(path, "detail_log", views)
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_hotel_interest(spark, str(tmp_path), str(tmp_path / "work"))


def test_rerunning_completed_replay_is_idempotent(spark, awkward_dir, tmp_path):
    streams.stream_hotel_interest(spark, awkward_dir, str(tmp_path), batches=4)
    rerun_df = streams.stream_hotel_interest(
        spark, awkward_dir, str(tmp_path), batches=2
    )
    assert_matches_sql(rerun_df, awkward_dir, streams_sql.STREAM_HOTEL_INTEREST)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 4


def test_replays_multi_file_table_without_staging(spark, awkward_dir, tmp_path):
    path = table_path(str(tmp_path), "detail_log")
    read_table(spark, awkward_dir, "detail_log").write.partitionBy("day").parquet(path)
    sink = ViewTable(spark, str(tmp_path / "output"))
    stream_df = runner.replay(spark, path, DETAIL_LOG, 2, str(tmp_path / "staging"))
    runner.start(stream_df, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert_matches_sql(sink.read(), awkward_dir, streams_sql.STREAM_DETAIL_VIEWS)
    assert not (tmp_path / "staging").exists()
