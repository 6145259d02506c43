"""Streaming jobs that replay the stored logs until all available input is processed.

Each job stores its tables and checkpoint under ``work_dir`` and resumes from there, picking up any new files.
A micro-batch reads up to ``max_bytes`` of input, and a small table is still split into ``batches`` micro-batches.
To monitor a live directory, pass ``runner.read_stream`` and the same sink to ``runner.start`` with an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrank.sources import schemas
from stayrank.sources.catalog import read_table, table_path
from stayrank.sources.scratch import scratch_folder
from stayrank.stores.sessions import SessionStore
from stayrank.streaming import runner
from stayrank.streaming.bookings import ConfirmedStays
from stayrank.streaming.searches import SearchTraffic
from stayrank.streaming.views import HotelInterest, ViewConversions, ViewTable

BATCHES, MAX_BYTES = 3, runner.BATCH_BYTES


class _StreamReplay:
    """Working directories and input streams for a single replay run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        batches: int,
        max_bytes: int,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or scratch_folder(spark, "stream")
        self.output_dir = f"{self.work_dir}/output"
        self.batches = batches
        self.max_bytes = max_bytes

    def stream(self, table_name: str, schema: StructType) -> DataFrame:
        # Validate the stored table first, since an explicit schema would read missing fields as nulls.
        read_table(self.spark, self.data_dir, table_name, schema)
        path = table_path(self.data_dir, table_name)
        staging_dir = f"{self.work_dir}/input/{table_name}"
        return runner.replay(
            self.spark, path, schema, self.batches, staging_dir, self.max_bytes
        )

    def catch_up(self, stream_df: DataFrame, sink: runner.Sink) -> DataFrame:
        runner.start(stream_df, sink, f"{self.work_dir}/checkpoint").awaitTermination()
        return sink.read()


def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Incrementally update search sessions and their hotel lists from the stream of result pages."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    return replay.catch_up(
        replay.stream("search_log", schemas.SEARCH_LOG),
        SessionStore(spark, replay.output_dir),
    )


def stream_search_traffic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Compute search volume and empty-result rate per city over sliding one-hour windows."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    return replay.catch_up(
        replay.stream("search_log", schemas.SEARCH_LOG),
        SearchTraffic(spark, replay.output_dir),
    )


def stream_detail_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Stream tracked hotel page views into a flat, date-partitioned table, deduplicating redelivered events."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    return replay.catch_up(
        replay.stream("detail_log", schemas.DETAIL_LOG),
        ViewTable(spark, replay.output_dir),
    )


def stream_hotel_interest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Maintain a running, exponentially decayed view count per hotel."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    return replay.catch_up(
        replay.stream("detail_log", schemas.DETAIL_LOG),
        HotelInterest(spark, replay.output_dir),
    )


def stream_view_conversions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Join the stream of bookings to the stream of hotel page views that preceded them."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    views = replay.stream("detail_log", schemas.DETAIL_LOG)
    bookings = replay.stream("bookings", schemas.BOOKINGS)
    return replay.catch_up(
        ViewConversions.events(views, bookings),
        ViewConversions(spark, replay.output_dir),
    )


def stream_confirmed_stays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = BATCHES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Maintain confirmed room nights per hotel from the stream of booking updates and cancellations."""
    replay = _StreamReplay(spark, data_dir, work_dir, batches, max_bytes)
    sink = ConfirmedStays(spark, replay.output_dir)
    sink.seed(read_table(spark, data_dir, "bookings"))
    return replay.catch_up(
        replay.stream("booking_updates", schemas.BOOKING_UPDATES), sink
    )
