"""Search sessionization for all cities: full run, individual steps, daily backfill and incremental merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.search import SESSION_GAP_MS
from stayrank.operators import sessions
from stayrank.operators.sessions import CONTEXT_COLUMNS, PAGE_ORDER
from stayrank.plans.inputs import JobInputs
from stayrank.scope import DateLike, parse_date
from stayrank.sources.catalog import read_table
from stayrank.sources.scratch import scratch_folder
from stayrank.stores.sessions import DailySessionTable, SessionStore


def search_sessions_all_cities(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Build search sessions for all cities and days in one run."""
    return sessions.sessionize(JobInputs(spark, data_dir).searches(), gap_ms=gap_ms)


def previous_search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp of the previous result page in the same search context."""
    return sessions.previous_search_time(
        JobInputs(spark, data_dir).searches().select(*CONTEXT_COLUMNS, *PAGE_ORDER)
    )


def flag_session_start(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Flag the result pages that start a session."""
    return sessions.flag_session_start(previous_search_time(spark, data_dir), gap_ms)


def assign_session_id(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add the previous search time, session start flag and session ID to each result page."""
    searches = (
        JobInputs(spark, data_dir).searches().select(*CONTEXT_COLUMNS, *PAGE_ORDER)
    )
    return sessions.assign_session_id(searches, gap_ms=gap_ms)


def aggregate_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Collect each session's result pages in order, with their timestamps and page index."""
    return sessions.collect_sessions(
        JobInputs(spark, data_dir).searches(), gap_ms=gap_ms
    )


def flatten_session_hotels(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Flatten each session's collected pages into one array of hotels."""
    return sessions.flatten_session_hotels(aggregate_sessions(spark, data_dir, gap_ms))


def daily_session_backfill(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    rerun: Sequence[DateLike] = (),
) -> DataFrame:
    """Backfill the session table by load day, skipping completed days unless they are listed in ``rerun``."""
    rerun_days = [parse_date(day) for day in rerun]
    search_log = read_table(spark, data_dir, "search_log")
    table = DailySessionTable(
        spark, table_dir or scratch_folder(spark, "daily-sessions")
    )
    if rerun_days:
        table.rebuild(search_log, rerun_days)
    table.backfill(search_log)
    return table.read()


def merge_new_search_pages(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    load_starts: Sequence[DateLike] = ("2024-03-25", "2024-03-29"),
) -> DataFrame:
    """Incrementally merge new search log rows into the session table, one load at a time.

    Each date in ``load_starts`` starts a new load. The initial load contains all earlier and undated rows.
    """
    start_dates = [parse_date(day) for day in load_starts]
    store = SessionStore(spark, table_dir or scratch_folder(spark, "sessions"))
    store.catch_up(read_table(spark, data_dir, "search_log"), start_dates)
    return store.read()
