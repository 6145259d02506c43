"""Sessionize search result pages.

A context is a visitor and their search parameters: changing the city, dates, party, sort or a filter starts
a new context. Within a context, a session runs from a first page until the next first page or an inactivity timeout.
The input is flattened searches; untracked searches and those with no results are ignored. Output does not
depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import fingerprint
from stayrank.functions.search import SESSION_GAP_MS, starts_session
from stayrank.operators.extracts import REQUEST_FIELDS
from stayrank.operators.filters import filter_nonempty_results, filter_tracked
from stayrank.operators.skew import COPIES, COPY, KeyStrategy, apply_per_key
from stayrank.operators.windows import OrderedGroups, earlier, so_far

CONTEXT_COLUMNS = (
    "vcid",
    *REQUEST_FIELDS,
    "trackingId",
    "sort",
    "filters",
    "filterInput",
    "algo",
)
PAGE_ORDER = ("currentSearchTime", "pid", "ranks")
PAGE_DETAILS = ("searchTime",)

VISITOR_KEY = ("trackingId",)

# Limit task size: each task sorts its pages several times, and every page includes a hotel list.
PAGES_PER_TASK = 100_000

# Compact session key for when the twelve context columns are not needed.
SESSION_KEY = ("trackingId", "contextId", "sessionId")


def previous_search_time(
    searches: DataFrame, keys: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Add ``lastSearchTime``, the request time of the previous page in the same context."""
    return _apply_per_context(searches, keys, _expand_duplicates)


def flag_session_start(pages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add ``isNewSession``. Requires the ``lastSearchTime`` column."""
    is_new_session = starts_session(
        "pid", "currentSearchTime", "lastSearchTime", gap_ms
    )
    return pages.withColumn("isNewSession", is_new_session)


def assign_session_id(
    searches: DataFrame,
    keys: Sequence[str] = CONTEXT_COLUMNS,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Add ``lastSearchTime``, ``isNewSession`` and ``sessionId``, the running count of session starts per context.

    Pages requested in the same millisecond share a session, so ids can have gaps.
    """
    with_ids = _apply_per_context(
        searches,
        keys,
        lambda lane, contexts: _expand_duplicates(
            lane, _assign_session_ids(contexts, gap_ms)
        ),
    )
    flagged = flag_session_start(with_ids, gap_ms)
    return flagged.select(
        *searches.columns, "lastSearchTime", "isNewSession", "sessionId"
    )


def aggregate_sessions(
    pages: DataFrame, keys: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Aggregate pages by context and ``sessionId``, returning the earliest ``searchTime`` and sorted ``pages``.

    Each page is a struct of request time, index, hotels and log time, which is enough to reconstruct it.
    """
    return _aggregate_session_pages(KeyStrategy(), pages, keys, PAGE_DETAILS)


def flatten_session_hotels(sessions: DataFrame) -> DataFrame:
    """Flatten each session's ``pages`` into a ``hotels`` array, keeping duplicates and nulls."""
    return sessions.withColumn("hotels", F.flatten("pages.ranks")).drop("pages")


def collect_sessions(
    searches: DataFrame,
    keys: Sequence[str] = CONTEXT_COLUMNS,
    gap_ms: int = SESSION_GAP_MS,
    page_details: Sequence[str] = PAGE_DETAILS,
) -> DataFrame:
    """Assign session ids and aggregate in one shuffle. Each page keeps its sort columns and ``page_details``."""

    def build_sessions(lane: KeyStrategy, contexts: OrderedGroups) -> DataFrame:
        return _aggregate_session_pages(
            lane, _assign_session_ids(contexts, gap_ms).rows, keys, page_details
        )

    return _apply_per_context(searches, keys, build_sessions)


def sessionize(
    searches: DataFrame,
    keys: Sequence[str] = CONTEXT_COLUMNS,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Group searches into sessions with their ordered hotel lists."""
    return flatten_session_hotels(collect_sessions(searches, keys, gap_ms))


def context_id() -> Column:
    """Return ``contextId``, a compact hash of the twelve context columns."""
    return fingerprint(*CONTEXT_COLUMNS).alias("contextId")


def pages_by_session(
    lane: KeyStrategy, searches: DataFrame, *extra_cols: str
) -> OrderedGroups:
    """Group pages by ``SESSION_KEY`` using the ``lane`` strategy, for jobs that do not need one row per session.

    The context is replaced by its fingerprint. Other non-key, non-sort columns are kept only if in ``extra_cols``.
    """
    pages = searches.select("trackingId", context_id(), *extra_cols, *PAGE_ORDER)
    return _assign_session_ids(
        _group_by_context(lane, pages, ("trackingId", "contextId")), SESSION_GAP_MS
    ).within("sessionId")


def _apply_per_context(
    searches: DataFrame,
    keys: Sequence[str],
    transform_fn: Callable[[KeyStrategy, OrderedGroups], DataFrame],
) -> DataFrame:
    # The tracking id is the most selective key. Putting it first speeds up sorting, and it suffices to detect hot keys.
    keys = sorted(keys, key=lambda name: name not in VISITOR_KEY)
    return apply_per_key(
        keys[:1],
        lambda lane, df: transform_fn(lane, _group_by_context(lane, df, keys)),
        filter_tracked(searches),
        rows_per_task=PAGES_PER_TASK,
    )


def _group_by_context(
    lane: KeyStrategy, searches: DataFrame, keys: Sequence[str]
) -> OrderedGroups:
    pages = searches.transform(filter_tracked).transform(filter_nonempty_results)
    contexts = lane.ordered(lane.collapse(pages), keys, PAGE_ORDER)
    return contexts.measure(lastSearchTime=earlier(F.max, "currentSearchTime"))


def _assign_session_ids(contexts: OrderedGroups, gap_ms: int) -> OrderedGroups:
    # A page's first occurrence is compared with the previous page; each duplicate is compared with the page itself.
    first_is_start = starts_session(
        "pid", "currentSearchTime", "lastSearchTime", gap_ms
    )
    duplicate_is_start = starts_session(
        "pid", "currentSearchTime", "currentSearchTime", gap_ms
    )
    return contexts.measure(
        sessionId=so_far(
            F.sum, first_is_start + (F.col(COPIES) - 1) * duplicate_is_start
        )
    )


def _aggregate_session_pages(
    lane: KeyStrategy,
    pages: DataFrame,
    keys: Sequence[str],
    page_details: Sequence[str],
) -> DataFrame:
    sorted_pages = F.sort_array(lane.list_of(F.struct(*PAGE_ORDER, *page_details)))
    return pages.groupBy(*keys, "sessionId").agg(
        F.min("searchTime").alias("searchTime"), sorted_pages.alias("pages")
    )


def _expand_duplicates(lane: KeyStrategy, contexts: OrderedGroups) -> DataFrame:
    previous_time = F.when(F.col(COPY) == 1, F.col("lastSearchTime")).otherwise(
        F.col("currentSearchTime")
    )
    return (
        lane.expand(contexts.rows)
        .withColumn("lastSearchTime", previous_time)
        .drop(COPY)
    )
