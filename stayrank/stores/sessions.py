"""Search session tables, built per load day or merged incrementally across all loads."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.clock import to_year_month, parse_stay_date
from stayrank.operators.extracts import project_searches, result_pages
from stayrank.operators.locality import (
    MAY_MATCH,
    flag_bloom_matches,
    apply_bloom_filter,
)
from stayrank.operators.sessions import (
    CONTEXT_COLUMNS,
    PAGE_ORDER,
    collect_sessions,
    context_id,
    flatten_session_hotels,
    sessionize,
)
from stayrank.sources.scratch import HIGH_COMPRESSION_CODEC, materialize, scratch_scope
from stayrank.sources.tables import Load, VersionedTable


class DailySessionTable:
    """Sessions partitioned by load day. Each day is sessionized separately, so it can be rebuilt independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="searchDay")

    def backfill(self, search_log: DataFrame, days_per_commit: int = 31) -> list[date]:
        """Build sessions for the log days that are not committed yet, and return those days.

        Days are batched into jobs to improve cluster utilization; an interruption loses at most one batch.
        """
        days = sorted(
            row.day for row in search_log.select("day").dropna().distinct().collect()
        )
        pending_days = [
            day for day in days if not self.table.has(_make_daily_load(day))
        ]
        for offset in range(0, len(pending_days), days_per_commit):
            self.rebuild(search_log, pending_days[offset : offset + days_per_commit])
        if not self.table.exists:
            self.rebuild(search_log, [])
        return pending_days

    def rebuild(self, search_log: DataFrame, days: Sequence[date]) -> None:
        """Overwrite only the partitions for ``days``, even if they are already committed."""
        with scratch_scope():
            sessions = sessionize(
                project_searches(_filter_by_days(search_log, days)),
                ("searchDay", *CONTEXT_COLUMNS),
            )
            self.table.replace_partitions(sessions, days, *map(_make_daily_load, days))

    def read(self) -> DataFrame:
        return self.table.read()


class SessionStore:
    """Sessions built from all pages merged so far, including late and out-of-order pages.

    A late page can extend, merge, split or renumber its context's sessions, so sessions are stored with their
    pages. Each load re-sessionizes the affected contexts and appends them under a new ``revision``.
    Reads return each context's latest revision, and compaction removes the superseded ones.

    The table is partitioned by check-in month. Check-in is part of the context and users do not search for past
    dates, so a load can prune the older partitions.
    """

    PARTITION = "checkInMonth"
    KEYS = (*CONTEXT_COLUMNS, PARTITION)
    PAGE_DETAILS = ("searchTime", "searchDay")

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            self.PARTITION,
            sort_by="revision",
            compression=HIGH_COMPRESSION_CODEC,
        )

    def catch_up(self, search_log: DataFrame, load_starts: Sequence[date] = ()) -> None:
        """Incrementally merge new log rows, starting a separate load at each date in ``load_starts``.

        The table records the row count of each load day. Days whose count has increased are diffed against the
        stored pages, so the result does not depend on how the log files were appended to or rewritten.
        """
        boundaries = sorted(load_starts)
        row_counts = dict(search_log.groupBy("day").count().collect())
        pending_days = sorted(
            (
                day
                for day, n_rows in row_counts.items()
                if not self.table.has(_make_daily_load(day, n_rows))
            ),
            key=_day_sort_key,
        )
        for _, group in groupby(
            pending_days, lambda day: bisect_right(boundaries, _day_sort_key(day))
        ):
            days = list(group)
            with scratch_scope():
                pages = self._pages(_filter_by_days(search_log, days))
                if any(self.table.has(_make_daily_load(day)) for day in days):
                    pages = materialize(pages.exceptAll(self._stored_pages(pages)))
                self._revise(
                    pages, [_make_daily_load(day, row_counts[day]) for day in days]
                )
        if not self.table.exists:
            self._revise(self._pages(_filter_by_days(search_log, [])), [])

    def merge(self, search_log: DataFrame, load: Load) -> None:
        """Merge a load of new search log rows, skipping it if it is already committed."""
        if not self.table.has(load):
            with scratch_scope():
                self._revise(self._pages(search_log), [load])

    def read(self) -> DataFrame:
        return flatten_session_hotels(
            _filter_latest_revisions(self.table.read()).drop(
                self.PARTITION, "contextId", "revision"
            )
        )

    def _pages(self, search_log: DataFrame) -> DataFrame:
        pages = result_pages(search_log).withColumn(
            self.PARTITION, to_year_month(parse_stay_date("checkIn"))
        )
        return pages.select(*self.KEYS, *PAGE_ORDER, *self.PAGE_DETAILS)

    def _stored_pages(self, pages: DataFrame) -> DataFrame:
        """Return the stored pages for the contexts in ``pages``. Only revisions containing them are fully read."""
        affected_contexts = materialize(
            pages.select(context_id(), self.PARTITION).distinct()
        )
        stored = self.table.read(self.table.partitions_of(affected_contexts))
        matched_by_context = stored.join(
            affected_contexts, "contextId", "semi"
        ).groupBy("contextId")
        latest_revisions = materialize(
            matched_by_context.agg(F.max("revision").alias("revision"))
        )
        revision_ids = [
            row.revision
            for row in latest_revisions.select("revision").distinct().collect()
        ]
        candidates = apply_bloom_filter(
            stored.filter(F.col("revision").isin(revision_ids)),
            latest_revisions,
            ["contextId"],
        )
        sessions = candidates.join(latest_revisions, latest_revisions.columns, "semi")
        return materialize(sessions.select(*self.KEYS, F.inline("pages")))

    def _revise(self, pages: DataFrame, loads: Sequence[Load]) -> None:
        if self.table.exists:
            pages = pages.unionByName(self._stored_pages(pages))
        sessions = collect_sessions(pages, self.KEYS, page_details=self.PAGE_DETAILS)
        revision = F.lit(self.table.version + 1).cast("long").alias("revision")
        self.table.append(
            sessions.select("*", context_id(), revision),
            *loads,
            fold=_filter_latest_revisions,
            balance=False,
        )


def _filter_latest_revisions(sessions: DataFrame) -> DataFrame:
    """Keep each context's latest revision. A Bloom filter avoids shuffling most single-revision sessions."""
    revision_bounds = sessions.groupBy("contextId").agg(
        F.min("revision").alias("oldest"), F.max("revision").alias("newest")
    )
    revised_contexts = materialize(revision_bounds.filter("oldest < newest"))
    flagged = flag_bloom_matches(sessions, revised_contexts, ["contextId"])
    candidates = flagged.filter(MAY_MATCH).join(revised_contexts, "contextId", "left")
    current = candidates.filter("newest IS NULL OR revision = newest").select(
        sessions.columns
    )
    return flagged.filter(~F.col(MAY_MATCH)).drop(MAY_MATCH).unionByName(current)


def _make_daily_load(day: date | None, n_rows: int = 0) -> Load:
    return Load(f"day={day}", n_rows)


def _day_sort_key(day: date | None) -> date:
    """Return a sort key that orders a null day first."""
    return day or date.min


def _filter_by_days(search_log: DataFrame, days: Sequence[date | None]) -> DataFrame:
    day_filter = F.col("day").isin([day for day in days if day is not None])
    return search_log.filter(
        day_filter | F.isnull("day") if None in days else day_filter
    )
