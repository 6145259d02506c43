"""Labelled impressions as the numbered query groups of a learning-to-rank data set, split by time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import start_of_day
from stayrank.operators.locality import ROWS_PER_TASK, apply_bloom_filter
from stayrank.operators.outcomes import BOOKING_HORIZON
from stayrank.operators.ranking import number_in_order
from stayrank.operators.sessions import (
    PAGE_ORDER,
    SESSION_KEY,
    VISITOR_KEY,
    pages_by_session,
)
from stayrank.operators.skew import KeyStrategy, broadcast_if_small, apply_per_key
from stayrank.session import task_count
from stayrank.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

SESSION_ORDER = ("searchTime", "sessionEnd", "trackingId", "vcid")

# With the split in the key, a filter on it reaches both sides of the last join.
QUERY_GROUP_KEY = (*SESSION_KEY, "split")


def query_groups(
    impressions: DataFrame, searches: DataFrame, split_ends: Mapping[str, date]
) -> DataFrame:
    """Keep the impressions of the sessions that a ranker can learn from, and add their ``split`` and ``qid``.

    ``impressions`` come from ``follow_impressions`` over these ``searches``. Each split runs from the end of the one
    before it up to its own end. A session must have two different outcomes, and lie in one split together with the
    time in which a booking can still label it, so that no label depends on a later split.

    ``qid`` counts a split's sessions from 1 in ``SESSION_ORDER`` and then by their hotel lists, so it does not depend
    on the order of the input. A session's rows come in one partition.
    """
    if not split_ends or any(
        later <= sooner for sooner, later in pairwise(split_ends.values())
    ):
        raise ValueError(
            "there must be a split, and each must end after the one before it"
        )
    split = _assign_split(F.col("searchTime"), split_ends)
    closes_in = _assign_split(F.col("sessionEnd") + F.lit(BOOKING_HORIZON), split_ends)
    rows = materialize(
        impressions.filter(split == closes_in).withColumn("split", split),
        HIGH_COMPRESSION_CODEC,
    )

    has_choice = (F.min("outcome") < F.max("outcome")).alias("has_choice")
    sessions = rows.groupBy(*dict.fromkeys([*QUERY_GROUP_KEY, *SESSION_ORDER])).agg(
        has_choice
    )
    sessions = materialize(sessions.filter("has_choice").drop("has_choice"))
    listed = sessions.join(
        _collect_tied_session_hotels(sessions, searches), list(SESSION_KEY), "left"
    )
    # Splits follow one another in time, so each is one run of the numbers.
    numbered = number_in_order(listed, [*SESSION_ORDER, "hotels"], "number")
    firsts = F.broadcast(numbered.groupBy("split").agg(F.min("number").alias("first")))
    qid = (F.col("number") - F.col("first") + 1).alias("qid")
    qids = numbered.join(firsts, "split").select(*QUERY_GROUP_KEY, qid)
    tasks = task_count(rows.sparkSession, rows.count(), ROWS_PER_TASK)
    grouped = apply_bloom_filter(rows, sessions, SESSION_KEY).repartition(
        tasks, *QUERY_GROUP_KEY
    )
    return grouped.join(qids.hint("shuffle_hash"), list(QUERY_GROUP_KEY))


def _assign_split(time: Column, split_ends: Mapping[str, date]) -> Column:
    return F.coalesce(
        *(F.when(time < start_of_day(end), name) for name, end in split_ends.items())
    )


def _collect_tied_session_hotels(sessions: DataFrame, searches: DataFrame) -> DataFrame:
    """The ``hotels`` of the few sessions that tie in ``SESSION_ORDER``. No other session is gathered into a row."""
    keyed = sessions.withColumn("place", F.struct(*SESSION_ORDER))
    shared_places = keyed.groupBy("place").count().filter(F.col("count") > 1)
    tied = broadcast_if_small(
        materialize(keyed.join(shared_places, "place", "semi").select(*SESSION_KEY))
    )

    def hotel_lists(lane: KeyStrategy, visitor_searches: DataFrame) -> DataFrame:
        pages = pages_by_session(lane, visitor_searches).rows.join(
            tied, list(SESSION_KEY), "semi"
        )
        in_order = F.sort_array(lane.list_of(F.struct(*PAGE_ORDER)))
        return pages.groupBy(*SESSION_KEY).agg(
            F.flatten(in_order["ranks"]).alias("hotels")
        )

    return materialize(
        apply_per_key(
            VISITOR_KEY, hotel_lists, searches.join(tied, list(VISITOR_KEY), "semi")
        )
    )
