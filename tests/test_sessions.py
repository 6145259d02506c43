import random
from datetime import datetime, timedelta

import pytest

from stayrank.operators import sessions
from tests.helpers import assert_rows, column

SCHEMA = "trackingId string, searchTime timestamp_ntz, currentSearchTime long, pid int, ranks array<string>"
KEYS = ["trackingId"]

# (request time in ms, page index, hotels, expected isNewSession, expected sessionId)
PAGES = [
    (0, 1, "ab", 1, 1),
    (1_800_000, 2, "bc", 0, 1),
    (3_600_001, 3, "d", 1, 2),
    (3_600_002, 0, "e", 1, 3),
    (3_600_003, None, "f", 1, 5),
    (3_600_003, 0, "g", 1, 5),
    (3_600_004, 1, "h", 0, 5),
]


@pytest.fixture(params=["ordinary", "hot"], autouse=True)
def lane(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


def pages(spark, rows):
    start = datetime(2024, 3, 1)
    records = [
        ("t", start + timedelta(milliseconds=ms or 0), ms, pid, list(hotels))
        for ms, pid, hotels, *_ in rows
    ]
    return spark.createDataFrame(random.Random(1).sample(records, len(records)), SCHEMA)


def hotels_by_session(df):
    return {row.sessionId: "".join(row.hotels) for row in df.collect()}


def test_assign_session_id_handles_gaps_first_pages_and_ties(spark):
    sessionized = sessions.assign_session_id(pages(spark, PAGES), KEYS)
    expected = [
        (ms, pid, is_new_session, session_id)
        for ms, pid, _, is_new_session, session_id in PAGES
    ]
    assert_rows(
        sessionized.select("currentSearchTime", "pid", "isNewSession", "sessionId"),
        expected,
    )


def test_sessionize_preserves_hotel_order_and_duplicates(spark):
    result = sessions.sessionize(pages(spark, PAGES), KEYS)
    assert hotels_by_session(result) == {1: "abbc", 2: "d", 3: "e", 5: "fgh"}


def test_chained_steps_match_sessionize(spark):
    aggregated = sessions.aggregate_sessions(
        sessions.assign_session_id(pages(spark, PAGES), KEYS), KEYS
    )
    assert hotels_by_session(sessions.flatten_session_hotels(aggregated)) == {
        1: "abbc",
        2: "d",
        3: "e",
        5: "fgh",
    }


def test_empty_page_does_not_extend_session(spark):
    rows = [(0, 0, "a"), (1_000_000, 1, ""), (2_000_000, 2, "b")]
    assert hotels_by_session(sessions.sessionize(pages(spark, rows), KEYS)) == {
        1: "a",
        2: "b",
    }
    assert hotels_by_session(
        sessions.sessionize(pages(spark, rows), KEYS, gap_ms=2_000_000)
    ) == {1: "ab"}


def test_duplicate_pages_are_preserved(spark):
    df = pages(spark, [(None, 4, "x")] * 2 + [(5, 0, "ab")] * 3 + [(6, 1, "c")] * 2)
    assert hotels_by_session(sessions.sessionize(df, KEYS)) == {2: "xx", 5: "abababcc"}
    previous_times = column(sessions.previous_search_time(df, KEYS), "lastSearchTime")
    assert sorted(previous_times, key=str) == [5, 5, 5, 6, None, None, None]
