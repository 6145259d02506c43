"""Independent DuckDB reference queries for the ``sessions`` jobs with default arguments."""

from stayrank.plans.logs_sql import (
    CONTEXT_COLUMNS,
    PROJECT_SEARCHES,
    build_numbered_pages_sql,
    build_sessions_sql,
)

ALL_SESSIONS = build_sessions_sql(PROJECT_SEARCHES)

SEARCH_SESSIONS_ALL_CITIES = (
    f"SELECT {CONTEXT_COLUMNS}, sessionId, searchTime, hotels FROM ({ALL_SESSIONS})"
)

ASSIGN_SESSION_ID = f"""
SELECT {CONTEXT_COLUMNS}, currentSearchTime, pid, ranks, lastSearchTime, isNewSession, sessionId
FROM ({build_numbered_pages_sql(PROJECT_SEARCHES)})
"""

FLAG_SESSION_START = f"SELECT * EXCLUDE (sessionId) FROM ({ASSIGN_SESSION_ID})"

PREVIOUS_SEARCH_TIME = f"SELECT * EXCLUDE (isNewSession) FROM ({FLAG_SESSION_START})"

AGGREGATE_SESSIONS = (
    f"SELECT {CONTEXT_COLUMNS}, sessionId, searchTime, pages FROM ({ALL_SESSIONS})"
)

FLATTEN_SESSION_HOTELS = SEARCH_SESSIONS_ALL_CITIES

DAILY_SESSION_BACKFILL = f"""
SELECT searchDay, {CONTEXT_COLUMNS}, sessionId, searchTime, hotels
FROM ({build_sessions_sql(PROJECT_SEARCHES, "searchDay, " + CONTEXT_COLUMNS)})
WHERE searchDay IS NOT NULL
"""

MERGE_NEW_SEARCH_PAGES = SEARCH_SESSIONS_ALL_CITIES
