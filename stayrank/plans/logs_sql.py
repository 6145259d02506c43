"""Independent DuckDB reference queries for the jobs in ``logs``, with default arguments."""

from stayrank.plans.settings import CITY, END, START

_IN_RANGE = f"day BETWEEN DATE '{START}' AND DATE '{END}'"

CONTEXT_COLUMNS = "vcid, flavour, checkIn, checkOut, pax, userId, email, trackingId, sort, filters, filterInput, algo"

FLAT_SEARCHES = """
SELECT day AS searchDay, eventTime + INTERVAL 330 MINUTE AS searchTime, currentTime AS currentSearchTime,
       vcid_key AS vcid, inputData.flavour, inputData.checkIn, inputData.checkOut, inputData.pax,
       inputData.userId, inputData.email, inputData.trackingId,
       list_filter(inputData.params, lambda p: p.key = 's')[1].value.value[1] AS sort,
       list_filter([CASE WHEN len(inputData.filterInput.stars) > 0 THEN 'stars' END,
                    CASE WHEN inputData.filterInput.maxPrice IS NOT NULL THEN 'maxPrice' END,
                    CASE WHEN inputData.filterInput.payAtHotel IS NOT NULL THEN 'payAtHotel' END],
                   lambda name: name IS NOT NULL) AS filters,
       inputData.filterInput, string_split(outputData.configId, '_')[-1] AS algo, pid,
       outputData.rankList.ranks
FROM search_log
"""

PROJECT_SEARCHES = (
    f"SELECT * FROM ({FLAT_SEARCHES}) WHERE trackingId IS NOT NULL AND len(ranks) > 0"
)

PROJECT_DETAILS = """
SELECT eventTime + INTERVAL 330 MINUTE AS detailTime, detailsDataLog.cityId::VARCHAR AS vcid,
       detailsDataLog.flavour, detailsDataLog.checkIn, detailsDataLog.checkOut, detailsDataLog.pax,
       detailsDataLog.userId, detailsDataLog.email, detailsDataLog.trackingID AS trackingId,
       detailsDataLog.hotelId::VARCHAR AS vhid
FROM detail_log
"""

PROJECT_BOOKINGS = """
SELECT bookingdate AS bookingTime, voyagercityid::VARCHAR AS vcid, voyagerhotelid::VARCHAR AS vhid, flavour,
       checkin, checkout, rooms, adults, children, uid AS userId, email, tid AS trackingId, status, paymode
FROM bookings
"""


def build_numbered_pages_sql(
    pages_sql: str, context_columns: str = CONTEXT_COLUMNS
) -> str:
    """Build SQL that numbers the pages within each search context and adds a new-session flag and session ID."""
    return f"""
    SELECT *, (sum(isNewSession) OVER (PARTITION BY {context_columns} ORDER BY currentSearchTime NULLS FIRST))::BIGINT
              AS sessionId
    FROM (
        SELECT *, row_number() OVER in_order AS page_number,
               lag(currentSearchTime) OVER in_order AS lastSearchTime,
               CASE WHEN pid <> 0 AND currentSearchTime - lastSearchTime <= 1800000 THEN 0 ELSE 1 END
                   AS isNewSession
        FROM ({pages_sql})
        WINDOW in_order AS (
            PARTITION BY {context_columns}
            ORDER BY currentSearchTime NULLS FIRST, pid NULLS FIRST,
                     list_transform(ranks, lambda hotel: coalesce('1' || hotel, '0')), searchTime NULLS FIRST))
    """


def build_sessions_sql(pages_sql: str, context_columns: str = CONTEXT_COLUMNS) -> str:
    """Build SQL that aggregates pages into sessions, including each session's end time, page count and pages."""
    return f"""
    SELECT {context_columns}, sessionId, min(searchTime) AS searchTime,
           flatten(list(ranks ORDER BY page_number)) AS hotels,
           max(searchTime) AS sessionEnd, count(*) AS n_pages,
           list(struct_pack(currentSearchTime, pid, ranks, searchTime) ORDER BY page_number) AS pages
    FROM ({build_numbered_pages_sql(pages_sql, context_columns)})
    GROUP BY {context_columns}, sessionId
    """


_PAGES_IN_SCOPE = f"{PROJECT_SEARCHES} AND vcid = '{CITY}' AND searchDay BETWEEN '{START}' AND '{END}'"

SEARCH_SESSIONS = f"SELECT {CONTEXT_COLUMNS}, sessionId, searchTime, hotels FROM ({build_sessions_sql(_PAGES_IN_SCOPE)})"

DETAIL_VIEWS = f"""{PROJECT_DETAILS}
WHERE {_IN_RANGE} AND detailsDataLog.cityId::VARCHAR = '{CITY}' AND detailsDataLog.trackingID IS NOT NULL
"""

TRACKED_BOOKINGS = f"""{PROJECT_BOOKINGS}
WHERE {_IN_RANGE} AND month BETWEEN {START:%Y%m} AND {END:%Y%m}
  AND voyagercityid::VARCHAR = '{CITY}' AND tid IS NOT NULL
"""

PREPARE_RANKING_LOGS = f"""
SELECT 'searches' AS extract_name, count(*) AS n_rows, count(DISTINCT trackingId) AS n_visitors,
       min(searchTime) AS first_time, max(searchTime) AS last_time
FROM ({SEARCH_SESSIONS})
UNION ALL
SELECT 'details', count(*), count(DISTINCT trackingId), min(detailTime), max(detailTime)
FROM ({DETAIL_VIEWS})
UNION ALL
SELECT 'bookings', count(*), count(DISTINCT trackingId), min(bookingTime), max(bookingTime)
FROM ({TRACKED_BOOKINGS})
"""

SCAN_CATALOG_TABLE = "SELECT * FROM bookings"

FILTER_DAY_RANGE = f"SELECT * FROM detail_log WHERE {_IN_RANGE}"

FILTER_MONTH_RANGE = (
    f"SELECT * FROM bookings WHERE month BETWEEN {START:%Y%m} AND {END:%Y%m}"
)

FILTER_CITY = (
    f"SELECT * FROM detail_log WHERE detailsDataLog.cityId::VARCHAR = '{CITY}'"
)

FILTER_TRACKED = "SELECT * FROM bookings WHERE tid IS NOT NULL"

FILTER_NONEMPTY_RESULTS = (
    "SELECT * FROM search_log WHERE len(outputData.rankList.ranks) > 0"
)

EXTRACT_SORT_PARAM = (
    f"SELECT currentSearchTime AS currentTime, trackingId, sort FROM ({FLAT_SEARCHES})"
)

EXTRACT_ACTIVE_FILTERS = f"SELECT currentSearchTime AS currentTime, trackingId, filters FROM ({FLAT_SEARCHES})"

EXTRACT_ALGO = (
    f"SELECT currentSearchTime AS currentTime, trackingId, algo FROM ({FLAT_SEARCHES})"
)

LOCALIZE_EVENT_TIME = """
SELECT currentTime, inputData.trackingId, eventTime, eventTime + INTERVAL 330 MINUTE AS searchTime
FROM search_log
"""
