"""Independent DuckDB reference queries for the output of the ``streams`` jobs after all input is processed."""

from stayrank.plans.economics_sql import CONFIRMED, MERGE_BOOKING_UPDATES
from stayrank.plans.logs_sql import FLAT_SEARCHES, PROJECT_DETAILS
from stayrank.plans.sessions_sql import SEARCH_SESSIONS_ALL_CITIES

STREAM_SEARCH_SESSIONS = SEARCH_SESSIONS_ALL_CITIES

STREAM_SEARCH_TRAFFIC = f"""
SELECT vcid, time_bucket(INTERVAL 30 MINUTE, searchTime) - to_minutes(shift) AS window_start,
       count(*) AS n_pages, count(*) FILTER (coalesce(len(ranks), 0) = 0) AS n_empty,
       coalesce(sum(list_count(ranks)), 0)::BIGINT AS n_impressions, n_empty / n_pages AS empty_rate
FROM ({FLAT_SEARCHES}), (VALUES (0), (30)) shifts(shift)
WHERE searchTime IS NOT NULL AND vcid IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DETAIL_VIEWS = f"""
SELECT DISTINCT detailTime::DATE AS view_date, * FROM ({PROJECT_DETAILS})
WHERE detailTime IS NOT NULL AND trackingId IS NOT NULL
"""

STREAM_HOTEL_INTEREST = f"""
SELECT vhid, count(*) AS n_views, max(detailTime) AS last_view, sum(pow(0.5, age / 2)) AS interest
FROM (SELECT *, date_diff('microsecond', detailTime, max(detailTime) OVER (PARTITION BY vhid)) / 86400e6 AS age
      FROM ({PROJECT_DETAILS}) WHERE trackingId IS NOT NULL AND vhid IS NOT NULL AND detailTime IS NOT NULL)
GROUP BY vhid
"""

STREAM_VIEW_CONVERSIONS = f"""
SELECT DISTINCT booking_id, detailTime, trackingId, vhid, bookingdate AS bookingTime
FROM bookings JOIN ({PROJECT_DETAILS})
  ON trackingId = tid AND vhid = voyagerhotelid::VARCHAR
 AND detailTime BETWEEN bookingdate - INTERVAL 24 HOUR AND bookingdate
WHERE tid <> ''
"""

STREAM_CONFIRMED_STAYS = f"""
SELECT voyagercityid::VARCHAR AS vcid, voyagerhotelid::VARCHAR AS vhid, count(*) AS n_bookings,
       coalesce(sum(room_nights) FILTER ({CONFIRMED}), 0)::BIGINT AS confirmed_nights
FROM ({MERGE_BOOKING_UPDATES})
WHERE voyagercityid IS NOT NULL AND voyagerhotelid IS NOT NULL
GROUP BY 1, 2
"""
