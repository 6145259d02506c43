"""Independent DuckDB reference queries for the exact (non-approximate) ``traffic`` jobs with default arguments."""

from stayrank.plans.economics_sql import CONFIRMED
from stayrank.plans.logs_sql import (
    FLAT_SEARCHES,
    PROJECT_BOOKINGS,
    PROJECT_DETAILS,
    PROJECT_SEARCHES,
)
from stayrank.plans.sessions_sql import ALL_SESSIONS

SORT_AND_FILTER_USAGE = f"""
SELECT sort, coalesce(array_to_string(filters, ','), '') AS filter_names, count(*) AS n_searches,
       count(*) / sum(count(*)) OVER () AS search_share, count(DISTINCT nullif(trackingId, '')) AS n_visitors,
       count(*) FILTER (coalesce(len(ranks), 0) = 0) AS n_empty, n_empty / n_searches AS empty_rate
FROM ({FLAT_SEARCHES}) WHERE coalesce(pid, 0) = 0 GROUP BY 1, 2
"""

SEARCH_REFINEMENTS = f"""
WITH searches AS (
    SELECT DISTINCT trackingId, currentSearchTime AS t, vcid, checkIn, checkOut, pax, sort,
           filterInput.stars, filterInput.maxPrice, filterInput.payAtHotel
    FROM ({FLAT_SEARCHES}) WHERE coalesce(pid, 0) = 0 AND t IS NOT NULL AND trackingId <> ''),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trackingId ORDER BY t) AS number
    FROM (SELECT * FROM searches QUALIFY count(*) OVER (PARTITION BY trackingId, t) = 1))
SELECT concat_ws(',',
           if(a.vcid IS DISTINCT FROM b.vcid, 'city', NULL),
           if(a.checkIn IS DISTINCT FROM b.checkIn OR a.checkOut IS DISTINCT FROM b.checkOut, 'dates', NULL),
           if(a.pax IS DISTINCT FROM b.pax, 'pax', NULL),
           if(a.sort IS DISTINCT FROM b.sort, 'sort', NULL),
           if(a.stars IS DISTINCT FROM b.stars OR a.maxPrice IS DISTINCT FROM b.maxPrice
              OR a.payAtHotel IS DISTINCT FROM b.payAtHotel, 'filters', NULL)) AS changed,
       count(*) AS n_pairs, count(DISTINCT a.trackingId) AS n_visitors,
       avg(b.t - a.t) / 1000 AS mean_gap_seconds
FROM numbered a JOIN numbered b ON a.trackingId = b.trackingId AND b.number = a.number + 1
WHERE b.t - a.t <= 1800000
GROUP BY 1
"""

SESSION_DEPTH = f"""
SELECT flavour, algo, count(*) AS n_sessions, sum(s.n_pages)::BIGINT AS n_pages,
       count(*) FILTER (s.n_pages = 1) AS n_single_page, quantile_cont(len(hotels), 0.5) AS median_depth,
       quantile_cont(len(hotels), 0.9) AS p90_depth, max(len(hotels))::INTEGER AS max_depth,
       count(*) FILTER (list_unique(hotels) < list_count(hotels)) AS n_with_repeats
FROM ({ALL_SESSIONS}) s GROUP BY flavour, algo
"""

AUTOMATED_CLIENTS = f"""
WITH used AS (
    SELECT trackingId, currentSearchTime AS t, vcid FROM ({FLAT_SEARCHES})
    WHERE t IS NOT NULL AND trackingId <> ''),
bursts AS (
    SELECT *, count(*) OVER (PARTITION BY trackingId ORDER BY t RANGE 59999 PRECEDING) AS burst
    FROM (SELECT DISTINCT trackingId, t FROM used)),
cities AS (SELECT trackingId, count(DISTINCT vcid) AS n_cities FROM used GROUP BY ALL)
SELECT trackingId, max(burst) AS peak_requests, first(t ORDER BY burst DESC, t) AS peak_time,
       count(*) AS n_requests, n_cities
FROM bursts JOIN cities USING (trackingId) GROUP BY trackingId, n_cities HAVING max(burst) >= 10
"""

EXPOSURE_CONCENTRATION = f"""
WITH hotels AS (
    SELECT vcid, algo, vhid, count(*) AS shown
    FROM (SELECT vcid, algo, unnest(ranks) AS vhid FROM ({PROJECT_SEARCHES}))
    WHERE vcid IS NOT NULL AND vhid IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vcid, algo ORDER BY shown) AS i,
           count(*) OVER (PARTITION BY vcid, algo) AS n
    FROM hotels)
SELECT vcid, algo, n AS n_hotels, sum(shown)::BIGINT AS n_impressions,
       sum(shown) FILTER (i > n - 10) / sum(shown) AS top10_share,
       sum((2 * i - n - 1) * shown) / (n * sum(shown)) AS gini
FROM numbered GROUP BY vcid, algo, n
"""

HOTEL_POSITION_TREND = f"""
WITH pages AS (
    SELECT vcid, searchTime::DATE AS search_date, ranks,
           count(*) OVER (PARTITION BY vcid, searchTime::DATE) AS city_pages
    FROM ({PROJECT_SEARCHES})
    WHERE coalesce(pid, 0) = 0 AND sort IS NULL AND vcid IS NOT NULL AND searchTime IS NOT NULL),
daily AS (
    SELECT vcid, vhid, search_date, count(*) AS n_pages, avg(list_position(ranks, vhid)) AS mean_slot,
           count(*) / any_value(city_pages) AS page_share
    FROM (SELECT *, unnest(list_distinct(ranks)) AS vhid FROM pages) WHERE vhid IS NOT NULL GROUP BY ALL)
SELECT *, lag(search_date) OVER history AS previous_date, lag(mean_slot) OVER history AS previous_mean_slot
FROM daily WINDOW history AS (PARTITION BY vcid, vhid ORDER BY search_date)
"""

HOTEL_TRAILING_ACTIVITY = f"""
WITH activity AS (
    SELECT trackingId, unnest(ranks) AS vhid, searchTime AS t, 'shown' AS kind FROM ({FLAT_SEARCHES})
    UNION ALL SELECT trackingId, vhid, detailTime, 'view' FROM ({PROJECT_DETAILS})
    UNION ALL SELECT trackingId, vhid, bookingTime, 'booking' FROM ({PROJECT_BOOKINGS})),
daily AS (
    SELECT vhid, t::DATE AS activity_date, count(*) FILTER (kind = 'shown') AS n_shown,
           count(*) FILTER (kind = 'view') AS n_views, count(*) FILTER (kind = 'booking') AS n_bookings
    FROM activity WHERE trackingId IS NOT NULL AND vhid IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2)
SELECT *, (sum(n_shown) OVER last_week)::BIGINT AS shown_7d,
       (sum(n_views) OVER last_week)::BIGINT AS views_7d,
       (sum(n_bookings) OVER last_week)::BIGINT AS bookings_7d
FROM daily WINDOW last_week AS (PARTITION BY vhid ORDER BY activity_date RANGE INTERVAL 6 DAY PRECEDING)
"""

DEMAND_BY_STAY_NIGHT = f"""
WITH stays AS (
    SELECT vcid, checkIn, checkOut, trackingId, NULL AS rooms FROM ({FLAT_SEARCHES}) WHERE trackingId <> ''
    UNION ALL SELECT vcid, checkin, checkout, NULL, rooms FROM ({PROJECT_BOOKINGS}) WHERE {CONFIRMED}),
nights AS (
    SELECT *, unnest(range(try_strptime(checkIn, '%Y%m%d'), try_strptime(checkOut, '%Y%m%d'),
                           INTERVAL 1 DAY))::DATE AS night
    FROM stays
    WHERE vcid IS NOT NULL AND checkIn SIMILAR TO '20[0-9]{{6}}' AND checkOut SIMILAR TO '20[0-9]{{6}}')
SELECT vcid, night, count(DISTINCT trackingId) AS n_searchers,
       count(*) FILTER (trackingId IS NULL) AS n_bookings, coalesce(sum(rooms), 0)::BIGINT AS n_rooms
FROM nights GROUP BY vcid, night
"""
