"""Independent DuckDB reference queries for the ``responses`` jobs with default arguments."""

from stayrank.plans.economics_sql import BOOKING_ECONOMICS, CONFIRMED, REVENUE_TOTALS
from stayrank.plans.logs_sql import (
    FLAT_SEARCHES,
    PROJECT_BOOKINGS,
    PROJECT_DETAILS,
    PROJECT_SEARCHES,
)
from stayrank.plans.popularity_sql import STAY_COUNT_POPULARITY
from stayrank.plans.sessions_sql import ALL_SESSIONS

SESSION_OUTCOMES_WITH_DETAILS = f"""
WITH sessions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS session FROM ({ALL_SESSIONS}) WHERE trackingId <> ''),
shown AS (
    SELECT session, trackingId, vcid, algo, sort, searchTime, sessionEnd, hotels, vhid, min(slot)::INTEGER AS position
    FROM (SELECT *, unnest(hotels) AS vhid, generate_subscripts(hotels, 1) AS slot FROM sessions)
    WHERE vhid IS NOT NULL GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM ({PROJECT_BOOKINGS}) b WHERE b.trackingId = s.trackingId AND b.vhid = s.vhid
                 AND bookingTime BETWEEN searchTime AND sessionEnd + INTERVAL 24 HOUR) THEN 2
    WHEN EXISTS (SELECT 1 FROM ({PROJECT_DETAILS}) v WHERE v.trackingId = s.trackingId AND v.vhid = s.vhid
                 AND detailTime BETWEEN searchTime AND sessionEnd + INTERVAL 30 MINUTE) THEN 1
    ELSE 0 END AS outcome
FROM shown s
"""

SESSION_OUTCOMES = (
    f"SELECT * EXCLUDE (sessionEnd, hotels) FROM ({SESSION_OUTCOMES_WITH_DETAILS})"
)

IMPRESSION_OUTCOMES = f"SELECT * EXCLUDE (session) FROM ({SESSION_OUTCOMES})"

PUBLISH_IMPRESSION_LABELS = f"""
SELECT searchTime::DATE AS search_date, count(*) AS n_shown, count(*) FILTER (outcome > 0) AS n_engaged,
       count(*) FILTER (outcome = 2) AS n_booked
FROM ({SESSION_OUTCOMES}) GROUP BY 1
"""

_SLOTS = f"""(
SELECT trackingId, searchTime, pid, algo, unnest(ranks) AS vhid, generate_subscripts(ranks, 1)::INTEGER AS slot
FROM ({FLAT_SEARCHES}))
"""

ATTRIBUTE_DETAIL_VIEWS = f"""
WITH views AS MATERIALIZED (
    SELECT *, row_number() OVER () AS view_number FROM ({PROJECT_DETAILS})
    WHERE trackingId <> '' AND vhid IS NOT NULL AND detailTime IS NOT NULL)
SELECT v.trackingId, v.vhid, detailTime, searchTime, pid, slot, algo
FROM views v LEFT JOIN {_SLOTS} s
  ON s.trackingId = v.trackingId AND s.vhid = v.vhid
 AND searchTime BETWEEN detailTime - INTERVAL 30 MINUTE AND detailTime
QUALIFY row_number() OVER (
    PARTITION BY view_number ORDER BY searchTime DESC, slot, pid NULLS FIRST, algo NULLS FIRST) = 1
"""

ATTRIBUTE_BOOKINGS = f"""
SELECT booking_id, count(DISTINCT searchTime) AS n_touches,
       min(searchTime) AS first_touch, max(searchTime) AS last_touch,
       first(algo ORDER BY searchTime, algo NULLS LAST) AS first_algo,
       first(algo ORDER BY searchTime DESC, algo NULLS LAST) AS last_algo
FROM bookings JOIN {_SLOTS}
  ON trackingId = tid AND vhid = voyagerhotelid::VARCHAR
 AND searchTime BETWEEN bookingdate - INTERVAL 168 HOUR AND bookingdate
WHERE tid <> ''
GROUP BY booking_id
"""

REVENUE_BY_ALGO = f"""
SELECT *, margin / n_bookings AS margin_per_booking
FROM (SELECT last_algo AS algo, {REVENUE_TOTALS}
      FROM ({ATTRIBUTE_BOOKINGS}) JOIN ({BOOKING_ECONOMICS}) USING (booking_id) GROUP BY last_algo)
"""

SEARCH_FUNNEL = f"""
WITH trips AS (
    SELECT trackingId, vcid, checkIn, checkOut, min(searchTime) AS searched FROM ({PROJECT_SEARCHES})
    WHERE trackingId <> '' AND vcid IS NOT NULL AND checkIn IS NOT NULL AND checkOut IS NOT NULL
      AND searchTime IS NOT NULL
    GROUP BY ALL),
viewed AS (
    SELECT trackingId, vcid, checkIn, checkOut, min(detailTime) FILTER (detailTime >= searched) AS first_view
    FROM trips LEFT JOIN ({PROJECT_DETAILS}) USING (trackingId, vcid, checkIn, checkOut) GROUP BY ALL),
booked AS (
    SELECT trackingId, vcid, checkIn, checkOut, first_view, bool_or(bookingTime >= first_view) AS is_booked,
           bool_or(bookingTime >= first_view AND {CONFIRMED}) AS is_confirmed
    FROM viewed LEFT JOIN ({PROJECT_BOOKINGS}) USING (trackingId, vcid, checkIn, checkOut) GROUP BY ALL)
SELECT vcid, count(*) AS n_trips, count(first_view) AS n_viewed, count(*) FILTER (is_booked) AS n_booked,
       count(*) FILTER (is_confirmed) AS n_confirmed, n_booked / n_trips AS conversion
FROM booked GROUP BY vcid
"""

COMPARE_RANKING_ALGOS = f"""
WITH algos AS MATERIALIZED (
    SELECT algo, count(DISTINCT trackingId) AS n_visitors,
           count(DISTINCT trackingId) FILTER (outcome > 0) AS n_engaged,
           count(DISTINCT trackingId) FILTER (outcome = 2) AS n_bookers,
           n_bookers / n_visitors AS booking_rate
    FROM ({SESSION_OUTCOMES}) WHERE algo IS NOT NULL GROUP BY algo)
SELECT * EXCLUDE (p) FROM (
    SELECT a.*, (a.n_bookers + c.n_bookers) / (a.n_visitors + c.n_visitors) AS p,
           (a.booking_rate - c.booking_rate)
               / nullif(sqrt(p * (1 - p) * (1 / a.n_visitors + 1 / c.n_visitors)), 0) AS z_score
    FROM algos a LEFT JOIN algos c ON c.algo = 'v1' AND a.algo <> c.algo)
"""

RANKING_QUALITY_BY_ALGO = f"""
WITH placed AS (
    SELECT *, [0, 1, 3][outcome + 1] AS gain,
           row_number() OVER (PARTITION BY session ORDER BY outcome DESC) AS best_position
    FROM ({SESSION_OUTCOMES})),
sessions AS (
    SELECT session, algo, sort, sum(if(position <= 10, gain / log2(position + 1), 0)) AS dcg,
           sum(if(best_position <= 10, gain / log2(best_position + 1), 0)) AS ideal,
           min(position) FILTER (outcome > 0) AS hit
    FROM placed GROUP BY ALL)
SELECT algo, sort, count(*) AS n_sessions, avg(dcg / ideal) AS ndcg_at_10, avg(1 / hit) AS mrr
FROM sessions WHERE hit IS NOT NULL GROUP BY ALL
"""

POSITION_RESPONSE_RATES = f"""
SELECT *, n_engaged / n_shown AS engage_rate, n_booked / n_shown AS book_rate,
       sum(n_engaged) OVER (ORDER BY position) / nullif(sum(n_engaged) OVER (), 0) AS engaged_so_far
FROM (SELECT position, count(*) AS n_shown, count(*) FILTER (outcome > 0) AS n_engaged,
             count(*) FILTER (outcome = 2) AS n_booked
      FROM ({SESSION_OUTCOMES}) GROUP BY position)
"""

HOTEL_VIEWS_OVER_EXPECTED = f"""
SELECT vcid, vhid, count(*) AS n_shown, count(*) FILTER (outcome > 0) AS n_engaged,
       avg(position) AS mean_position, sum(rate) AS expected, n_engaged / nullif(expected, 0) AS lift
FROM (SELECT *, avg((outcome > 0)::INTEGER) OVER (PARTITION BY position) AS rate FROM ({SESSION_OUTCOMES}))
WHERE vcid IS NOT NULL GROUP BY vcid, vhid
"""

RERANK_BY_POPULARITY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session ORDER BY position) AS shown,
           row_number() OVER (
               PARTITION BY session ORDER BY coalesce(round(popularity, 9), 0) DESC, position) AS reranked
    FROM ({SESSION_OUTCOMES}) LEFT JOIN ({STAY_COUNT_POPULARITY}) USING (vcid, vhid)),
hits AS (
    SELECT vcid, session, min(shown) AS shown, min(reranked) AS reranked
    FROM numbered WHERE outcome > 0 AND vcid IS NOT NULL GROUP BY vcid, session)
SELECT vcid, count(*) AS n_sessions, avg(1 / shown) AS mrr_shown, avg(1 / reranked) AS mrr_reranked,
       count(*) FILTER (reranked < shown) AS n_better, count(*) FILTER (reranked > shown) AS n_worse
FROM hits GROUP BY vcid
"""
