"""Independent DuckDB reference queries for the jobs in ``datasets``, with default arguments."""

from stayrank.plans.economics_sql import (
    CONFIRMED,
    BOOKINGS_WITH_MEASURES,
    REVENUE_TOTALS,
)
from stayrank.plans.logs_sql import FLAT_SEARCHES, PROJECT_DETAILS
from stayrank.plans.recency_sql import SHORT_WEIGHT
from stayrank.plans.responses_sql import SESSION_OUTCOMES_WITH_DETAILS
from stayrank.plans.settings import AS_OF, CUTOFF, VALIDATION_START

_SIGNAL_NAMES = (
    "recent_popularity",
    "margin_per_night",
    "cancel_rate",
    "n_earlier_views",
    "visitor_interest",
)

HOTEL_SIGNAL_HISTORY = f"""
WITH dates AS (SELECT DISTINCT vcid, searchTime::DATE AS as_of FROM ({FLAT_SEARCHES})),
hotels AS (
    SELECT vcid, voyagerhotelid::VARCHAR AS vhid, as_of, {REVENUE_TOTALS},
           log2(1 + sum(room_nights * exp(-0.001 * (as_of - bookingdate::DATE)))
                    FILTER ({CONFIRMED} AND room_nights > 0)) AS x
    FROM dates JOIN ({BOOKINGS_WITH_MEASURES}) ON vcid = voyagercityid::VARCHAR AND bookingdate < as_of
    WHERE voyagerhotelid IS NOT NULL GROUP BY 1, 2, 3),
cities AS (
    SELECT vcid, as_of, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           least(q3 + 1.5 * (q3 - q1), max(x)) AS cap
    FROM hotels GROUP BY vcid, as_of)
SELECT vcid, vhid, as_of, CASE WHEN x > cap THEN cap ELSE x END / nullif(cap, 0) AS recent_popularity,
       CASE WHEN confirmed_nights > 0 THEN margin / confirmed_nights END AS margin_per_night,
       CASE WHEN confirmed_nights + cancelled_nights > 0
            THEN cancelled_nights / (confirmed_nights + cancelled_nights) END AS cancel_rate
FROM hotels JOIN cities USING (vcid, as_of)
"""

_SESSION_SIGNALS = f"""
WITH shown AS MATERIALIZED ({SESSION_OUTCOMES_WITH_DETAILS}),
aged AS (
    SELECT trackingId, vhid, searchTime, date_diff('microsecond', detailTime, searchTime) / 86400e6 AS age
    FROM (SELECT DISTINCT trackingId, vhid, searchTime FROM shown)
    JOIN (SELECT DISTINCT trackingId, vhid, detailTime FROM ({PROJECT_DETAILS})) USING (trackingId, vhid)
    WHERE detailTime < searchTime),
seen AS (SELECT trackingId, vhid, searchTime, count(*) AS n, sum({SHORT_WEIGHT}) AS weight FROM aged GROUP BY ALL)
SELECT * EXCLUDE (as_of, n, weight),
       CASE WHEN searchTime IS NOT NULL THEN coalesce(n, 0) END AS n_earlier_views,
       CASE WHEN searchTime IS NOT NULL THEN coalesce(weight, 0) END AS visitor_interest
FROM (SELECT *, searchTime::DATE AS as_of FROM shown)
LEFT JOIN ({HOTEL_SIGNAL_HISTORY}) USING (vcid, vhid, as_of)
LEFT JOIN seen USING (trackingId, vhid, searchTime)
"""

SIGNALS_AT_SEARCH_TIME = (
    f"SELECT * EXCLUDE (session, sessionEnd, hotels) FROM ({_SESSION_SIGNALS})"
)

PUBLISH_SEARCH_SIGNALS = f"""
SELECT searchTime::DATE AS search_date, count(*) AS n_rows,
       {", ".join(f"count({name}) AS with_{name}" for name in _SIGNAL_NAMES)}
FROM ({_SESSION_SIGNALS}) GROUP BY 1
"""

EXPORT_RANKING_DATASET = f"""
WITH periods(split, first, beyond) AS (VALUES
    ('train', TIMESTAMP '-infinity', TIMESTAMP '{VALIDATION_START}'),
    ('valid', TIMESTAMP '{VALIDATION_START}', TIMESTAMP '{CUTOFF}'),
    ('test', TIMESTAMP '{CUTOFF}', TIMESTAMP '{AS_OF}')),
kept AS (
    SELECT * FROM ({_SESSION_SIGNALS}) JOIN periods ON searchTime >= first AND sessionEnd + INTERVAL 24 HOUR < beyond
    QUALIFY count(DISTINCT outcome) OVER (PARTITION BY session) > 1)
SELECT split,
       dense_rank() OVER (PARTITION BY split ORDER BY searchTime, sessionEnd, trackingId, vcid NULLS FIRST,
                          list_transform(hotels, lambda hotel: coalesce('1' || hotel, '0')), session) AS qid,
       position, vhid, outcome, {", ".join(_SIGNAL_NAMES)}
FROM kept
"""

RANKING_SIGNAL_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT searchTime::DATE AS day, signal, CASE WHEN NOT isnan(exact) THEN round(exact, 6) END AS value
    FROM (SELECT searchTime, unnest({list(_SIGNAL_NAMES)}) AS signal, unnest([{", ".join(_SIGNAL_NAMES)}]::DOUBLE[]) AS exact
          FROM ({_SESSION_SIGNALS}) WHERE searchTime IS NOT NULL)),
dates AS (SELECT DISTINCT day AS search_date FROM cells WHERE day >= DATE '{CUTOFF}'),
bins AS (
    SELECT search_date, signal, value, count(*) FILTER (day = search_date) AS own,
           count(*) FILTER (day <> search_date) AS base
    FROM dates JOIN cells ON day = search_date OR day < DATE '{CUTOFF}' GROUP BY 1, 2, 3),
gaps AS (
    SELECT search_date, signal, abs(sum(own) OVER rising / nullif(sum(own) OVER everything, 0)
                                  - sum(base) OVER rising / nullif(sum(base) OVER everything, 0)) AS gap
    FROM bins WHERE value IS NOT NULL
    WINDOW everything AS (PARTITION BY search_date, signal), rising AS (everything ORDER BY value))
SELECT search_date, signal, sum(own)::BIGINT AS n_rows, sum(if(value IS NULL, own, 0)) / sum(own) AS missing_share,
       sum(if(value IS NULL, base, 0)) / nullif(sum(base), 0) AS base_missing_share, any_value(widest) AS distance
FROM bins LEFT JOIN (SELECT search_date, signal, max(gap) AS widest FROM gaps GROUP BY ALL) USING (search_date, signal)
GROUP BY search_date, signal
"""
