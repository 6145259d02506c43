"""Independent DuckDB reference queries for the ``popularity`` jobs with default arguments."""

from stayrank.plans.economics_sql import CONFIRMED, HOTEL_ECONOMICS
from stayrank.plans.logs_sql import PROJECT_DETAILS, PROJECT_SEARCHES
from stayrank.plans.recency_sql import DECAYED_POPULARITY

_LOG_COUNT = (
    "log2(CASE WHEN confirmedbookings >= 0 THEN confirmedbookings::DOUBLE + 1 END)"
)

EXPORT_CONFIRMED_STAYS = f"""
SELECT voyagercityid::VARCHAR AS voyagercityid, voyagerhotelid::VARCHAR AS hotel,
       coalesce(sum(room_nights) FILTER ({CONFIRMED}), 0)::BIGINT AS confirmedbookings
FROM bookings
WHERE voyagercityid IS NOT NULL AND voyagerhotelid IS NOT NULL
GROUP BY 1, 2
"""

SCAN_CSV_TYPED = """
SELECT nullif(voyagercityid, '') AS voyagercityid, nullif(hotel, '') AS hotel, confirmedbookings
FROM stay_counts
"""

LOG_SCALE_COUNTS = f"SELECT *, {_LOG_COUNT} AS confirmedbookings_log2 FROM stay_counts"

DESCRIBE_BY_GROUP = f"""
SELECT voyagercityid, count(x) AS n, avg(x) AS mean_log2, stddev_samp(x) AS std_log2, min(x) AS min_log2,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_log2
FROM (SELECT *, {_LOG_COUNT} AS x FROM stay_counts)
WHERE voyagercityid IS NOT NULL
GROUP BY voyagercityid
"""


def _with_caps(stays: str) -> str:
    return f"""
    WITH scaled AS (SELECT *, {_LOG_COUNT} AS x FROM {stays}),
    cities AS (
        SELECT voyagercityid, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
               least(q3 + 1.5 * (q3 - q1), max(x)) AS cap
        FROM scaled GROUP BY voyagercityid)
    SELECT *, CASE WHEN x > cap THEN cap ELSE x END AS confirmedbookings_log2
    FROM scaled JOIN cities USING (voyagercityid)
    """


IQR_UPPER_FENCE = f"""
SELECT voyagercityid, count(x) AS n, q1, q3, cap, count(*) FILTER (x - cap > 1e-9) AS n_capped
FROM ({_with_caps("stay_counts")})
GROUP BY ALL
"""

CAP_UPPER_OUTLIERS = f"""
SELECT voyagercityid, hotel, confirmedbookings, confirmedbookings_log2, cap FROM ({_with_caps("stay_counts")})
"""

NORMALIZE_POPULARITY = f"""
SELECT voyagercityid, hotel, confirmedbookings, confirmedbookings_log2,
       confirmedbookings_log2 / nullif(cap, 0) AS confirmedbookings_norm
FROM ({_with_caps(f"({SCAN_CSV_TYPED})")})
"""

STAY_COUNT_POPULARITY = f"""
SELECT voyagercityid AS vcid, hotel AS vhid, max(confirmedbookings_norm) AS popularity
FROM ({NORMALIZE_POPULARITY}) GROUP BY ALL
"""

HOTEL_SIGNAL_TABLE = f"""
WITH recent AS (SELECT vcid, vhid, popularity AS recent_popularity FROM ({DECAYED_POPULARITY})),
margins AS (SELECT vcid, vhid, margin_per_night FROM ({HOTEL_ECONOMICS})),
shown AS (
    SELECT vcid, vhid, count(*) AS n_shown
    FROM (SELECT vcid, unnest(ranks) AS vhid FROM ({PROJECT_SEARCHES})) GROUP BY ALL),
viewed AS (
    SELECT vcid, vhid, count(*) AS n_views FROM ({PROJECT_DETAILS}) WHERE trackingId IS NOT NULL GROUP BY ALL)
SELECT vcid, vhid, popularity, recent_popularity, margin_per_night,
       coalesce(n_shown, 0) AS n_shown, coalesce(n_views, 0) AS n_views
FROM ({STAY_COUNT_POPULARITY})
FULL JOIN recent USING (vcid, vhid) FULL JOIN margins USING (vcid, vhid)
FULL JOIN shown USING (vcid, vhid) FULL JOIN viewed USING (vcid, vhid)
WHERE vcid IS NOT NULL AND vhid IS NOT NULL
"""
