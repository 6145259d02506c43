"""Independent DuckDB reference queries for the ``quality`` jobs."""

from stayrank.plans.popularity_sql import EXPORT_CONFIRMED_STAYS, SCAN_CSV_TYPED

QUARANTINE_UNUSABLE_ROWS = """
WITH verdicts AS (
    SELECT 'search_log' AS source_table,
           CASE WHEN day IS NULL THEN 'no_day' WHEN vcid_key IS NULL THEN 'no_city'
                WHEN inputData.trackingId IS NULL THEN 'untracked'
                WHEN coalesce(len(outputData.rankList.ranks), 0) = 0 THEN 'no_results'
                ELSE 'ok' END AS verdict
    FROM search_log
    UNION ALL
    SELECT 'detail_log',
           CASE WHEN day IS NULL THEN 'no_day' WHEN detailsDataLog.cityId IS NULL THEN 'no_city'
                WHEN detailsDataLog.trackingID IS NULL THEN 'untracked' ELSE 'ok' END
    FROM detail_log
    UNION ALL
    SELECT 'bookings',
           CASE WHEN day IS NULL THEN 'no_day'
                WHEN month IS DISTINCT FROM strftime(day, '%Y%m')::INTEGER THEN 'wrong_month'
                WHEN voyagercityid IS NULL THEN 'no_city' WHEN tid IS NULL THEN 'untracked' ELSE 'ok' END
    FROM bookings)
SELECT source_table, verdict, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share
FROM verdicts GROUP BY source_table, verdict
"""


def _delivery_health(log_table: str, dedup_columns: str) -> str:
    return f"""
    SELECT '{log_table}' AS source_table, day, count(*) AS n_rows, count(*) FILTER (delivery > 1) AS n_redelivered,
           count(*) FILTER (delay > 0) AS n_late, max(delay)::INTEGER AS max_delay_days,
           count(*) FILTER (eventTime IS NULL) AS n_untimed
    FROM (SELECT *, day - (eventTime + INTERVAL 330 MINUTE)::DATE AS delay,
                 row_number() OVER (PARTITION BY {dedup_columns} ORDER BY day) AS delivery
          FROM {log_table} WHERE day IS NOT NULL)
    GROUP BY day
    """


LOG_DELIVERY_HEALTH = f"""
{_delivery_health("search_log", "eventTime, currentTime, vcid_key, inputData, outputData, pid")}
UNION ALL
{_delivery_health("detail_log", "eventTime, detailsDataLog")}
"""

AUDIT_STAY_EXPORT = f"""
WITH lines AS (
    SELECT *, coalesce(voyagercityid IS NOT NULL AND hotel IS NOT NULL AND confirmedbookings >= 0, false) AS accepted
    FROM ({SCAN_CSV_TYPED})),
listed AS (
    SELECT voyagercityid, hotel, max(confirmedbookings) AS exported, count(DISTINCT confirmedbookings) AS n_counts
    FROM lines WHERE accepted GROUP BY ALL),
hotels AS (
    FROM listed FULL JOIN (FROM ({EXPORT_CONFIRMED_STAYS}) WHERE confirmedbookings > 0) USING (voyagercityid, hotel)),
ranks AS (
    SELECT voyagercityid, (rank() OVER by_export + count(*) OVER by_export) / 2 AS x,
           (rank() OVER by_nights + count(*) OVER by_nights) / 2 AS y
    FROM hotels WHERE exported IS NOT NULL AND confirmedbookings IS NOT NULL
    WINDOW by_export AS (PARTITION BY voyagercityid ORDER BY exported),
           by_nights AS (PARTITION BY voyagercityid ORDER BY confirmedbookings))
SELECT voyagercityid, count(accepted) AS n_rows, count(*) FILTER (NOT accepted) AS n_rejected,
       count(exported) AS n_hotels, count(*) FILTER (n_counts > 1) AS n_conflicting,
       count(confirmedbookings) FILTER (exported IS NOT NULL) AS n_shared,
       count(confirmedbookings) FILTER (exported IS NULL) AS n_missing,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_agreement
FROM (SELECT voyagercityid, accepted FROM lines UNION ALL BY NAME FROM hotels UNION ALL BY NAME FROM ranks)
GROUP BY voyagercityid
"""
