"""Independent DuckDB reference queries for the jobs in ``economics``, with default arguments."""

from stayrank.plans.settings import STATEMENT_DATE

CONFIRMED = "(status IN ('to deliver', 'manual') OR status LIKE '%reserved')"
CANCELLED = "(status LIKE '%cancel%' OR status LIKE '%refund')"

BOOKINGS_WITH_MEASURES = f"""
SELECT *,
    translate(hotel_country, 'INDA', 'inda') = 'india' AS home,
    CASE WHEN paymode IN (1, 5) THEN netamt + coalesce(totaltaxcharges_pah, 0) ELSE netamt END AS final_amt,
    CASE WHEN vendor = 'bkg' THEN grand_total * 6.36 / 100
         WHEN vendor = 'ihg' THEN grand_total * 8.8 / 100
         WHEN vendor = 'exp' THEN (grand_total - (netamt + bookingcharges)) * 0.65 / 1.18
         WHEN translate(vendor, 'DIRECT', 'direct') = 'direct'
             THEN (grand_total - (final_amt + bookingcharges)) / 1.18
         ELSE (grand_total - (netamt + bookingcharges)) / 1.18 END AS supply_margin,
    CASE WHEN vendor = 'bkg' THEN 0.95 WHEN vendor = 'exp' THEN 0.91
         WHEN vendor = 'trust' AND prefix IS NOT NULL THEN 0.85
         WHEN vendor IN ('ihg', 'tbo', 'trust') THEN 0.90 END AS rate,
    totaltaxcharges - bookingcharges AS commission,
    CASE WHEN rate IS NULL THEN final_amt ELSE (vendor_amount - commission) * rate + commission END
        AS final_net_amt,
    CASE WHEN {CONFIRMED} THEN room_nights ELSE 0 END AS confirmed_nights,
    CASE WHEN {CANCELLED} THEN room_nights ELSE 0 END AS cancelled_nights,
    CASE WHEN confirmed_nights > 0 AND home THEN vendor_amount + bookingcharges
         WHEN confirmed_nights > 0 AND NOT home THEN grand_total - bookingcharges ELSE 0 END AS gmv,
    CASE WHEN confirmed_nights > 0 AND home AND is_akb = 0 THEN (vendor_amount - final_net_amt) / 1.18
         WHEN confirmed_nights > 0 AND NOT home THEN supply_margin ELSE 0 END AS margin
FROM bookings
LEFT JOIN (SELECT DISTINCT prefix FROM trust_prefixes) ON prefix = left(voyagerhotelid::VARCHAR, 15)
"""

REVENUE_TOTALS = """
count(*) AS n_bookings, coalesce(sum(confirmed_nights), 0)::BIGINT AS confirmed_nights,
coalesce(sum(cancelled_nights), 0)::BIGINT AS cancelled_nights,
coalesce(sum(gmv), 0) AS gmv, coalesce(sum(margin), 0) AS margin
"""

BOOKING_SUPPLY_MARGIN = (
    f"SELECT booking_id, supply_margin FROM ({BOOKINGS_WITH_MEASURES})"
)
BOOKING_FINAL_AMOUNT = f"SELECT booking_id, final_amt FROM ({BOOKINGS_WITH_MEASURES})"
BOOKING_FINAL_NET_AMOUNT = (
    f"SELECT booking_id, final_net_amt FROM ({BOOKINGS_WITH_MEASURES})"
)
BOOKING_CONFIRMED_NIGHTS = (
    f"SELECT booking_id, confirmed_nights FROM ({BOOKINGS_WITH_MEASURES})"
)
BOOKING_CANCELLED_NIGHTS = (
    f"SELECT booking_id, cancelled_nights FROM ({BOOKINGS_WITH_MEASURES})"
)
BOOKING_GMV = f"SELECT booking_id, gmv FROM ({BOOKINGS_WITH_MEASURES})"
BOOKING_MARGIN = f"SELECT booking_id, margin FROM ({BOOKINGS_WITH_MEASURES})"

BOOKING_ECONOMICS = f"""
SELECT booking_id, supply_margin, final_amt, final_net_amt, confirmed_nights, cancelled_nights, gmv, margin
FROM ({BOOKINGS_WITH_MEASURES})
"""

REVENUE_ROLLUP = f"""
SELECT (3 - grouping(booking_month) - grouping(market) - grouping(vendor))::INTEGER AS depth,
       booking_month, market, vendor, {REVENUE_TOTALS}
FROM (SELECT *, strftime(bookingdate, '%Y%m')::INTEGER AS booking_month,
             CASE WHEN home THEN 'home' WHEN NOT home THEN 'abroad' END AS market
      FROM ({BOOKINGS_WITH_MEASURES}))
GROUP BY ROLLUP (booking_month, market, vendor)
HAVING count(*) > 0
"""

HOTEL_ECONOMICS = f"""
WITH hotels AS (
    SELECT voyagercityid::VARCHAR AS vcid, voyagerhotelid::VARCHAR AS vhid, {REVENUE_TOTALS}
    FROM ({BOOKINGS_WITH_MEASURES}) WHERE voyagercityid IS NOT NULL AND voyagerhotelid IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN confirmed_nights > 0 THEN margin / confirmed_nights END AS margin_per_night,
       CASE WHEN confirmed_nights + cancelled_nights > 0
            THEN cancelled_nights / (confirmed_nights + cancelled_nights) END AS cancel_rate,
       CASE WHEN sum(confirmed_nights + cancelled_nights) OVER city > 0
            THEN sum(cancelled_nights) OVER city / sum(confirmed_nights + cancelled_nights) OVER city
       END AS city_cancel_rate
FROM hotels
WINDOW city AS (PARTITION BY vcid)
"""

MERGE_BOOKING_UPDATES = """
SELECT *, NULL::TIMESTAMP AS updated_at FROM bookings ANTI JOIN booking_updates USING (booking_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM booking_updates
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

BOOKING_REVENUE_LEDGER = f"""
WITH feed AS (FROM bookings UNION ALL BY NAME (SELECT DISTINCT * FROM booking_updates)),
versions AS (
    SELECT *, row_number() OVER in_order AS version, lead(updated_at) OVER in_order AS replaced_at
    FROM (WITH bookings AS (FROM feed) {BOOKINGS_WITH_MEASURES})
    WINDOW in_order AS (PARTITION BY booking_id ORDER BY updated_at NULLS FIRST, update_id)),
entries AS (
    SELECT *, 'post' AS entry, updated_at AS posted_at, 1::BIGINT AS sign FROM versions
    UNION ALL SELECT *, 'reverse', replaced_at, -1 FROM versions WHERE replaced_at IS NOT NULL)
SELECT booking_id, version::INTEGER AS version, entry, posted_at,
       voyagercityid::VARCHAR AS vcid, voyagerhotelid::VARCHAR AS vhid,
       sign * coalesce(confirmed_nights, 0) AS confirmed_nights,
       sign * coalesce(cancelled_nights, 0) AS cancelled_nights,
       sign * coalesce(gmv, 0) AS gmv, sign * coalesce(margin, 0) AS margin
FROM entries
"""

HOTEL_REVENUE_AS_OF = f"""
WITH entries AS (
    SELECT *, coalesce(posted_at >= TIMESTAMP '{STATEMENT_DATE}', false) AS later FROM ({BOOKING_REVENUE_LEDGER}))
SELECT vcid, vhid,
       sum(if(later, 0, if(entry = 'post', 1, -1)))::BIGINT AS n_bookings,
       sum(if(later, 0, confirmed_nights))::BIGINT AS confirmed_nights,
       sum(if(later, 0, cancelled_nights))::BIGINT AS cancelled_nights,
       round(sum(if(later, 0, gmv)), 6) AS gmv, round(sum(if(later, 0, margin)), 6) AS margin,
       sum(if(later, if(entry = 'post', 1, -1), 0))::BIGINT AS n_bookings_restated,
       sum(if(later, confirmed_nights, 0))::BIGINT AS confirmed_nights_restated,
       sum(if(later, cancelled_nights, 0))::BIGINT AS cancelled_nights_restated,
       round(sum(if(later, gmv, 0)), 6) AS gmv_restated, round(sum(if(later, margin, 0)), 6) AS margin_restated
FROM entries GROUP BY vcid, vhid
"""
