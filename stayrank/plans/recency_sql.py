"""Independent DuckDB reference queries for the ``recency`` jobs with default arguments."""

from stayrank.plans.economics_sql import CONFIRMED
from stayrank.plans.logs_sql import PROJECT_DETAILS
from stayrank.plans.settings import AS_OF

_SIGNALS = (
    "(SELECT id, algo, CASE WHEN NOT isnan(age) THEN age END AS age FROM signal_ages)"
)

_AGES = f"(SELECT booking_id, (DATE '{AS_OF}' - bookingdate::DATE)::INTEGER AS age FROM bookings)"

SHORT_WEIGHT = """
CASE WHEN age < 0 THEN 0 WHEN age <= 2 THEN 1 - 0.05 * age WHEN age <= 7 THEN 0.9 - 0.12 * (age - 2)
     WHEN age <= 8 THEN 0.3 - 0.29 * (age - 7) WHEN age > 8 THEN 0.01 END::DOUBLE
"""

_SEASONAL_WEIGHT = """
CASE WHEN age < 0 THEN 0 WHEN age <= 90 THEN 1 - 0.01 * age / 90
     WHEN age <= 180 THEN 0.99 - 0.49 * (age - 90) / 90 WHEN age <= 270 THEN 0.5
     WHEN age <= 365 THEN 0.5 + 0.25 * (age - 270) / 95 WHEN age > 365 THEN 0.1 END::DOUBLE
"""


def _logistic_weights(max_age: int) -> str:
    return f"""
    SELECT booking_id, age AS age_days, 1 / (1 + exp(
        CASE WHEN t <= 365 THEN -11.5 + (ln(1 / 9) + 11.5) * t / 365
             WHEN t <= 730 THEN ln(1 / 9) + (ln(3 / 7) - ln(1 / 9)) * (t - 365) / 365
             WHEN t <= 1825 THEN ln(3 / 7) + (ln(3) - ln(3 / 7)) * (t - 730) / 1095
             ELSE ln(3) + (11.5 - ln(3)) * (t - 1825) / 8174 END)) AS weight
    FROM (SELECT *, CASE WHEN age > {max_age} THEN {max_age} ELSE age END AS t FROM {_AGES})
    """


SCORE_DECAY_BY_ALGO = f"""
SELECT id, CASE WHEN algo = 'pld' THEN {SHORT_WEIGHT}
                ELSE exp(-0.001::DOUBLE * TRY_CAST(trunc(age) AS BIGINT)) END AS weight
FROM {_SIGNALS}
"""

SCORE_EXPONENTIAL_DECAY = f"""
SELECT id, CASE WHEN age < 0 THEN 1 ELSE pow(0.5, age / 2) END AS weight FROM {_SIGNALS}
"""

SCORE_FLOORED_DECAY = f"""
SELECT id, CASE WHEN weight < 0.2 THEN 0.2 ELSE weight END AS weight FROM ({SCORE_EXPONENTIAL_DECAY})
"""

SCORE_FIXED_DECAY = (
    f"SELECT booking_id, age AS age_days, exp(-0.001 * age) AS weight FROM {_AGES}"
)

SCORE_LOGISTIC_DECAY = _logistic_weights(9999)

SCORE_CAPPED_LOGISTIC_DECAY = _logistic_weights(1000)

SCORE_PIECEWISE_DECAY = (
    f"SELECT booking_id, age AS age_days, {_SEASONAL_WEIGHT} AS weight FROM {_AGES}"
)

_STAYS = f"""(
SELECT voyagercityid::VARCHAR AS vcid, voyagerhotelid::VARCHAR AS vhid, bookingdate::DATE AS booked, room_nights
FROM bookings
WHERE {CONFIRMED} AND room_nights > 0 AND vcid IS NOT NULL AND vhid IS NOT NULL AND booked IS NOT NULL)
"""

_HOTEL_SCORES = f"""(
SELECT vcid, vhid, sum(room_nights * exp(-0.001 * age)) AS decayed_nights,
       sum(room_nights * {SHORT_WEIGHT}) AS pld_score
FROM (SELECT *, DATE '{AS_OF}' - booked AS age FROM {_STAYS}) WHERE age >= 1 GROUP BY ALL)
"""

DECAYED_POPULARITY = f"""
WITH hotels AS (SELECT *, log2(decayed_nights + 1) AS x FROM {_HOTEL_SCORES}),
cities AS (
    SELECT vcid, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           least(q3 + 1.5 * (q3 - q1), max(x)) AS cap
    FROM hotels GROUP BY vcid)
SELECT vcid, vhid, decayed_nights, cap, least(x, cap) / nullif(cap, 0) AS popularity
FROM hotels JOIN cities USING (vcid)
"""

TOP_HOTELS_PER_CITY = f"""
SELECT vcid,
       (row_number() OVER (PARTITION BY vcid ORDER BY round(decayed_nights, 6) DESC, vhid))::INTEGER AS place,
       vhid, decayed_nights,
       decayed_nights / nullif(sum(decayed_nights) OVER (PARTITION BY vcid), 0) AS city_share
FROM {_HOTEL_SCORES}
QUALIFY place <= 10
"""

DECAY_ALGO_RANK_SHIFT = f"""
SELECT vcid, vhid, decayed_nights AS current_score, pld_score,
       (rank() OVER (PARTITION BY vcid ORDER BY round(decayed_nights, 6) DESC))::INTEGER AS current_rank,
       (rank() OVER (PARTITION BY vcid ORDER BY round(pld_score, 6) DESC))::INTEGER AS pld_rank,
       current_rank - pld_rank AS rank_gain
FROM {_HOTEL_SCORES}
"""

MONTHLY_SCORE_HISTORY = f"""
WITH months AS (SELECT (DATE '{AS_OF}' - to_months(back::INTEGER))::DATE AS as_of FROM range(12) t(back))
SELECT as_of, vcid, vhid, count(*) AS n_stays, sum(room_nights * {_SEASONAL_WEIGHT}) AS score
FROM (SELECT *, as_of - booked AS age FROM {_STAYS} JOIN months ON booked < as_of)
GROUP BY ALL
"""

_VALID_CURVES = """(
SELECT curve, kind, ages, weights, coalesce(min_weight, 0) AS lowest, coalesce(max_age, 9999) AS oldest
FROM (SELECT *, [a.age FOR a IN anchors] AS ages, [a.weight FOR a IN anchors] AS weights FROM decay_curves)
WHERE len(anchors) > 0 AND isfinite(lowest) AND isfinite(oldest)
  AND len([v FOR v IN ages || weights IF isfinite(v)]) = 2 * len(anchors)
  AND list_unique(ages) = len(ages)
  AND CASE kind
      WHEN 'exponential' THEN len(ages) = 1 AND ages[1] > 0 AND weights[1] > 0
      WHEN 'logistic' THEN ages = list_sort(ages) AND ages[1] > 0 AND ages[-1] < 9999 AND oldest <= 9999
                           AND list_min(weights) > 0 AND list_max(weights) < 1
      WHEN 'piecewise' THEN list_min(ages) >= 0 END)
"""


def _curve_scores(as_of: str) -> str:
    return f"""
    WITH curves AS MATERIALIZED {_VALID_CURVES},
    points AS (
        SELECT curve, x, CASE WHEN kind = 'logistic' THEN ln(1 / w - 1) ELSE w END AS y
        FROM (SELECT curve, kind, unnest(ages) AS x, unnest(weights) AS w FROM curves)
        UNION ALL
        SELECT curve, 0, if(kind = 'logistic', -11.5, 1) FROM curves WHERE NOT list_contains(ages, 0)
        UNION ALL
        SELECT curve, 9999, 11.5 FROM curves WHERE kind = 'logistic'),
    lines AS (
        SELECT *, coalesce((lead(y) OVER along - y) / (lead(x) OVER along - x), 0) AS slope,
               coalesce(lead(x) OVER along, 'infinity') AS next_x
        FROM points WINDOW along AS (PARTITION BY curve ORDER BY x)),
    aged AS (
        SELECT *, DATE '{as_of}' - booked AS age, if(kind = 'logistic', least(age, oldest), age) AS t
        FROM {_STAYS}, curves WHERE age >= 1)
    SELECT aged.curve, vcid, vhid, sum(room_nights * CASE kind
        WHEN 'exponential' THEN least(1, greatest(pow(least(weights[1], 1), age / ages[1]), lowest))
        WHEN 'logistic' THEN 1 / (1 + exp(y + slope * (t - x)))
        ELSE y + slope * (t - x) END) AS score
    FROM aged JOIN lines ON aged.curve = lines.curve AND (t >= x OR x = 0) AND t < next_x
    GROUP BY ALL
    """


HOTEL_SCORES_BY_CURVE = _curve_scores(AS_OF.isoformat())

BACKTEST_DECAY_CURVES = f"""
WITH picks AS (
    SELECT * FROM ({_curve_scores("2024-01-01")})
    QUALIFY row_number() OVER (PARTITION BY curve, vcid ORDER BY round(score, 6) DESC, vhid) <= 10),
later AS (
    SELECT vcid, vhid, sum(room_nights) AS nights FROM {_STAYS}
    WHERE booked BETWEEN '2024-01-01' AND '2024-03-31' GROUP BY ALL)
SELECT *, picked_nights / nullif(total_nights, 0) AS hit_share
FROM (SELECT curve, count(vhid) AS n_picked, coalesce(sum(nights), 0)::BIGINT AS picked_nights,
             (SELECT coalesce(sum(nights), 0) FROM later)::BIGINT AS total_nights
      FROM {_VALID_CURVES} LEFT JOIN picks USING (curve) LEFT JOIN later USING (vcid, vhid)
      GROUP BY curve)
"""

USER_HOTEL_AFFINITY = f"""
WITH views AS (
    SELECT DISTINCT userId, vhid, detailTime,
           date_diff('microsecond', detailTime, TIMESTAMP '{AS_OF}') / 86400e6 AS age
    FROM ({PROJECT_DETAILS}) WHERE userId <> '' AND vhid IS NOT NULL),
pairs AS (
    SELECT userId, vhid, count(*) AS n_views, sum({SHORT_WEIGHT}) AS affinity, max(detailTime) AS last_view
    FROM views WHERE age >= 0 GROUP BY ALL)
SELECT userId, vhid, n_views, affinity, affinity / sum(affinity) OVER (PARTITION BY userId) AS user_share,
       last_view
FROM pairs
"""
