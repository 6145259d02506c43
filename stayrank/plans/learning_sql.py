"""Independent DuckDB reference queries for the ``learning`` jobs that have exact results, with default arguments."""

from stayrank.plans.logs_sql import FLAT_SEARCHES, PROJECT_BOOKINGS, PROJECT_DETAILS
from stayrank.plans.responses_sql import SESSION_OUTCOMES
from stayrank.plans.settings import AS_OF

_VIEWS = f"""(
SELECT * FROM ({PROJECT_DETAILS}) WHERE trackingId <> '' AND vhid IS NOT NULL AND detailTime IS NOT NULL)
"""

SIMILAR_HOTELS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY vcid, vhid) AS n_visits
    FROM (SELECT DISTINCT trackingId, vcid, detailTime::DATE AS visited, vhid FROM {_VIEWS})),
pairs AS (
    SELECT vcid, a.vhid, b.vhid AS other_vhid, count(*) AS n_shared,
           count(*) / sqrt(any_value(a.n_visits * b.n_visits)) AS similarity
    FROM members a JOIN members b USING (trackingId, vcid, visited) WHERE a.vhid <> b.vhid GROUP BY ALL)
SELECT vcid, vhid,
       (row_number() OVER (PARTITION BY vcid, vhid ORDER BY round(similarity, 9) DESC, other_vhid))::INTEGER
           AS place,
       other_vhid, n_shared, similarity
FROM pairs QUALIFY place <= 10
"""

VISITOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE logged AS (
    SELECT trackingId, userId, email FROM ({FLAT_SEARCHES})
    UNION SELECT trackingId, userId, email FROM ({PROJECT_DETAILS})
    UNION SELECT trackingId, userId, email FROM ({PROJECT_BOOKINGS})),
named AS (
    SELECT ['1' || nullif(trackingId, ''), '2' || nullif(userId, ''),
            '3' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz'), '')] AS ids
    FROM logged),
links AS MATERIALIZED (
    SELECT DISTINCT a, b FROM (SELECT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM named))
    WHERE a IS NOT NULL AND b IS NOT NULL),
smallest(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.label)
    FROM smallest changed JOIN links ON a = changed.node JOIN recurring.smallest held ON held.node = b
    WHERE changed.label < held.label GROUP BY b)
SELECT node[2:] AS trackingId, label[2:] AS group_id,
       count(*) FILTER (node LIKE '1%') OVER (PARTITION BY label) AS n_devices,
       count(*) FILTER (node LIKE '2%') OVER (PARTITION BY label) AS n_accounts
FROM smallest QUALIFY node LIKE '1%'
"""

HOTEL_BROWSE_RANK = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT vhid, lag(vhid) OVER walk AS source, detailTime - lag(detailTime) OVER walk AS gap
    FROM (SELECT DISTINCT trackingId, detailTime, vhid FROM {_VIEWS})
    WINDOW walk AS (PARTITION BY trackingId ORDER BY detailTime, vhid::BIGINT)),
moves AS MATERIALIZED (SELECT source, vhid FROM steps WHERE source <> vhid AND gap <= INTERVAL 30 MINUTE),
hotels AS MATERIALIZED (
    SELECT vhid, count(*) OVER () AS n, (SELECT count(*) FROM moves m WHERE m.vhid = h.vhid) AS n_moves_in,
           (SELECT count(*) FROM moves m WHERE m.source = h.vhid) AS n_moves_out
    FROM (SELECT DISTINCT vhid FROM steps) h),
scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM hotels
    UNION ALL
    SELECT step + 1, vhid, n, n_moves_in, n_moves_out,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(n_moves_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT m.vhid, sum(score / n_moves_out) AS received
        FROM moves m JOIN scores s ON s.vhid = m.source GROUP BY m.vhid) USING (vhid)
    WHERE step < 200)
SELECT vhid, n_moves_in, n_moves_out, score FROM scores WHERE step = 200
"""

POSITION_BIAS_MODEL = f"""
WITH RECURSIVE fit AS (
    SELECT 0 AS step, position, vhid, outcome, 0.5::DOUBLE AS e, 0.5::DOUBLE AS a FROM ({SESSION_OUTCOMES})
    UNION ALL
    SELECT step + 1, position, vhid, outcome,
           avg(if(outcome > 0, 1, e * (1 - a) / (1 - e * a))) OVER (PARTITION BY position),
           avg(if(outcome > 0, 1, a * (1 - e) / (1 - e * a))) OVER (PARTITION BY vhid)
    FROM fit WHERE step < 10),
fitted AS MATERIALIZED (SELECT * FROM fit WHERE step = 10)
SELECT 'position' AS kind, position::VARCHAR AS item, count(*) AS n_shown, any_value(e) AS estimate
FROM fitted GROUP BY position
UNION ALL
SELECT 'hotel', vhid, count(*), any_value(a) FROM fitted GROUP BY vhid
"""

HOTEL_PREFERENCE_STRENGTH = f"""
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT session, vhid, outcome FROM ({SESSION_OUTCOMES})
    QUALIFY position <= max(position) FILTER (outcome > 0) OVER (PARTITION BY session)),
contests AS MATERIALIZED (
    SELECT a.vhid, b.vhid AS opponent, a.outcome > b.outcome AS won
    FROM seen a JOIN seen b USING (session) WHERE a.outcome <> b.outcome),
fit AS (
    SELECT 0 AS step, vhid, count(*) FILTER (won) AS n_wins, count(*) FILTER (NOT won) AS n_losses,
           1::DOUBLE AS strength
    FROM contests GROUP BY vhid
    UNION ALL
    SELECT own.step + 1, own.vhid, own.n_wins, own.n_losses,
           (own.n_wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM contests c JOIN fit own ON own.vhid = c.vhid JOIN fit other ON other.vhid = c.opponent
    WHERE own.step < 10 GROUP BY own.step, own.vhid, own.n_wins, own.n_losses, own.strength)
SELECT vhid, n_wins, n_losses, strength FROM fit WHERE step = 10
"""

FIT_DECAY_ANCHORS = f"""
WITH visits AS (SELECT DISTINCT trackingId, vhid, detailTime::DATE AS visited FROM {_VIEWS}),
counts AS MATERIALIZED (
    SELECT age_days, count(*) AS n_cases, count(again.visited) AS n_returns
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS age_days FROM visits) v
    LEFT JOIN visits again
      ON again.trackingId = v.trackingId AND again.vhid = v.vhid AND again.visited = v.visited + age_days
    WHERE v.visited + age_days < DATE '{AS_OF}' GROUP BY age_days),
spans AS (
    SELECT a.age_days AS youngest, b.age_days AS oldest, sum(c.n_returns) / sum(c.n_cases) AS rate
    FROM counts a, counts b, counts c WHERE c.age_days BETWEEN a.age_days AND b.age_days GROUP BY ALL),
fitted AS (
    SELECT age_days, n_cases, n_returns, min(highest) AS fitted_rate
    FROM (SELECT counts.*, youngest, max(rate) AS highest
          FROM counts JOIN spans ON age_days BETWEEN youngest AND oldest GROUP BY ALL)
    GROUP BY ALL)
SELECT *, fitted_rate / nullif(first(fitted_rate) OVER (ORDER BY age_days), 0) AS weight FROM fitted
"""
