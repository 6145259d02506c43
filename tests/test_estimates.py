"""The sketch-based jobs match the exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from stayrank.plans import recency, traffic
from stayrank.plans.logs_sql import FLAT_SEARCHES
from stayrank.plans.recency_sql import DECAYED_POPULARITY
from tests.helpers import sql_rows

IMPRESSIONS = f"(SELECT * FROM (SELECT *, unnest(ranks) AS vhid FROM ({FLAT_SEARCHES})) WHERE vhid IS NOT NULL)"

EXACT_REACH = f"""
SELECT vhid, week_start, count(*), count(DISTINCT trackingId)
FROM (SELECT *, date_trunc('week', searchTime)::DATE AS week_start FROM {IMPRESSIONS})
WHERE trackingId <> '' AND searchTime IS NOT NULL
GROUP BY GROUPING SETS ((vhid, week_start), (vhid))
"""

EXACT_GAPS = f"""
SELECT flavour, list(gap ORDER BY gap)
FROM (SELECT flavour, t - lag(t) OVER (PARTITION BY flavour, trackingId ORDER BY t) AS gap
      FROM (SELECT DISTINCT flavour, trackingId, currentSearchTime AS t FROM ({FLAT_SEARCHES})
            WHERE trackingId <> '' AND t IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY flavour
"""


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate, sorted_values, quantile, error):
    ranks = (
        math.floor((quantile - error) * len(sorted_values)),
        math.ceil((quantile + error) * len(sorted_values)) + 1,
    )
    low, high = (
        sorted_values[min(max(rank, 1), len(sorted_values)) - 1] for rank in ranks
    )
    return low - 1e-9 <= estimate <= high + 1e-9


def test_approx_hotel_reach(spark, data_dir):
    exact = {row[:2]: row[2:] for row in sql_rows(data_dir, EXACT_REACH)}
    rows = traffic.approx_hotel_reach(spark, data_dir).collect()
    assert len(rows) == len(exact) and {row[:2] for row in rows} == set(exact)
    n_within_tolerance = 0
    for row in rows:
        n_shown, reach = exact[row[:2]]
        assert row.n_shown == n_shown
        assert abs(row.reach - reach) <= max(0.2 * reach, 5)
        n_within_tolerance += abs(row.reach - reach) <= max(0.05 * reach, 1)
    assert n_within_tolerance >= 0.95 * len(rows)


@pytest.mark.parametrize("min_share", [1 / 5000, 1 / 400])
def test_approx_most_shown_hotels(spark, data_dir, min_share):
    exact = dict(
        sql_rows(data_dir, f"SELECT vhid, count(*) FROM {IMPRESSIONS} GROUP BY vhid")
    )
    total = sum(exact.values())
    rows = traffic.approx_most_shown_hotels(spark, data_dir, min_share).collect()
    assert len(rows) == len({row.vhid for row in rows})
    assert {row.vhid for row in rows} >= {
        hotel for hotel, count in exact.items() if count >= total * min_share
    }
    for row in rows:
        assert row.total_impressions == total
        assert (
            abs(row.est_impressions - exact[row.vhid])
            <= total * min_share / 2
            <= exact[row.vhid]
        )


def test_approx_page_gap_quantiles(spark, data_dir):
    exact = dict(sql_rows(data_dir, EXACT_GAPS))
    rows = traffic.approx_page_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        gaps = exact[row.flavour]
        assert (row.n_gaps, row.n_over_timeout) == (
            len(gaps),
            sum(gap > 1_800_000 for gap in gaps),
        )
        assert all(
            is_within_rank_error(row[f"p{percent}_ms"], gaps, percent / 100, 0.002)
            for percent in (50, 90, 99)
        )
        assert row.p50_ms <= row.p90_ms <= row.p99_ms


def test_approx_popularity(spark, data_dir):
    nights = {row[:2]: row[2] for row in sql_rows(data_dir, DECAYED_POPULARITY)}
    log_nights_by_city = defaultdict(list)
    for (city, _), value in sorted(nights.items(), key=lambda item: item[1]):
        log_nights_by_city[city].append(math.log2(value + 1))
    rows = recency.approx_popularity(spark, data_dir).collect()
    assert len(rows) == len(nights)
    assert len({(row.vcid, row.q1, row.q3) for row in rows}) == len(log_nights_by_city)
    for row in rows:
        values = log_nights_by_city[row.vcid]
        assert row.decayed_nights == pytest.approx(nights[row[:2]])
        assert is_within_rank_error(
            row.q1, values, 0.25, 0.01
        ) and is_within_rank_error(row.q3, values, 0.75, 0.01)
        cap = min(row.q3 + 1.5 * (row.q3 - row.q1), values[-1])
        assert row.popularity == pytest.approx(
            min(math.log2(row.decayed_nights + 1), cap) / cap
        )
