"""Tests for the data quality audit of stay count exports. The invalid records are synthetic."""

import random
from math import sqrt

import pandas as pd
import pytest

from stayrank.operators.correlation import spearman_by_group
from stayrank.operators.skew import HOT_KEY_ROWS_SETTING
from stayrank.plans.popularity import normalize_popularity
from stayrank.plans.quality import audit_stay_export
from stayrank.sources.tables import VersionedTable
from tests import awkward_tables
from tests.helpers import assert_rows, settings

EXPORT = """\
hotel,confirmedbookings,voyagercityid,note
1,3,7,
1,3.0,7,the same count
2,1,7,
2,3e0,7,another count
3,0,7,
4,9007199254740993,7,
8,1,7,never booked
1,5,007,another city
5,,7,blank
5,many,7,"a word, quoted"
5,NaN,7,
5,-1.0,7,
5,-1.0,7,
,2,7,
6,2,,
6,2,7
6,2,7,one,too many
"""

NIGHTS = {
    (7, 1): 2,
    (7, 2): 5,
    (7, 3): 1,
    (7, 4): 8,
    (7, 5): 3,
    (7, 8): 0,
    (9, 1): 1,
    (10, 1): -1,
}


@pytest.fixture
def audit(spark, tmp_path):
    def run_audit(csv_text, **options):
        bookings = [
            {
                "voyagercityid": city,
                "voyagerhotelid": hotel,
                "status": "manual",
                "room_nights": nights,
            }
            for (city, hotel), nights in NIGHTS.items()
        ]
        (tmp_path / "stays.csv").write_text(csv_text)
        data_dir = awkward_tables.write(tmp_path, {"bookings": bookings})
        return audit_stay_export(
            spark,
            data_dir,
            f"{tmp_path}/stays.csv",
            f"{tmp_path}/quarantine",
            **options,
        )

    return run_audit


def test_audit_reports_coverage_and_rank_correlation(audit):
    # Hotels 1 to 4 rank 2.5, 2.5, 1, 4 in the export and 2, 3, 1, 4 in the bookings.
    rank_correlation = round(4.5 / sqrt(4.5 * 5), 9)
    expected = [
        ("7", 15, 8, 5, 1, 4, 1, rank_correlation),
        ("007", 1, 0, 1, 0, 0, 0, None),
        (None, 1, 1, 0, 0, 0, 0, None),
        ("9", 0, 0, 0, 0, 0, 1, None),
    ]
    assert_rows(audit(EXPORT), expected)


def test_quarantine_contains_full_rejected_rows_from_latest_run(spark, audit, tmp_path):
    audit(EXPORT)
    audit(EXPORT)
    expected = [
        ("5", None, "7", "blank", None, "missing_count"),
        ("5", "many", "7", "a word, quoted", None, "count_not_a_number"),
        ("5", "NaN", "7", None, None, "count_not_a_number"),
        *[("5", "-1.0", "7", None, None, "negative_count")] * 2,
        (None, "2", "7", None, None, "missing_hotel"),
        ("6", "2", None, None, None, "missing_city"),
        ("6", "2", "7", None, "6,2,7", "malformed_line"),
        ("6", "2", "7", "one", "6,2,7,one,too many", "malformed_line"),
    ]
    assert_rows(VersionedTable(spark, f"{tmp_path}/quarantine").read(), expected)


def test_clean_output_can_be_scored(spark, audit, tmp_path):
    audit(EXPORT, clean_dir=f"{tmp_path}/clean")
    scored = normalize_popularity(spark, str(tmp_path), f"{tmp_path}/clean").dropna()
    expected = [
        ("7", "1", 3),
        ("7", "2", 3),
        ("7", "3", 0),
        ("7", "4", 2**53 + 1),
        ("7", "8", 1),
        ("007", "1", 5),
    ]
    assert_rows(scored.select("voyagercityid", "hotel", "confirmedbookings"), expected)


def test_missing_column_raises(audit):
    with pytest.raises(ValueError, match="lacks the columns confirmedbookings"):
        audit("voyagercityid,hotel\n7,1\n")


@pytest.mark.parametrize("hot_key_rows", ["1", "100000"])
def test_spearman_matches_correlation_of_average_ranks(spark, hot_key_rows):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaab"), x := rng.randrange(30), x // 3 + rng.randrange(9))
        for _ in range(2_000)
    ]
    ranks = {key: pdf[[1, 2]].rank() for key, pdf in pd.DataFrame(rows).groupby(0)}
    expected = [(key, float(pdf[1].corr(pdf[2]))) for key, pdf in ranks.items()]
    rows += [
        ("a", None, 1),
        ("flat", 1, 1),
        ("flat", 2, 1),
        ("alone", 1, 1),
        (None, 2**62, 2),
        (None, 2**62 + 1, 1),
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        actual = spearman_by_group(
            spark.createDataFrame(rows, "key string, x long, y int"), ["key"], "x", "y"
        )
        assert_rows(actual, [*expected, ("flat", None), ("alone", None), (None, -1.0)])


def test_spearman_is_exact_when_squared_rank_sums_exceed_64_bits(spark):
    df = spark.range(6_000_000).selectExpr(
        "'a' AS key", "id % 2 AS x", "-(id % 2) AS y"
    )
    assert_rows(spearman_by_group(df, ["key"], "x", "y"), [("a", -1.0)])
