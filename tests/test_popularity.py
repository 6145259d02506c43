import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrank.operators.distribution import describe_by_group
from stayrank.operators.popularity import normalize_popularity
from stayrank.plans import popularity, popularity_sql
from stayrank.sources.csv import read_stay_counts, scan_csv_typed
from stayrank.sources.schemas import TEXT
from tests.helpers import assert_matches_sql, assert_rows, physical_plan, settings

# Input counts and expected scores for each city.
CITIES = {
    "the fence is the cap": ([0, 1, 3, 7, 1023], [0, 1 / 6, 2 / 6, 0.5, 1]),
    "the maximum is the cap": ([1, 3, 7, 15], [0.25, 0.5, 0.75, 1]),
    "the cap is zero": ([0, 0, 0, 0, 7], [None] * 5),
    "counts are unusable": ([3, None, -1, math.nan], [1, None, None, None]),
}


def as_float(value):
    return None if value is None else float(value)


def test_normalize_popularity_returns_expected_scores(spark):
    expected = [
        (city, as_float(count), as_float(score))
        for city, (counts, scores) in CITIES.items()
        for count, score in zip(counts, scores, strict=True)
    ]
    indexed = [(row_id, *row) for row_id, row in enumerate(expected)]
    stays = spark.createDataFrame(
        [row[:3] for row in indexed] + [(99, None, 5.0)],
        "id int, city string, n double",
    )
    assert_rows(
        normalize_popularity(stays, "city", "n").select("id", "city", "n", "n_norm"),
        indexed,
    )


@pytest.mark.usefixtures("hot_keys")
def test_statistics_match_numpy_for_large_and_small_groups(spark):
    rng = random.Random(3)
    groups = {
        str(size): [round(rng.gauss(0, 5), 1) for _ in range(size)]
        for size in (2, 3, 10, 3000)
    }
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values], ["g", "x"]
    )
    quantiles = {"p0": 0, "p33": 0.33, "p90": 0.9, "p100": 1}
    expected = [
        (
            name,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            min(x),
            *np.quantile(x, list(quantiles.values())),
            max(x),
        )
        for name, x in groups.items()
    ]
    assert_rows(describe_by_group(df, ["g"], "x", quantiles), expected)


def test_csv_id_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path):
    path = tmp_path / "stays.csv"
    path.write_text("rating,hotel,voyagercityid\n4.5,1234567890123456789,007\n3,,7\n")
    stays = scan_csv_typed(spark, str(path), {"voyagercityid": TEXT, "hotel": TEXT})
    assert_rows(stays, [(4.5, "1234567890123456789", "007"), (3.0, None, "7")])
    with pytest.raises(ValueError, match="stars"):
        scan_csv_typed(spark, str(path), {"stars": TEXT})


def test_export_overwrites_previous_output_and_can_be_scored(
    spark, sample_dir, awkward_dir, tmp_path
):
    popularity.export_confirmed_stays(spark, sample_dir, str(tmp_path))
    export = popularity.export_confirmed_stays(spark, awkward_dir, str(tmp_path))
    scores = popularity.normalize_popularity(spark, sample_dir, csv_dir=str(tmp_path))
    assert_matches_sql(
        scores.select(export.columns),
        awkward_dir,
        popularity_sql.EXPORT_CONFIRMED_STAYS,
    )
    for options in ({}, {"recursiveFileLookup": True}):
        assert_rows(
            spark.read.csv(str(tmp_path), export.schema, header=True, **options),
            export.collect(),
        )


@pytest.mark.parametrize(
    "job", [popularity.normalize_popularity, popularity.scan_csv_typed]
)
def test_count_parsing_accepts_numeric_formats_and_rejects_text(
    spark, empty_dir, tmp_path, job
):
    def run_job(filename, counts):
        path = tmp_path / filename
        path.write_text(
            "voyagercityid,hotel,confirmedbookings\n"
            + "".join(f"007,h,{count}\n" for count in counts)
        )
        return job(spark, empty_dir, str(path))

    assert_rows(
        run_job("respelled.csv", ["3.0", "7e0", "1.", "", "NaN"]),
        run_job("plain.csv", [3, 7, 1, "", ""]).collect(),
    )
    with pytest.raises(Exception, match="not a number: three"):
        run_job("words.csv", [3, "three"]).collect()


def test_large_csv_is_read_in_parallel_and_parsed_once(
    spark, empty_dir, tmp_path, written
):
    path = tmp_path / "stays.csv"
    path.write_text(
        "voyagercityid,hotel,confirmedbookings\n"
        + "".join(f"{n % 7},{n},{n}\n" for n in range(20_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        for stays in (
            popularity.scan_csv_typed(spark, empty_dir, str(path)),
            read_stay_counts(spark, str(path)),
        ):
            assert stays.select(F.spark_partition_id()).distinct().count() > 3
    scores = popularity.normalize_popularity(spark, empty_dir, str(path))
    assert "".join([*written, physical_plan(scores)]).count("FileScan csv") == 1
    assert scores.count() == 20_000


def test_embedded_newlines_require_multiline_option(spark, empty_dir, tmp_path):
    path = tmp_path / "stays.csv"
    path.write_text('voyagercityid,hotel,confirmedbookings\n7,"two\nlines",3\n')
    assert (
        popularity.normalize_popularity(spark, empty_dir, str(path), multiline=True)
        .first()
        .hotel
        == "two\nlines"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        popularity.normalize_popularity(spark, empty_dir, str(path))
