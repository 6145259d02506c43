"""Check that preference strengths are fitted on packed arrays, using synthetic data."""

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter

from stayrank.models.preference import fit_preference_strength
from tests.helpers import assert_rows
from tests.shuffles import make_impressions


def test_pairwise_comparisons_are_not_materialized_as_rows(spark, monkeypatch):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    outcomes = {f"h{i}": int(i >= 60) for i in range(100)}
    fitted = fit_preference_strength(
        make_impressions(spark, [outcomes, {"unchosen": 0}]), 2
    )
    loser_score = winner_score = 1.0
    for _ in range(2):
        loser_score, winner_score = 1 / (
            2 / (loser_score + 1) + 40 / (loser_score + winner_score)
        ), 61 / (2 / (winner_score + 1) + 60 / (loser_score + winner_score))
    assert_rows(
        fitted,
        [
            (hotel, 60, 0, winner_score) if chosen else (hotel, 0, 40, loser_score)
            for hotel, chosen in outcomes.items()
        ],
    )
    assert max(row_counts) <= 101
