"""Check that a click model iteration shuffles only the estimates, using synthetic data."""

from stayrank.models.position_bias import fit_position_bias
from tests.helpers import assert_rows, settings
from tests.shuffles import NO_BROADCASTS, make_impressions, shuffle_keys


def test_iteration_does_not_shuffle_counts(spark, written):
    with settings(spark, NO_BROADCASTS):
        estimates = fit_position_bias(make_impressions(spark, [{"a": 1, "b": 0}]), 2)
    assert sorted(shuffle_keys(written[-1])) == [
        ("position", "vhid", "spark_grouping_id"),
        ("vhid",),
    ]
    assert_rows(
        estimates.select("item", "estimate"),
        [("1", 1.0), ("a", 1.0), ("2", 0.25), ("b", 0.25)],
    )
