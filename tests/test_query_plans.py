"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from stayrank.plans.registry import all_jobs
from stayrank.plans.settings import CITY
from stayrank.sources.catalog import read_table, table_path
from tests.helpers import (
    assert_matches_sql,
    count_shuffles,
    physical_plan,
    get_reference_sql,
)

JOBS = all_jobs()
LOG_SCAN = r"search_log\.parquet.*ReadSchema: (\S+)"

SHUFFLES = {
    "detail_views": 0,
    "tracked_bookings": 0,
    "project_searches": 0,
    "booking_economics": 0,
    "score_decay_by_algo": 0,
    "search_sessions": 1,
    "search_sessions_all_cities": 1,
    "assign_session_id": 1,
    "flatten_session_hotels": 1,
    "monthly_score_history": 1,
    "hotel_scores_by_curve": 1,
    # Searches are shuffled once; the much smaller responses twice, for their Bloom filters and for the timeline.
    "impression_outcomes": 3,
    "attribute_detail_views": 3,
    "attribute_bookings": 3,
}


@pytest.fixture
def sampled(spark, monkeypatch):
    """Capture the physical plan of each DataFrame sampled during a test."""
    df_class, plans = type(spark.range(0)), []
    original_sample = df_class.sample

    def record_plan_and_sample(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", record_plan_and_sample)
    return plans


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("partitioned"))
    for table, columns in {
        "search_log": ["day"],
        "detail_log": ["day"],
        "bookings": ["month", "day"],
    }.items():
        read_table(spark, awkward_dir, table).write.partitionBy(*columns).parquet(
            table_path(data_dir, table)
        )
    return data_dir


def scan_detail(plan, field):
    return re.search(rf"{field}: \[(.*?)], \w+: ", plan).group(1)


@pytest.mark.parametrize("name", SHUFFLES)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_dir, written, name
):
    result = JOBS[name](spark, sample_dir)
    assert count_shuffles(result, *written) == SHUFFLES[name]
    for plan in [*written, physical_plan(result)]:
        assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("name", ["search_sessions_all_cities", "impression_outcomes"])
def test_hot_visitor_adds_one_key_only_sample_and_one_log_scan(
    spark, awkward_dir, written, sampled, name
):
    final_plan = physical_plan(JOBS[name](spark, awkward_dir))
    (sample_schema,) = re.findall(LOG_SCAN, "".join(sampled))
    assert sample_schema == "struct<inputData:struct<trackingId:string>>"
    assert len(re.findall(LOG_SCAN, "".join([*written, final_plan]))) == 2


@pytest.mark.parametrize(
    ("name", "partition_columns"),
    [
        ("search_sessions", ["day"]),
        ("detail_views", ["day"]),
        ("tracked_bookings", ["month", "day"]),
    ],
)
def test_extracts_prune_partitions_and_push_down_city(
    spark, awkward_dir, partitioned_dir, name, partition_columns
):
    result = JOBS[name](spark, partitioned_dir)
    plan = physical_plan(result)
    assert all(
        re.search(rf"{name}#\d+ >= ", scan_detail(plan, "PartitionFilters"))
        for name in partition_columns
    )
    assert re.search(rf"EqualTo\([\w.]+,{CITY}\)", scan_detail(plan, "PushedFilters"))
    assert_matches_sql(result, awkward_dir, get_reference_sql(JOBS[name]))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("automated_clients", ["ranks", "params", "email"]),
        ("demand_by_stay_night", ["ranks", "params", "grand_total"]),
        ("exposure_concentration", ["params", "filterInput", "email"]),
        ("attribute_bookings", ["params", "filterInput", "status"]),
        ("search_refinements", ["ranks", "email"]),
    ],
)
def test_unused_nested_fields_are_pruned(spark, sample_dir, written, name, unread):
    plans = "".join([physical_plan(JOBS[name](spark, sample_dir)), *written])
    schemas = re.findall(r"ReadSchema: (\S+)", plans)
    assert re.search(LOG_SCAN, plans)
    assert not [
        field for field in unread if any(f"{field}:" in schema for schema in schemas)
    ]


@pytest.mark.parametrize("name", ["top_hotels_per_city", "backtest_decay_curves"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(JOBS[name](spark, sample_dir))
    )
