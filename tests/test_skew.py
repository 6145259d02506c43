import random
import re

import pytest
from pyspark.sql import functions as F

from stayrank.operators import skew
from stayrank.operators.ranking import number_rows, rank_by_scores
from stayrank.operators.sessions import assign_session_id
from stayrank.operators.windows import (
    SLICE,
    OrderedGroups,
    SlicedGroups,
    earlier,
    onward,
    so_far,
    whole,
)
from stayrank.plans.registry import all_jobs
from tests.helpers import assert_rows, column, physical_plan, settings

NO_BROADCAST_OR_COALESCE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def slice_all_but_one(rows, keys, order):
    return SlicedGroups.cut(rows, keys, order, ~F.col("key").eqNullSafe("b"))


@pytest.mark.parametrize("prepare", [OrderedGroups, slice_all_but_one])
def test_window_aggregates_match_brute_force(spark, prepare):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, *range(-20, 20)]),
            i,
            rng.choice([None, 1, 5, -3]),
        )
        for i in range(300)
    ]
    frame_filters = {
        earlier: lambda row, other: (sort_key(other), other[2])
        < (sort_key(row), row[2]),
        so_far: lambda row, other: sort_key(other) <= sort_key(row),
        onward: lambda row, other: sort_key(other) >= sort_key(row),
        whole: lambda row, other: True,
    }
    aggregates = {F.sum: sum, F.min: min, F.max: max}

    def sort_key(row):
        return -99 if row[1] is None else row[1]

    def compute_expected(row, frame, agg_fn):
        values = [
            other[3]
            for other in rows
            if other[0] == row[0] and other[3] and frame_filters[frame](row, other)
        ]
        return aggregates[agg_fn](values) if values else None

    cases = [(frame, agg_fn) for frame in frame_filters for agg_fn in aggregates]
    groups = prepare(
        spark.createDataFrame(rows, "key string, t int, tie int, v int"),
        ["key"],
        ["t", "tie"],
    )
    result = groups.measure(
        **{f"m{i}": frame(agg_fn, "v") for i, (frame, agg_fn) in enumerate(cases)}
    )
    assert_rows(
        result.rows,
        [(*row, *(compute_expected(row, *case) for case in cases)) for row in rows],
    )


def test_slices_are_balanced_for_skewed_distribution(spark):
    df = spark.range(40_000).select(
        F.lit("a").alias("key"), F.pow(1.001, F.col("id")).alias("t")
    )
    slice_sizes = column(
        slice_all_but_one(df, ["key"], ["t"]).frame.groupBy(SLICE).count(), "count"
    )
    assert max(slice_sizes) < 40_000 / 16


@pytest.mark.parametrize(
    "tied", ["NULL", "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'"], ids=["null", "tied"]
)
def test_slices_are_balanced_for_tied_and_null_timestamps(spark, tied):
    time_expr = f"IF(id % 10 = 0, TIMESTAMP_NTZ '2024-03-10' + id * INTERVAL 1 SECOND, {tied}) AS t"
    df = spark.range(40_000).selectExpr("'a' AS key", time_expr, "STRING(id) AS hotel")
    for order in (["t"], ["t", "hotel"]):
        slice_sizes = column(
            slice_all_but_one(df, ["key"], order).frame.groupBy(SLICE).count(), "count"
        )
        assert max(slice_sizes) < 40_000 / 16


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize(
    ("join", "copies"), [(skew.join_summary, 1), (skew.join_in_tiles, 60)]
)
def test_skew_join_spreads_hot_key_across_partitions(spark, join, copies):
    left = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    right = spark.range(1 - copies, 30_000).selectExpr(
        "GREATEST(id, 0) AS key", "id AS other"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        partition_sizes = column(
            join(left, right, ["key"]).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == 10_000 * copies + 20_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("hotel_views_over_expected", "position"),
    ],
)
def test_jobs_use_broadcast_join_for_hot_keys(spark, awkward_dir, written, name, key):
    # Each list position holds only a few percent of the rows, so it causes skew only with many partitions.
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        },
    ):
        plans = "".join([physical_plan(all_jobs()[name](spark, awkward_dir)), *written])
    merge_joins, broadcast_joins = (
        re.findall(rf"{kind}Join \[{key}#", plans)
        for kind in ("SortMerge", "BroadcastHash")
    )
    assert len(broadcast_joins) == len(merge_joins) > 0


def test_hot_key_requires_high_row_count_and_share(spark):
    def collect_hot_keys(num_rows, every):
        df = spark.range(num_rows).select(
            F.when(F.col("id") % every == 0, -1).otherwise(F.col("id")).alias("key")
        )
        is_hot = skew.find_hot_keys(["key"], [df])
        return [] if is_hot is None else column(df.filter(is_hot).distinct(), "key")

    assert collect_hot_keys(900_000, every=3) == [-1]
    assert collect_hot_keys(9_000, every=3) == []
    assert collect_hot_keys(9_000_000, every=30) == []


@pytest.mark.parametrize("time", ["id", "0L"], ids=["crawler", "copies"])
def test_assign_session_id_spreads_hot_visitor_across_partitions(spark, time):
    num_rows = 900_000
    pages = spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id DIV 5)) AS trackingId",
        f"IF(id % 3 = 0, {time}, id) AS currentSearchTime",
        "0 AS pid",
        "ARRAY('h') AS ranks",
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        result = assign_session_id(pages, ["trackingId"])
        partitions = (
            result.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("n"), F.max("sessionId"))
            .collect()
        )
    assert sum(partition.n for partition in partitions) == num_rows
    assert max(partition.n for partition in partitions) < num_rows / 6
    assert max(partition[2] for partition in partitions) == num_rows / 3


@pytest.mark.usefixtures("hot_keys")
def test_tied_scores_share_rank_but_get_distinct_row_numbers(spark):
    df = spark.createDataFrame(
        [("c", "x", 1.0), ("c", "z", 5.0), ("c", "y", 5.0)], ["city", "hotel", "score"]
    )
    ranked = rank_by_scores(
        number_rows(df, ["city"], F.col("score"), "hotel"),
        ["city"],
        {"rank": F.col("score")},
    )
    assert_rows(
        ranked.select("hotel", "place", "rank"), [("y", 1, 1), ("z", 2, 1), ("x", 3, 3)]
    )
