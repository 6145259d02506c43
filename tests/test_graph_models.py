"""Code paths used only for very large groups produce the same results as the reference implementations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stayrank.models import preference, similarity
from stayrank.models.browse_rank import hotel_browse_rank
from stayrank.models.identity import visitor_identity_groups
from stayrank.models.position_bias import fit_position_bias
from stayrank.operators.components import connected_components
from stayrank.plans import learning_sql
from stayrank.plans.inputs import JobInputs
from tests import awkward_tables
from tests.helpers import assert_matches_sql, column, settings


def view(visitor, hotel, event_time, city=1):
    return {
        "eventTime": event_time,
        "detailsDataLog": {"trackingID": visitor, "cityId": city, "hotelId": hotel},
    }


@pytest.mark.parametrize(
    "tile_rows", [100_000, 80], ids=["whole tiles", "sharded tiles"]
)
def test_similar_hotels_are_exact_when_crawlers_skew_views(
    spark, tmp_path, monkeypatch, tile_rows
):
    rng, day = random.Random(2), datetime(2024, 3, 1)
    views = [
        view("everything", hotel, day, city) for city in (1, 2) for hotel in range(300)
    ]
    views += [
        view("some", hotel, day + timedelta(days=n))
        for n in range(4)
        for hotel in rng.sample(range(330), 120)
    ]
    views += [
        view(f"person{n}", hotel, day)
        for n in range(150)
        for hotel in rng.sample(range(350), 3)
    ]
    data_dir = awkward_tables.write(tmp_path, {"detail_log": views})
    monkeypatch.setattr(similarity, "TILE_HOTELS", 90)
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(similarity, "VISITS_PER_PRODUCT", 2)
    result = similarity.similar_hotels(JobInputs(spark, data_dir).views(), 10)
    assert_matches_sql(result, data_dir, learning_sql.SIMILAR_HOTELS)


@pytest.mark.parametrize(("max_narrow", "tile_hotels"), [(0, 1000), (4, 1)])
def test_similar_hotels_are_independent_of_tiling(
    spark, awkward_dir, monkeypatch, max_narrow, tile_hotels
):
    monkeypatch.setattr(similarity, "TILE_HOTELS", tile_hotels)
    result = similarity.similar_hotels(
        JobInputs(spark, awkward_dir).views(), 10, max_narrow
    )
    assert_matches_sql(result, awkward_dir, learning_sql.SIMILAR_HOTELS)


def test_sharded_tiles_emit_only_top_k_candidates_per_hotel(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 500)
    columns = (
        "'c' AS vcid",
        "STRING(id % 300) AS vhid",
        "STRING(id DIV 300) AS visit",
        "20L AS n_visits",
    )
    wide_visits = spark.range(300 * 20).filter("HASH(id) % 2 = 0").selectExpr(*columns)
    empty_pairs = wide_visits.selectExpr("vcid", "vhid", "vhid AS other_vhid").limit(0)
    candidate_counts = (
        similarity._count_wide_pairs(wide_visits, empty_pairs, k=10)
        .groupBy("vhid")
        .count()
    )
    assert set(column(candidate_counts, "count")) <= {10, 11}


def test_preference_strengths_are_independent_of_list_size_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(preference, "TILE_HOTELS", 5)
    result = preference.fit_preference_strength(
        JobInputs(spark, awkward_dir).outcomes(), 10, max_listed=3
    )
    assert_matches_sql(result, awkward_dir, learning_sql.HOTEL_PREFERENCE_STRENGTH)


@pytest.mark.parametrize("fit", [preference.fit_preference_strength, fit_position_bias])
def test_iterative_fit_retains_only_latest_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, fit
):
    monkeypatch.setattr(
        "stayrank.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert fit(JobInputs(spark, awkward_dir).outcomes(), 3).collect()
    assert len(list(tmp_path.iterdir())) == 1


def test_browse_rank_is_unchanged_when_city_is_split_into_blocks(spark, tmp_path):
    walks = {
        "loop": [1, 2, 1, 2, 1],
        "ring": [3, 4, 5, 3, 1],
        "dead end": [4, 6],
        "alone": [7],
    }
    start = datetime(2024, 3, 1)
    views = [
        view(visitor, hotel, start + timedelta(minutes=step))
        for visitor, hotels in walks.items()
        for step, hotel in enumerate(hotels)
    ]
    data_dir = awkward_tables.write(tmp_path, {"detail_log": views})
    result = hotel_browse_rank(JobInputs(spark, data_dir).views(), links_per_block=1)
    assert_matches_sql(result, data_dir, learning_sql.HOTEL_BROWSE_RANK)


def test_connected_components_span_long_chains_and_hubs_across_batches(spark):
    chain = spark.range(3000).selectExpr(
        "PRINTF('c%05d', id) AS left", "PRINTF('c%05d', id + 1) AS right"
    )
    hub = spark.range(2000).selectExpr("'hub'", "CONCAT('spoke', id)")
    self_loop = spark.sql("SELECT 'lone', 'lone'")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components = connected_components(
            chain.union(hub).union(self_loop).repartition(8, "right"),
            links_per_block=50,
        )
        sizes = components.groupBy("component").agg(F.count("*").alias("size"))
        assert sorted(column(sizes, "size")) == [1, 2001, 3001]


def test_ids_differing_only_after_nul_byte_are_not_merged(spark):
    # Synthetic IDs. Only the last two share a user ID.
    rows = [
        ("x\0a", None),
        ("x\0b", None),
        ("d1", "u\0a"),
        ("d2", "u\0b"),
        ("d3", "u\0b"),
    ]
    log = spark.createDataFrame(
        [(*row, None) for row in rows], "trackingId string, userId string, email string"
    )
    groups = {
        row.trackingId: row.group_id for row in visitor_identity_groups(log).collect()
    }
    assert groups == {
        "x\0a": "x\0a",
        "x\0b": "x\0b",
        "d1": "d1",
        "d2": "d2",
        "d3": "d2",
    }
