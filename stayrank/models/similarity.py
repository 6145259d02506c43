"""Find each hotel's nearest neighbours by cosine similarity over the visits in which hotels were viewed.

A visit is one visitor in one city on one day. A typical (narrow) visit contains a few hotels, so exploding it into
pairs has a bounded cost per view. A crawler's (wide) visit can contain a whole city, so its co-occurrences are
instead counted by matrix multiplication on tiles of bounded size. Each tile sums the matrices of all its shards
before emitting candidate pairs for the top k. Both methods are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import is_non_empty, union_by_name
from stayrank.operators.ranking import top_per_group
from stayrank.operators.skew import join_summary
from stayrank.session import register_pickle_by_value, shuffle_partitions
from stayrank.sources.scratch import materialize

register_pickle_by_value(__name__)

HOTEL = ["vcid", "vhid"]
PAIR = [*HOTEL, "other_vhid"]

SIMILARITY_DECIMALS = 9

# A visit with more hotels than this is wide.
MAX_NARROW_VISIT = 64

# A tile compares a strip (hash bucket) of hotels with a strip of rivals, one shard of the wide visits at a time.
# Each side is limited to roughly TILE_HOTELS hotels and TILE_ROWS rows.
TILE_AXES = ("hotel_strip", "rival_strip", "visit_shard")
TILE = ["vcid", "hotel_strip", "rival_strip"]
TILE_HOTELS = 1_000
TILE_ROWS = 500_000
VISITS_PER_PRODUCT = 2_000

# One shard's co-occurrence matrix, with the hotel ids and visit counts for its rows and columns.
_SHARD_SCHEMA = """
    vcid string, hotel_strip long, rival_strip long, hotels map<string, long>, rivals map<string, long>, shared binary
"""


def similar_hotels(
    views: DataFrame, k: int, max_narrow_size: int = MAX_NARROW_VISIT
) -> DataFrame:
    """Return each hotel's ``k`` most similar hotels in its city. ``max_narrow_size`` only affects performance."""
    valid_views = views.where(is_non_empty("trackingId")).dropna(
        subset=[*HOTEL, "detailTime"]
    )
    # Hex-encode the tracking id because pandas compares strings only up to a NUL character.
    visit_key = F.concat_ws(
        " ", F.col("detailTime").cast("date"), "vcid", F.hex("trackingId")
    )
    hotel_visits = materialize(
        valid_views.select(*HOTEL, visit_key.alias("visit")).distinct()
    )
    hotels = materialize(
        hotel_visits.groupBy(HOTEL).agg(F.count("*").alias("n_visits"))
    )
    wide_visits = materialize(
        hotel_visits.groupBy("visit").count().where(F.col("count") > max_narrow_size)
    )

    pairs = _count_narrow_pairs(hotel_visits.join(wide_visits, "visit", "anti"))
    if not wide_visits.isEmpty():
        pairs = materialize(pairs)
        wide_views = materialize(
            hotel_visits.join(wide_visits, "visit", "semi").join(hotels, HOTEL)
        )
        pair_counts = pairs.unionByName(
            _count_wide_pairs(wide_views, pairs.select(PAIR), k)
        )
        pairs = pair_counts.groupBy(PAIR).agg(F.sum("n_shared").alias("n_shared"))

    other_hotels = hotels.withColumnsRenamed(
        {"vhid": "other_vhid", "n_visits": "other_visits"}
    )
    similarity = F.col("n_shared") / F.sqrt(
        F.col("n_visits").cast("double") * F.col("other_visits")
    )
    scored = (
        pairs.join(other_hotels, ["vcid", "other_vhid"])
        .join(hotels, HOTEL)
        .withColumn("similarity", similarity)
    )
    order_by = [F.round("similarity", SIMILARITY_DECIMALS).desc(), "other_vhid"]
    return top_per_group(scored, HOTEL, order_by, k).select(
        *HOTEL, "place", "other_vhid", "n_shared", "similarity"
    )


def _count_narrow_pairs(hotel_visits: DataFrame) -> DataFrame:
    visits = hotel_visits.groupBy("vcid", "visit").agg(
        F.collect_list("vhid").alias("hotels")
    )
    pairs = visits.withColumn("vhid", F.explode("hotels")).withColumn(
        "other_vhid", F.explode("hotels")
    )
    return (
        pairs.where(F.col("vhid") != F.col("other_vhid"))
        .groupBy(PAIR)
        .agg(F.count("*").alias("n_shared"))
    )


def _count_wide_pairs(
    wide_views: DataFrame, required_pairs: DataFrame, k: int
) -> DataFrame:
    """Count shared wide visits for ``required_pairs`` and any pair that could reach the top k on wide visits alone.

    Hotels with the same wide visits and the same total visit count are equivalent: they tie in every ranking, so
    only the lowest ids can reach the top k, and the lowest serves as the group's representative (``stand_in``).
    """
    visit_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "visit")).alias(f"visit_set_{seed}")
        for seed in (0, 1)
    ]
    signatures = materialize(
        wide_views.groupBy(*HOTEL, "n_visits").agg(*visit_set_hashes)
    )
    key_cols = [name for name in signatures.columns if name != "vhid"]
    representatives = join_summary(
        signatures,
        signatures.groupBy(key_cols).agg(F.min("vhid").alias("stand_in")),
        key_cols,
    )
    rivals = materialize(
        wide_views.join(
            top_per_group(representatives, key_cols, ["vhid"], k + 1).select(
                *HOTEL, "stand_in"
            ),
            HOTEL,
        )
    )
    required_pairs = required_pairs.join(
        representatives.select("vcid", F.col("vhid").alias("other_vhid"), "stand_in"),
        ["vcid", "other_vhid"],
    )

    grid = materialize(_compute_tile_grid(wide_views, rivals))
    # Equivalent rivals share a strip, so a pair that is both required and a candidate is emitted by only one tile.
    tile_inputs = [
        _place(
            wide_views, grid, hotel_strip="vhid", rival_strip=None, visit_shard="visit"
        ),
        _place(
            rivals, grid, hotel_strip=None, rival_strip="stand_in", visit_shard="visit"
        ),
    ]
    required_pairs = _place(
        required_pairs, grid, hotel_strip="vhid", rival_strip="stand_in"
    )

    def select_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _select_candidate_pairs(batches, k)

    n_partitions = shuffle_partitions(wide_views.sparkSession)
    shards = (
        union_by_name(tile_inputs)
        .repartition(n_partitions, "vcid", *TILE_AXES)
        .groupBy("vcid", *TILE_AXES)
    )
    tiles = union_by_name(
        [
            shards.applyInPandas(_count_shard_cooccurrences, _SHARD_SCHEMA),
            required_pairs,
        ]
    ).repartition(n_partitions, *TILE)
    return tiles.groupBy(TILE).applyInPandas(
        select_candidates, "vcid string, vhid string, other_vhid string, n_shared long"
    )


def _compute_tile_grid(wide_views: DataFrame, rivals: DataFrame) -> DataFrame:
    """Return the number of tiles along each axis for each city."""
    n_strips = F.ceil(F.count_distinct("vhid") / TILE_HOTELS)
    n_shards = F.ceil(F.count("*") / n_strips / TILE_ROWS)
    axis_sizes = [
        df.groupBy("vcid").agg(n_strips.alias(axis), n_shards.alias("visit_shard"))
        for axis, df in (("hotel_strip", wide_views), ("rival_strip", rivals))
    ]
    return (
        union_by_name(axis_sizes)
        .groupBy("vcid")
        .agg(*(F.max(axis).alias(f"n_{axis}s") for axis in TILE_AXES))
    )


def _place(df: DataFrame, grid: DataFrame, **hash_cols: str | None) -> DataFrame:
    """Bucket rows on each given axis by a column's hash, or replicate them along the axis if the column is None."""
    bucketed = df.join(grid, "vcid")
    for axis, col_name in hash_cols.items():
        n_buckets = F.col(f"n_{axis}s")
        bucket = (
            F.pmod(F.xxhash64(col_name), n_buckets)
            if col_name
            else F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        bucketed = bucketed.withColumn(axis, bucket)
    return bucketed.select(*df.columns, *hash_cols)


def _count_shard_cooccurrences(shard: pd.DataFrame) -> pd.DataFrame:
    """Return one ``_SHARD_SCHEMA`` row, or no rows if no visit is shared. Only rival rows have a ``stand_in``."""
    hotel_rows = shard[shard.stand_in.isna()]
    rival_rows = shard[shard.stand_in.notna()]
    hotels = hotel_rows.groupby("vhid").n_visits.first()
    rivals = rival_rows.groupby("vhid").n_visits.first()
    visits = pd.Index(hotel_rows.visit.unique()).intersection(rival_rows.visit.unique())
    shared = np.zeros((len(hotels), len(rivals)), np.int32)
    for start in range(0, len(visits), VISITS_PER_PRODUCT):
        batch = visits[start : start + VISITS_PER_PRODUCT]
        shared += (
            _build_incidence_matrix(hotel_rows, hotels.index, batch)
            @ _build_incidence_matrix(rival_rows, rivals.index, batch).T
        ).astype(np.int32)
    row = (
        shard[TILE]
        .head(1)
        .assign(
            hotels=[hotels.to_dict()],
            rivals=[rivals.to_dict()],
            shared=[shared.tobytes()],
        )
    )
    return row.head(len(visits))


def _select_candidate_pairs(
    batches: Iterator[pd.DataFrame], k: int
) -> Iterator[pd.DataFrame]:
    """Sum a tile's shard matrices incrementally, then yield each hotel's top k + 1 rivals and the required pairs."""
    total_counts, n_visits, required_pairs = pd.DataFrame(), {}, []
    for batch in batches:
        city_id = batch.vcid.iat[0]
        required_pairs.append(
            batch.loc[batch.shared.isna(), ["vhid", "other_vhid", "stand_in"]]
        )
        for shard in batch.dropna(subset="shared").itertuples():
            counts = (
                np.frombuffer(shard.shared, np.int32)
                .reshape(len(shard.hotels), -1)
                .astype(float)
            )
            total_counts = total_counts.add(
                pd.DataFrame(counts, list(shard.hotels), list(shard.rivals)),
                fill_value=0,
            )
            n_visits |= shard.hotels | shard.rivals
    if total_counts.empty:
        return
    hotels, rivals = (
        pd.Series(n_visits)[axis.sort_values()] for axis in total_counts.axes
    )
    shared = total_counts.loc[hotels.index, rivals.index].to_numpy(float, na_value=0)
    row_idx, col_idx = _select_top_cells(shared, hotels, rivals, k + 1)
    rival_ids = rivals.index[col_idx]
    candidates = pd.DataFrame(
        {"vhid": hotels.index[row_idx], "other_vhid": rival_ids, "stand_in": rival_ids}
    )
    pairs = pd.concat([candidates, *required_pairs]).drop_duplicates(
        ["vhid", "other_vhid"]
    )
    row_idx = hotels.index.get_indexer(pairs.vhid)
    col_idx = rivals.index.get_indexer(pairs.stand_in)
    # Hotels missing from this tile get index -1, which selects the zero padding.
    pairs["n_shared"] = np.pad(shared, (0, 1))[row_idx, col_idx].astype(np.int64)
    yield pairs[(pairs.n_shared > 0) & (pairs.vhid != pairs.other_vhid)].drop(
        columns="stand_in"
    ).assign(vcid=city_id)


def _select_top_cells(
    shared: np.ndarray, hotels: pd.Series, rivals: pd.Series, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's highest similarities. Columns are sorted by id to break ties."""
    similarity = shared / np.sqrt(np.outer(hotels.astype(float), rivals.astype(float)))
    sort_key = np.arange(len(rivals)) - np.floor(
        similarity * 10**SIMILARITY_DECIMALS + 0.5
    ) * len(rivals)
    count = min(count, len(rivals))
    col_idx = np.argpartition(sort_key, count - 1, axis=1)[:, :count]
    return np.repeat(np.arange(len(hotels)), count), col_idx.ravel()


def _build_incidence_matrix(
    hotel_visits: pd.DataFrame, hotels: pd.Index, visits: pd.Index
) -> np.ndarray:
    matched = hotel_visits[hotel_visits.visit.isin(visits)]
    matrix = np.zeros((len(hotels), len(visits)), dtype=np.float32)
    matrix[hotels.get_indexer(matched.vhid), visits.get_indexer(matched.visit)] = 1
    return matrix
