"""Induce a wrapper (a template tree covering all pages) for each host and compute per-slot statistics.

Only a host's distinct outlines, called layouts, are aligned. Layouts are grouped into bundles of bounded size, so a
large host is spread across many tasks, and its wrapper is sent and indexed once per bundle. Slot statistics are exact
aggregations over all pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayrank.functions.common import ColumnLike, sum_or_zero
from stayrank.llm.trees import Matcher, Slot
from stayrank.operators.skew import broadcast_if_small
from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, release, replace_materialized

register_pickle_by_value(__name__)

LAYOUT = ["host", "shape"]
BUNDLE = ["host", "bundle"]
PLACE = ["host", "place"]

SLOTS_PER_BUNDLE, FAN_IN = 20_000, 64

# A class or id is used for matching if it appears on at least this fraction of a host's pages. Rarer names are generated
# or topic-specific, so their elements are matched by tag. This keeps label cardinality from growing with the page count.
STABLE_SHARE = 1 / 16

MAX_BROADCAST_BYTES = 32 << 20

_TREE = "array<struct<depth int, label string, pages long>>"
_PLACED = "array<struct<shape long, slots array<struct<depth int, label string, mark int, place int>>>>"


def align_layouts(pages: DataFrame) -> DataFrame:
    """Return the materialized layouts of parsed pages, with ``slots`` mapped to their wrapper index (``place``)."""
    bundles = _bundles(pages)
    wrappers = bundles.select(
        "host",
        "bundle",
        map_rows(merge_layouts, _TREE, "layouts", "labels").alias("wrapper"),
    )
    n_bundles = (bundles.agg(F.max("bundle")).first()[0] or 0) + 1
    while n_bundles > 1:
        n_bundles = math.ceil(n_bundles / FAN_IN)
        groups = wrappers.groupBy("host", (F.col("bundle") % n_bundles).alias("bundle"))
        trees = groups.agg(F.sort_array(F.collect_list("wrapper")).alias("trees"))
        wrappers = trees.select(
            "host", "bundle", map_rows(_merge_trees, _TREE, "trees").alias("wrapper")
        )
    wrappers = materialize(wrappers.drop("bundle"))
    bundle_wrappers = bundles.select(*BUNDLE).join(wrappers, "host")
    aligned = map_rows(place_layouts, _PLACED, "layouts", "labels", "wrapper")
    layouts = materialize(
        bundles.join(bundle_wrappers.hint("merge"), BUNDLE).select(
            "host", F.inline_outer(aligned)
        )
    )
    release(bundles, wrappers)
    return layouts


def add_slot_stats(layouts: DataFrame, pages: DataFrame) -> DataFrame:
    """Add statistics to each slot of the aligned layouts, aggregated by wrapper position over all of the host's pages.

    The statistics are the counts of ``pages``, ``marked`` pages and distinct contents (``fillings``); the summed
    measures; ``variety``, the mean inverse page count of the distinct contents, which is robust to duplicate pages;
    and the hashes (``constants``) and total length (``constant_chars``) of the blocks in the slot on every page.
    """
    positions = broadcast_if_light(
        layouts.select(*LAYOUT, "slots.place", "slots.mark"), F.size("place")
    )
    measure_cols = ("nodes", "chars", "link_chars", "sentences")
    page_slots = pages.join(positions, LAYOUT).select(
        "host", F.inline(F.arrays_zip("place", "mark", "measures"))
    )
    content_stats = page_slots.groupBy(*PLACE, "measures.filling").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("mark") > 0).alias("marked"),
        *(F.sum(f"measures.{name}").alias(name) for name in measure_cols),
    )
    # Average as a decimal so the result does not depend on row order.
    variety = (
        F.avg((1 / F.col("pages")).cast("decimal(7, 6)"))
        .cast("double")
        .alias("variety")
    )
    totals = [F.sum(name).alias(name) for name in ("pages", "marked", *measure_cols)]
    counts = materialize(
        content_stats.groupBy(*PLACE).agg(
            *totals, F.count("*").alias("fillings"), variety
        )
    )
    slot_stats = replace_materialized(
        counts,
        counts.join(
            _find_constant_blocks(pages, positions, counts), PLACE, "left"
        ).fillna(0),
    )

    slots = layouts.select(
        *LAYOUT, F.posexplode("slots").alias("index", "slot")
    ).select(*LAYOUT, "index", "slot.*")
    enriched = slots.join(slot_stats, PLACE).drop("place")
    sorted_slots = F.sort_array(
        F.collect_list(F.struct(*enriched.drop(*LAYOUT).columns))
    )
    return enriched.groupBy(*LAYOUT).agg(sorted_slots.alias("slots"))


def merge_layouts(layouts: list[dict], labels: list[str]) -> list[tuple]:
    """Merge layouts into a wrapper and return its rows. Classes and ids not in the stable ``labels`` are ignored."""
    stable_labels = set(labels)
    return _merge(
        [
            _build_tree(layout, stable_labels)
            for layout in sorted(layouts, key=lambda layout: len(layout["outline"]))
        ]
    )


def place_layouts(
    layouts: list[dict], labels: list[str], wrapper: list[dict]
) -> list[tuple]:
    """Return each layout's shape and aligned slots. The wrapper was merged from these layouts, so all slots match."""
    matcher = Matcher(Slot.from_rows(map(dict.values, wrapper)))
    stable_labels = set(labels)
    aligned = []
    positions = {
        slot: position for position, (_, slot) in enumerate(matcher.target.walk())
    }
    for layout in layouts:
        tree = _build_tree(layout, stable_labels)
        matches, slots = dict(matcher.align(tree)), zip(
            tree.walk(), layout["outline"], strict=True
        )
        rows = [
            (depth, slot.label, entry["mark"], positions[matches[slot]])
            for (depth, slot), entry in slots
        ]
        aligned.append((layout["shape"], rows))
    return aligned


def map_rows(func: Callable, result_type: str, *columns: ColumnLike) -> Column:
    """Apply ``func`` to each row with an Arrow UDF, converting each batch to Python objects one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(*batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*(value.as_py() for value in row))
                for row in zip(*batch, strict=True)
            ],
            arrow_type,
        )

    return F.arrow_udf(map_batch, result_type)(*columns)


def broadcast_if_light(df: DataFrame, n_values: Column) -> DataFrame:
    """Broadcast a materialized, host-keyed DataFrame if small. Otherwise the join shuffles and Spark splits hot keys."""
    estimated_bytes = df.agg(
        sum_or_zero(F.octet_length("host") + 8 * (n_values + 8))
    ).first()[0]
    return F.broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def _bundles(pages: DataFrame) -> DataFrame:
    """Materialize one row per ``host`` and ``bundle``, with its ``layouts`` and the host's stable ``labels``."""
    content = F.col("measures")[0]["filling"]
    agg_exprs = (
        F.sum("pages").alias("pages"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    per_page = pages.select(
        *LAYOUT,
        "outline",
        F.lit(1).alias("pages"),
        content.alias("least"),
        content.alias("greatest"),
    )
    layouts = materialize(
        per_page.groupBy(*LAYOUT).agg(F.first("outline").alias("outline"), *agg_exprs)
    )
    n_bundles = F.ceil(F.sum(F.size("outline")) / SLOTS_PER_BUNDLE).alias("n_bundles")
    hosts = broadcast_if_small(
        materialize(
            layouts.groupBy("host").agg(F.struct(*agg_exprs).alias("all"), n_bundles)
        )
    )

    label_stats = layouts.withColumn(
        "label", F.explode(F.array_distinct("outline.label"))
    )
    label_stats = materialize(
        label_stats.groupBy("host", "label").agg(*agg_exprs)
    ).join(hosts, "host")
    # Duplicates of one page do not make a label recurring, unless the host has no other pages.
    is_recurring = (F.col("least") < F.col("greatest")) | (
        F.col("all.least") == F.col("all.greatest")
    )
    stable_labels = label_stats.where(
        is_recurring & (F.col("pages") >= STABLE_SHARE * F.col("all.pages"))
    )
    labels = stable_labels.groupBy("host", "n_bundles").agg(
        F.collect_list("label").alias("labels")
    )
    labels = labels.select(
        "host",
        F.explode(F.sequence(F.lit(0), F.col("n_bundles") - 1)).alias("bundle"),
        "labels",
    )
    by_bundle = layouts.join(hosts, "host").groupBy(
        "host", (F.col("shape") % F.col("n_bundles")).alias("bundle")
    )
    bundles = by_bundle.agg(
        F.sort_array(F.collect_list(F.struct("shape", "pages", "outline"))).alias(
            "layouts"
        )
    )
    return replace_materialized(layouts, bundles.join(labels.hint("merge"), BUNDLE))


def _find_constant_blocks(
    pages: DataFrame, positions: DataFrame, slot_counts: DataFrame
) -> DataFrame:
    def hash_block(block: Column) -> Column:
        text = block["text"]
        return F.struct(
            block["holder"].alias("holder"),
            F.xxhash64(text).alias("hash"),
            F.length(text).alias("chars"),
        )

    digests = pages.select(
        *LAYOUT, F.transform("blocks", hash_block).alias("digests")
    ).join(positions, LAYOUT)
    exploded = digests.select("host", "place", F.inline_outer("digests")).dropna(
        subset="holder"
    )
    blocks = exploded.withColumn("place", F.get("place", "holder")).groupBy(
        *PLACE, "hash", "chars"
    )
    repeated_blocks = materialize(
        blocks.agg(F.count("*").alias("pages")).where(F.col("pages") > 1)
    )
    constant_blocks = repeated_blocks.join(
        slot_counts, [*PLACE, "pages"], "left_semi"
    ).groupBy(*PLACE)
    return constant_blocks.agg(
        F.collect_list("hash").alias("constants"),
        F.sum("chars").alias("constant_chars"),
    )


def _build_tree(layout: dict, stable_labels: set[str]) -> Slot:
    rows = map(dict.values, layout["outline"])
    return Slot.from_rows(
        (
            depth,
            label if label in stable_labels else label.partition(".")[0],
            layout["pages"],
        )
        for depth, label, _ in rows
    )


def _merge_trees(trees: list[list[dict]]) -> list[tuple]:
    return _merge(
        [Slot.from_rows(map(dict.values, tree)) for tree in sorted(trees, key=len)]
    )


def _merge(trees: list[Slot]) -> list[tuple]:
    return [
        (depth, slot.label, slot.pages)
        for depth, slot in reduce(Slot.absorb, trees).walk()
    ]
