"""Windowed sum, min and max aggregations over ordered groups, with support for skewed keys.

``OrderedGroups`` uses plain window functions, which process each group in a single task. ``SlicedGroups``
returns the same results for groups that are too large for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayrank.functions.common import (
    CANONICAL_JSON,
    ColumnLike,
    count_below,
    let,
    null_safe_join_condition,
)
from stayrank.session import shuffle_partitions
from stayrank.sources.scratch import materialize

SLICE = "_slice"
UNSLICED = -1

SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
LEVEL_SIZE = MAX_SLICES + 1
SAMPLED_ROWS_PER_SLICE = 20

# Broadcast the per-slice aggregates up to this many slices. Above it, use a shuffle join.
MAX_BROADCAST_SLICES = 50_000

Aggregate = Callable[[ColumnLike], Column]

# Functions that merge two partial results of each supported aggregate. Either result may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


class WindowFrame(Enum):
    EARLIER = auto()
    SO_FAR = auto()
    ONWARD = auto()
    WHOLE = auto()


class WindowAggregate(NamedTuple):
    """An ``F.sum``, ``F.min`` or ``F.max`` aggregation of a value over a window frame."""

    aggregate: Aggregate
    value: ColumnLike
    span: WindowFrame


def earlier(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over the rows preceding the current row, sorted by all order columns."""
    return WindowAggregate(aggregate, value, WindowFrame.EARLIER)


def so_far(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over the current and preceding rows, sorted by the first order column and including ties."""
    return WindowAggregate(aggregate, value, WindowFrame.SO_FAR)


def onward(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over the current and following rows, sorted by the first order column and including ties."""
    return WindowAggregate(aggregate, value, WindowFrame.ONWARD)


def whole(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over all rows in the group."""
    return WindowAggregate(aggregate, value, WindowFrame.WHOLE)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The input rows with their aggregate columns."""
        return self.frame.drop(SLICE)

    def measure(self, **measures: WindowAggregate) -> Self:
        """Add one column per window aggregate."""
        columns = {
            name: self._windowed(measure, self.keys)
            for name, measure in measures.items()
        }
        return replace(self, frame=self.frame.withColumns(columns))

    def within(self, *keys: str) -> Self:
        """Subdivide the groups by additional partition keys without another shuffle."""
        return replace(self, keys=[*self.keys, *keys])

    def _windowed(self, measure: WindowAggregate, keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys)
        if measure.span is WindowFrame.EARLIER:
            window = _preceding(window.orderBy(*self.order))
        elif measure.span is WindowFrame.SO_FAR:
            window = window.orderBy(self.order[0])
        elif measure.span is WindowFrame.ONWARD:
            # Spark recomputes a frame ending at "unbounded following" for every row, so sort descending instead.
            window = window.orderBy(F.desc(self.order[0]))
        return measure.aggregate(measure.value).over(window)


@dataclass(frozen=True)
class SlicedGroups(OrderedGroups):
    """Ordered groups that are range-partitioned into slices at quantiles of the sort key.

    Window aggregates are computed within each slice and then merged with the partial aggregates of the group's
    other slices, which requires only one summary row per slice.

    A slice ID has two parts. The level is a range of the first order column, and each boundary value gets its
    own level. Boundary levels are split further by the remaining order columns and a row hash, so that tied or
    null timestamps are also distributed across slices.
    """

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], is_large: Column
    ) -> SlicedGroups:
        """Split the groups whose keys match ``is_large`` into slices. ``df`` should be a materialized table."""
        # Wrap the value in a struct so that nulls can be compared.
        leading_key = F.struct(order[0]).alias("lead")
        sort_key = F.struct(
            leading_key, *order[1:], F.xxhash64(*df.columns).alias("_hash")
        )
        num_slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        bounds = _quantiles(
            df.filter(is_large).select(sort_key.alias("place")), num_slices
        )

        def compute_slice_id(index: Column) -> Column:
            tie_offset = F.when(
                F.get(bounds, index)["lead"] == leading_key,
                LEVEL_SIZE + count_below(bounds, sort_key, num_slices),
            )
            return index.cast("long") * 2 * LEVEL_SIZE + F.coalesce(
                tie_offset, F.lit(0)
            )

        slice_id = F.when(
            is_large,
            let(count_below(bounds["lead"], leading_key, num_slices), compute_slice_id),
        ).otherwise(UNSLICED)
        return cls(df.withColumn(SLICE, slice_id), keys, order)

    def measure(self, **measures: WindowAggregate) -> Self:
        keys = [*self.keys, SLICE]
        carryover_df = materialize(self._carried(measures))
        if carryover_df.count() <= MAX_BROADCAST_SLICES:
            carryover_df = F.broadcast(carryover_df)
        joined_df = self.frame.join(
            carryover_df,
            null_safe_join_condition(self.frame, carryover_df, keys),
            "left",
        )
        columns = {}
        for name, measure in measures.items():
            merge = (
                F.coalesce
                if measure.span is WindowFrame.WHOLE
                else _MERGE_FUNCTIONS[measure.aggregate]
            )
            columns[name] = merge(
                F.col("_carried")[name], self._windowed(measure, keys)
            )
        result_df = (
            joined_df.drop(*(carryover_df[key] for key in keys))
            .withColumns(columns)
            .drop("_carried")
        )
        return replace(self, frame=result_df)

    def _carried(self, measures: dict[str, WindowAggregate]) -> DataFrame:
        """Compute the cross-slice aggregates to merge into each slice, for groups with more than one slice."""
        partial_aggs = [
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
        partials_df = (
            self.frame.filter(F.col(SLICE) != UNSLICED)
            .groupBy(*self.keys, SLICE)
            .agg(*partial_aggs)
        )
        group_window = Window.partitionBy(*self.keys)
        level_window = Window.partitionBy(
            *self.keys, F.floor(F.col(SLICE) / LEVEL_SIZE)
        )
        asc, desc = F.asc(SLICE), F.desc(SLICE)
        # Slices in the same level tie on the first order column, so frames that include ties need both sides.
        windows_by_frame = {
            WindowFrame.EARLIER: [_preceding(group_window.orderBy(asc))],
            WindowFrame.SO_FAR: [
                _preceding(group_window.orderBy(asc)),
                _preceding(level_window.orderBy(desc)),
            ],
            WindowFrame.ONWARD: [
                _preceding(group_window.orderBy(desc)),
                _preceding(level_window.orderBy(asc)),
            ],
            WindowFrame.WHOLE: [group_window],
        }
        carryover_columns = [
            reduce(
                _MERGE_FUNCTIONS[aggregate],
                map(aggregate(name).over, windows_by_frame[frame]),
            ).alias(name)
            for name, (aggregate, _, frame) in measures.items()
        ]
        carryover = F.when(
            F.count("*").over(group_window) > 1, F.struct(*carryover_columns)
        )
        return partials_df.select(
            *self.keys, SLICE, carryover.alias("_carried")
        ).dropna(subset="_carried")


def _quantiles(sort_keys_df: DataFrame, num_slices: int) -> Column:
    """Return a constant array of ``place`` values that split a bounded sample into ``num_slices`` equal parts."""
    sample_df = sort_keys_df.sample(
        min(SAMPLED_ROWS_PER_SLICE * num_slices / max(sort_keys_df.count(), 1), 1.0),
        seed=0,
    )
    sorted_df = sample_df.agg(F.sort_array(F.collect_list("place")).alias("places"))
    indices = F.sequence(F.lit(0), F.lit(num_slices - 1))
    stride = F.size("places") / num_slices
    bounds = F.array_compact(
        F.transform(indices, lambda i: F.get("places", (i * stride).cast("int")))
    )
    bounds_json = sorted_df.select(F.to_json(bounds, CANONICAL_JSON)).first()[0]
    return F.sort_array(
        F.from_json(
            F.lit(bounds_json), sorted_df.schema["places"].dataType, CANONICAL_JSON
        )
    )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
