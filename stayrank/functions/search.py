"""Column expressions for search requests and responses.

These run on every row of the largest log, so they avoid higher-order functions, which lack Spark codegen support.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stayrank.functions.common import ColumnLike, as_column

SORT_PARAM = "s"
CONFIG_FIELD = "outputData.configId"
SESSION_GAP_MS = 30 * 60 * 1000


def first_param_value(params: ColumnLike, key: str = SORT_PARAM) -> Column:
    """Return the first value of the first request parameter matching ``key``, ignoring later duplicates."""
    index = F.array_position(as_column(params)["key"], key).cast("int") - 1
    return F.get(F.get(params, index)["value"]["value"], 0)


def set_field_names(struct: ColumnLike, schema: StructType) -> Column:
    """Return the names of the struct fields that are neither null nor an empty array, in schema order."""
    empty_array = F.array().cast("array<string>")
    names = []
    for field in schema.fields:
        value = as_column(struct)[field.name]
        is_set = (
            F.size(value) > 0
            if isinstance(field.dataType, ArrayType)
            else value.isNotNull()
        )
        names.append(F.when(is_set, F.array(F.lit(field.name))).otherwise(empty_array))
    return F.concat(empty_array, *names)


def algo_name(config_id: ColumnLike) -> Column:
    """Extract the ranking algorithm name: the text after the config id's last underscore, or the whole id if none."""
    return F.substring_index(config_id, "_", -1)


def is_first_page(page_index: ColumnLike = "pid") -> Column:
    """Return whether this is the first page of a search, i.e. its index is 0 or null."""
    return F.coalesce(page_index, F.lit(0)) == 0


def has_results(ranks: ColumnLike = "ranks") -> Column:
    """Return whether the hotel list is non-empty. A null list gives false rather than null."""
    return F.coalesce(F.size(ranks) > 0, F.lit(False))


def starts_session(
    page_index: ColumnLike, time: ColumnLike, previous_time: ColumnLike, gap_ms: int
) -> Column:
    """Return 1 for a first page, a page with no predecessor, or one after a gap longer than ``gap_ms``, otherwise 0."""
    if gap_ms < 0:
        raise ValueError("the session gap must not be negative")
    exceeds_gap = F.coalesce(F.try_subtract(time, previous_time) > gap_ms, F.lit(True))
    return (is_first_page(page_index) | exceeds_gap).cast("int")
