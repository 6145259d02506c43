"""Row filters, written as simple comparisons to allow partition pruning and predicate pushdown."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stayrank.scope import DateLike, parse_date


def filter_day_range(
    rows: DataFrame, start: DateLike, end: DateLike, column: str = "day"
) -> DataFrame:
    """Keep rows with a load date between ``start`` and ``end``, inclusive."""
    return rows.filter(F.col(column).between(parse_date(start), parse_date(end)))


def filter_month_range(
    rows: DataFrame, start: DateLike, end: DateLike, column: str = "month"
) -> DataFrame:
    """Keep rows whose yyyyMM month overlaps the date range. Spark cannot infer this from a filter on days."""
    start_month, end_month = (
        day.year * 100 + day.month for day in (parse_date(start), parse_date(end))
    )
    return rows.filter(F.col(column).between(start_month, end_month))


def filter_city(rows: DataFrame, path: str, city: str) -> DataFrame:
    """Keep rows whose ID at ``path``, as a string, equals ``city``.

    Integer columns are compared with an integer literal, because a cast would prevent predicate pushdown.
    """
    if not isinstance(rows.select(path).schema[0].dataType, IntegralType):
        return rows.filter(F.col(path).cast("string") == city)
    is_canonical_long = (
        re.fullmatch(r"0|-?[1-9][0-9]*", city) and -(2**63) <= int(city) < 2**63
    )
    return rows.filter(F.col(path) == int(city) if is_canonical_long else F.lit(False))


def filter_tracked(rows: DataFrame, path: str = "trackingId") -> DataFrame:
    """Drop rows with a null tracking ID. Empty strings are kept."""
    return rows.filter(F.col(path).isNotNull())


def filter_nonempty_results(rows: DataFrame, path: str = "ranks") -> DataFrame:
    """Drop searches that returned no hotels."""
    return rows.filter(F.size(path) > 0)
