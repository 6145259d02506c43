"""Raw input tables and the derived DataFrames shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators import extracts
from stayrank.operators.economics import booking_economics
from stayrank.operators.outcomes import impression_outcomes
from stayrank.operators.point_in_time import signals_at_search_time
from stayrank.sources.catalog import read_table
from stayrank.sources.tables import VersionedTable


class JobInputs:
    """Lazy loader for job inputs that opens each raw table at most once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return a raw table, loading it on first access."""
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, self._data_dir, table)
        return self._opened[table]

    def searches(self) -> DataFrame:
        """Return all search log rows, flattened."""
        return extracts.project_searches(self.raw("search_log"))

    def pages(self) -> DataFrame:
        """Return the flattened searches that have a tracking ID and non-empty results."""
        return extracts.result_pages(self.raw("search_log"))

    def views(self) -> DataFrame:
        """Return all hotel page views, flattened."""
        return extracts.project_details(self.raw("detail_log"))

    def bookings(self) -> DataFrame:
        """Return all bookings, adding timestamp and ID aliases that match the log column names."""
        return extracts.with_log_columns(self.raw("bookings"))

    def economics(self, rules: RevenueRules = DEFAULT_RULES) -> DataFrame:
        """Return the bookings with all revenue measures."""
        return booking_economics(self.bookings(), self.raw("trust_prefixes"), rules)

    def outcomes(self, labels_dir: str | None = None) -> DataFrame:
        """Read the labelled impressions for all sessions from ``labels_dir`` if given, otherwise compute them."""
        if labels_dir is not None:
            return VersionedTable(self._spark, labels_dir).read()
        return impression_outcomes(self.searches(), self.views(), self.bookings())

    def signals(
        self, signals_dir: str | None = None, rules: RevenueRules = DEFAULT_RULES
    ) -> DataFrame:
        """Read the labelled impressions and their signals from ``signals_dir`` if given, otherwise compute them."""
        if signals_dir is not None:
            return VersionedTable(self._spark, signals_dir).read()
        return signals_at_search_time(
            self.searches(), self.views(), self.economics(rules)
        )
