"""Streaming sink for search traffic. Sessions are streamed into ``stores.sessions.SessionStore``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.common import safe_divide, sum_or_zero
from stayrank.functions.search import has_results
from stayrank.operators.extracts import project_searches
from stayrank.sources.tables import Load, VersionedTable

COUNTS = ("n_pages", "n_empty", "n_impressions")


class SearchTraffic:
    """Page, empty page and impression counts per city over sliding windows in local time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "60 minutes",
        slide: str = "30 minutes",
    ):
        self.table = VersionedTable(spark, path, partition_by="window_date")
        self.length = length
        self.slide = slide

    def merge(self, search_log: DataFrame, load: Load) -> None:
        if self.table.has(load):
            return
        pages = project_searches(search_log).dropna(subset=["searchTime", "vcid"])
        window_counts = pages.groupBy(
            "vcid", F.window("searchTime", self.length, self.slide)
        ).agg(
            F.count("*").alias("n_pages"),
            F.count_if(~has_results()).alias("n_empty"),
            sum_or_zero(F.array_size(F.array_compact("ranks"))).alias("n_impressions"),
        )
        window_start = F.col("window.start")
        deltas = window_counts.select(
            "vcid",
            window_start.alias("window_start"),
            window_start.cast("date").alias("window_date"),
            *COUNTS,
        )
        self.table.append(deltas, load, fold=_sum_counts)

    def read(self) -> DataFrame:
        return (
            _sum_counts(self.table.read())
            .drop("window_date")
            .withColumn("empty_rate", safe_divide("n_empty", "n_pages"))
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("vcid", "window_start", "window_date").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )
