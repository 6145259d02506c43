"""Streaming sinks for hotel page views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayrank.functions.clock import days_between, to_year_month
from stayrank.functions.common import is_non_empty
from stayrank.functions.decay import HALF_LIFE_ANCHOR, Anchor, ExponentialDecay
from stayrank.operators.extracts import project_details, with_log_columns
from stayrank.operators.skew import join_in_tiles
from stayrank.sources.scratch import materialize
from stayrank.sources.tables import Load, VersionedTable
from stayrank.streaming.runner import filter_new_rows

MATCH_COLUMNS = ("booking_id", "detailTime", "trackingId", "vhid", "bookingTime")


class ViewTable:
    """Tracked page views, flattened and partitioned by ``view_date``. Redelivered views are deduplicated."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="view_date")

    def merge(self, detail_log: DataFrame, load: Load) -> None:
        if not self.table.has(load):
            views = project_details(detail_log).dropna(
                subset=["detailTime", "trackingId"]
            )
            views_with_date = views.select(
                F.col("detailTime").cast("date").alias("view_date"), "*"
            )
            self.table.append(filter_new_rows(self.table, views_with_date), load)

    def read(self) -> DataFrame:
        return self.table.read()


class HotelInterest:
    """Each hotel's view count, exponentially decayed to the time of its latest view.

    Two scores are merged by decaying the older one to the timestamp of the newer. Each batch therefore appends
    one row per viewed hotel, and the result is independent of arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, anchor: Anchor = HALF_LIFE_ANCHOR
    ):
        self.table = VersionedTable(spark, path, sort_by="vhid")
        self.exponent = ExponentialDecay(anchor).exponent_per_day

    def merge(self, detail_log: DataFrame, load: Load) -> None:
        if not self.table.has(load):
            views = project_details(detail_log).dropna(
                subset=["trackingId", "vhid", "detailTime"]
            )
            self.table.append(
                self._combine(self._daily_scores(views)), load, fold=self._combine
            )

    def read(self) -> DataFrame:
        return self._combine(self.table.read())

    def _daily_scores(self, views: DataFrame) -> DataFrame:
        """Compute the decayed score per hotel and day.

        Weights are relative to midnight, which allows map-side aggregation before the latest view is known.
        """
        day = F.col("detailTime").cast("date")
        weight = F.exp(
            -self.exponent * days_between(day.cast("timestamp_ntz"), "detailTime")
        )
        daily_scores = views.groupBy("vhid", day.alias("day")).agg(
            F.count("*").alias("n_views"),
            F.max("detailTime").alias("last_view"),
            (F.sum(weight) / F.max_by(weight, "detailTime")).alias("interest"),
        )
        return daily_scores.drop("day")

    def _combine(self, scores: DataFrame) -> DataFrame:
        """Merge partial scores per hotel. Each hotel has at most one per day or per stored batch."""
        latest_view_time = F.max("last_view").over(Window.partitionBy("vhid"))
        decayed_interest = F.col("interest") * F.exp(
            self.exponent * days_between("last_view", latest_view_time)
        )
        return (
            scores.withColumn("interest", decayed_interest)
            .groupBy("vhid")
            .agg(
                F.sum("n_views").alias("n_views"),
                F.max("last_view").alias("last_view"),
                F.sum("interest").alias("interest"),
            )
        )


class ViewConversions:
    """Bookings joined to views of the same hotel by the same visitor in the preceding ``lookback`` window.

    Both sides are partitioned by time, so a batch is joined only with nearby days, regardless of arrival order
    or lateness. Bookings span years, so they are partitioned by month rather than by day.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookback: timedelta = timedelta(hours=24)
    ):
        self.views = VersionedTable(spark, f"{path}/views", partition_by="view_date")
        self.bookings = VersionedTable(
            spark,
            f"{path}/bookings",
            partition_by="booking_month",
            sort_by="booking_date",
        )
        self.matches = VersionedTable(
            spark, f"{path}/matches", partition_by="booking_date"
        )
        self.lookback = lookback

    @staticmethod
    def events(detail_log: DataFrame, bookings: DataFrame) -> DataFrame:
        """Union the raw view and booking streams into the event stream that ``merge`` expects."""
        view_events = project_details(detail_log).select(
            "trackingId", "vhid", "detailTime"
        )
        booking_events = with_log_columns(bookings).select(
            "trackingId", "vhid", "booking_id", "bookingTime"
        )
        all_events = view_events.dropna().unionByName(
            booking_events.dropna(), allowMissingColumns=True
        )
        return all_events.filter(is_non_empty("trackingId"))

    def merge(self, events: DataFrame, load: Load) -> None:
        if self.matches.has(load):
            return
        events = materialize(events.distinct())
        views = events.select("trackingId", "vhid", "detailTime").dropna()
        views = views.withColumn("view_date", F.col("detailTime").cast("date"))
        bookings = (
            events.drop("detailTime")
            .dropna()
            .withColumn("booking_date", F.col("bookingTime").cast("date"))
        )
        bookings = bookings.withColumn("booking_month", to_year_month("booking_date"))
        for table, df in ((self.views, views), (self.bookings, bookings)):
            if not table.has(load):
                table.append(df, load)
        new_view_matches = self._match(views, self._bookings_after(views))
        all_matches = new_view_matches.unionByName(
            self._match(self._views_before(bookings), bookings)
        )
        self.matches.append(
            filter_new_rows(self.matches, materialize(all_matches)), load
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("booking_date")

    def _bookings_after(self, views: DataFrame) -> DataFrame:
        view_time = F.col("detailTime")
        dates = views.select(
            _explode_date_range(view_time, view_time + F.lit(self.lookback)).alias(
                "date"
            )
        ).distinct()
        month_by_date = dict(dates.select("date", to_year_month("date")).collect())
        return self.bookings.read(month_by_date.values()).filter(
            F.col("booking_date").isin(*month_by_date)
        )

    def _views_before(self, bookings: DataFrame) -> DataFrame:
        return self.views.read(self.views.partitions_of(self._by_view_date(bookings)))

    def _by_view_date(self, bookings: DataFrame) -> DataFrame:
        booking_time = F.col("bookingTime")
        return bookings.withColumn(
            "view_date",
            _explode_date_range(booking_time - F.lit(self.lookback), booking_time),
        )

    def _match(self, views: DataFrame, bookings: DataFrame) -> DataFrame:
        pairs = join_in_tiles(
            views, self._by_view_date(bookings), ["trackingId", "vhid", "view_date"]
        )
        within_lookback = F.col("detailTime").between(
            F.col("bookingTime") - F.lit(self.lookback), F.col("bookingTime")
        )
        return pairs.filter(within_lookback).select(*MATCH_COLUMNS, "booking_date")


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))
