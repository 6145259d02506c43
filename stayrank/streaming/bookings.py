"""Streaming sink for the booking change feed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.common import sum_or_zero
from stayrank.operators.economics import booking_confirmed_nights
from stayrank.operators.extracts import with_log_columns
from stayrank.sources.scratch import materialize
from stayrank.sources.tables import Load, VersionedTable
from stayrank.stores.bookings import as_initial_versions, latest_versions

SNAPSHOT = Load("snapshot")

# Maximum number of booking id ranges that a batch uses to read stored versions.
ID_RANGES = 32


class ConfirmedStays:
    """Booking counts and confirmed nights per hotel, based on the latest version of each booking.

    An update retracts the previous version's contribution and adds its own, so a batch writes one delta per
    changed hotel. Previous versions are looked up in a narrow version log sorted by booking id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, f"{path}/versions", sort_by="booking_id")
        self.totals = VersionedTable(spark, f"{path}/totals", sort_by="vhid")

    def seed(self, bookings: DataFrame) -> None:
        """Initialize the tables from a bookings snapshot, unless one is already committed."""
        if not self.versions.has(SNAPSHOT):
            versions = _project_confirmed_nights(as_initial_versions(bookings))
            self._commit(
                versions.withColumn("sign", F.lit(1)),
                versions.repartitionByRange("booking_id"),
                SNAPSHOT,
            )

    def merge(self, updates: DataFrame, load: Load) -> None:
        if self.versions.has(load):
            return
        incoming = materialize(latest_versions(_project_confirmed_nights(updates)))
        stored = (
            self.versions.read()
            .filter(_build_id_range_filter(incoming))
            .join(incoming, "booking_id", "semi")
        )
        previous = materialize(latest_versions(stored))
        current = latest_versions(previous.unionByName(incoming))
        signed_versions = current.withColumn("sign", F.lit(1)).unionByName(
            previous.withColumn("sign", F.lit(-1))
        )
        self._commit(signed_versions, incoming, load)

    def read(self) -> DataFrame:
        return _sum_adjustments(self.totals.read())

    def _commit(
        self, signed_versions: DataFrame, versions: DataFrame, load: Load
    ) -> None:
        nights_delta = (F.col("sign") * F.col("confirmed_nights").cast("long")).alias(
            "confirmed_nights"
        )
        valid_versions = signed_versions.dropna(subset=["vcid", "vhid"])
        deltas = valid_versions.select(
            "vcid", "vhid", F.col("sign").alias("n_bookings"), nights_delta
        )
        # Commit totals first, while the log still reflects the versions that the deltas were computed from.
        if not self.totals.has(load):
            self.totals.append(_sum_adjustments(deltas), load, fold=_sum_adjustments)
        self.versions.append(
            versions,
            load,
            fold=lambda df: latest_versions(df).repartitionByRange("booking_id"),
        )


def _project_confirmed_nights(versions: DataFrame) -> DataFrame:
    with_nights = booking_confirmed_nights(with_log_columns(versions))
    return with_nights.select(
        "booking_id", "updated_at", "update_id", "vcid", "vhid", "confirmed_nights"
    )


def _build_id_range_filter(bookings: DataFrame) -> Column:
    """Build a predicate covering all the given booking ids, using ranges to enable Parquet data skipping."""
    booking_id = F.col("booking_id")
    min_id, max_id = bookings.agg(F.min(booking_id), F.max(booking_id)).first()
    buckets = bookings.groupBy(
        F.width_bucket(booking_id, F.lit(min_id), F.lit(max_id), ID_RANGES)
    )
    ranges = buckets.agg(F.min(booking_id), F.max(booking_id)).collect()
    return reduce(
        or_,
        (booking_id.between(lower, upper) for _, lower, upper in ranges),
        F.lit(False),
    )


def _sum_adjustments(totals: DataFrame) -> DataFrame:
    """Sum the deltas per hotel and drop hotels whose totals all net to zero."""
    sums = [
        sum_or_zero(name).alias(name) for name in ("n_bookings", "confirmed_nights")
    ]
    return (
        totals.groupBy("vcid", "vhid")
        .agg(*sums)
        .filter("n_bookings != 0 OR confirmed_nights != 0")
    )
