"""Bookings table maintained by upserts from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.operators.ranking import top_per_group
from stayrank.sources.scratch import materialize, scratch_scope
from stayrank.sources.tables import VersionedTable


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each booking by ``updated_at``, then ``update_id``. Nulls rank as oldest."""
    newest_first = [F.desc_nulls_last("updated_at"), F.desc_nulls_last("update_id")]
    return top_per_group(versions, ["booking_id"], newest_first, 1).drop("place")


def as_initial_versions(bookings: DataFrame) -> DataFrame:
    """Convert bookings to the change feed schema, with null version columns so any update supersedes them."""
    null_version_columns = {
        "update_id": F.lit(None).cast("long"),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
    }
    return bookings.withColumns(null_version_columns)


class BookingStore:
    """The current version of every booking, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="month")

    def seed(self, bookings: DataFrame) -> None:
        """Initialize the table from a bookings snapshot if it does not exist yet."""
        if not self.table.exists:
            self.table.overwrite(as_initial_versions(bookings))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert bookings, rewriting only the month partitions that hold their old or new versions.

        Stored rows are deduplicated together with the updates, so stale and duplicate updates have no effect.
        """
        with scratch_scope():
            stored = self.table.read()
            changes = materialize(latest_versions(updates.select(*stored.columns)))
            matched = stored.join(changes, "booking_id", "semi")
            affected_months = self.table.partitions_of(
                matched.select("month").union(changes.select("month"))
            )
            current = self.table.read(affected_months)
            candidate_versions = current.join(
                changes, "booking_id", "semi"
            ).unionByName(changes)
            unchanged = current.join(changes, "booking_id", "anti")
            self.table.replace_partitions(
                latest_versions(candidate_versions), affected_months, kept=unchanged
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("update_id")
