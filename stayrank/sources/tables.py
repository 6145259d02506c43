"""Parquet output tables with atomic writes that are safe to retry.

Spark's built-in overwrite deletes the old files first, so a failure corrupts the table, and a job cannot
read the table it is replacing. Here each write goes to a new directory, and a small manifest, committed last,
lists the directories that make up the table::

    <table>/batch=<id>/<column>=<value>/part-*.parquet
    <table>/_versions/000000000001.json

A table supports one writer at a time. Files are never deleted; ``unused_folders`` lists what can be expired.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrank.sources.folders import Folder
from stayrank.sources.versions import VersionLog

PartitionValue = date | int | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compact a partition once it has this many batches, to limit its file count.
MAX_BATCHES_PER_PARTITION = 64


class Load(NamedTuple):
    """Idempotency key for an input batch, used to check whether a table has already ingested it.

    A recurring source, such as a stream, assigns increasing numbers to its loads.
    """

    source: str
    number: int = 0


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    # Maps each partition directory name to the batch directories that contain its rows.
    partitions: dict[str, list[str]] = field(default_factory=dict)
    # Maps each source to its latest load number.
    loads: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by a date or integer column.

    Files are sorted by ``sort_by`` so that filters on that column can skip most Parquet pages. An instance reads
    the snapshot that was current when it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.compression = compression
        self._versions = VersionLog(spark, path)
        self._manifest = _Manifest(**self._versions.latest())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    def has(self, load: Load) -> bool:
        """Return whether this load has already been committed."""
        return self._manifest.loads.get(load.source, -1) >= load.number

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or the given partitions. Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._scan(
            self._manifest.partitions
            if partitions is None
            else self._partition_names(partitions)
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def append(
        self,
        df: DataFrame,
        *loads: Load,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        balance: bool = True,
    ) -> None:
        """Append rows and record the loads they came from.

        If rows are partial aggregates, ``fold`` merges those of partitions being compacted. If the input tasks are
        already well sized, disable ``balance`` to avoid a shuffle, at the cost of one file per task and partition.
        """
        partitions = self._manifest.partitions
        to_compact = {
            name
            for name, batches in partitions.items()
            if len(batches) >= MAX_BATCHES_PER_PARTITION
        }
        if to_compact:
            df = df.unionByName(fold(self._scan(to_compact)))
        self._commit(
            self._balanced(df) if balance or to_compact else df, to_compact, loads
        )

    def overwrite(self, df: DataFrame, *loads: Load) -> None:
        """Replace the entire table with ``df``."""
        self._commit(self._balanced(df), set(self._manifest.partitions), loads)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        *loads: Load,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing any that receive no rows.

        ``kept`` contains existing rows to retain. They are already partitioned and are not shuffled again.
        """
        df = self._balanced(df)
        self._commit(
            df if kept is None else df.unionByName(kept),
            self._partition_names(partitions),
            loads,
        )

    def unused_folders(self) -> list[str]:
        """List batch directories left by failed writes and superseded versions, for a retention job to expire."""
        active_batches = {
            batch for batches in self._manifest.partitions.values() for batch in batches
        }
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("batch=") and name not in active_batches
        ]

    def _commit(self, df: DataFrame, replaced: set[str], loads: Iterable[Load]) -> None:
        previous = self._manifest
        batch = f"batch=v{previous.version + 1}-{uuid.uuid4().hex}"
        partitions = {
            name: batches
            for name, batches in previous.partitions.items()
            if name not in replaced
        }
        for name in self._write(df, f"{self.path}/{batch}"):
            partitions[name] = [*partitions.get(name, []), batch]
        schema = df.schema.toNullable().jsonValue()
        manifest = _Manifest(
            previous.version + 1, schema, partitions, previous.loads | dict(loads)
        )
        self._versions.publish(asdict(manifest))
        self._manifest = manifest

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition produces one file and a large one is split across tasks."""
        return (
            df if self.partition_by is None else df.hint("rebalance", self.partition_by)
        )

    def _write(self, df: DataFrame, path: str) -> list[str]:
        """Write one batch directory and return its partition names."""
        if self.sort_by is not None:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        if self.partition_by is None:
            df.write.parquet(path, compression=self.compression)
            return [""]
        df.write.partitionBy(self.partition_by).parquet(
            path, compression=self.compression
        )
        return [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{self.partition_by}=")
        ]

    def _partition_names(self, values: Iterable[PartitionValue]) -> set[str]:
        return {
            f"{self.partition_by}={NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _scan(self, partition_names: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest.schema)
        batches = self._manifest.partitions
        paths = [
            f"{self.path}/{batch}/{name}"
            for name in sorted(partition_names)
            for batch in batches.get(name, [])
        ]
        if not paths:
            empty_df = self.spark.range(0).limit(0)
            return empty_df.select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )
