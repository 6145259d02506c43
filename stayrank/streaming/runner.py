"""Read folders as streams and apply each micro-batch to output tables exactly once.

A watermark would drop late rows, and without one the state store grows unbounded. The streaming jobs therefore
keep their state in partitioned tables, where old data costs only storage. Each table records its last
committed batch, which makes retrying a batch after a failure idempotent.

Writes are append-only, so their cost is proportional to the batch size. Sinks merge the partial results on
read, and compact them in storage every few dozen batches.
"""

from __future__ import annotations

import math
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayrank.functions.common import null_safe_join_condition
from stayrank.sources.folders import Folder
from stayrank.sources.scratch import scratch_scope
from stayrank.sources.tables import Load, VersionedTable
from stayrank.sources.versions import VersionLog

BATCH_BYTES = 64 << 30

# By default, Spark ignores new files that are over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class Sink(Protocol):
    """Output tables with an idempotent merge: reapplying a load has no effect."""

    def merge(self, batch: DataFrame, load: Load, /) -> None: ...

    def read(self) -> DataFrame: ...


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder in batches of up to ``batch_bytes``, or one file if it is larger."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE)
        .parquet(folder)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_batches: int,
    staging_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a stored table in batches of up to ``batch_bytes``, at least ``min_batches`` given enough files.

    A folder is streamed in place, so later runs pick up newly added files. A single-file table cannot grow:
    it is split once into ``staging_dir``, and resuming after the file has changed raises an error.
    """
    if min_batches < 1:
        raise ValueError("a replay needs at least one batch")
    source = Folder(spark, path)
    staging_log = VersionLog(spark, staging_dir)
    if source.is_file() and not staging_log.latest()["version"]:
        df = spark.read.schema(schema).parquet(path)
        folder = uuid.uuid4().hex
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(f"{staging_dir}/{folder}")
        staging_log.publish(
            {
                "version": 1,
                "folder": folder,
                "source": [source.size(), source.modified()],
            }
        )
    if (manifest := staging_log.latest())["version"]:
        if not source.is_file() or manifest["source"] != [
            source.size(),
            source.modified(),
        ]:
            raise ValueError(
                f"{path} has changed since it was replayed; a table that grows must be a folder"
            )
        source = Folder(spark, f"{staging_dir}/{manifest['folder']}")
    return read_stream(
        spark, source.path, schema, min(batch_bytes, source.size() // min_batches + 1)
    )


def start(
    stream: DataFrame, sink: Sink, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream into a sink every ``interval``. With no interval, process the available data and stop.

    When restarted with the same checkpoint and sink, the query resumes where it stopped.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id is unique to the checkpoint, so a new checkpoint's batch 0 is not mistaken for an old one.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            sink.merge(batch, Load(f"stream-{query_id}", batch_id))

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(merge_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )


def filter_new_rows(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not already in the table, reading only the matching partitions."""
    if not table.exists:
        return df.distinct()
    stored = table.read(table.partitions_of(df))
    deduplicated = df.distinct()
    return deduplicated.join(
        stored, null_safe_join_condition(deduplicated, stored, df.columns), "anti"
    )
