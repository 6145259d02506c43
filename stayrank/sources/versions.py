"""A commit log for replacing output atomically, so readers never see missing or partial data."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from stayrank.sources.folders import Folder


class VersionLog:
    """The manifests of an output directory, numbered consecutively from 1. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_versions")

    def latest(self) -> dict:
        """Return the current manifest, or ``{"version": 0}`` if none has been published."""
        # Streams add a version per micro-batch, so find the latest by binary search instead of listing files.
        low, high = 0, 1
        while self._folder.holds(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.holds(self._name(mid)) else (low, mid)
            )
        return (
            json.loads(self._folder.read_text(self._name(low)))
            if low
            else {"version": 0}
        )

    def publish(self, manifest: dict) -> None:
        """Commit a manifest as the current version. Fails if another writer has already committed that version."""
        self._folder.publish_text(self._name(manifest["version"]), json.dumps(manifest))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"
