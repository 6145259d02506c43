"""SparkSession setup with the settings the jobs are tuned for."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs cycle through more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("stayrank")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``rows_per_task`` rows."""
    return max(shuffle_partitions(spark), math.ceil(n_rows / rows_per_task))


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, including its class definition if the class is pickled by value."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles as the wrapped value. Broadcasts use standard pickle, which serializes classes only by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
