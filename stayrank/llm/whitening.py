"""PCA whitening: centre embeddings, project them onto their principal axes and scale each axis to unit variance.

Each task computes a scatter matrix around its local mean, and the results are merged by tree aggregation (Chan, Golub
and LeVeque, 1979). Vectors are centred before any multiplication, so those far from the origin lose no precision. Only
one matrix is collected to the driver, and its size depends only on the dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.eigen import principal_axes
from stayrank.llm.words import lengths_to_bounds
from stayrank.session import register_pickle_by_value, share
from stayrank.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

FAN_IN = 64

_MOMENTS_SCHEMA = "count long, mean binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (summed outer products of deviations from the mean) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        mean = vectors.sum(axis=0) / max(len(vectors), 1)
        centred = vectors - mean
        return cls(len(vectors), mean, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        other_weight = other.count / max(count, 1)
        between_scatter = np.outer(delta, delta) * (self.count * other_weight)
        return Moments(
            count,
            self.mean + delta * other_weight,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``count`` vectors, with unit ``components`` as columns and descending ``variances``.

    The mean is ``origin + offset``. The origin is one of the input vectors, stored separately to avoid rounding error.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.origin - self.offset)
            @ self.components
            / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit on all valid vectors in a column, using the population covariance, and keep the top ``n_components``.

    Valid vectors have only finite values and the most common non-zero length, with ties going to the longer length.
    Duplicate rows are all counted. Zero-variance directions cannot be scaled and are dropped, so empty or constant
    input yields no components. Components with equal variances form an arbitrary orthogonal basis of their subspace.
    Raises ``ValueError`` if values are so large that their squares overflow.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be at least 1")
    finite_df = df.select(_as_double_array(vector_col).alias("vector")).filter(
        is_finite("vector")
    )
    length_counts = finite_df.groupBy(F.size("vector").alias("length")).count()
    dimension = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )
    valid_df = finite_df.filter(F.size("vector") == dimension)
    origin = np.array(valid_df.first()[0] if dimension else [], np.float64)
    moments = _measure(valid_df, origin)
    if not np.isfinite(moments.scatter).all():
        raise ValueError(f"the variance of {vector_col} is too large for a double")
    eigenvalues, axes = principal_axes(moments.scatter)
    variances = eigenvalues[:n_components] / moments.count
    total = moments.scatter.trace() / max(moments.count, 1)
    return Whitening(
        moments.count,
        origin,
        moments.mean,
        axes[:, :n_components],
        variances,
        float(total),
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add or replace the ``whitened`` vector column. It is null where the input vector is invalid."""
    broadcast_model = share(df.sparkSession, model)

    def project(vectors: pa.Array) -> pa.Array:
        whitened = broadcast_model.value.apply(
            _as_matrix(vectors.drop_null(), len(broadcast_model.value.origin))
        )
        bounds = lengths_to_bounds(
            np.asarray(vectors.is_valid()) * whitened.shape[1]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            bounds, whitened.ravel(), mask=vectors.is_null()
        )

    valid_vector = F.when(
        is_finite(vector_col) & (F.size(vector_col) == len(model.origin)),
        _as_double_array(vector_col),
    )
    return df.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
    )


def max_covariance_error(df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty.

    On the training data this is only rounding error. On new data it measures how well the model still fits.
    """
    moments = _measure(df.select("whitened"), np.zeros(len(model.variances)))
    deviations = moments.scatter - moments.count * np.eye(len(model.variances))
    return float(np.abs(deviations).max(initial=0) / max(moments.count, 1))


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite values."""
    values = _as_double_array(vector_col)
    # This also catches nulls: array_contains returns null if there is no match and an element is null.
    has_no_missing = ~F.array_contains(values, math.nan)
    return F.coalesce(
        has_no_missing
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf),
        F.lit(False),
    )


def _measure(vectors_df: DataFrame, origin: np.ndarray) -> Moments:
    """Compute the moments of a single vector column relative to ``origin``, skipping null vectors."""
    dimension = len(origin)

    def merge(partials: Iterable[Moments]) -> Moments:
        return reduce(Moments.merge, partials, Moments.of(np.empty((0, dimension))))

    def serialize(moments: Moments) -> Iterator[pa.RecordBatch]:
        arrays = {
            "mean": [moments.mean.tobytes()],
            "scatter": [moments.scatter.tobytes()],
        }
        yield pa.record_batch({"count": [moments.count]} | arrays)

    def deserialize(row: dict) -> Moments:
        scatter = np.frombuffer(row["scatter"]).reshape(dimension, dimension)
        return Moments(row["count"], np.frombuffer(row["mean"]), scatter)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return serialize(
            merge(
                Moments.of(_as_matrix(batch[0].drop_null(), dimension) - origin)
                for batch in batches
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(
            merge(deserialize(row) for batch in batches for row in batch.to_pylist())
        )

    with scratch_scope():
        partials_df = materialize(
            vectors_df.mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
        )
        n_partitions = partials_df.count()
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                merge_partials, _MOMENTS_SCHEMA
            )
        return merge(map(deserialize, partials_df.collect()))


def _as_double_array(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>")


def _as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
