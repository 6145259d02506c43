"""Size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.llm.words import first_occurrence_mask, sanitize_text
from stayrank.session import register_pickle_by_value
from stayrank.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 48 << 20


@dataclass(frozen=True)
class TrainingSample:
    """Full texts with their 0/1 labels, and the smoothed log odds of label 1 across all labelled documents."""

    texts: pa.Array
    labels: np.ndarray
    prior_logit: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def without_copies(self) -> TrainingSample:
        """Deduplicate by text, keeping the first occurrence."""
        is_first = first_occurrence_mask(
            self.texts.dictionary_encode().indices.to_numpy()
        )
        return TrainingSample(
            self.texts.filter(is_first), self.labels[is_first], self.prior_logit
        )

    def balanced_batch(self, rng: np.random.Generator, size: int) -> np.ndarray:
        """Sample row indices with replacement, half from each class."""
        return np.concatenate(
            [
                rng.choice(np.flatnonzero(self.labels == label), size // 2)
                for label in (0, 1)
            ]
        )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> tuple[TrainingSample, pa.Table]:
    """Draw a stratified sample of up to ``max_rows`` documents, half per label, with at most ``max_bytes`` of text.

    The inputs are joined on ``doc_id``. Sampling is ordered by its hash, so it does not depend on partitioning. Null
    labels, null ids and labels without a document are ignored, and conflicting labels resolve to 1. The sampled rows
    of ``docs`` are also returned, for models that use additional columns.
    """
    doc_labels = labels.filter(F.col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    with scratch_scope():
        doc_labels = materialize(doc_labels.join(docs, "doc_id", "left_semi"))
        label_counts = dict(doc_labels.groupBy("label").count().collect())
        sampled_labels = union_by_name(
            doc_labels.filter(F.col("label") == value)
            .orderBy(*sort_keys)
            .limit(max_rows // 2)
            for value in (0, 1)
        )
        sampled_docs = docs.withColumn("text", sanitize_text("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sampled_docs = materialize(
            sampled_docs.withColumn("row", F.monotonically_increasing_id())
        )
        # Deduplicate by doc_id. The unpartitioned window for the running total covers at most max_rows rows.
        first_row = F.min_by(
            F.struct("row", F.octet_length("text").alias("bytes")), F.xxhash64("text")
        )
        sizes = (
            sampled_docs.groupBy("doc_id")
            .agg(first_row.alias("first"))
            .filter(F.col("first.bytes") <= max_bytes)
        )
        running_totals = sizes.select(
            "first.row",
            F.sum("first.bytes").over(Window.orderBy(*sort_keys)).alias("total"),
        )
        rows_within_budget = F.broadcast(
            running_totals.filter(F.col("total") <= max_bytes)
        )
        rows = (
            sampled_docs.join(rows_within_budget, "row", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )
    prior_logit = math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    return (
        TrainingSample(
            rows["text"].combine_chunks(), rows["label"].to_numpy(), prior_logit
        ),
        rows,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
