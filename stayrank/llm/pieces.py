"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from stayrank.llm.tokens import WordwiseEncoder
from stayrank.llm.words import blocks, concat_ranges, sanitize_text
from stayrank.session import register_pickle_by_value, share

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 2 << 20


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece of each ``text``, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with a ``tokenizers`` file, without adding special tokens, and ``end_id`` is appended. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers. A null or empty text yields only ``end_id``. Rows are processed independently, so null and
    duplicate document ids pass through, and other columns are ignored. An empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = share(docs.sparkSession, WordwiseEncoder.read(tokenizer_file))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    split_batches = partial(
        _split_batches, encoder=encoder, capacity=capacity, end_id=end_id
    )
    return docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        split_batches, schema
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast[WordwiseEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in blocks(batch, pc.binary_length(batch["text"]), BLOCK_BYTES):
            encoded = encoder.value.encode(docs["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(ID_TYPE, copy=False),
                np.cumsum(lengths),
                end_id,
            )
            n_pieces = lengths // capacity + 1
            doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_lengths = np.minimum(
                lengths[doc_idx] + 1 - piece * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_idx),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": piece_lengths,
                    "ids": [
                        part.tobytes()
                        for part in np.split(ids, np.cumsum(piece_lengths)[:-1])
                    ],
                }
            )
