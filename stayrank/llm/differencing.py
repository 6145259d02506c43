"""Pack documents into windows of near-equal length by multiway differencing (Karmarkar and Karp, 1982).

Each item starts as its own partial partition, with one non-empty window. The two partitions with the largest
imbalance are merged, pairing the largest window of one with the smallest of the other, until one partition remains.
If any window exceeds the capacity, differencing is retried with more windows.

This leaves a few percent of each window unused, so the windows with the fewest items are split to fill the gaps.
Each task packs blocks of its own documents right after tokenising them, so no shuffle is needed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.pieces import BLOCK_BYTES, ID_TYPE
from stayrank.llm.tokens import WordwiseEncoder
from stayrank.llm.words import (
    blocks,
    lengths_to_bounds,
    rebatch_by_text_size,
    sanitize_text,
)
from stayrank.session import register_pickle_by_value, share

register_pickle_by_value(__name__)

# Approximate bytes of text per packing batch. A single longer text may exceed it.
PACKED_BYTES = 8 << 20

# Minimum average number of documents per task, since each task may leave one window mostly empty.
MIN_DOCS_PER_TASK = 256

# Gaps below this many tokens are padded instead of filled, since such short fragments have no training value.
MIN_GAP = 16


class Piece(NamedTuple):
    """A span of ``length`` tokens at token offset ``start``. ``document`` is the document's index in its block."""

    document: int
    start: int
    length: int


Window = list[Piece]


def pack_windows(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    pad_id: int = 0,
    min_gap: int = MIN_GAP,
) -> DataFrame:
    """Return one row per packed training sequence: ``sequence_id``, ``ids``, ``n_tokens``, ``n_padding``, ``pieces``.

    Each ``text`` is tokenised in full using a ``tokenizers`` file and terminated with ``end_id``. ``ids`` holds
    little-endian uint32 values, padded to ``capacity`` with ``pad_id`` unless the token count is a power of two.
    Each piece has a ``doc_id``, its ``start`` in the document, its ``length``, the ``doc_tokens`` and its ``offset``
    in the sequence. If ``min_gap`` equals the capacity, only documents longer than a sequence are split.

    A null or empty text yields only the end id, and a very long text fills whole sequences. Each row is a document,
    so null and duplicate ids pass through. Ties in length are broken by input order, so materialise the result before
    reuse if that order is nondeterministic. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or min_gap < 1:
        raise ValueError("capacity and min_gap must be at least 1")
    encoder = share(docs.sparkSession, WordwiseEncoder.read(tokenizer_file))
    piece_fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long"
    schema = f"ids binary, n_tokens long, n_padding long, pieces array<struct<{piece_fields}, offset long>>"
    pack = partial(
        _pack_batches,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        pad_id=pad_id,
        min_gap=min_gap,
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).coalesce(
        max(docs.count() // MIN_DOCS_PER_TASK, 1)
    )
    return texts.mapInArrow(pack, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_windows`` to one row per piece, with its slice of ``ids`` and its ``sequence_id``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    id_size = ID_TYPE.itemsize
    byte_start = (F.col("offset") * id_size + 1).cast("int")
    byte_length = (F.col("length") * id_size).cast("int")
    return pieces.withColumn("ids", F.substring("ids", byte_start, byte_length))


def plan_windows(
    lengths: Sequence[int], capacity: int, min_gap: int = MIN_GAP
) -> list[Window]:
    """Split documents of the given lengths into pieces and assign them to windows."""
    full_windows, remainders = [], []
    for doc_idx, length in enumerate(lengths):
        full_windows += [
            [Piece(doc_idx, start, capacity)]
            for start in range(0, length - capacity + 1, capacity)
        ]
        if remainder := length % capacity:
            remainders.append(Piece(doc_idx, length - remainder, remainder))
    windows = [
        [remainders[i] for i in items]
        for items in balance_windows([piece.length for piece in remainders], capacity)
    ]
    return full_windows + _fill_gaps(windows, capacity, min_gap)


def balance_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group item indices into balanced windows that fit within ``capacity``. No item may exceed the capacity."""
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        excess = (
            max((sum(lengths[item] for item in items) for items in windows), default=0)
            - capacity
        )
        if excess <= 0:
            return windows
        # Add half the windows needed to spread the excess evenly, so the count rarely overshoots.
        n_windows += math.ceil(n_windows * excess / capacity / 2)


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> list[list[int]]:
    """Partition the items by the largest differencing method and return the non-empty windows.

    A partial partition stores only its non-empty windows, as a heap of their sums and items. The smaller heap is
    merged into the larger, so runtime does not grow with the number of empty windows.
    """
    partitions = [
        (-length, item, length, [(length, item, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        pair = sorted(
            [heapq.heappop(partitions), heapq.heappop(partitions)],
            key=lambda partition: len(partition[-1]),
        )
        (*_, small_heap), (_, partition_id, max_size, large_heap) = pair
        n_empty = n_windows - len(large_heap)
        small_heap.sort(reverse=True)
        for i in range(n_empty, len(small_heap)):
            (size, first_item, items), (other_size, _, other_items) = (
                heapq.heappop(large_heap),
                small_heap[i],
            )
            items += other_items
            small_heap[i] = (size + other_size, first_item, items)
        for window in small_heap:
            heapq.heappush(large_heap, window)
        max_size = max(max_size, max(small_heap)[0])
        min_size = large_heap[0][0] if len(large_heap) == n_windows else 0
        heapq.heappush(
            partitions, (min_size - max_size, partition_id, max_size, large_heap)
        )
    return [items for *_, windows in partitions for *_, items in windows]


def _fill_gaps(windows: list[Window], capacity: int, min_gap: int) -> list[Window]:
    """Redistribute as many windows as fit into the others' gaps, then trim one more to a power-of-two length."""
    windows = sorted(windows, key=lambda window: (len(window), -_size(window)))
    gaps = [
        gap if (gap := capacity - _size(window)) >= min_gap else 0 for window in windows
    ]
    free_space, unassigned = sum(gaps), []
    for i, donor in enumerate(windows):
        size = _size(donor)
        free_space = free_space - gaps[i]
        n_retained = (
            0 if size <= free_space else 1 << (size - free_space - 1).bit_length()
        )
        if n_retained < size:
            unassigned += _pop_tokens(donor, size - n_retained)
            free_space, gaps[i] = free_space - size, 0
        if n_retained:
            break
    for i in sorted(range(len(windows)), key=lambda i: -gaps[i]):
        windows[i] += _pop_tokens(unassigned, gaps[i])
    return list(filter(None, windows))


def _pop_tokens(pieces: list[Piece], n_tokens: int) -> list[Piece]:
    """Remove and return up to ``n_tokens`` tokens from the end of ``pieces``, splitting a piece if needed."""
    popped = []
    while pieces and n_tokens:
        doc_idx, start, length = pieces.pop()
        n_remaining = max(length - n_tokens, 0)
        if n_remaining:
            pieces.append(Piece(doc_idx, start, n_remaining))
        popped.append(Piece(doc_idx, start + n_remaining, length - n_remaining))
        n_tokens -= length - n_remaining
    return popped


def _size(window: Window) -> int:
    return sum(piece.length for piece in window)


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast[WordwiseEncoder],
    capacity: int,
    end_id: int,
    pad_id: int,
    min_gap: int,
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches, PACKED_BYTES):
        text_blocks = blocks(docs["text"], pc.binary_length(docs["text"]), BLOCK_BYTES)
        encoded = pa.concat_arrays([*map(encoder.value.encode, text_blocks)])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy().astype(ID_TYPE, copy=False),
            np.cumsum(lengths - 1),
            end_id,
        )
        windows = plan_windows(lengths.tolist(), capacity, min_gap)

        sizes = np.array([*map(_size, windows)])
        padding = np.where(sizes & (sizes - 1), capacity - sizes, 0)
        ids_by_doc, pad_bytes = (
            np.split(ids, np.cumsum(lengths)[:-1]),
            np.array(pad_id, ID_TYPE).tobytes(),
        )
        packed_ids = [
            b"".join(
                ids_by_doc[doc_idx][start : start + length]
                for doc_idx, start, length in window
            )
            + pad_bytes * n_pads
            for window, n_pads in zip(windows, padding.tolist(), strict=True)
        ]
        pieces = _build_piece_metadata(windows, docs["doc_id"], lengths)
        yield pa.record_batch(
            {
                "ids": packed_ids,
                "n_tokens": sizes,
                "n_padding": padding,
                "pieces": pieces,
            }
        )


def _build_piece_metadata(
    windows: list[Window], doc_ids: pa.Array, doc_tokens: np.ndarray
) -> pa.ListArray:
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    bounds = lengths_to_bounds([*map(len, windows)])
    batch_offsets = lengths_to_bounds(lengths)[:-1]
    offsets = batch_offsets - batch_offsets[bounds[:-1]].repeat(np.diff(bounds))
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_indices), starts, lengths, doc_tokens[doc_indices], offsets],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pieces)
