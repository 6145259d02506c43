"""Count pairs of frequency ranks within a task, without hashing.

The co-occurrence matrix is split into square tiles. Ranking by frequency concentrates most occurrences in a few dense
tiles near the origin, which are counted by direct addressing. The sparse remainder is sorted into coordinate (COO)
format.
"""

from __future__ import annotations

import numpy as np
import zstandard

from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIDE = 256

# A tile is dense if it has at least one occurrence per this many cells, so counter memory is bounded by the input size.
CELLS_PER_OCCURRENCE = 8

# Only this many tiles along each axis are checked for density. All ranks beyond them are rare.
CORNER_TILES = 256


def count_pairs(
    left: np.ndarray, right: np.ndarray, side: int = TILE_SIDE
) -> np.ndarray:
    """Count each distinct pair, returning a matrix with three rows: left rank, right rank and count."""
    dense, in_dense = _count_dense_tiles(left, right, side)
    sparse = _count_by_sorting(left[~in_dense], right[~in_dense])
    pair_counts = np.empty((3, len(dense[0]) + len(sparse[0])), np.int64)
    for row, *parts in zip(pair_counts, dense, sparse, strict=True):
        np.concatenate(parts, out=row)
    return pair_counts


def _count_dense_tiles(
    left: np.ndarray, right: np.ndarray, side: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the left ranks, right ranks and counts of pairs in dense tiles, and a mask of the inputs they cover."""
    (row, row_offset), (column, column_offset) = np.divmod(left, side), np.divmod(
        right, side
    )
    overflow_tile = CORNER_TILES**2
    tiles = np.where(
        np.maximum(row, column) < CORNER_TILES,
        row * CORNER_TILES + column,
        overflow_tile,
    )
    is_dense = (
        np.bincount(tiles, minlength=overflow_tile + 1) * CELLS_PER_OCCURRENCE
        >= side * side
    )
    is_dense[overflow_tile] = False
    in_dense = is_dense[tiles]

    dense_tile_idx = np.cumsum(is_dense)[tiles[in_dense]] - 1
    counts = np.bincount(
        (dense_tile_idx * side + row_offset[in_dense]) * side + column_offset[in_dense]
    )
    nonzero = np.flatnonzero(counts)
    row, column = np.divmod(np.flatnonzero(is_dense)[nonzero // side**2], CORNER_TILES)
    return [
        row * side + nonzero // side % side,
        column * side + nonzero % side,
        counts[nonzero],
    ], in_dense


def _count_by_sorting(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    order, starts = sort_pairs(left, right)
    return [
        left[order[starts]],
        right[order[starts]],
        np.diff(starts, append=len(order)),
    ]


def sort_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the pairs, and the start offset of each distinct pair in that order."""
    height, width = (int(ranks.max(initial=0)) + 1 for ranks in (left, right))
    order = (
        np.argsort(left * np.int64(width) + right)
        if height * width < 2**63
        else np.lexsort([right, left])
    )
    return order, np.flatnonzero(
        np.diff(left[order], prepend=-1) | np.diff(right[order], prepend=-1)
    )


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix for a shuffle. Grouping bytes by significance creates long, compressible runs."""
    width = (
        4 if -(2**31) <= matrix.min(initial=0) and matrix.max(initial=0) < 2**31 else 8
    )
    as_bytes = np.ascontiguousarray(matrix, f"<i{width}").reshape(-1, 1).view(np.uint8)
    return bytes([width]) + zstandard.compress(as_bytes.T.tobytes(), 1)


def unpack_matrix(packed: bytes, n_rows: int) -> np.ndarray:
    """Decompress the output of ``pack_matrix``, as int32 if all values fit and int64 otherwise."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), f"<i{len(byte_planes)}").reshape(
        n_rows, -1
    )
