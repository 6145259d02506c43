"""Byte-level BPE that applies merges to a whole batch of documents instead of word by word.

Each task takes a block of documents and represents its distinct words as linked lists of tokens. An inverted
index holds the positions of every mergeable pair. Merges are applied in rank order, vectorised over all their
positions, and only the pairs adjacent to a merged token are looked up and reindexed.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.split_patterns import SplitPattern
from stayrank.llm.words import BLOCK_BYTES, Words, blocks, lengths_to_bounds, map_texts
from stayrank.session import register_pickle_by_value, share

register_pickle_by_value(__name__)

# Pre-tokenisation regex used by the public byte-level vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REPLAY_BYTES = 8 << 20
NONE = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: token id to bytes, byte to token id, and sorted ``pairs`` keys to merged token id."""

    tokens: pa.Array
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: SplitPattern

    @classmethod
    def read(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> MergeTable:
        """Read a file with one base64-encoded token and its rank per line."""
        lines = map(
            bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines())
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> MergeTable:
        """Derive the merges from token ranks. A token's rank is its id, and all 256 bytes must be tokens."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocab_size = max(tokens_by_rank) + 1
        merges = sorted(
            (*_find_merge_pair(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        # Append a sentinel that sorts after every real pair, so searchsorted always returns a valid index.
        left, right, merged = np.array([*merges, (vocab_size, 0, NONE)], np.int64).T
        tokens = pa.array(map(tokens_by_rank.get, range(vocab_size)), pa.binary())
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens,
            byte_tokens,
            left * vocab_size + right,
            merged.astype(np.int32),
            SplitPattern.pinned(pattern),
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or ``NONE`` if the pair has no merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], NONE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _pretokenize(texts, self.pattern)
        return words.spell(_MergeState(self, words.vocabulary).run())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = self.tokens.take(ids.flatten())
        if token_bytes.null_count:
            raise ValueError("cannot decode a null or unassigned token id")
        bounds = pa.array(
            lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(pa.ListArray.from_arrays(bounds, token_bytes), b"")


def encode_texts(
    docs: DataFrame, table: MergeTable, text_col: str = "text"
) -> DataFrame:
    """Tokenise each text in full into an ``ids`` column, replacing any existing column of that name.

    Special tokens are encoded as ordinary text. A null or empty text yields no ids. Rows are encoded
    independently, so duplicates get identical ids, and empty input gives empty output. A very long text is
    processed in its own block. The merge table's size is proportional to the vocabulary.
    """
    broadcast = share(docs.sparkSession, table)
    return docs.withColumn(
        "ids",
        map_texts(
            lambda texts: broadcast.value.encode(texts),
            text_col,
            "array<int>",
            REPLAY_BYTES,
        ),
    )


def decode_ids(df: DataFrame, table: MergeTable, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Null lists count as empty; unknown ids fail the job."""
    broadcast = share(df.sparkSession, table)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast.value.decode(id_lists)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))


def round_trip(docs: DataFrame, table: MergeTable, text_col: str = "text") -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF to avoid serialising the ids back to Python."""
    broadcast = share(docs.sparkSession, table)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        encode_and_decode, text_col, "ids array<int>, decoded binary", REPLAY_BYTES
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class _MergeState:
    """Words as doubly linked lists of tokens, with an inverted index from pending merges to their positions."""

    def __init__(self, table: MergeTable, words: pa.Array):
        self.table = table
        self.bounds = lengths_to_bounds(pc.binary_length(words).to_numpy())
        word_bytes = b"".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False))
        self.tokens = table.byte_tokens[np.frombuffer(word_bytes, np.uint8)]
        positions = np.arange(len(word_bytes), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = NONE
        # Rank of each token's pending merge with its successor. Index entries that do not match it are stale.
        self.waiting = np.full(len(word_bytes), NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._index_pairs(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges and return each word's tokens."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.waiting[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(np.sort(positions)), rank)
        is_active = self.tokens != NONE
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_bounds(is_active)[self.bounds], pa.int32()),
            self.tokens[is_active],
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a repeated-token run such as aaaaa, keep every other pair from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, token: int) -> None:
        right_positions = self.after[positions]
        following = self.after[right_positions]
        preceding = self.before[positions]
        self.tokens[positions], self.after[positions] = token, following
        self.tokens[right_positions] = self.waiting[right_positions] = self.waiting[
            positions
        ] = NONE
        self.before[following[following != NONE]] = positions[following != NONE]
        # Skip predecessors removed by this merge: the positions they merged into are reindexed anyway.
        preceding = preceding[(preceding != NONE) & (self.tokens[preceding] != NONE)]
        self._index_pairs(np.concatenate([preceding, positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self.after[positions] != NONE]
        ranks = self.table.merge_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.waiting[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.append(NONE, ranks[:-1])).tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])


def _pretokenize(texts: pa.Array, pattern: SplitPattern) -> Words:
    """Dictionary-encode the pattern's matches, using small blocks to limit the Python strings held in memory."""
    counts, chunks = [], []
    for block in blocks(texts, pc.binary_length(texts), BLOCK_BYTES // 4):
        matches = pattern.matches(block)
        counts += map(len, matches)
        chunks.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), lengths_to_bounds(counts), encoded.dictionary
    )


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two token ids that remain after applying lower-ranked merges to this token's bytes.

    Merging in rank order relies on this pair existing: no merge can then create a pair of an already processed rank.
    """
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(
                f"token {token_rank} is not a merge of two tokens of lower rank"
            )
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
