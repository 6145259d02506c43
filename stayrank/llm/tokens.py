"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of each word.

Texts are split only at boundaries where the tokenizer is guaranteed to split too: before whitespace that follows
non-whitespace, and between an ASCII letter and closing punctuation. The tokenizer's configuration determines whether
this is safe. Unsupported tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from stayrank.llm.words import Words, lengths_to_bounds
from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

TEXTS_PER_CALL, WORDS_PER_RUN = 256, 64

# Maximum number of words cached per worker (about 40 MB). Words beyond this limit are tokenized on every call.
REMEMBERED_WORDS = 1_000_000

CLOSING_MARKS = b".,;:!?"

# Possible UTF-8 lead bytes of whitespace and control characters.
SPACE_LEADS = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# A code point that Unicode reserves for internal use. Registered as an added token to delimit concatenated words.
SEPARATOR = "\uffff"

# Normalizers that never act across a word boundary, and leading pre-tokenizers known to split at those boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class WordwiseEncoder:
    """Text encoder with a per-word cache. When broadcast, each worker's copy and its cache persist across tasks."""

    def __init__(self, definition: str):
        self.definition = definition
        self.by_word = supports_wordwise_encoding(json.loads(definition))
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def read(cls, tokenizer_file: str) -> WordwiseEncoder:
        return cls(Path(tokenizer_file).read_text("utf-8"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        return self._load(AddedToken(SEPARATOR, normalized=False))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. Texts must not be null."""
        if not self.by_word:
            return self._ask(self.tokenizer, texts)
        words = _split_into_words(texts)
        return words.spell(self._recall(words.vocabulary))

    def _load(self, *added: AddedToken) -> Tokenizer:
        # Each task has a single core, and extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens(list(added))
        return tokenizer

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the input words rather than on the cache to keep it small.
        input_indices = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self.known) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self.known_ids, self._ask_in_runs(new_words)])
        self.known = pa.concat_arrays([self.known, new_words])[:REMEMBERED_WORDS]
        self.known_ids = ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _ask_in_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks to amortize per-call overhead. ``SEPARATOR`` terminates each word."""
        if pc.any(pc.match_substring(words, SEPARATOR)).as_py():
            return self._ask(self.tokenizer, words)
        terminated_words = pc.binary_join_element_wise(words, SEPARATOR, "")
        chunks = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_RUN), len(words)], terminated_words
        )
        ids = (
            self._ask(self._separating, pc.binary_join(chunks, "")).flatten().to_numpy()
        )
        is_separator = ids == self._separating.token_to_id(SEPARATOR)
        bounds = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids[~is_separator])

    def _ask(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
        results = [self.known_ids[:0]]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            results.append(
                pa.array([encoding.ids for encoding in encodings], self.known_ids.type)
            )
        return pa.concat_arrays(results)


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the whole text."""
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    first_step, *remaining_steps = _get_stage_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    return (
        all(_matches_any_config(step, LOCAL_NORMALIZERS) for step in normalizers)
        and _matches_any_config(first_step, WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and all(map(_is_word_local_token, config.get("added_tokens", ())))
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[steps_key] if stage["type"] == "Sequence" else [stage]
    )


def _matches_any_config(step: dict, known: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(name) == value for name, value in settings.items())
        for settings in known
    )


def _is_word_local_token(added: dict) -> bool:
    is_context_sensitive = added["single_word"] or added["lstrip"] or added["rstrip"]
    return not is_context_sensitive and bool(
        re.fullmatch(r"[\w<>|/\[\]-]+", added["content"], re.ASCII)
    )


def _split_into_words(texts: pa.Array) -> Words:
    """Split texts into words losslessly. Each word includes its leading whitespace."""
    text_bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    codes = np.frombuffer(content, np.uint8)
    space_pos, punct_pos = (
        1 + np.flatnonzero(_byte_mask(codes[1:], chars))
        for chars in (b" \t\n\r", CLOSING_MARKS)
    )
    prev_char_pos = space_pos - 1
    for _ in range(3):
        prev_char_pos -= (codes[prev_char_pos] & 0xC0) == 0x80
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[text_bounds] = is_boundary[
        space_pos[~_byte_mask(codes[prev_char_pos], SPACE_LEADS)]
    ] = True
    is_boundary[
        punct_pos[_byte_mask(codes[punct_pos - 1], string.ascii_letters.encode())]
    ] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(), bounds.searchsorted(text_bounds), words.dictionary
    )


def _byte_mask(codes: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        codes.tobytes().translate(bytes(code in target_bytes for code in range(256))),
        bool,
    )
