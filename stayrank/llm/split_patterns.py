"""Regex split patterns that match the same text as they do in ``tiktoken``.

Which characters are letters or numbers depends on the Unicode version that a regex engine was built with. Each
character class in a pattern is therefore tested on every code point in both engines, and corrected where they differ.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from stayrank.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CLASS = r"\\[pP]\{\w+\}|\\[sSdDwW]"


@dataclass(frozen=True)
class SplitPattern:
    """A ``plain`` split pattern and its ``corrected``, tiktoken-compatible form.

    The corrected pattern is slower, and only needed for texts with a ``disputed`` character, one that the two engines
    classify differently.
    """

    plain: str
    corrected: str
    disputed: str

    @classmethod
    def pinned(cls, pattern: str) -> SplitPattern:
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        characters = code_points.tobytes().decode("utf-32-le")
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        differences = {}
        for name in set(regex.findall(_CLASS, pattern)):
            probe = tiktoken.Encoding(
                name,
                pat_str=f"{name}{{1,16}}",
                mergeable_ranks=byte_ranks,
                special_tokens={},
            )
            matched = bytes(probe.encode_ordinary(characters)).decode(), "".join(
                regex.findall(f"{name}+", characters)
            )
            tiktoken_points, regex_points = (
                np.frombuffer(text.encode("utf-32-le"), "<u4") for text in matched
            )
            differences[name] = _format_char_ranges(
                np.setxor1d(tiktoken_points, regex_points, assume_unique=True)
            )

        def correct_char_class(match: regex.Match) -> str:
            return (
                f"[{match[0]}~~[{differences[match[0]]}]]"
                if differences[match[0]]
                else match[0]
            )

        return cls(
            pattern,
            "(?V1)" + regex.sub(_CLASS, correct_char_class, pattern),
            "".join(sorted(differences.values())),
        )

    def matches(self, texts: pa.Array) -> list[list[str]]:
        """Return all matches in each text."""
        patterns = regex.compile(self.plain), regex.compile(self.corrected)
        indices = (
            pc.match_substring_regex(texts, f"[{self.disputed}]").tolist()
            if self.disputed
            else [0] * len(texts)
        )
        pattern_text_pairs = zip(
            map(patterns.__getitem__, indices), texts.tolist(), strict=True
        )
        return [
            pattern.findall(text, concurrent=False)
            for pattern, text in pattern_text_pairs
        ]


def _format_char_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as ranges for use inside a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(
        f"{_escape_code_point(run[0])}-{_escape_code_point(run[-1])}"
        for run in runs
        if len(run)
    )


def _escape_code_point(code_point: int) -> str:
    return f"\\x{code_point:02x}" if code_point < 0x80 else chr(code_point)
