"""Word-level encoding produces the same token IDs as tokenizing the full text."""

import json
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrank.llm import tokens
from stayrank.llm.tokens import CLOSING_MARKS, SEPARATOR, WordwiseEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *"aB'sİßΣ.,!7<|> \n\r\t\x1c\x85\xa0\u0301\u037e\u2003\u3000世🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    SEPARATOR,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request, tokenizer_dir):
    return WordwiseEncoder.read(f"{tokenizer_dir}/{request.param}")


def assert_matches_unsplit_encoding(encoder, texts):
    expected = [
        encoding.ids
        for encoding in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


def test_encodes_every_latin_letter_before_closing_punctuation(encoder):
    letters = filter(str.isalpha, map(chr, [*range(0x250), *range(0x1E00, 0x1F00)]))
    texts = [
        f"GELD{letter}{mark} {letter}{mark}"
        for letter in letters
        for mark in CLOSING_MARKS.decode()
    ]
    assert encoder.by_word
    assert_matches_unsplit_encoding(
        encoder, [*texts, "BAKAN GELDİ.", "ANKARA ÜNİVERSİTESİ, 2020"]
    )


def test_encodes_all_whitespace_pairs(encoder):
    spaces = [
        *filter(str.isspace, map(chr, range(sys.maxunicode))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    assert_matches_unsplit_encoding(
        encoder, [f"a{ws1}{ws2}b{ws1}{ws2} c {ws1}" for ws1 in spaces for ws2 in spaces]
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encodes_arbitrary_text(encoder, texts):
    assert_matches_unsplit_encoding(encoder, texts)


def test_encodes_words_beyond_cache_capacity(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    for texts in (
        [generate_text(1, 50)],
        [generate_text(1, 60), ""],
        [""],
        list(filter(None, EDGE_CASE_TEXTS)),
    ):
        assert_matches_unsplit_encoding(encoder, texts)


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("pre_tokenizer", {"add_prefix_space": True}),
        ("pre_tokenizer", {"use_regex": False}),
        (
            "normalizer",
            {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"},
        ),
        ("added_tokens", {"content": "a b"}),
        ("added_tokens", {"rstrip": True}),
    ],
)
def test_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries(
    tokenizer_dir, part, change
):
    config = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text("utf-8"))
    section = config[part] or {}
    config[part] = (
        [section[0] | change] if isinstance(section, list) else section | change
    )
    encoder = WordwiseEncoder(json.dumps(config))
    assert not encoder.by_word
    assert_matches_unsplit_encoding(encoder, ["a b, <|endoftext|> c.\nd"])
