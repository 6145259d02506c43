"""Word-level sequence alignment of licence templates against a paragraph, using only built-in expressions.

A template marks the licence name with brackets, as in "Licensed under the [MIT] License". Names must match exactly,
and the longest match at each position is used, so CC BY never matches inside CC BY-NC. The context before and after
the name is compared by edit distance, with each word encoded as a single character. A template that ends in a full
stop must match a whole sentence.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.common import let
from stayrank.llm.licence_texts import (
    CONJUNCTIONS,
    FILLER_WORDS,
    NEGATIONS,
    SPELLING_REPLACEMENTS,
)

SPAN_SCHEMA = "family string, template_match double, confirmed boolean, sentence int, span string, template string"

SENTENCE_BREAK = r"(?<!\b[Vv])[.!?;]\s+"

# Deletions and substitutions cost 1 and insertions cost INSERTION_COST. The total is divided by the template's word
# count, with the name counted as one word. A three-word template therefore tolerates an inserted adjective, while a
# missing word requires a template of at least six words.
INSERTION_COST, MIN_TEMPLATE_MATCH = 0.5, 0.82

# The context compared on each side of a name may be up to this many words longer or shorter than the template's.
SLACK_WORDS = 2

OTHER = "x"
FILLER = "_"
COMMA = ","
NEGATION = "n"
SIDES = ("before", "after")
_FIRST_CODE_POINT = 0x4E00


@dataclass(frozen=True)
class TemplateAligner:
    """Matches compiled licence templates against text.

    ``codes`` maps words to single-character codes. ``contexts`` maps each encoded licence name to the contexts of the
    templates that use it.
    """

    codes: dict[str, str]
    contexts: dict[str, list[dict]]

    @classmethod
    def compile(
        cls, spark: SparkSession, templates: Mapping[str, Sequence[str]]
    ) -> TemplateAligner:
        """Build an aligner from each family's templates. Without brackets, the whole template is the licence name."""
        entries = [
            (family, template)
            for family, family_templates in templates.items()
            for template in family_templates
        ]
        parts = [
            re.split(r"[\[\]]", template if "[" in template else f"[{template}]")
            for _, template in entries
        ]
        tokens_col = F.transform(
            nested_literal(parts, "array<array<string>>"),
            lambda segments: F.transform(segments, _tokenize),
        )
        tokenized = spark.range(1).select(tokens_col).first()[0]
        vocabulary = sorted(
            {word for segments in tokenized for segment in segments for word in segment}
        )
        codes = {
            word: chr(_FIRST_CODE_POINT + index)
            for index, word in enumerate(vocabulary)
        }
        codes |= (
            dict.fromkeys(FILLER_WORDS, FILLER)
            | dict.fromkeys(NEGATIONS, NEGATION)
            | {",": COMMA}
        )

        def encode(words: list[str], exclude: str = "") -> str:
            return "".join(codes[word] for word in words if codes[word] not in exclude)

        contexts: dict[str, dict[tuple, dict]] = {}
        for (family, template), segments in zip(entries, tokenized, strict=True):
            if len(segments) != 3 or not segments[1]:
                raise ValueError(
                    f"a template needs one run of naming words: {template}"
                )
            before, after = (encode(side, FILLER + COMMA) for side in segments[::2])
            starts_with_conjunction = (
                bool(segments[0]) and segments[0][0] in CONJUNCTIONS
            )
            context = {
                "family": family,
                "template": template,
                "before": before,
                "after": after,
                "is_listed": starts_with_conjunction,
            }
            contexts.setdefault(encode(segments[1]), {}).setdefault(
                (family, before, after, template[-1] == "."), context
            )
        return cls(
            codes, {name: list(group.values()) for name, group in contexts.items()}
        )

    def spans(self, paragraph: Column) -> Column:
        """Find each licence name in a paragraph, with the ``family`` and ``template`` that best match its context.

        Each result has a zero-based ``sentence`` index, the aligned words as ``span``, a ``template_match`` score of
        at most 1, and a ``confirmed`` flag. A negated name scores 0. A name following "and" or "or" is confirmed only
        if a notice appears earlier in the same sentence.
        """

        def find_sentence_spans(text: Column, index: Column) -> Column:
            return let(
                let(_tokenize(text), self._alignments),
                lambda spans: _confirm_spans(spans, index),
            )

        return F.flatten(
            F.transform(F.split(paragraph, SENTENCE_BREAK), find_sentence_spans)
        )

    def _alignments(self, words: Column) -> Column:
        def align_names(encoded: Column) -> Column:
            return F.transform(
                encoded,
                lambda code, pos: F.when(
                    code != OTHER, self._span_at(words, encoded, pos)
                ),
            )

        codes = nested_literal(self.codes, "map<string, string>")
        return F.array_compact(
            let(
                F.transform(words, lambda word: F.coalesce(codes[word], F.lit(OTHER))),
                align_names,
            )
        )

    def _span_at(self, words: Column, encoded: Column, pos: Column) -> Column:
        """Return the best template alignment for the licence name starting at ``pos``, or null if there is none."""
        names = sorted(self.contexts, key=len, reverse=True)
        fields = "family string, template string, before string, after string, is_listed boolean"
        contexts = nested_literal(
            self.contexts, f"map<string, array<struct<{fields}>>>"
        )
        side_lengths = [
            len(context[side])
            for group in self.contexts.values()
            for context in group
            for side in SIDES
        ]
        window_size = 2 * (max(side_lengths) + SLACK_WORDS)

        def slice_codes(start: Column, length: Column | int) -> Column:
            return F.array_join(F.slice(encoded, start + 1, length), "")

        def align_context(name: Column) -> Column:
            # Reverse the preceding words so that both sides start next to the name.
            before = F.reverse(
                slice_codes(
                    F.greatest(pos - window_size, F.lit(0)),
                    F.least(pos, F.lit(window_size)),
                )
            )
            context_window = F.struct(
                before.alias("before"),
                slice_codes(pos + F.length(name), window_size).alias("after"),
            )
            best_match = let(
                context_window,
                lambda window: F.array_max(
                    F.transform(
                        contexts[name],
                        lambda template: _align_template(template, window),
                    )
                ),
            )

            def add_span_text(match: Column) -> Column:
                span_words = F.slice(
                    words,
                    pos - match["n_before"] + 1,
                    match["n_before"] + F.length(name) + match["n_after"],
                )
                return match.withField(
                    "span",
                    F.replace(F.array_join(span_words, " "), F.lit(" ,"), F.lit(",")),
                )

            return F.when(name != "", let(best_match, add_span_text))

        return let(
            F.regexp_extract(
                slice_codes(pos, len(names[0])), f"^(?:{'|'.join(names)})", 0
            ),
            align_context,
        )


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, so it reaches the JVM in one call and the optimizer parses it once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _tokenize(sentence: Column) -> Column:
    """Split a sentence into words and commas, normalising case and spelling."""
    cleaned = F.regexp_replace(F.lower(sentence), r"[^\p{L}0-9,'’]+", " ")
    normalised = reduce(
        lambda text, replacement: F.regexp_replace(text, *replacement),
        SPELLING_REPLACEMENTS.items(),
        cleaned,
    )
    return F.regexp_extract_all(normalised, F.lit(r"\p{L}+|,"), 0)


def _align_template(template: Column, window: Column) -> Column:
    """Score a template against the context on both sides of its name. Results sort by score, then template length."""
    before = F.reverse(template["before"])
    after = template["after"]
    size = 1 + F.length(before) + F.length(after)
    clause = F.substring_index(F.replace(window["before"], F.lit(FILLER)), COMMA, 1)
    is_negated = F.left(clause, F.length(before) + SLACK_WORDS).contains(
        NEGATION
    ) & ~before.contains(NEGATION)
    n_words = 1 + F.length(
        F.translate(F.concat(*(window[side] for side in SIDES)), FILLER + COMMA, "")
    )
    is_partial_match = template["template"].endswith(".") & (n_words > size)

    def score(prefixes: Column) -> Column:
        match = F.when(is_negated | is_partial_match, 0.0).otherwise(
            1 - (prefixes[0]["cost"] + prefixes[1]["cost"]) / size
        )
        return F.struct(
            match.alias("match"),
            size.alias("size"),
            *(
                template[name].alias(name)
                for name in ("family", "template", "is_listed")
            ),
            *(
                _raw_prefix_length(window[side], prefixes[i]["length"]).alias(
                    f"n_{side}"
                )
                for i, side in enumerate(SIDES)
            ),
        )

    return let(
        F.array(
            _best_prefix_match(before, window["before"]),
            _best_prefix_match(after, window["after"]),
        ),
        score,
    )


def _best_prefix_match(expected: Column, context: Column) -> Column:
    """Return the edit ``cost`` and ``length`` of the prefix of ``context`` that is closest to ``expected``."""
    words = F.translate(context, FILLER + COMMA, "")

    def score_prefix(length_delta: Column) -> Column:
        prefix = F.left(words, F.length(expected) + length_delta)
        n_inserted = F.greatest(F.length(prefix) - F.length(expected), F.lit(0))
        cost = F.levenshtein(expected, prefix) - (1 - INSERTION_COST) * n_inserted
        return F.struct(cost.alias("cost"), F.length(prefix).alias("length"))

    return F.array_min(
        F.transform(F.sequence(F.lit(-SLACK_WORDS), F.lit(SLACK_WORDS)), score_prefix)
    )


def _raw_prefix_length(context: Column, length: Column) -> Column:
    """Convert a prefix length that excludes filler words and commas to one that includes them."""
    pattern = F.format_string(f"^(?:[{FILLER}{COMMA}]*+.){{%d}}", length)
    return F.coalesce(F.length(F.regexp_substr(context, pattern)), F.lit(0))


def _confirm_spans(spans: Column, sentence: Column) -> Column:
    def flag_confirmed(first_notice_pos: Column) -> Column:
        def build_result(span: Column, index: Column) -> Column:
            at_or_after_notice = (first_notice_pos > 0) & (
                index + 1 >= first_notice_pos
            )
            return F.struct(
                span["family"].alias("family"),
                span["match"].alias("template_match"),
                (at_or_after_notice & (span["match"] >= MIN_TEMPLATE_MATCH)).alias(
                    "confirmed"
                ),
                sentence.alias("sentence"),
                span["span"].alias("span"),
                span["template"].alias("template"),
            )

        return F.transform(spans, build_result)

    is_standalone = F.transform(
        spans, lambda span: (span["match"] >= MIN_TEMPLATE_MATCH) & ~span["is_listed"]
    )
    return let(F.array_position(is_standalone, True), flag_confirmed)
