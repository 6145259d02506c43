"""Formatting conversations of typed content parts as training text, in built-in expressions only.

A turn is a list of parts. A visitor renders each by its type: text is escaped, and an image, a recording or a
document becomes a placeholder, whose reference and expanded number of tokens are recorded beside the text.

    <s>[SYS]Be brief.[/SYS][INST][IMG]
    What is this?[/INST][REPLY]A lighthouse.</s>
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike, as_column, let

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# The template's control strings. Any other role is written out between the two ROLE_MARKS.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_MARKS = ("[ROLE]", "[/ROLE]")
OTHER_TURN_END = "[/TURN]"
PLACEHOLDERS = {
    "image": "[IMG]",
    "audio": "[AUDIO]",
    "document": "[DOC]",
    "other": "[FILE]",
}
TRAINED_ROLE = "assistant"
PART_SEPARATOR = "\n"

_TURN_ENDS = [*(end for _, end in TURN_DELIMITERS.values()), OTHER_TURN_END]
_CONTROL_TOKENS = [
    BOS_TOKEN,
    *(start for start, _ in TURN_DELIMITERS.values()),
    *_TURN_ENDS,
    *ROLE_MARKS,
    *PLACEHOLDERS.values(),
]
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in _CONTROL_TOKENS)}))"
)


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as its text and, for an attachment, the number of tokens that its placeholder expands to.

    A size that is missing or not positive counts as one patch, second or page. Subclass it for another model.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``. No type means text, and an unknown one an attachment of one token."""
        by_type = {
            "text": self.text,
            "image": self.image,
            "audio": self.audio,
            "document": self.document,
        }
        kind = F.coalesce(part["type"], F.lit("text"))
        return F.coalesce(
            *(F.when(kind == name, visit(part)) for name, visit in by_type.items()),
            self.other(part),
        )

    def text(self, part: Column) -> Column:
        return _build_rendered_part(part, escape(part["text"]), F.lit(None))

    def image(self, part: Column) -> Column:
        across, down = (
            _count_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return _build_rendered_part(part, F.lit(PLACEHOLDERS["image"]), across * down)

    def audio(self, part: Column) -> Column:
        return _build_rendered_part(
            part,
            F.lit(PLACEHOLDERS["audio"]),
            _count_units(part["seconds"]) * self.tokens_per_second,
        )

    def document(self, part: Column) -> Column:
        return _build_rendered_part(
            part,
            F.lit(PLACEHOLDERS["document"]),
            _count_units(part["pages"]) * self.tokens_per_page,
        )

    def other(self, part: Column) -> Column:
        return _build_rendered_part(part, F.lit(PLACEHOLDERS["other"]), F.lit(1))


DEFAULT_VISITOR = PartVisitor()


def content_part(kind: str, **fields: ColumnLike) -> Column:
    """A part of the given type, with null for the ``PART_FIELDS`` that are not named."""
    values = {"type": F.lit(kind)} | {
        name: as_column(value) for name, value in fields.items()
    }
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(to).alias(name)
            for name, to in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    parts: ColumnLike = "parts",
    visitor: PartVisitor = DEFAULT_VISITOR,
    segment_turns: int = 0,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per conversation.

    The result has ``conv_id``, ``segment``, the ``formatted`` text, the ``loss_spans`` that hold what the assistant
    says, the ``attachments`` in order and their ``attachment_tokens``. Positions count code points from 0, and a
    loss span also has its place in UTF-8 bytes.

    A formatted text is one value, so it has to fit into a row. Where conversations may be endless, set
    ``segment_turns``: each range of that many turn numbers then becomes a row of its own, in any task.

    A null role, text or list of parts is empty. Turns without a number come last, equal numbers are ordered by
    role and content, and repeated rows all stay. Rows without a conversation id form one conversation. Other
    columns are ignored, and an empty table gives an empty one.
    """
    segment = (
        F.floor(F.col("turn") / segment_turns)
        if segment_turns
        else F.lit(0).cast("long")
    )
    visited = F.transform(
        F.coalesce(parts, F.array()), lambda part: visitor.visit(part)
    )
    role = F.coalesce("role", F.lit(""))
    turns = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        visited.alias("parts"),
    )
    body = F.array_join("parts.text", PART_SEPARATOR)
    attachments = _extract_attachments(F.col("parts"))
    turns = turns.withColumns({"body": body, "attachments": attachments}).drop("parts")

    other_start = F.concat(F.lit(ROLE_MARKS[0]), escape("role"), F.lit(ROLE_MARKS[1]))
    start = _role_delimiter(0, other_start)
    end = _role_delimiter(1, F.lit(OTHER_TURN_END))
    conversation = Window.partitionBy("conv_id", "segment")
    in_order = conversation.orderBy(
        F.asc_nulls_last("turn"), "role", "body", "attachments"
    )

    def body_start(size: Callable[[ColumnLike], Column]) -> Column:
        whole_turn = size(start) + size("body") + size(end)
        earlier = F.sum(whole_turn).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)
        )
        return len(BOS_TOKEN) + F.coalesce(earlier, F.lit(0)) + size(start)

    placed = turns.withColumns(
        {"body_at": body_start(F.length), "byte_start": body_start(F.octet_length)}
    )
    body_at = F.col("body_at")
    in_bytes = ["byte_start", F.octet_length("body").alias("byte_length")]
    span = F.struct(body_at.alias("start"), F.length("body").alias("length"), *in_bytes)
    moved = F.transform(
        "attachments", lambda found: found.withField("start", found["start"] + body_at)
    )
    conversations = placed.groupBy("conv_id", "segment").agg(
        F.concat(
            F.lit(BOS_TOKEN),
            F.array_join(_collect_ordered(F.concat(start, "body", end)), ""),
        ).alias("formatted"),
        F.array_compact(
            _collect_ordered(F.when(F.col("role") == TRAINED_ROLE, span))
        ).alias("loss_spans"),
        F.flatten(_collect_ordered(moved)).alias("attachments"),
    )
    tokens = F.aggregate(
        "attachments.n_tokens", F.lit(0).cast("long"), lambda total, more: total + more
    )
    return conversations.withColumn("attachment_tokens", tokens)


def parse_turns(formatted: ColumnLike) -> Column:
    """Read a formatted text back as its turns, each with its ``role`` and its unescaped ``text``."""

    def read_turn(turn: Column) -> Column:
        named = F.split(_strip_prefix(turn, ROLE_MARKS[0]), re.escape(ROLE_MARKS[1]), 2)
        known = (
            F.when(
                turn.startswith(start), F.array(F.lit(role), _strip_prefix(turn, start))
            )
            for role, (start, _) in TURN_DELIMITERS.items()
        )
        return F.coalesce(*known, named)

    pieces = F.array_remove(
        F.split(
            _strip_prefix(formatted, BOS_TOKEN), "|".join(map(re.escape, _TURN_ENDS))
        ),
        "",
    )
    pairs = F.transform(pieces, read_turn)
    return F.transform(
        pairs,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def loss_text(formatted: ColumnLike, spans: ColumnLike) -> Column:
    """All text under the loss mask, unescaped and with nothing in between."""

    # Finding a code point means reading up to it, which would be quadratic in a long conversation.
    def under(encoded: Column, span: Column) -> Column:
        return unescape(
            F.substring(
                encoded, (span["byte_start"] + 1).cast("int"), span["byte_length"]
            ).cast("string")
        )

    encoded = as_column(formatted).cast("binary")
    return F.array_join(
        let(
            encoded,
            lambda encoded: F.transform(spans, lambda span: under(encoded, span)),
        ),
        "",
    )


def escape(text: ColumnLike) -> Column:
    """Put a backslash after the bracket of every control string, also of those that already have some there."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\"
    )


def unescape(text: ColumnLike) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def _build_rendered_part(part: Column, text: Column, n_tokens: Column) -> Column:
    kept = (part[name].alias(name) for name in ("type", "reference"))
    return F.struct(text.alias("text"), *kept, n_tokens.cast("long").alias("n_tokens"))


def _count_units(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)


def _extract_attachments(rendered: Column) -> Column:
    """The rendered parts that are attachments, each with the place of its placeholder in the turn."""

    def step(state: Column, part: Column) -> Column:
        fields = (part[name].alias(name) for name in ("type", "reference", "n_tokens"))
        longer = F.array_append(
            state["found"], F.struct(state["at"].alias("start"), *fields)
        )
        found = F.when(part["n_tokens"].isNotNull(), longer).otherwise(state["found"])
        return F.struct(
            (state["at"] + F.length(part["text"]) + len(PART_SEPARATOR)).alias("at"),
            found.alias("found"),
        )

    state = "struct<at: long, found: array<struct<start: long, type: string, reference: string, n_tokens: long>>>"
    return F.aggregate(rendered, F.struct(F.lit(0), F.array()).cast(state), step)[
        "found"
    ]


def _role_delimiter(which: int, otherwise: Column) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("role") == role, marks[which])
            for role, marks in TURN_DELIMITERS.items()
        ),
        otherwise,
    )


def _collect_ordered(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("body_at", value.alias("value"))))[
        "value"
    ]


def _strip_prefix(text: ColumnLike, mark: str) -> Column:
    return F.substr(text, F.lit(len(mark) + 1))
