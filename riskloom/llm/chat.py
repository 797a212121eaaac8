"""Format conversations of typed content parts as training text, using only built-in Spark functions.

A message is a list of parts: text, images, audio clips and documents. A visitor converts each part to text or a
placeholder, and reports how many tokens a model will expand that placeholder to. The chat template is::

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]What is this?
    [IMAGE][/INST][ANSWER]A heron.</s>[ROLE]tool[SAYS]42[/ROLE]

Control strings inside a text or role are escaped by inserting a backslash after the first character, in addition to
any already there. This prevents marker injection and lets :func:`unescape` restore the original text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from riskloom.llm.batches import null_to_empty

START = "<s>"
TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE_START and ROLE_SAYS.
ROLE_START = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
OTHER_PLACEHOLDER = "[ATTACHMENT]"
CONTROL_STRINGS = (
    START,
    *(marker for markers in TURN_MARKERS.values() for marker in markers),
    ROLE_START,
    ROLE_SAYS,
    ROLE_END,
    *PLACEHOLDERS.values(),
    OTHER_PLACEHOLDER,
)

# Separates the parts of a message, which also prevents adjacent texts from combining into a control string.
PART_SEPARATOR = "\n"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_PAGE_CHARS = 1024
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)


def escape(text: Column | str) -> Column:
    return regexp_replace(
        null_to_empty(text), rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column | str) -> Column:
    return regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted :data:`PART_FIELDS` are null."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no field {sorted(unknown_fields)}")
    values = {"type": part_type, **fields}
    return struct(
        *[
            lit(values.get(name)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        ]
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into its ``text`` and, for an attachment, the ``n_tokens`` that its placeholder expands to.

    Override a ``visit_`` method to support another model. An attachment with a missing or invalid size counts as one
    patch, token or page. An attachment of unknown type counts as one token. A part with a null type is treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.flattened(OTHER_PLACEHOLDER, 1))
        )

    def visit_text(self, part: Column) -> Column:
        return self.flattened(escape(part["text"]), None)

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            self._units(part[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.flattened(PLACEHOLDERS["image"], patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.flattened(
            PLACEHOLDERS["audio"], self._units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.flattened(
            PLACEHOLDERS["document"], self._units(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def flattened(text: Column | str, n_tokens: Column | int | None) -> Column:
        return struct(
            lit(text).alias("text"), lit(n_tokens).cast("bigint").alias("n_tokens")
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)


def _get_role_marker(role: Column, index: int, default: Column) -> Column:
    markers = create_map(
        *[
            lit(text)
            for name, pair in TURN_MARKERS.items()
            for text in (name, pair[index])
        ]
    )
    return coalesce(try_element_at(markers, role), default)


def _locate_attachments(parts: Column, flattened: Column) -> Column:
    """Return a message's attachments, each with the offset of its placeholder in the message body."""

    def accumulate(acc: Column, pair: Column) -> Column:
        part, flat = pair["part"], pair["flat"]
        attachment = struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            acc["start"].alias("start"),
            flat["n_tokens"].alias("n_tokens"),
        )
        attachments = when(flat["n_tokens"].isNull(), acc["found"]).otherwise(
            array_append(acc["found"], attachment)
        )
        next_start = acc["start"] + length(flat["text"]) + len(PART_SEPARATOR)
        return struct(next_start.alias("start"), attachments.alias("found"))

    empty = array().cast(
        "array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>"
    )
    pairs = zip_with(
        parts,
        flattened,
        lambda part, flat: struct(part.alias("part"), flat.alias("flat")),
    )
    return aggregate(
        pairs,
        struct(lit(0).cast("bigint").alias("start"), empty.alias("found")),
        accumulate,
    )["found"]


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role``, and ``parts`` as built by :func:`content_part`).

    Returns ``conv_id``, ``segment``, the formatted ``text``, ``loss_spans`` (``start``, ``length``) covering the
    assistant's content without markers, ordered ``attachments`` (``type``, ``uri``, ``start``, ``n_tokens``) and
    their total ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Each conversation produces one row, with segment 0, unless ``turns_per_segment`` splits it by turn number. Segments
    are formatted by different tasks, so set it when a conversation may be too long for one training example.

    Messages are ordered by turn, nulls last, with ties broken by role and content. Duplicate messages are kept. A null
    role, text or list of parts is treated as empty, and messages with a null ``conv_id`` form one conversation.
    """
    role, parts = col("role"), col("parts")
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment
        else lit(0).cast("bigint")
    )
    flattened_messages = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        null_to_empty(role).alias("role"),
        coalesce(parts, array()).alias("parts"),
    ).withColumn("flattened", transform(parts, lambda part: visitor.visit(part)))
    turns = flattened_messages.select(
        "conv_id",
        "segment",
        "turn",
        "role",
        _get_role_marker(
            role, 0, concat(lit(ROLE_START), escape(role), lit(ROLE_SAYS))
        ).alias("opening"),
        array_join("flattened.text", PART_SEPARATOR).alias("body"),
        _get_role_marker(role, 1, lit(ROLE_END)).alias("closing"),
        _locate_attachments(parts, col("flattened")).alias("attachments"),
    )

    window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "body", "attachments"
    )
    length_after_opening = length("body") + length("closing")
    turn_end = F.sum(length("opening") + length_after_opening).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = col("body_start")
    turn_struct = struct(
        struct(
            body_start.alias("start"), length("body").cast("bigint").alias("length")
        ).alias("span"),
        (role == "assistant").alias("is_learned"),
        concat("opening", "body", "closing").alias("text"),
        transform(
            "attachments", lambda x: x.withField("start", x["start"] + body_start)
        ).alias("attachments"),
    )
    turns_with_offsets = turns.withColumn(
        "body_start", len(START) + turn_end - length_after_opening
    )
    conversations = turns_with_offsets.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    attachments = flatten("turns.attachments")
    n_tokens = aggregate(
        attachments, lit(0).cast("bigint"), lambda acc, x: acc + x["n_tokens"]
    )
    return conversations.select(
        "conv_id",
        "segment",
        concat(lit(START), array_join("turns.text", "")).alias("text"),
        F.filter("turns", lambda turn: turn["is_learned"])["span"].alias("loss_spans"),
        attachments.alias("attachments"),
        n_tokens.alias("attachment_tokens"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and unescaped ``text``. Placeholders are preserved."""
    openings = "|".join(re.escape(opening) for opening, _ in TURN_MARKERS.values())
    closings = "|".join(
        map(re.escape, [ROLE_END, *(closing for _, closing in TURN_MARKERS.values())])
    )
    pattern = f"(?s)(?:({openings})|{re.escape(ROLE_START)}(.*?){re.escape(ROLE_SAYS)})(.*?)(?:{closings})"
    role_by_marker = create_map(
        *[
            lit(value)
            for name, pair in TURN_MARKERS.items()
            for value in (pair[0], name)
        ]
    )

    def parse_turn(turn: Column) -> Column:
        opening, custom_role, body = (
            regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role = coalesce(try_element_at(role_by_marker, opening), unescape(custom_role))
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_turn)


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each span in the loss mask.

    Seeking to a code point takes a linear scan, so the text is split into pages once and each span reads only its own.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = floor(span["start"] / _PAGE_CHARS) + 1
        n_pages = floor(span["length"] / _PAGE_CHARS) + 2
        page_text = array_join(F.slice(pages, first_page, n_pages), "")
        return unescape(
            substring(page_text, span["start"] % _PAGE_CHARS + 1, span["length"])
        )

    wrapped_pages = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_pages,
        lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
    )[0]
