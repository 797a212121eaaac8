"""Tests that formatted conversations can be parsed back losslessly. All conversations here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import array, col

from riskloom.llm import chat
from tests.building import make_df
from tests.llm.texts import with_clashing_columns

PART_SCHEMA = ", ".join(
    f"{name}: {sql_type}" for name, sql_type in chat.PART_FIELDS.items()
)
MESSAGES_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_formatted_conversations(spark, rows, **options):
    conversations_df = chat.format_conversations(
        with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, rows)), **options
    )
    parsed_columns = {
        "turns": chat.parse_turns("text"),
        "learned": chat.extract_loss_texts("text", "loss_spans"),
    }
    return (
        conversations_df.withColumns(parsed_columns)
        .orderBy("conv_id", "segment")
        .collect()
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "heron.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "call.ogg", "seconds": 2.1}
    document = {"type": "document", "uri": "r", "pages": 3}
    rows = [
        (1, 2, "assistant", [*text_parts("Voilà 😀"), document]),
        (
            1,
            1,
            "user",
            [image, *text_parts("not an [IMAGE]"), audio, {"type": "hologram"}],
        ),
    ]
    [row] = collect_formatted_conversations(spark, rows)

    expected_prompt = "[INST][IMAGE]\nnot an [\\IMAGE]\n[AUDIO]\n[ATTACHMENT][/INST]"
    assert row.text == f"<s>{expected_prompt}[ANSWER]Voilà 😀\n[DOCUMENT]</s>"
    assert [
        (
            attachment.type,
            attachment.uri,
            row.text[attachment.start :][:4],
            attachment.n_tokens,
        )
        for attachment in row.attachments
    ] == [
        ("image", "heron.png", "[IMA", 3),
        ("audio", "call.ogg", "[AUD", 53),
        ("hologram", None, "[ATT", 1),
        ("document", "r", "[DOC", 768),
    ]
    assert (row.attachment_tokens, row.learned) == (825, ["Voilà 😀\n[DOCUMENT]"])


def test_text_and_roles_cannot_inject_control_markers(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(control[1:] for control in chat.CONTROL_STRINGS),
        *"<[\\\\\n$😀" * 4,
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    messages = [
        (
            rng.choice([*chat.TURN_MARKERS, make_adversarial_text()]),
            make_adversarial_text(),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    [row] = collect_formatted_conversations(
        spark,
        [
            (1, turn, role, text_parts(*texts))
            for turn, (role, *texts) in enumerate(messages)
        ],
    )
    assert row.turns == [(role, "\n".join(texts)) for role, *texts in messages]
    assert row.learned == [
        "\n".join(texts) for role, *texts in messages if role == "assistant"
    ]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, None, None),
        (None, 0, "user", text_parts("b")),
        (None, 0, "user", text_parts("a")),
        (None, 0, "user", text_parts("a")),
        (None, 1, "assistant", [None]),
        (None, 2, "assistant", text_parts(long_text)),
        (
            7,
            0,
            "user",
            [
                {"type": "image", "width": -5},
                {"type": "audio", "seconds": float("nan")},
            ],
        ),
    ]
    null_id_row, invalid_size_row = collect_formatted_conversations(spark, rows)
    user_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert null_id_row.turns == [
        *user_turns,
        ("assistant", ""),
        ("assistant", long_text),
        ("", ""),
    ]
    assert (null_id_row.learned, invalid_size_row.attachment_tokens) == (
        ["", long_text],
        2,
    )
    assert collect_formatted_conversations(spark, []) == []


def test_splits_long_conversation_into_segments(spark):
    segments = collect_formatted_conversations(
        spark,
        [(1, turn, "assistant", text_parts(str(turn))) for turn in range(5)],
        turns_per_segment=2,
    )
    assert [(row.segment, row.learned) for row in segments] == [
        (0, ["0", "1"]),
        (1, ["2", "3"]),
        (2, ["4"]),
    ]


def test_custom_visitor_overrides_image_token_count(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return self.flattened(chat.PLACEHOLDERS["image"], 576)

    assert (
        collect_formatted_conversations(
            spark,
            [(1, 0, "user", [{"type": "image"}])],
            visitor=FixedImageTokensVisitor(),
        )[0].attachment_tokens
        == 576
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    messages_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role"
    )
    parts = array(chat.content_part("text", text=col("turn")))
    conversations_df = chat.format_conversations(messages_df.withColumn("parts", parts))
    plan = conversations_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
