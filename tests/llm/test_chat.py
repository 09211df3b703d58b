"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.llm import chat

KEYS = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string()}
PART = pa.struct(
    dict.fromkeys(("type", "text", "uri"), pa.string())
    | dict.fromkeys(("width", "height", "pages"), pa.int32())
    | {"seconds": pa.float64()}
)


def make_text_messages(spark, rows):
    return table(spark, KEYS | {"text": pa.string()}, rows)


def make_multipart_messages(spark, rows):
    return table(spark, KEYS | {"parts": pa.list_(PART)}, rows)


def parse_records(records_df):
    parsed_df = records_df.select("*", chat.parse_turns("formatted").alias("turns"))
    return parsed_df.withColumn("loss", chat.loss_text()).collect()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Séé "},
        {"type": "IMAGE", "uri": "cat.png", "width": 56, "height": 57, "text": "a cat"},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
    ]
    answer = [
        {"text": "1 < 2"},
        {"type": "document", "uri": "why.pdf", "pages": 2},
        {"text": "."},
    ]
    df = make_multipart_messages(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (record,) = parse_records(chat.format_conversations(df, "parts"))
    assert record.formatted == (
        '<turn role="user">\nSéé <image 1/><audio 2/></turn>\n'
        '<turn role="assistant">\n1 &lt; 2<document 3/>.</turn>\n'
    )
    assert [
        (a.number, a.kind, a.uri, a.caption, a.turn, a.tokens)
        for a in record.attachments
    ] == [
        (1, "image", "cat.png", "a cat", 0, 2 * 3),
        (2, "audio", "purr.wav", None, 0, 51),
        (3, "document", "why.pdf", None, 1, 1024),
    ]
    assert all(
        record.formatted[a.start :].startswith(f"<{a.kind} ")
        for a in record.attachments
    )
    loss_texts = [
        record.formatted[s.start : s.start + s.length] for s in record.loss_spans
    ]
    assert (loss_texts, record.loss) == (["1 &lt; 2", "."], "1 < 2.")
    assert record.expanded_tokens == 6 + 51 + 1024 + (2 + 2 + 1) + 4


def test_text_part_uses_provided_token_count_or_falls_back_to_estimate(spark):
    parts_type = pa.list_(pa.struct({"text": pa.string(), "tokens": pa.int32()}))
    cases = enumerate([11, 0, None, -1])
    rows = [
        (n, 0, "user", [{"text": "1 2 3 4 5 6", "tokens": tokens}])
        for n, tokens in cases
    ]
    records_df = chat.format_conversations(
        table(spark, KEYS | {"parts": parts_type}, rows), "parts"
    )
    marker_tokens = 2
    assert [
        r.expanded_tokens - marker_tokens for r in sorted(records_df.collect())
    ] == [11, 0, 3, 3]


def test_escaping_prevents_marker_injection(spark):
    rng = random.Random(0)
    fragments = ['<turn role="', '">\n', "</turn>\n", "<image 1/>"]
    fragments += ["&lt;", "&", "amp;", "\\", "😀", "%s"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(60)
    }
    rows = [
        (n, turn, *msg)
        for n, messages in conversations.items()
        for turn, msg in enumerate(messages)
    ]
    rng.shuffle(rows)
    records = parse_records(chat.format_conversations(make_text_messages(spark, rows)))
    assert {
        record.conv_id: list(map(tuple, record.turns)) for record in records
    } == conversations
    for record in records:
        assistant_texts = (
            text for role, text in conversations[record.conv_id] if role == "assistant"
        )
        assert record.loss == "".join(assistant_texts)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é<" * 200_000
    rows = [
        (None, 2, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, None, None, None)]
    conflicting_columns = ("record", "parts", "position", "formatted", "kind")
    (record,) = parse_records(
        chat.format_conversations(
            add_conflicting_columns(
                make_text_messages(spark, rows), *conflicting_columns
            )
        )
    )
    user_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert list(map(tuple, record.turns)) == [
        ("", ""),
        *user_turns,
        ("assistant", long_text),
    ]
    assert record.loss == long_text


def test_invalid_parts_use_fallback_and_visitor_subclass_adds_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part, lit(7))

    parts = [None, {"type": "image"}, {"type": "audio", "seconds": float("nan")}]
    parts += [{"type": "<smell>"}, {"type": "video"}]
    df = make_multipart_messages(
        spark, [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, "user", [])]
    )
    (record,) = parse_records(
        chat.format_conversations(df, "parts", VideoPartVisitor(fallback_tokens=9))
    )
    attachments = [(a.kind, a.tokens) for a in record.attachments]
    assert attachments == [("image", 9), ("audio", 9), ("file", 9), ("video", 7)]
    assert [turn.text for turn in record.turns][1:] == ["", ""]


def test_splits_long_conversation_into_records(spark):
    df = make_text_messages(
        spark, [(1, turn, "assistant", f"{turn};") for turn in range(250)]
    )
    records = sorted(parse_records(chat.format_conversations(df, turns_per_record=100)))
    assert [len(record.turns) for record in records] == [100, 100, 50]
    assert "".join(record.loss for record in records) == "".join(
        f"{n};" for n in range(250)
    )


def test_record_size_is_bounded_with_duplicate_turn_numbers(spark):
    df = make_text_messages(
        spark, [(1, n % 2 or None, "assistant", f"{n:03};") for n in range(250)]
    )
    records = sorted(parse_records(chat.format_bounded_records(df, 20)))
    assert max(len(record.turns) for record in records) <= 20
    expected_order = [*range(0, 250, 2), *range(1, 250, 2)]
    assert "".join(record.loss for record in records) == "".join(
        f"{n:03};" for n in expected_order
    )


def test_chunked_round_trip_matches_whole_conversation_digests(spark):
    rng = random.Random(0)
    choices = (
        [None, 1, 1, 2],
        [None, -(2**62), -9, 0, 1, 2, 50, 2**62],
        [None, "", "user", "assistant", "assistant"],
        [None, "", "</turn>\n", "&", "amp;", "é😀"],
    )
    messages = [tuple(map(rng.choice, choices)) for _ in range(400)]
    messages = make_text_messages(
        spark, [*messages, (3, 0, "assistant", "short"), *[(4, 0, "user", "same")] * 20]
    )
    actual = chat.round_trip(messages, turns_per_record=7)
    expected = chat.compute_digests(chat.format_conversations(messages))
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert chat.round_trip(make_text_messages(spark, [])).collect() == []


def test_empty_input_returns_no_records_and_plan_has_no_python_udfs(spark):
    digests_df = chat.compute_digests(
        chat.format_conversations(make_text_messages(spark, []))
    )
    assert digests_df.collect() == []
    assert "Python" not in digests_df._jdf.queryExecution().analyzed().toString()
