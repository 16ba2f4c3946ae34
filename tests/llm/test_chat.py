"""Tests for chat record conversion, templating, loss masking and parsing, using synthetic turns."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from patentloom.llm.chat_layouts import Field, Layout, canonical_turns, convert_records
from patentloom.llm.chat_templates import ChatTemplate, format_conversations
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

SAMPLE_CONVERSATION = [("user", "Hi\n\nthere"), ("assistant", "Hello")]
TURNS_SCHEMA = "conv_id long, turn long, step int, role string, text string"

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "%0A",
    "assistant",
    "𝛼",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "conv_id long, turn long, record string")


def test_all_layouts_convert_to_same_canonical_turns(spark):
    content_parts = [
        {"type": "text", "text": "Hi\n\n"},
        {"type": "image"},
        {"text": "there"},
    ]
    messages = [{"role": role, "content": text} for role, text in SAMPLE_CONVERSATION]
    sharegpt_turns = [
        {"from": "human", "value": "Hi\n\nthere"},
        {"from": "gpt", "value": "Hello"},
    ]
    values = [
        {"messages": messages, "id": 7},
        {"messages": [{"role": "user", "content": content_parts}, messages[1]]},
        {"conversations": sharegpt_turns},
        {"instruction": "Hi", "input": "there", "output": "Hello"},
        {
            "instruction": "Hi\n\nthere",
            "context": "",
            "response": "Hello",
            "system": None,
        },
        {"prompt": "Hi\n\nthere", "completion": "Hello"},
        {"question": "Hi\n\nthere", "answer": "Hello"},
    ]
    converted_df = convert_records(records(spark, values))
    expected = [
        (n, 0, step, *turn)
        for n in range(7)
        for step, turn in enumerate(SAMPLE_CONVERSATION)
    ]
    assert_rows_equal(canonical_turns(converted_df), expected)
    assert converted_df.select("fingerprint").distinct().count() == 7


def test_fingerprint_depends_on_nested_paths_not_values_or_key_order(spark):
    values = [
        {"a": {"b": 1}, "c": [{"d": 1}]},
        {"c": [{"d": 2}, {"d": None}], "a": {"b": "x"}},
    ]
    values.append({"a": {"d": 1}, "c": [{"b": 1}]})
    custom_layout = Layout("own", ("a.b",), (Field("user", ("a.b", "c[].d")),))
    first, second, third = convert_records(
        records(spark, values), [custom_layout]
    ).collect()
    assert first.fingerprint == second.fingerprint != third.fingerprint
    assert (second.layout, second.turns, third.layout) == (
        "own",
        [("user", "x\n\n2")],
        None,
    )


def test_unconvertible_records_are_retained_for_inspection(spark):
    values = [None, "", "{broken", "[" * 100_000, "3", {"other": 1}]
    values.append({"role": None, "text": "\ud800"})
    rows = convert_records(with_conflicting_columns(records(spark, values))).collect()
    assert [row.fingerprint is None for row in rows] == [True] * 4 + [False] * 3
    assert [row.turns for row in rows] == [[]] * 6 + [[("", "?")]]


def test_loss_spans_cover_only_assistant_turns_and_plain_text_is_not_escaped():
    text, spans = ChatTemplate().render(
        [("user", "a \\ <|b|>"), ("assistant", "𝛼<|im_end|>")]
    )
    assert text == (
        "<|im_start|>user\na \\ <|b|><|im_end|>\n<|im_start|>assistant\n𝛼<\\|im_end|><|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["𝛼<\\|im_end|>"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), max_size=4
    )
)
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    template = ChatTemplate()
    text, spans = template.render(turns)
    assert text.count(template.start) == text.count(template.end) == len(turns)
    assert list(template.parse(text)) == turns
    target_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert target_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize(
    "start, end", [("<s>", "[/s]"), ("<<s>", "<e>"), ("Be", "By"), ("", "")]
)
def test_rejects_control_strings_that_cannot_be_escaped(start, end):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(start, end).check()


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, 0, "user", "last"),
        (1, 1, 0, "user", "b"),
        (1, 1, 0, "user", "a"),
    ]
    rows += [
        (1, 0, 0, None, None),
        (1, 1, 0, "user", "a"),
        (None, 0, 0, "user", "é" * 3_000_000),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    parts = formatted_df.orderBy("conv_id", "section", "part").collect()
    parsed_turns = [
        (row.conv_id, *turn)
        for row in parts
        for turn in ChatTemplate().parse(row.formatted)
    ]
    ordered_turns = [(1, "user", text) for text in ("a", "a", "b", "last")]
    assert parsed_turns == [
        (None, "user", "é" * 3_000_000),
        (1, "", ""),
        *ordered_turns,
    ]


def test_large_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, min(n, 900), n, "assistant", f"answer {n}") for n in range(3_000)]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_chars=5_000
    )
    parts = [row.formatted for row in formatted_df.orderBy("section", "part").collect()]
    assert "".join(parts) == ChatTemplate().render(row[3:] for row in rows)[0]
    assert (
        max(map(len, parts)) < 6_000
        and formatted_df.select("section").distinct().count() == 4
    )


@pytest.mark.parametrize(
    "form", ["record", "to_json(record, map('ignoreNullFields', 'false'))"]
)
def test_merged_schema_records_match_layout_by_non_null_fields(spark, form):
    # Synthetic records, each with the fields of two layouts.
    rows = [(1, 0, ("add", "3", None, None)), (2, 0, (None, None, "hi", "hello"))]
    record_type = (
        "struct<instruction string, output string, prompt string, completion string>"
    )
    df = spark.createDataFrame(rows, f"conv_id long, turn long, record {record_type}")
    converted_df = convert_records(df.withColumn("record", expr(form))).orderBy(
        "conv_id"
    )
    assert [
        (row.layout, list(map(tuple, row.turns))) for row in converted_df.collect()
    ] == [
        ("instruction", [("user", "add"), ("assistant", "3")]),
        ("prompt", [("user", "hi"), ("assistant", "hello")]),
    ]


def test_each_record_is_parsed_once(spark):
    df = spark.range(3).selectExpr("id AS conv_id", "0 AS turn", "string(id) AS record")
    plan = canonical_turns(convert_records(df))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("ArrowEvalPython") == 1


def test_empty_table(spark):
    assert (
        format_conversations(
            canonical_turns(convert_records(records(spark, [])))
        ).count()
        == 0
    )
