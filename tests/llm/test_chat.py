"""All chat turns in these tests are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from flowsift.llm.chat import ChatTemplate, expand_replies, trainable_text
from tests.helpers import make_dataframe, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_examples(spark, rows, **options) -> dict:
    """Map each conversation ID to its ordered examples, as (turns, trainable text) pairs."""
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"part": lit("mine"), "said": lit(1)}
    )
    parts = expand_replies(turns_df, **options).orderBy("conv_id", "example", "part")
    parts = parts.select(
        "conv_id", "example", ChatTemplate().parse(col("text")), trainable_text()
    ).collect()
    examples = {}
    for (conv_id, _), group in itertools.groupby(parts, lambda part: part[:2]):
        group = list(group)
        assert all(part[3] is None for part in group[:-1])
        examples.setdefault(conv_id, []).append(
            ([tuple(turn) for part in group for turn in part[2]], group[-1][3])
        )
    return examples


def test_only_last_reply_of_example_is_trainable(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yo 🙂"),
        (1, 2, "user", "A&B"),
    ]
    first = "<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Yo 🙂</s>"
    second = first + "<|turn|>user<|text|>A&amp;B</s><|turn|>assistant<|text|>Bye</s>"
    actual = collect_sorted_rows(
        expand_replies(spark.createDataFrame(rows, SCHEMA)),
        "text",
        "loss_start",
        "loss_end",
    )
    assert [(text, text[start:end]) for text, start, end in actual] == [
        (first, "Yo 🙂"),
        (second, "Bye"),
    ]


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_examples_are_conversation_prefixes_for_any_part_size(
    spark, scattered, turns_per_part
):
    rng, rows, expected = random.Random(5), [], {}
    for conv_id in [None, *range(15)]:
        turns = [
            (rng.choice(["user", "assistant", "tool"]), f"text {rng.random()}")
            for _ in range(rng.randint(1, 12))
        ]
        rows += [
            (conv_id, turn_id, *turn)
            for turn_id, turn in zip(
                sorted(rng.sample(range(-2, 25), len(turns))), turns
            )
        ]
        expected[conv_id] = [
            (turns[:end], text if role == "assistant" else None)
            for end, (role, text) in enumerate(turns, 1)
            if role == "assistant" or end == len(turns)
        ]
    rng.shuffle(rows)
    assert (
        collect_examples(
            spark, rows, keep_unanswered=True, turns_per_part=turns_per_part
        )
        == expected
    )


def test_long_conversation_is_expanded_across_partitions(
    spark, scattered, no_broadcast
):
    turns_df = spark.createDataFrame(
        [(1, turn, "assistant", "again") for turn in range(120)], SCHEMA
    )
    context_df = expand_replies(turns_df, turns_per_part=2).filter("loss_start is null")
    sizes = [
        size for _, size in context_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(sizes) == sum(turn // 2 for turn in range(120))
        and max(sizes) < sum(sizes) / 3
    )


def test_handles_sparse_turn_numbers(spark):
    rows = [
        (1, 10**12, "user", "a"),
        (1, 10**12 + 700_000, "user", "b"),
        (1, 10**15, "assistant", "c"),
    ]
    assert collect_examples(spark, rows) == {
        1: [([("user", "a"), ("user", "b"), ("assistant", "c")], "c")]
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é</s>" * 200_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (3, 0, "user", "unanswered"),
    ]
    assert collect_examples(spark, rows) == {
        1: [([("", ""), ("user", "a"), ("user", "b"), ("assistant", "")], "")],
        2: [
            ([("assistant", long_text)], long_text),
            ([("assistant", long_text)] * 2, long_text),
        ],
    }


def test_empty_input_returns_no_examples(spark):
    assert collect_examples(spark, []) == {}


def test_escaping_prevents_control_token_injection(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "&",
        "&amp;",
        "&0;",
        ";",
        "<",
        "<|",
        "|>",
        "turn",
        "</",
        "s>",
        "\n",
        "\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    text_col = col("text")
    rendered = repeat(template.render(text_col, text_col), 2)
    result_df = make_dataframe(spark, text=texts).select(
        text_col, template.escape(text_col), template.parse(rendered)
    )
    for original, escaped, turns in result_df.collect():
        assert not any(control in escaped for control in template.controls)
        assert turns == [(original, original)] * 2


def test_rejects_markers_that_conflict_with_escaping():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="&end;")
