"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from ledgersift.llm import chat
from ledgersift.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from tests.llm.made_up import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    collect_dicts,
    collect_tuples,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_sep|>",
    "<",
    "|im_start|>",
    "\\",
    "/s>",
    "[",
    "INST]",
    "é😀",
    "$1",
]


def generate_adversarial_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(count)]


def reference_escape(text, control_tokens):
    def starts_control_token(i):
        return (text[i] + text[i + 1 :].lstrip("\\")).startswith(control_tokens)

    return text and "".join(
        char + "\\" * starts_control_token(i) for i, char in enumerate(text)
    )


def test_formats_conversation_with_loss_mask(spark):
    turns = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a < b [1]")]
    (row,) = collect_dicts(
        chat.format_conversations(create_df(spark, TURN_SCHEMA, turns))
    )
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>a < b [1]<|im_end|>"
        "<|im_start|>assistant<|im_sep|>é<\\/s><|im_end|>"
    )
    assert [row["formatted"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "é<\\/s>"
    ]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_texts_round_trip_without_turn_injection(spark, template):
    texts = generate_adversarial_texts(600)
    roles = [("assistant", "user", text)[i % 3] for i, text in enumerate(texts[::-1])]
    rows = [(1, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    parts_df = chat.format_conversations(create_df(spark, TURN_SCHEMA, rows), template)
    (row,) = collect_dicts(chat.parse_formatted_parts(parts_df, template))
    assert row["formatted"].count(template.closer) == len(texts)
    assert row["turns"] == [
        {"role": role, "text": text} for role, text in zip(roles, texts)
    ]
    assert row["loss_texts"] == texts[::3]


@pytest.mark.parametrize(
    "template",
    [
        chat.ChatTemplate(),
        chat.ChatTemplate("^a", "-b", "]c", ("&d", "😀e", "\nf", "!g")),
    ],
)
def test_escapes_only_control_tokens_regardless_of_first_character(spark, template):
    control_tokens = (
        template.opener,
        template.separator,
        template.closer,
        *template.reserved,
    )
    rng = random.Random(3)
    fragments = [*control_tokens, *"".join(control_tokens), *FRAGMENTS, *"\\" * 9]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
    ]
    texts = [
        None,
        "",
        "no sign",
        "C:\\temp",
        *generate_adversarial_texts(200),
        *random_texts,
    ]
    escaped_col = template.escape(col("text"))
    df = create_df(spark, "text string", [(text,) for text in texts])
    for text, escaped, unescaped in collect_tuples(
        df, "text", escaped_col, template.unescape(escaped_col)
    ):
        assert (escaped, unescaped) == (reference_escape(text, control_tokens), text)


def test_regex_replacements_are_guarded_by_contains_checks(spark):
    parts_df = chat.format_conversations(
        create_df(spark, TURN_SCHEMA, [(1, 0, "assistant", "hi")])
    )
    plan = get_executed_plan(chat.digest_conversations(parts_df))
    guarded_calls = re.findall(r"WHEN \(?Contains\(.*? THEN regexp_replace\(", plan)
    assert len(guarded_calls) == plan.count("regexp_replace(") > 0
    assert plan.count("split(") == 2


@pytest.mark.parametrize("part_limits", [(), (7, 300)])
def test_edge_case_digests_are_independent_of_part_limits(spark, tmp_path, part_limits):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, -1, 5, 5, 5, i]),
            rng.choice([None, -3, i % 40]),
            rng.choice([None, "", "user", "assistant"]),
            text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS + generate_adversarial_texts(300))
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows + rows[:50])
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    conflicting_df = add_conflicting_columns(turns_df, "part", "formatted", "section")
    parts_df = chat.format_conversations(
        conflicting_df, chat.ChatTemplate(), *part_limits
    )
    assert_matches_sql(
        chat.digest_conversations(parts_df), CONVERSATION_DIGESTS_SQL, tmp_path
    )
    assert chat.digest_conversations(
        chat.format_conversations(turns_df.limit(0))
    ).isEmpty()


def test_splits_large_conversation_into_bounded_parts(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    for input_df in (turns_df, turns_df.withColumn("turn", lit(0))):
        parts_df = chat.format_conversations(input_df, bytes_per_part=10_000)
        lengths = [len(part["formatted"]) for part in collect_dicts(parts_df)]
        assert max(lengths) < 10_100 and sum(lengths) == 5000 * 38


def test_sample_conversation_digests_match_sql(spark, small_data):
    parts_df = chat.format_conversations(
        spark.read.parquet(f"{small_data}/conversations.parquet")
    )
    assert_matches_sql(
        chat.digest_conversations(parts_df), CONVERSATION_DIGESTS_SQL, small_data
    )


def test_rejects_template_with_unescapable_control_token():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(opener="<<SYS>>")
