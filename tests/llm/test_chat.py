"""Tests for chat templating. All conversations are synthetic, and some imitate the template's markers."""

from itertools import product

from pyspark.sql import functions as F

from chargetally.llm.chat import build_training_examples, extract_target, parse_turns
from tests.llm.builders import with_conflicting_columns


def collect_examples(spark, turns):
    turns_df = with_conflicting_columns(
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        )
    )
    text = F.col("text")
    parsed_cols = {
        "turns": parse_turns(text),
        "target": extract_target(text, F.col("loss_start"), F.col("loss_stop")),
    }
    return (
        build_training_examples(turns_df)
        .withColumns(parsed_cols)
        .orderBy("conv_id", "n_turns")
        .collect()
    )


def test_builds_one_example_per_reply_with_history_and_loss_on_reply_only(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 𝄞"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Adiós"),
    ]

    first, second = collect_examples(
        spark, [(1, n, *turn) for n, turn in reversed(list(enumerate(turns)))]
    )

    assert first.text == (
        "<turn>system<text>Be brief.</turn>\n<turn>user<text>Hi 𝄞</turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert second.text.startswith(first.text) and second.turns == turns
    assert [row.text[row.loss_start : row.loss_stop] for row in (first, second)] == [
        "Hello",
        "Adiós",
    ]
    assert [row.is_last for row in (first, second)] == [False, True]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\/turn>",
        "\\",
        "<",
        "/turn>",
        "$1 é",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    turns = [
        (n, pos, role, text)
        for n, text in enumerate(texts)
        for pos, role in enumerate((text, "assistant"))
    ]

    rows = collect_examples(spark, turns)

    assert [row.turns for row in rows] == [
        [(text, text), ("assistant", text)] for text in texts
    ]
    assert [row.target for row in rows] == texts
    assert all(
        row.text.count(marker) == 2
        for row in rows
        for marker in ("<turn>", "<text>", "</turn>")
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    tied_turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        *[(1, 1, "assistant", None)] * 2,
    ]

    rows = collect_examples(
        spark,
        [*tied_turns, (2, 0, "user", "unanswered"), (None, 0, "assistant", long_text)],
    )

    assert [(row.conv_id, row.n_turns, row.trainable, row.target) for row in rows] == [
        (None, 1, True, long_text),
        (1, 3, True, ""),
        (1, 4, True, ""),
        (1, 5, False, ""),
        (2, 1, False, ""),
    ]
    assert rows[3].turns == [
        ("", ""),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert collect_examples(spark, []) == []


def test_long_conversation_keeps_every_reply(spark):
    rows = collect_examples(
        spark, [(1, n, "assistant" if n % 2 else "user", str(n)) for n in range(600)]
    )

    assert [(len(row.turns), row.target) for row in rows] == [
        (n + 1, str(n)) for n in range(1, 600, 2)
    ]
