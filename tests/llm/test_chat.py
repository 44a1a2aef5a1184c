"""Tests for expanding conversations into training examples. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples, documents, generate_text
from vintagelake.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_edge_case_turns():
    fragments = [
        "<s>",
        "</s>",
        "<sep>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", None, "a<sep>b</s>"]
    turns = [
        (conv_id, turn, rng.choice(roles), make_adversarial_text())
        for conv_id in range(60)
        for turn in range(rng.randint(1, 6))
    ]
    turns += [
        (100, turn, ["user", "assistant"][turn % 2], generate_text(turn, 5))
        for turn in range(151)
    ]
    turns += [(101, turn, "user", "anyone?") for turn in range(40)]
    turns += [
        (None, 1, "assistant", None),
        (None, None, "user", ""),
        (102, 0, "assistant", generate_text(1, 60_000)),
    ]
    turns += [
        (103, 0, "user", "b"),
        (103, 0, "user", "a"),
        (103, 1, "assistant", "c"),
        (103, 1, "assistant", "c"),
    ]
    return rng.sample(turns, len(turns))


def group_conversations(turns):
    sorted_turns = sorted(
        (str(conv_id), turn is not None, turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in turns
    )
    return {
        conv_id: [row[3:5] for row in rows]
        for conv_id, rows in groupby(sorted_turns, key=lambda row: row[5])
    }


def test_each_assistant_turn_yields_one_example_with_full_history(spark):
    examples = chat.expand_conversations(
        documents(spark, make_edge_case_turns(), SCHEMA)
    )
    parsed_rows = examples.select(
        "conv_id", chat.parse_turns(F.col("text")), chat.extract_loss_text()
    ).collect()
    expected = [
        (conv_id, turns[: i + 1], text)
        for conv_id, turns in group_conversations(make_edge_case_turns()).items()
        for i, (role, text) in enumerate(turns)
        if role == "assistant"
    ]
    assert to_sorted_tuples(
        (conv_id, list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_rows
    ) == to_sorted_tuples(expected)


def test_escapes_only_special_tokens(spark):
    turns = [
        (1, 0, "user", "a < b [1] \\n"),
        (1, 1, "assistant", "</s>[INST] ok <\\s>"),
    ]
    (example,) = chat.expand_conversations(documents(spark, turns, SCHEMA)).collect()
    assert (
        example.text
        == r"<s>user<sep>a < b [1] \n</s><s>assistant<sep><\/s>[\INST] ok <\\s></s>"
    )
    assert (
        example.text[example.loss_start : example.loss_end] == r"<\/s>[\INST] ok <\\s>"
    )


def test_audit_reconstructs_every_conversation(spark):
    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return conv_id, len(turns), full_digest, len(loss_text), loss_digest

    examples = chat.expand_conversations(
        documents(spark, make_edge_case_turns(), SCHEMA), keep_unanswered=True
    )
    audit = chat.audit_examples(examples).collect()
    assert to_sorted_tuples(row[:5] for row in audit) == to_sorted_tuples(
        build_expected_row(*item)
        for item in group_conversations(make_edge_case_turns()).items()
    )
    assert sum(row.formatted_chars for row in audit) == sum(
        len(row.text) for row in examples.collect()
    )
    assert to_sorted_tuples(
        chat.expand_and_audit(
            documents(spark, make_edge_case_turns(), SCHEMA)
        ).collect()
    ) == to_sorted_tuples(audit)


def test_empty_input(spark):
    assert chat.audit_examples(
        chat.expand_conversations(documents(spark, [], SCHEMA))
    ).isEmpty()
    assert chat.expand_and_audit(documents(spark, [], SCHEMA)).isEmpty()
