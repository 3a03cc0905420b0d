"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from talentloom.llm import queries
from talentloom.llm.conversations import repair_conversations
from talentloom.llm.role_grammar import END, EditCosts, Symbol, parse
from tests.llm.corpora import make_partitioned_df
from tests.llm.dialogues import (
    VALID_ROLE_SEQUENCE,
    find_min_cost_repair,
    expected_report,
    find_violations,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 5 + [
    "system",
    "system",
    "tool",
    "agent",
    "User",
    "😀",
    "",
    None,
]
TEXTS = ["Yes.", "Yes.", "No?\n", "Cut off", "Né là…", "End. ", "", " \t\v", None]


def make_synthetic_rows():
    """Generate short conversations covering every violation type, plus a skewed one with a third of all rows."""
    rng, rows = random.Random(3), []
    for conv_id, length in enumerate([*(rng.randint(1, 8) for _ in range(60)), 130]):
        for turn in range(length):
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Message {turn}!"
            role = rng.choice(ROLES) if rng.random() < 0.4 else ROLES[turn % 2]
            rows += [
                (conv_id, rng.choice([turn] * 8 + [None, 3 * turn - 4]), role, text)
            ] * rng.choice([1] * 9 + [3])
    rows += [(70, None, "user", "Again.")] * 20
    return [*rows, (71, 0, "user", "long " * 200_000 + "."), (None, 0, "user", "")]


@pytest.mark.parametrize("length", range(5))
def test_parser_cost_and_audit_match_brute_force_for_all_short_conversations(length):
    for templates in product(
        product(["system", "user", "assistant"], ["{}.", "{}", ""]), repeat=length
    ):
        messages = [
            (role, text.format(position))
            for position, (role, text) in enumerate(templates)
        ]
        annotated = zip(messages, find_violations(messages), strict=True)
        symbols = [
            Symbol(role[0], violation == "blank", violation == "truncated")
            for (role, _), violation in annotated
        ]
        assert (
            parse(symbols, EditCosts())[END][:2] == find_min_cost_repair(messages)[:2]
        )


@pytest.mark.parametrize("segment_rows", [1024, 7, 1])
def test_reports_match_brute_force_for_any_segment_size(
    spark, many_tasks, segment_rows
):
    rows = make_synthetic_rows()
    by_conversation = defaultdict(list)
    for conv_id, *message in rows:
        by_conversation[conv_id].append(message)
    repairs = repair_conversations(
        make_partitioned_df(spark, rows, SCHEMA), segment_rows=segment_rows
    )
    expected = [
        expected_report(conv_id, messages)
        for conv_id, messages in by_conversation.items()
        if conv_id is not None
    ]
    assert sorted(map(tuple, repairs.report().collect())) == expected

    lines = defaultdict(list)
    for message in repairs.messages().orderBy("segment", "step").collect():
        lines[message.conv_id].append(f"{message.role}:{message.text}")
    assert all(
        hashlib.sha256("\n".join(lines[row[0]]).encode()).hexdigest() == row[-1]
        for row in expected
    )
    segment_counts_df = (
        repairs.edits().filter("edit != 'I'").groupBy("conv_id", "segment").count()
    )
    assert max(row["count"] for row in segment_counts_df.collect()) <= segment_rows


def test_edits_record_operation_for_each_message(spark):
    rows = [
        ("a", 0, "system", "Be brief."),
        ("a", 1, "user", "Hello?"),
        ("a", 1, "user", "Hello?"),
    ]
    rows += [("a", 2, "user", "Hello."), ("a", 5, "user", "Bye!")]
    messages_df = make_partitioned_df(
        spark, rows, SCHEMA.replace("conv_id long", "conv_id string")
    )
    repairs = repair_conversations(messages_df, EditCosts(delete=9, insert=2))
    assert [row[3:] for row in repairs.edits().orderBy("step").collect()] == [
        ("K", 0, "system", "Be brief.", None),
        ("K", 1, "user", "Hello?", None),
        ("D", 1, "user", "Hello?", "duplicate"),
        ("I", None, "assistant", "", None),
        ("K", 2, "user", "Hello.", None),
        ("R", 5, "assistant", "Bye!", None),
    ]
    # KKDRKI also costs 12, but loses the lexicographic tie-break.
    assert repairs.report().first()[:-1] == ("a", 2, 0, 1, 0, 3, 12, "KKDIKR")


def test_expected_conversation_without_rows_is_reported_as_empty(spark):
    repairs = repair_conversations(make_partitioned_df(spark, [], SCHEMA))
    assert repairs.report().isEmpty() and repairs.messages().isEmpty()
    expected_ids_df = make_partitioned_df(spark, [(4,), (4,), (None,)], "conv_id long")
    assert list(map(tuple, repairs.report(expected_ids_df).collect())) == [
        expected_report(4, [])
    ]


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_job_returns_only_valid_role_sequences(spark, sample_dir):
    role_sequences = defaultdict(str)
    for message in (
        queries.repaired_conversations(spark, sample_dir)
        .orderBy("segment", "step")
        .collect()
    ):
        role_sequences[message.conv_id] += message.role[0]
    assert role_sequences and all(
        map(VALID_ROLE_SEQUENCE.fullmatch, role_sequences.values())
    )
