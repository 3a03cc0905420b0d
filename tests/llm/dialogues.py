"""Parser-free reference implementation of conversation repair: uniform-cost search over edits, validated by a regex."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import regex

VALID_ROLE_SEQUENCE = regex.compile("(s?(ua)+)?")


def find_violations(messages: Sequence[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each ``(role, text)`` message, or None if it is valid."""
    violations = []
    for position, (_, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif messages[position] in messages[:position]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(messages: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired messages of the lowest-cost valid edit sequence."""
    violations = find_violations(messages)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        role_sequence = "".join(role[:1] or "-" for role, _ in repaired)
        if (position, role_sequence) in visited or not VALID_ROLE_SEQUENCE.fullmatch(
            role_sequence, partial=True
        ):
            continue
        visited.add((position, role_sequence))
        if position == len(messages) and VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            return cost, audit, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((2, "D", 1, []))
            if violations[position] not in ("blank", "duplicate"):
                truncation_penalty = 5 * (violations[position] == "truncated")
                edits.append((truncation_penalty, "K", 1, [messages[position]]))
                edits += [
                    (1 + truncation_penalty, "R", 1, [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, num_consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + num_consumed,
                    (*repaired, *emitted),
                ),
            )


def expected_report(conv_id, rows: Iterable[tuple]) -> tuple:
    """Build the expected report row from one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turns = {turn for has_turn, turn, *_ in rows if has_turn}
    cost, audit, repaired = find_min_cost_repair(messages)
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(find_violations(messages).count, ("blank", "duplicate", "truncated")),
        sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
