"""Detect faults in conversations and repair their structure with minimum-cost edits.

A conversation is the rows of one ``conv_id`` ordered by ``turn`` (nulls first), with ties broken by ``role`` and
``text``. A message gets the first fault that applies: *blank*; *duplicate* (same role and text as an earlier message);
or *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate messages are always deleted. Edits are
chosen by :mod:`talentloom.llm.role_grammar`, which receives a two-letter code per message rather than its text.

Messages are grouped into segments of bounded length, and nearly every conversation fits in one. Longer conversations
are numbered using range partitioning, and their segments are parsed in parallel from every possible entry state. The
actual entry and exit state of each segment is then resolved from the transition costs alone.

A null role or text is treated as empty, and repeated rows count as duplicates. Rows without a ``conv_id`` are dropped,
other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from talentloom.llm.arrays import chunk_text_batches
from talentloom.llm.corpus import Batches, map_batches
from talentloom.llm.role_grammar import (
    DELETE,
    END,
    START,
    STATES,
    EditCosts,
    Symbol,
    parse,
    replay_edits,
)
from talentloom.operators.ranking import with_row_number
from talentloom.operators.relational import lookup_join, union_all
from talentloom.runtime import broadcast_if_small, materialize, ship_package

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Allowed pairs of consecutive roles, by initial.
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_MESSAGE_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEYS = ["conv_id", "segment"]
_REPAIR_SCHEMA = "struct<cost long, audit string, edits array<struct<edit string, place int, role string>>>"
_TRANSITIONS_SCHEMA = "array<struct<entry int, exit int, cost long>>"


def _normalize_messages(conversations: DataFrame) -> DataFrame:
    string_columns = [
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in _MESSAGE_SORT_COLUMNS[1:]
    ]
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), *string_columns
    )


def _group_into_segments(
    messages: DataFrame, segment: Column, is_duplicate: Column
) -> DataFrame:
    """Collect each segment's sorted ``messages`` and encode their role and fault initials as ``symbols``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    symbols = F.expr(
        "transform(messages, m -> rpad(m.role, 1, '-') || coalesce(left(m.fault, 1), '-'))"
    )
    return (
        messages.select(
            "conv_id",
            segment.cast("long").alias("segment"),
            *_MESSAGE_SORT_COLUMNS,
            fault.alias("fault"),
        )
        .groupBy(_SEGMENT_KEYS)
        .agg(
            F.collect_list(
                F.struct(
                    *_MESSAGE_SORT_COLUMNS,
                    F.col("fault").eqNullSafe("duplicate"),
                    "fault",
                )
            ).alias("messages")
        )
        .withColumn("messages", F.sort_array("messages"))
        .withColumn("symbols", F.array_join(symbols, ""))
    )


def _decode_symbols(encoded: str) -> list[Symbol]:
    return [
        Symbol(initial, fault in "bd", fault == "t")
        for initial, fault in batched(encoded, 2)
    ]


def _apply_memoized_udf(func, ddl: str, *columns: str) -> Column:
    """Apply ``func`` row-wise to small values, memoizing per batch since most conversations share a structure."""
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(func), *(array.to_pylist() for array in arrays)), arrow_type
        )

    return apply(*columns)


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Parse each segment from its ``entry`` state to its ``exit`` state and count its faults.

    The ``before`` column describes the preceding message, so that faults at segment boundaries are counted too.
    """

    def repair(encoded: str, entry_state: int, exit_state: int) -> tuple:
        symbols = _decode_symbols(encoded)
        cost, audit, _ = parse(symbols, costs, entry_state)[exit_state]
        return cost, audit, list(replay_edits(symbols, audit, entry_state))

    def build_edit_record(step: Column) -> Column:
        message = F.get("messages", step["place"])
        return F.struct(
            step["edit"].alias("edit"),
            message["turn"].alias("turn"),
            F.coalesce(step["role"], message["role"]).alias("role"),
            F.coalesce(message["text"], F.lit("")).alias("text"),
            message["fault"].alias("fault"),
        )

    def sum_over_adjacent_pairs(count_expr: str) -> Column:
        pair_counts = f"zip_with(outline, array_prepend(outline, before), (this, last) -> coalesce({count_expr}, 0))"
        return F.expr(f"aggregate({pair_counts}, 0L, (total, n) -> total + n)")

    outline = F.expr(
        "transform(messages, m -> struct(m.turn, left(m.role, 1) AS initial))"
    )
    repairs = _apply_memoized_udf(repair, _REPAIR_SCHEMA, "symbols", "entry", "exit")
    return segments.withColumns({"outline": outline, "repair": repairs}).select(
        *_SEGMENT_KEYS,
        sum_over_adjacent_pairs("greatest(this.turn - last.turn - 1, 0)").alias("gaps"),
        *(
            F.expr(
                f"bigint(size(filter(messages.fault, f -> f = '{fault}'))) AS {fault}"
            )
            for fault in FAULT_TYPES
        ),
        sum_over_adjacent_pairs(
            f"int(last.initial || this.initial NOT IN {_VALID_ROLE_PAIRS})"
        ).alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.edits", build_edit_record).alias("edits"),
    )


def _find_min_cost_path(
    segments: list[list[tuple[int, int, int]]],
) -> Iterator[tuple[int, int]]:
    """Yield each segment's entry and exit state on the minimum-cost path.

    Each segment is a list of ``(entry, exit, cost)`` transitions, sorted by audit string to break ties.
    """
    remaining_costs, best_exits = {END: 0}, []
    for transitions in reversed(segments):
        best = {}
        for entry_state, exit_state, cost in transitions:
            if (total := cost + remaining_costs.get(exit_state, math.inf)) < best.get(
                entry_state, (math.inf,)
            )[0]:
                best[entry_state] = total, exit_state
        remaining_costs = {
            entry_state: total for entry_state, (total, _) in best.items()
        }
        best_exits.append(
            {entry_state: exit_state for entry_state, (_, exit_state) in best.items()}
        )
    state = START
    for exits in reversed(best_exits):
        yield state, exits[state]
        state = exits[state]


def _partition_by_conversation(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions(_SEGMENT_KEYS)


def _group_by_conversation(batches: Batches) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _resolve_segment_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``entry`` and ``exit`` state, and the previous turn and role initial as ``before``."""

    def compute_transitions(encoded: str) -> list[tuple]:
        symbols, transitions = _decode_symbols(encoded), []
        for entry_state in STATES:
            transitions += [
                (audit, entry_state, exit_state, cost)
                for exit_state, (cost, audit, _) in parse(
                    symbols, costs, entry_state
                ).items()
            ]
        return [transition[1:] for transition in sorted(transitions)]

    def resolve_states(batches: Batches):
        for conv_id, rows in _group_by_conversation(batches):
            entries, exits = zip(
                *_find_min_cost_path(
                    [[tuple(t.values()) for t in row["passages"]] for row in rows]
                )
            )
            yield {
                "conv_id": [conv_id] * len(exits),
                "segment": range(len(exits)),
                "entry": entries,
                "exit": exits,
            }

    transitions_df = segments.select(
        *_SEGMENT_KEYS,
        _apply_memoized_udf(compute_transitions, _TRANSITIONS_SCHEMA, "symbols").alias(
            "passages"
        ),
    )
    states_df = map_batches(
        _partition_by_conversation(transitions_df),
        resolve_states,
        f"{_conv_id_ddl(segments)}, segment long, entry int, exit int",
    )
    last_message = F.element_at("messages", -1)
    outline = F.struct(
        last_message["turn"].alias("turn"),
        F.left(last_message["role"], F.lit(1)).alias("initial"),
    )
    previous_messages = segments.select(
        "conv_id", (F.col("segment") + 1).alias("segment"), outline.alias("before")
    )
    return states_df.join(previous_messages, _SEGMENT_KEYS, "left")


def _repair_short_conversations(messages: DataFrame, costs: EditCosts) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    null_outline = F.lit(None).cast("struct<turn long, initial string>")
    segments = _group_into_segments(
        messages.repartition("conv_id"), F.lit(0), is_duplicate
    )
    return _repair_segments(
        segments.withColumns(
            {"entry": F.lit(START), "exit": F.lit(END), "before": null_outline}
        ),
        costs,
    )


def _repair_long_conversations(
    messages: DataFrame, costs: EditCosts, segment_rows: int
) -> DataFrame:
    # The tiebreaker lets identical rows spread across range partitions. Their relative order does not matter.
    with_tiebreaker = messages.withColumn("copy", F.monotonically_increasing_id())
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    numbered = with_row_number(
        with_tiebreaker, [*_MESSAGE_SORT_COLUMNS, "copy"], "place", ["conv_id"]
    ).withColumn("content", content_hash)
    first_occurrences = numbered.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        numbered, materialize(first_occurrences.where("copies > 1")), "content", "left"
    )
    is_duplicate = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    segments = materialize(
        _group_into_segments(joined, F.expr(f"place DIV {segment_rows}"), is_duplicate)
    )
    return _repair_segments(
        segments.join(
            broadcast_if_small(materialize(_resolve_segment_states(segments, costs))),
            _SEGMENT_KEYS,
        ),
        costs,
    )


def _format_transcript() -> Column:
    """Format a segment's repaired messages as ``role:text`` lines."""
    lines = F.expr(
        f"transform(filter(edits, e -> e.edit != '{DELETE}'), e -> e.role || ':' || e.text)"
    )
    return F.array_join(lines, "\n")


def _summarize_split_conversations(segments: DataFrame) -> DataFrame:
    def aggregate_segments(batches: Batches):
        for conv_id, rows in _group_by_conversation(chunk_text_batches(batches)):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for row in rows:
                totals = {name: total + row[name] for name, total in totals.items()}
                audits.append(row["audit"])
                if row["text"]:
                    digest.update(separator + row["text"].encode())
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield {name: [value] for name, value in report.items()}

    fields = [
        _conv_id_ddl(segments),
        *(f"{name} long" for name in COUNT_COLUMNS),
        "audit string",
        "repaired_sha256 string",
    ]
    return map_batches(
        _partition_by_conversation(
            segments.withColumn("text", _format_transcript()).drop("edits")
        ),
        aggregate_segments,
        ", ".join(fields),
    )


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of single-segment conversations (``whole``) and any multi-segment ones (``split``)."""

    whole: DataFrame
    split: DataFrame | None = None

    def edits(self) -> DataFrame:
        """Return one row per ``edit``, with the message's ``turn``, ``fault``, ``text`` and new ``role``.

        ``segment`` and ``step`` define the order within a conversation. Inserted messages have a null turn and empty
        text.
        """
        segments = union_all(
            part for part in (self.whole, self.split) if part is not None
        )
        steps = segments.select(
            *_SEGMENT_KEYS, F.posexplode("edits").alias("step", "message")
        )
        return steps.select(*_SEGMENT_KEYS, "step", "message.*")

    def messages(self) -> DataFrame:
        """Return the repaired messages: all :meth:`edits` except deletions."""
        return self.edits().where(F.col("edit") != DELETE)

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return each conversation's ``COUNT_COLUMNS``, ``audit`` string of edit initials, and ``repaired_sha256``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent messages with an invalid role pair. The
        digest covers the repaired ``role:text`` lines. It must be computed sequentially, so this is the only place
        where a long conversation's text streams through a single task. Any ``conv_id`` in ``expected`` that has no
        rows is reported as an empty conversation.
        """
        report = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(_format_transcript(), 256).alias("repaired_sha256"),
        )
        if self.split is not None:
            report = report.unionByName(_summarize_split_conversations(self.split))
        if expected is None:
            return report
        defaults = {
            **dict.fromkeys(COUNT_COLUMNS, 0),
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return report.join(
            expected.select("conv_id").dropna().distinct(), "conv_id", "full"
        ).fillna(defaults)


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 1024
) -> RepairResult:
    """Repair each conversation to be empty, or an optional system message followed by complete user/assistant pairs.

    ``conversations`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first
    letter. Ties between equal-cost repairs go to the lexicographically smallest audit string. ``segment_rows`` limits
    how many messages are collected into one row and does not affect the result.
    """
    ship_package(conversations.sparkSession)
    messages = _normalize_messages(conversations)
    long_ids = materialize(
        messages.groupBy("conv_id")
        .count()
        .where(F.col("count") > segment_rows)
        .drop("count")
    )
    if long_ids.isEmpty():
        return RepairResult(_repair_short_conversations(messages, costs))
    long_ids = broadcast_if_small(long_ids)
    short_df, long_df = (
        messages.join(long_ids, "conv_id", how) for how in ("anti", "semi")
    )
    return RepairResult(
        _repair_short_conversations(short_df, costs),
        _repair_long_conversations(long_df, costs, segment_rows),
    )
