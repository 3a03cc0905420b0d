from __future__ import annotations

from collections import Counter

import pytest

from talentloom.llm.mixing import (
    build_block_schedule,
    cycled_weights,
    mix_sources,
    named_weights,
    compute_source_targets,
    select_mixed_documents,
)
from talentloom.runtime import create_local_df
from tests.llm.corpora import (
    make_partitioned_df,
    lower,
    make_edge_case_rows,
    drop_null_ids,
)
from tests.support import get_executed_plan

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 6 + ["Zeta", "é", None]
ROWS = [
    *(
        (doc_id, "w " * (doc_id * 37 % 900), SOURCES[doc_id % 9])
        for doc_id in range(450)
    ),
    (500, "only three words", "tiny"),
    (501, None, "wordless"),
    *((doc_id, text, "odd") for doc_id, text in make_edge_case_rows()),
]
BLOCK = 500


def expected_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in names
            if name not in capped and scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: capped.get(name, scale * weights[name]) for name in names}
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_partitioned_df(spark, ROWS, DOCS_SCHEMA),
        cycled_weights([1, 2, 3]),
        block_words=BLOCK,
    )


def test_sources_meet_targets_and_documents_are_sampled_at_most_three_times(mix):
    rows = mix.documents.collect()
    sizes = Counter()
    sampled_words = Counter()
    assert sorted(row[:2] for row in rows) == sorted(
        (row[0], len(lower(row[1]).split())) for row in drop_null_ids(ROWS)
    )
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_redistributed_targets(sizes)
    assert targets["tiny"] == 9 and targets["wordless"] == 0
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and row.taken <= 3 * row.size
        )
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )


def test_blocks_are_full_and_every_stream_prefix_matches_source_proportions(mix):
    source_by_doc_id = {doc_id: source for doc_id, _, source in ROWS}
    words_per_slot = Counter()
    stream = {}
    for piece in sorted(mix.pieces.collect()):
        assert piece.offset == words_per_slot[piece.slot]
        words_per_slot[piece.slot] += piece.n_words
        assert (
            stream.setdefault(piece.slot, source_by_doc_id[piece.doc_id])
            == source_by_doc_id[piece.doc_id]
        )
    assert list(stream) == list(range(len(stream)))
    total_counts = Counter(stream.values())
    running_counts = Counter()
    for slot, source in stream.items():
        running_counts[source] += 1
        assert (
            words_per_slot[slot] == BLOCK
            or running_counts[source] == total_counts[source]
        )
        assert all(
            abs(running_counts[name] - (slot + 1) * total_counts[name] / len(stream))
            < 4
            for name in total_counts
        )


def test_schedule_follows_van_der_corput_sequence_over_cumulative_weights(spark):
    block_counts = {1: 5, 2: 0, 3: 21, 4: 11}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    points = [int(f"{index:06b}"[::-1], 2) for index in range(64)]
    stream = [block_sources[point] for point in points if point < len(block_sources)]
    schedule = build_block_schedule(
        create_local_df(spark, block_counts.items(), "source_no int, blocks long")
    )
    expected = [
        (slot, source, stream[:slot].count(source))
        for slot, source in enumerate(stream)
    ]
    assert sorted(schedule.select("slot", "source_no", "block").collect()) == expected


def test_mix_uses_native_plan_and_is_independent_of_row_order_and_partitioning(
    spark, mix, many_tasks
):
    repartitioned_mix = mix_sources(
        make_partitioned_df(spark, ROWS[::-1], DOCS_SCHEMA).repartition(7),
        cycled_weights([1, 2, 3]),
        block_words=BLOCK,
    )
    assert sorted(repartitioned_mix.pieces.collect()) == sorted(mix.pieces.collect())
    assert not any(
        name in get_executed_plan(repartitioned_mix.pieces)
        for name in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_select_mixed_documents_repeats_rows_and_preserves_schema(spark, mix):
    docs = make_partitioned_df(spark, ROWS, DOCS_SCHEMA)
    mixed_df = select_mixed_documents(docs, mix)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        mixed_df.dtypes == docs.dtypes
        and copy_counts[500] == 3
        and copy_counts[501] == 0
    )
    for row in mix.documents.filter("doc_id < 9099").collect():
        assert abs(copy_counts[row.doc_id] * row.size - row.taken) <= row.size / 2


def test_document_slot_ranges_and_order_match_stream(spark, mix):
    pieces = sorted(mix.pieces.collect())
    for row in mix.documents.filter("doc_id < 9099").collect():
        slots = [piece.slot for piece in pieces if piece.doc_id == row.doc_id]
        assert (row.first_slot, row.last_slot) == (
            min(slots, default=None),
            max(slots, default=None),
        )
    expected_ids = [
        piece.doc_id
        for piece in pieces
        if piece.first_word == 0 and piece.read_share >= 0.5
    ]
    assert [
        row.doc_id
        for row in select_mixed_documents(
            make_partitioned_df(spark, ROWS, DOCS_SCHEMA), mix
        ).collect()
    ] == expected_ids


def test_targets_are_capped_and_zero_for_unweighted_sources(spark):
    sizes = create_local_df(
        spark,
        [("a", 10), ("b", 100), ("c", 1000), (None, 5)],
        "source string, size long",
    )
    targets = compute_source_targets(sizes, named_weights({"a": 1, "b": 0.5}), 1.0, 2)
    assert {row.source: row.target for row in targets.collect()} == {
        "a": 20,
        "b": 200,
        "c": 0,
        None: 0,
    }


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        make_partitioned_df(spark, [], DOCS_SCHEMA), cycled_weights([1])
    ).documents.isEmpty()
