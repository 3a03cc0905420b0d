"""Tests that compare embeddings with NumPy's dense SVD."""

from __future__ import annotations

import numpy as np
import pytest

from talentloom.operators.embeddings import svd_entity_embedding
from talentloom.operators.svd import MAX_BROADCAST_ITEMS, compute_right_singular_vectors
from talentloom.plans import embeddings
from talentloom.runtime import create_local_df, materialize
from tests.support import collect_records, read_table_records


def exact_vectors(matrix: np.ndarray, rank: int = 8) -> np.ndarray:
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    vectors = np.zeros((matrix.shape[1], rank))
    for j, row in enumerate(
        vt[:rank][singular_values[:rank] > 1e-9 * singular_values[0]]
    ):
        vectors[:, j] = row * np.sign(row[np.abs(row).argmax()])
    return vectors


def assert_columns_close(actual, expected):
    errors = np.linalg.norm(np.asarray(actual) - expected, axis=0)
    assert np.all(errors <= 0.005 * np.linalg.norm(expected, axis=0)), errors


def build_interaction_matrices(
    events: list[dict], item_col: str, weight_col: str | None = None
):
    valid_events = [row for row in events if row[item_col] is not None]
    employees, items = (
        sorted({row[column] for row in valid_events})
        for column in ("employee_id", item_col)
    )
    counts, weights = np.zeros((2, len(employees), len(items)))
    for row in valid_events:
        index = employees.index(row["employee_id"]), items.index(row[item_col])
        counts[index] += 1
        weights[index] += np.nan_to_num(row[weight_col] or 0.0) if weight_col else 1
    return employees, items, counts, weights


def assert_embeddings_match(
    rows: list[dict], events: list[dict], item_col: str, weight_col: str | None = None
):
    employees, _, counts, weights = build_interaction_matrices(
        events, item_col, weight_col
    )
    vectors = exact_vectors(weights)
    actual = {row["employee_id"]: row for row in rows}
    assert sorted(row["employee_id"] for row in rows) == sorted(
        {row["employee_id"] for row in events}
    )
    assert [actual[employee]["n_events"] for employee in employees] == counts.sum(
        axis=1
    ).tolist()
    assert_columns_close(
        [actual[employee]["svd"] for employee in employees], weights @ vectors
    )
    means = counts @ vectors / counts.sum(axis=1, keepdims=True)
    assert_columns_close(
        [actual[employee]["mean_svd"] for employee in employees], means
    )
    if weight_col:
        assert [
            actual[employee]["total_weight"] for employee in employees
        ] == pytest.approx(weights.sum(axis=1))
    for employee in actual.keys() - employees:
        assert [actual[employee][name] for name in ("n_events", "svd", "mean_svd")] == [
            0,
            None,
            None,
        ]


def factorize(
    spark, matrix: np.ndarray, max_broadcast_items: int = MAX_BROADCAST_ITEMS
):
    entries = [
        (int(row), int(column), float(matrix[row, column]))
        for row, column in zip(*np.nonzero(matrix), strict=True)
    ]
    df = materialize(create_local_df(spark, entries, "e int, i int, w double"))
    factors = compute_right_singular_vectors(
        df, "e", "i", "w", max_broadcast_items=max_broadcast_items
    )
    vectors = np.zeros((matrix.shape[1], 8))
    for item, vector in factors.attach(df.select("i").distinct(), "i").collect():
        vectors[item] = vector
    return np.array(factors.singular_values), vectors


def test_embedding_matches_hand_computed_example(spark):
    events = create_local_df(
        spark,
        [("u1", "a")] * 3 + [("u2", "b")] * 2 + [("u3", "a")] * 4,
        "e string, i string",
    )
    actual = {
        row.e: [*row.svd, *row.mean_svd]
        for row in svd_entity_embedding(events, "e", "i", rank=2).collect()
    }
    expected = {"u1": [3, 0, 1, 0], "u2": [0, 2, 0, 1], "u3": [4, 0, 1, 0]}
    assert actual == {
        entity: pytest.approx(vector, abs=1e-9) for entity, vector in expected.items()
    }


@pytest.mark.parametrize(
    "max_broadcast_items",
    [MAX_BROADCAST_ITEMS, 100],
    ids=["broadcast", "popular and joined"],
)
def test_small_components_stay_accurate_with_dominant_entity(
    spark, many_tasks, max_broadcast_items
):
    rng = np.random.default_rng(1)
    matrix = rng.poisson(3 / np.arange(1, 401), (500, 400)).astype(float)
    matrix[0] = rng.poisson(20_000, 400)
    singular_values, vectors = factorize(spark, matrix, max_broadcast_items)
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:8], rel=1e-5
    )
    assert_columns_close(vectors, exact_vectors(matrix))
    assert_columns_close(matrix @ vectors, matrix @ exact_vectors(matrix))
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-8)


@pytest.mark.parametrize(
    "max_broadcast_items", [MAX_BROADCAST_ITEMS, 0], ids=["broadcast", "joined"]
)
def test_vectors_beyond_matrix_rank_are_zero(spark, max_broadcast_items):
    rng = np.random.default_rng(2)
    matrix = (rng.integers(0, 3, (20, 3)) @ rng.integers(1, 5, (3, 200))).astype(float)
    singular_values, vectors = factorize(spark, matrix, max_broadcast_items)
    assert (
        np.all(singular_values[:3] > 0)
        and not singular_values[3:].any()
        and not vectors[:, 3:].any()
    )
    assert_columns_close(vectors, exact_vectors(matrix))


def test_recovers_repeated_singular_values(spark):
    singular_values, vectors = factorize(spark, np.diag([5.0] * 6 + [1.0] * 294))
    assert singular_values == pytest.approx([5] * 6 + [1] * 2)
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-8)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "item", "weight"),
    [
        (embeddings.course_title_embedding, "course_title", None),
        (embeddings.course_id_embedding, "course_id", None),
        (embeddings.weighted_course_embedding, "course_id", "completion_pct"),
    ],
)
def test_course_embeddings(spark, request, folder, job, item, weight):
    folder = request.getfixturevalue(folder)
    assert_embeddings_match(
        collect_records(job(spark, folder)),
        read_table_records(folder, "lesson_activity"),
        item,
        weight,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (embeddings.digital_embeddings, "digital_trainings"),
        (embeddings.hr_embeddings, "hr_programs"),
    ],
)
def test_training_embeddings(spark, odd_dir, job, table):
    rows = collect_records(job(spark, odd_dir))
    attributes = {row["attribute"] for row in rows}
    assert len(attributes) == 2
    for attribute in attributes:
        assert_embeddings_match(
            [row for row in rows if row["attribute"] == attribute],
            read_table_records(odd_dir, table),
            attribute,
        )


def test_course_vectors(spark, sample_dir):
    _, items, counts, _ = build_interaction_matrices(
        read_table_records(sample_dir, "lesson_activity"), "course_id"
    )
    rows = collect_records(
        embeddings.course_item_vectors(spark, sample_dir).orderBy("course_id")
    )
    expected = list(
        zip(items, counts.sum(axis=0), (counts > 0).sum(axis=0), strict=True)
    )
    assert [
        (row["course_id"], row["n_events"], row["learners"]) for row in rows
    ] == expected
    assert_columns_close([row["vector"] for row in rows], exact_vectors(counts))
