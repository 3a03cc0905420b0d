"""Tests for summaries and profiles against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

import math
from datetime import date

import pytest

from talentloom.plans import lessons, overtime, pairs, profiles
from tests.made_up import NAN, write_tables


def make_lesson_row(
    employee_id, course, lesson_type, started_at, completion_pct, score, completed
) -> tuple:
    return (
        employee_id,
        course,
        None,
        lesson_type,
        None,
        None,
        started_at,
        None,
        completion_pct,
        score,
        completed,
        None,
    )


TABLES = {
    "train_pairs": [("a", "x", 1), ("a", "y", 0), ("b", "x", 0), ("c", "x", 0)],
    "lesson_activity": [
        *[make_lesson_row("a", 1, "Quiz", "2024/1/5 23:00", 10.0, 60.0, True)] * 2,
        make_lesson_row("a", None, "Lecture", "2024/1/7 1:00", 40.0, 90.0, False),
        make_lesson_row("a", 2, "Quiz", "2024/2/30 1:00", NAN, NAN, None),
        make_lesson_row("b", 1, "quiz", None, None, 70.0, None),
        make_lesson_row("c", None, "Quiz", None, None, None, None),
    ],
    "overtime_months": [
        *[("a", date(2023, 12, 1), -7.5)] * 2,
        ("a", date(2024, 1, 1), 12.5),
        ("a", date(2024, 2, 1), 17.5),
        ("a", date(2024, 3, 1), 37.5),
        ("a", date(2024, 4, 1), NAN),
        ("b", date(2024, 1, 1), None),
        ("c", date(2024, 1, 1), 17.5),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("summaries"), TABLES)
    return lambda job: sorted(map(tuple, job(spark, data_dir).collect()))


def test_lesson_stats_count_duplicates_skip_nan_and_use_whole_days(run):
    a, b, c = run(lessons.lesson_features)
    completion_stats = (20, 10, 40, math.sqrt(300), 3)
    quiz_stats = (70, 60, 90, math.sqrt(300), 3)
    assert a[1:16] == pytest.approx(
        (*completion_stats, *quiz_stats, 2 / 3, 0, 1, math.sqrt(1 / 3), 3)
    )
    assert a[16:] == (20240105, 20240107, 1, 0, 3, None)
    assert b[6:11] == (70, 70, 70, None, 1) and b[16:] == (None,) * 6
    assert c[1:6] == (None, None, None, None, 0) and c[19:] == (None, 0, None)


def test_quiz_stats_require_exact_lesson_type_match(run):
    assert run(lessons.quiz_stats) == [("a", 2, 60), ("c", 0, None)]


def test_overtime_deduplicates_months_and_interpolates_median(run):
    a, b, c = run(overtime.overtime_summary)
    assert a[1:] == pytest.approx(
        (15, 15, 37.5, -7.5, math.sqrt((2 * 22.5**2 + 2 * 2.5**2) / 3), 4)
    )
    assert (b[1:], c[1:]) == ((None,) * 5 + (0,), (17.5,) * 4 + (None, 1))
    assert run(overtime.overtime_coverage) == [(0, 1), (1, 1), (4, 1)]


def test_overtime_bands_round_half_to_even(run):
    expected = [
        ("a", 2023, 1, -10, -10, -10),
        ("a", 2024, 3, 20, 40, 10),
        ("c", 2024, 1, 20, 20, 20),
    ]
    assert run(overtime.overtime_year_bands) == expected


def test_profile_treats_nan_as_missing_and_unparseable_timestamp_as_present(run):
    profile = {
        row[1]: (*row[2:4], *row[5:])
        for row in run(profiles.profile_columns)
        if row[0] == "lesson_activity"
    }
    assert profile["completion_pct"] == (6, 12, 2, 3, 50)
    assert profile["started_at"] == pytest.approx((6, 12, 3, 2, 100 / 3))
    shapes = set(run(profiles.source_shapes))
    assert {
        ("lesson_activity", 6, 12),
        ("overtime_months", 8, 3),
        ("hr_programs", 0, 4),
    } < shapes


def test_labels_are_ranked_by_count_then_code_point(run):
    counts = [
        row[2:] for row in run(profiles.label_value_counts) if row[1] == "lesson_type"
    ]
    assert counts == [("Lecture", 1, 2), ("Quiz", 4, 1), ("quiz", 1, 3)]


def test_class_ratio_is_null_without_positives(run):
    expected = [
        ("all", "all", 3, 1, 3, 3),
        ("category", "x", 3, 1, 2, 2),
        ("category", "y", 1, 0, 1, None),
    ]
    assert run(pairs.class_balance) == expected
