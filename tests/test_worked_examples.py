"""Hand-computed results on a small synthetic dataset, used to validate both the code and its reference SQL."""

from __future__ import annotations

import math
from datetime import date

import pytest

from talentloom.plans import career, lessons, profiles, scores, trainings
from tests.made_up import write_tables


def make_lesson_row(
    employee_id: str, started_at: str | None, course: int | None = 1
) -> tuple:
    return (
        employee_id,
        course,
        None,
        None,
        None,
        None,
        started_at,
        None,
        None,
        None,
        None,
        None,
    )


TABLES = {
    "train_pairs": [
        ("a", "x", 1),
        ("a", "y", 1),
        ("b", "x", 0),
        ("b", "y", 0),
        ("c", "x", 0),
        ("d", "x", 1),
    ],
    # There are no lessons in 2022, so 2021 is at lag 2 from the latest year.
    "lesson_activity": [
        *[make_lesson_row("a", "2024/1/5 9:00")] * 6,
        *[make_lesson_row("a", "2023/12/31 23:59")] * 4,
        make_lesson_row("a", "2021/3/3 0:00", course=None),
        make_lesson_row("a", "2020/3/3 0:00"),
        make_lesson_row("b", "2021/3/9 8:00"),
        make_lesson_row("c", "2024/2/30 8:00"),
        make_lesson_row("d", "2024/2/1 8:00"),
    ],
    "hr_programs": [
        *[("a", "care", "talk", "2023/11/6-2023/11/8")] * 2,
        ("a", "Care", None, "2024/1/30,2024/2/31"),
        ("a", None, "talk ", "undecided"),
        ("b", "care", "talk", "2023/5/10-2023/5/7"),
        ("c", None, None, None),
    ],
    "position_history": [
        ("a", 21, "full", "lead"),
        *[("a", 22, "full", "Staff")] * 2,
        ("a", 24, "full", None),
        ("b", 22, None, None),
        ("d", 24, "part", "lead"),
    ],
    "overtime_months": [
        (employee_id, date(2024, 1, 1), hours)
        for employee_id, hours in zip("abcde", [0.0, 15.0, 30.0, None, math.nan])
    ],
    "run_scores": [
        *[
            ("trees_logloss", "a", "x", fold, score)
            for fold, score in enumerate([0.25, 0.75])
        ],
        ("trees_logloss", "b", "x", 0, 0.5),
        ("trees_logloss", "c", "x", 0, 0.75),
        ("trees_logloss", "d", "x", 0, 1.0),
        ("trees_logloss", "a", "y", 0, 0.0),
        *[
            ("trees_auc", employee_id, "x", 0, score)
            for employee_id, score in zip("abc", [0.75, 1.0, 0.25])
        ],
        ("trees_auc", "a", "y", 0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda job: sorted(map(tuple, job(spark, data_dir).collect()))


def test_growth_skips_years_without_data_and_distinguishes_null_from_zero(run):
    a, b, d = run(lessons.lesson_year_growth)
    assert a == ("a", 6, 4, 0, 1, *[None] * 4, 1.5, None, 0.0, *[None] * 4, 2, 1)
    assert b == ("b", None, None, 1, *[None] * 12, 0, 0)
    assert d == ("d", 1, *[None] * 14, 0, 0)


def test_trend_excludes_latest_year(run):
    # The regression points for employee "a" are (5, 1), (6, 0) and (7, 4).
    assert run(lessons.lesson_year_trend) == [
        ("a", 3, pytest.approx(1.5)),
        ("b", 1, 0.0),
        ("d", 0, None),
    ]


def test_program_duration_is_inclusive_and_at_least_one_day(run):
    assert run(trainings.hr_interval_summary) == [
        ("a", 3, 2, 2, 3 + 3 + 11 + 1, 20231106, 20240209, 95),
        ("b", 1, 1, 1, 1, 20230510, 20230507, -3),
        ("c", 0, 0, 0, 1, None, None, None),
    ]


def test_titles_are_encoded_in_code_point_order_and_nulls_are_skipped(run):
    assert run(career.position_state_history) == [
        ("a", 2, "lead", "Staff", 0, None, None),
        ("b", 0, None, None, None, None, None),
        ("d", 1, "lead", "lead", None, None, 1),
    ]


def test_cohort_counts_employee_once_per_positive_pair(run):
    assert run(profiles.cohort_lessons_by_year) == [
        (2020, 1, 2, 1),
        (2021, 2, 2, 1),
        (2023, 4, 8, 1),
        (2024, 7, 13, 2),
    ]
    assert run(profiles.cohort_lessons_by_month)[-2:] == [
        (date(2024, 1, 1), 6, 12, 1),
        (date(2024, 2, 1), 1, 1, 1),
    ]
    assert run(profiles.cohort_position_years) == [
        (21, 1, 2, 0),
        (22, 2, 2, 1),
        (24, 2, 3, 2),
    ]


def test_runs_and_blend_are_evaluated_on_same_pairs(run):
    assert run(scores.blend_auc_by_category) == [
        ("all", "all", 4, 2, 0.125, 0.625, 0.375),
        ("category", "x", 3, 1, 0.25, 0.5, 0.5),
        ("category", "y", 1, 1, None, None, None),
    ]


def test_histogram_has_right_inclusive_last_bin_and_gaussian_kde(run):
    bins = run(profiles.overtime_histogram)
    bandwidth = 15 * 3**-0.2
    assert [row[:4] for row in bins] == [
        (i, i, i + 1, int(i in (0, 15, 29))) for i in range(30)
    ]
    kernels = [
        math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (0.5, 14.5, 29.5)
    ]
    assert bins[0][4] == pytest.approx(
        sum(kernels) / (3 * bandwidth * math.sqrt(2 * math.pi))
    )
