from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from talentloom.functions import numbers, times
from talentloom.functions.names import clean_header, clean_name, deduplicate_names
from talentloom.functions.text import distinct_substrings, fill_template
from talentloom.functions.vectors import cosine_similarity
from talentloom.runtime import create_local_df


@pytest.fixture
def evaluate(spark):
    """Apply a column function to rows of arguments with the given types."""

    def apply_function(function, types: list[str], rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = create_local_df(
            spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types))
        )
        return df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()

    return apply_function


def test_name_cleaning_preserves_unicode_letters():
    assert clean_name("完了率%") == "完了率_"
    assert clean_name("結果（クイズ）🌱 a.b") == "結果_クイズ___a_b"
    assert clean_header("今の 職場で\n学べる　か") == "今の職場で学べる_か"


def test_deduplicate_names_adds_suffixes_without_collisions():
    assert deduplicate_names(["a", "A", "a_2", "a", "b"]) == [
        "a",
        "A_3",
        "a_2",
        "a_4",
        "b",
    ]


def test_parse_slashed_time_returns_null_for_invalid_timestamps(evaluate):
    cases = {
        "2023/4/5 9:03": datetime(2023, 4, 5, 9, 3),
        "2023/03/12 02:30": datetime(2023, 3, 12, 2, 30),
        **dict.fromkeys(
            [
                "2023/2/29 9:00",
                "2023/4/5 24:00",
                "2023/4/5 9:03\n",
                "23/4/5 9:03",
                "0000/1/1 0:00",
                None,
            ]
        ),
    }
    assert evaluate(times.parse_slashed_time, ["string"], cases) == list(cases.values())


def test_parse_date_range(evaluate):
    def may(day):
        return datetime(2024, 5, day)

    cases = {
        "2024-05-17 00:00:00": [may(17), may(17)],
        "2024/5/17-2024/5/19": [may(17), may(19)],
        "2024/5/17,2024/5/20,2024/5/30": [may(17), may(30)],
        "2024/5/17,2024/7/83": [may(17), may(27)],
        "2024/5/19-2024/5/17": [may(19), may(17)],
        "2024/5/17": [may(17), may(17)],
        "2024/5/32-2024/6/1": [None, None],
        "unknown": [None, None],
    }
    assert evaluate(
        lambda text: F.array(*times.parse_date_range(text)), ["string"], cases
    ) == list(cases.values())


def test_first_date_uses_first_match_even_if_invalid(evaluate):
    texts = ["第3期 2023/6/123ごろ", "2023-6/1", "2024/2/30 or 2024/3/1", "none"]
    assert evaluate(times.first_date, ["string"], texts) == [
        date(2023, 6, 12),
        date(2023, 6, 1),
        None,
        None,
    ]


def test_fiscal_year_starts_in_april(evaluate):
    days = [date(2023, 3, 31), date(2023, 4, 1), date(2025, 4, 1)]
    assert evaluate(times.fiscal_year, ["date"], days) == [2022, 2023, 2025]
    assert evaluate(
        lambda day: times.fiscal_year(day, range(2023, 2025)), ["date"], days
    ) == [None, 2023, None]


def test_elapsed_days_rounds_down_and_ignores_dst(evaluate):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 30)),
        (datetime(2024, 1, 2, 1), datetime(2024, 1, 1, 23)),
    ]
    assert evaluate(times.elapsed_days, ["timestamp_ntz"] * 2, intervals) == [0, 1, -1]


def test_leading_digit_supports_unicode_digits(evaluate):
    cases = {
        "4 yes": 4,
        "４": 4,
        "٣": 3,
        "𝟗": 9,
        "10 x": 1,
        "0": 0,
        " 3": None,
        "②": None,
        "": None,
        None: None,
    }
    assert evaluate(numbers.leading_digit, ["string"], cases) == list(cases.values())
    assert all(int(digit) == i % 10 for i, digit in enumerate(numbers.decimal_digits()))


def test_round_to_multiple_rounds_half_to_even(evaluate):
    values = [12.5, 17.5, 13.0, -2.5, -7.5, None]
    assert evaluate(lambda x: numbers.round_to_multiple(x, 5), ["double"], values) == [
        10,
        20,
        15,
        0,
        -10,
        None,
    ]


def test_softmax_and_log_loss_are_stable_for_extreme_logits(evaluate):
    logits = [(800.0, 800.0), (800.0, -800.0), (-800.0, 800.0)]
    assert evaluate(numbers.softmax_probability, ["float"] * 2, logits) == [
        0.5,
        0.0,
        1.0,
    ]
    losses = evaluate(
        numbers.log_loss, ["double", "int"], [(0.0, 1), (900.0, 0), (900.0, 1)]
    )
    assert losses == pytest.approx([math.log(2), 900.0, 0.0])


def test_cosine_similarity_is_zero_for_zero_vector(evaluate):
    vectors = [
        ([1.0, 0.0], [2.0, 0.0]),
        ([1.0, 1.0], [-3.0, -3.0]),
        ([0.0, 0.0], [1.0, 2.0]),
        (None, [1.0, 2.0]),
    ]
    assert evaluate(cosine_similarity, ["array<double>"] * 2, vectors) == pytest.approx(
        [1.0, -1.0, 0.0, None]
    )


def test_distinct_substrings_does_not_split_code_points(evaluate):
    assert evaluate(
        lambda text: distinct_substrings(text, [2]), ["string"], ["🌱x\n🌱x"]
    ) == [["🌱x", "x\n", "\n🌱"]]


def test_fill_template_renders_nulls_as_empty_strings(evaluate):
    rows = [("a", 2), (None, 3), ("{}", None)]
    assert evaluate(
        lambda *values: fill_template("{}({})", *values), ["string", "int"], rows
    ) == [
        "a(2)",
        "(3)",
        "{}()",
    ]
