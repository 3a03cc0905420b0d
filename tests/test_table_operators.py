from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest

from talentloom.operators.aggregates import with_answer_sentiment
from talentloom.operators.cleaning import sanitize_columns
from talentloom.operators.ensemble import average_fold_scores, blend
from talentloom.operators.labels import (
    Vocabulary,
    label_counts,
    one_hot_encode,
    pivot_label_counts,
)
from talentloom.operators.relational import (
    KeyedFeatures,
    assemble_features,
    cross_join_dimension,
    split_labeled,
)
from talentloom.operators.series import (
    build_lag_snapshot,
    compute_series_features,
    trailing_change,
    compute_trailing_features,
)
from talentloom.runtime import create_local_df
from talentloom.runtime import settings


def index_by_first_column(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_label_count_is_null_for_no_rows_and_zero_for_null_values(spark):
    rows = [("a", "x", 1), ("a", "X", None), ("b", "x", 2), ("c", None, 3)]
    events_df = create_local_df(spark, rows, "entity string, label string, value int")
    vocabulary = Vocabulary.fit({"label": events_df})
    pivoted_df = pivot_label_counts(events_df, "entity", vocabulary, "value")
    assert pivoted_df.columns == ["entity", "label_X", "label_x_2"]
    assert index_by_first_column(pivoted_df) == {
        "a": (0, 1),
        "b": (None, 1),
        "c": (None, None),
    }
    assert index_by_first_column(
        events_df.groupBy("entity").agg(*label_counts(vocabulary, "value"))
    ) == index_by_first_column(pivoted_df)


def test_too_many_labels_raises_instead_of_truncating(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "5"}), pytest.raises(
        ValueError, match="More than 5 labels"
    ):
        Vocabulary.fit({"id": spark.range(6)})


def test_one_hot_encode_drops_first_level_and_ignores_unseen_levels(spark):
    vocabulary = Vocabulary.fit(
        {"t": create_local_df(spark, [("b",), ("a",), ("it's",)], "t string")}
    )
    encoded_df = one_hot_encode(
        create_local_df(spark, [("a",), ("it's",), ("new",), (None,)], "t string"),
        vocabulary,
    )
    assert encoded_df.columns == ["t", "t_b", "t_it_s"]
    assert index_by_first_column(encoded_df) == {
        "a": (0, 0),
        "it's": (0, 1),
        "new": (0, 0),
        None: (0, 0),
    }


def test_sanitized_column_names_are_unique(spark):
    assert sanitize_columns(spark.sql("SELECT 1 AS `率%`, 2 AS `率.`")).columns == [
        "率_",
        "率__2",
    ]


@pytest.mark.parametrize(
    ("answers_only", "expected"),
    [
        (False, [(3, 1, 3 / 6), (1, 3, 1 / 6), (0, 1, 0)]),
        (True, [(3, 1, 0.75), (1, 2, 0.25), (0, 0, 0)]),
    ],
)
def test_answer_sentiment(spark, answers_only, expected):
    answers_df = create_local_df(
        spark,
        [(5, 4, 4, 1), (5, 3, 2, 1), (3, None, 3, 3)],
        "a int, b int, c int, d int",
    )
    assert [
        row[4:]
        for row in with_answer_sentiment(
            answers_df, answers_df.columns, answers_only=answers_only
        ).collect()
    ] == expected


def test_assemble_features_preserves_spine_rows_and_resolves_name_collisions(
    spark, many_tasks
):
    spine_df = create_local_df(
        spark,
        [("a", "x", 1), ("b", "x", None), ("c", "y", 0)],
        "e string, c string, target int",
    )
    feature_groups = [
        KeyedFeatures(
            create_local_df(
                spark, [("a", 1), ("b", None), ("z", 9)], "e string, n int"
            ),
            ("e",),
        ),
        KeyedFeatures(create_local_df(spark, [("x", 2)], "c string, N int"), ("c",)),
        KeyedFeatures(
            create_local_df(spark, [("a", 3)], "e string, n int"), ("e",), "hr_"
        ),
    ]
    features_df = assemble_features(spine_df, feature_groups, {("e",): "known"})
    assert features_df.columns == ["e", "c", "target", "n", "N_2", "hr_n", "known"]
    assert index_by_first_column(features_df.drop("c", "target")) == {
        "a": (1, 2, 3, 2),
        "b": (None, 2, None, 1),
        "c": (None, None, None, 0),
    }
    assert [split_df.count() for split_df in split_labeled(features_df, "target")] == [
        2,
        1,
    ]


@pytest.mark.parametrize("max_inline", [1000, 1])
def test_cross_join_dimension_below_and_above_inline_limit(spark, max_inline):
    dim_rows = [
        ('"x"\n', datetime(2023, 3, 12, 2, 30, 0, 123456)),
        (None, None),
        ("y", datetime(2020, 1, 1)),
    ]
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "id int")
    joined_df = cross_join_dimension(
        df,
        create_local_df(spark, dim_rows, "name string, time timestamp_ntz"),
        max_inline,
    )
    expected = [
        (row_id, *dim_row) for row_id, dim_row in product([1, 1, 2, None], dim_rows)
    ]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_fold_means_and_weighted_blends(spark):
    scores_df = create_local_df(
        spark, [("a", 0.25), ("a", 0.75), ("b", 1.0)], "key string, prediction double"
    )
    assert index_by_first_column(average_fold_scores(scores_df, ["key"])) == {
        "a": (0.5,),
        "b": (1.0,),
    }
    runs_df = create_local_df(spark, [(0.0, 1.0), (0.5, None)], "x double, y double")
    assert [row[0] for row in runs_df.select(blend(["x", "y"], [3, 1])).collect()] == [
        0.25,
        None,
    ]


@pytest.fixture
def months(spark):
    hours = {
        "A": [5, 10, 20, 45],
        "B": [50, 10, None, 40],
        "C": [None, None, None, 8],
        "D": [30, None, None, None],
    }
    rows = [
        (entity, date(2024, month, 1), float(value))
        for entity, values in hours.items()
        for month, value in enumerate(values, start=1)
        if value is not None
    ]
    return create_local_df(
        spark, [*rows, rows[0], rows[3]], "e string, month date, hours double"
    )


def test_series_features_match_hand_computed_values(months):
    features_df = compute_series_features(
        months, "e", "month", "hours", windows=[3, 6], short_windows=[3]
    )
    feature_cols = [
        "mean_3",
        "std_3",
        "missing_3",
        "change_3",
        "slope_3",
        "ewm_3",
        "over_3",
        "under_3",
        "spikes",
        "direction_6",
    ]
    assert index_by_first_column(features_df.select("e", *feature_cols)) == {
        "A": pytest.approx((25, 18.027756, 0, 35, -17.5, 17.857143, 1, 0, 0, 1)),
        "B": pytest.approx((25, 21.213203, 1, 30, -15, 16, 1, 0, 1, -1)),
        "C": pytest.approx((8, None, 2, None, 0, 8, 0, 0, 0, 0)),
        "D": (None, None, 3, None, None, None, 0, 0, 0, 0),
    }


def test_slope_and_ewm_in_chronological_order(months):
    features_df = compute_series_features(
        months, "e", "month", "hours", windows=[3], short_windows=[], chronological=True
    )
    assert index_by_first_column(features_df.select("e", "slope_3", "ewm_3"))[
        "A"
    ] == pytest.approx((17.5, (180 + 40 + 10) / 7))


def test_trailing_change_with_ratio(months):
    changes_df = compute_trailing_features(
        build_lag_snapshot(months, "e", "month", "hours", 3),
        "e",
        trailing_change(3, with_ratio=True),
    )
    assert index_by_first_column(changes_df) == {
        "A": (35, 4.5),
        "B": (30, 4),
        "C": (None, None),
        "D": (None, None),
    }
