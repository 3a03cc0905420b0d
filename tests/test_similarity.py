from __future__ import annotations

import shutil

import numpy as np
import pytest

from talentloom.operators.similarity import (
    AffinityScorer,
    embed_distinct,
    make_model_encoder,
    make_static_encoder,
    subword_encoder,
)
from talentloom.plans import affinity_sql
from talentloom.plans.affinity import (
    embed_texts,
    embed_texts_by_subwords,
    subword_affinity,
)
from talentloom.plans.tables import StaffTables, get_block_store
from talentloom.runtime import create_local_df
from tests.support import assert_matches_sql, gram_counts


def test_affinity_matches_hand_computed_values_and_is_null_without_history(spark):
    tokens_df = create_local_df(
        spark,
        [("x", [1.0, 0.0]), ("y", [0.0, 1.0])],
        "token string, vector array<float>",
    )
    pairs_df = create_local_df(spark, [("a", "x"), ("b", "x")], "e string, c string")
    events_df = create_local_df(
        spark,
        [("a", "x1"), ("a", "x1"), ("a", "y1"), ("b", None)],
        "e string, text string",
    )
    affinity_df = AffinityScorer(
        pairs_df, "e", "c", make_static_encoder(tokens_df)
    ).history_affinity({"": events_df.distinct()})
    assert sorted(map(tuple, affinity_df.collect())) == [
        ("a", "x", 0.5, 1.0, 0.0),
        ("b", "x", None, None, None),
    ]


def test_affinity_is_unchanged_when_categories_exceed_max_shared(
    spark, odd_dir, many_tasks
):
    tables = StaffTables(spark, odd_dir)
    scorer = AffinityScorer(
        tables.pairs(), "employee_id", "category", tables.encoder(), max_shared=1
    )
    text_columns = {"category_": "program_category", "name_": "program_name"}
    programs_df = tables["hr_programs"]
    affinity_df = scorer.history_affinity(
        {
            prefix: programs_df.selectExpr(
                "employee_id", f"{column} AS text"
            ).distinct()
            for prefix, column in text_columns.items()
        }
    )
    assert_matches_sql(affinity_df, affinity_sql.HR_AFFINITY, odd_dir)


def test_custom_model_can_be_used_as_encoder(spark):
    encoder = make_model_encoder(
        lambda: lambda texts: np.array(
            [[len(text), text.count("a")] for text in texts], float
        )
    )
    texts_df = create_local_df(spark, [("aab",), ("aab",), ("c",), (None,)], "t string")
    assert dict(embed_distinct(texts_df, "t", encoder).collect()) == {
        "aab": [3.0, 2.0],
        "c": [1.0, 0.0],
    }


def test_static_encoder_rejects_empty_vocabulary(spark):
    with pytest.raises(ValueError, match="no tokens"):
        make_static_encoder(
            create_local_df(spark, [], "token string, vector array<float>")
        )


@pytest.mark.parametrize("max_shared", [32, 1])
def test_subword_affinity_matches_hand_computed_values(spark, max_shared):
    pairs_df = create_local_df(
        spark, [("a", "xy"), ("a", ""), ("b", "xy")], "e string, c string"
    )
    events_df = create_local_df(
        spark,
        [("a", "xy"), ("a", "xx"), ("a", "XY\n"), ("b", None)],
        "e string, text string",
    )
    affinity_df = AffinityScorer(
        pairs_df, "e", "c", subword_encoder, max_shared
    ).history_affinity({"": events_df})
    # The n-gram counts are {x: 1, y: 1, xy: 1} for "xy" and {x: 2, xx: 1} for "xx".
    mean = pytest.approx((1 + 2 / np.sqrt(3 * 5) + 0) / 3)
    expected = [
        ("a", "", 0, 0, 0),
        ("a", "xy", mean, pytest.approx(1), 0),
        ("b", "xy", None, None, None),
    ]
    assert sorted(map(tuple, affinity_df.collect())) == expected


def test_subword_affinity_writes_one_feature_block_without_token_vectors(
    spark, odd_dir, store, tmp_path
):
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns("token_vectors*")
    )
    n_rows = subword_affinity(spark, str(data_dir), store.folder).count()
    block_df = get_block_store(store).load("subword_affinity")
    assert (6 * block_df.count(), len(block_df.columns)) == (n_rows, 2 + 18)


def test_hashed_subwords_approximate_exact_cosines_including_out_of_vocabulary_texts(
    spark, odd_dir
):
    vectors = dict(embed_texts_by_subwords(spark, odd_dir).collect())
    oov_texts = {
        row.text for row in embed_texts(spark, odd_dir).filter("n_tokens = 0").collect()
    }
    assert vectors.pop("") == [0] * 256 and len(oov_texts & vectors.keys()) > 5
    ngram_counts = list(map(gram_counts, vectors))
    exact = np.array(
        [
            [counts[ngram] for ngram in set().union(*ngram_counts)]
            for counts in ngram_counts
        ],
        float,
    )
    exact = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hashed = np.array(list(vectors.values()))
    assert np.linalg.norm(hashed, axis=1) == pytest.approx(1)
    assert np.sqrt(np.mean((hashed @ hashed.T - exact @ exact.T) ** 2)) < 1.2 / np.sqrt(
        256
    )
