from __future__ import annotations

import random
import re

import pytest

from talentloom.llm import queries, queries_sql
from talentloom.llm.decontamination import measure_contamination, find_contamination
from talentloom.llm.phrase_index import PhraseIndex
from talentloom.runtime import create_local_df
from tests.llm.corpora import (
    make_partitioned_df,
    lower,
    make_edge_case_rows,
    drop_null_ids,
    words,
)
from tests.support import assert_matches_sql

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = words("question", 30)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (10, "Éa b, C"),
    (3, "x"),
    (4, "a a a a a a a a a a a a"),
    (5, "never seen"),
    (6, None),
    (7, "?!"),
    (None, "c a b d"),
]
ROWS = [
    (0, " ".join(words(0, 20) + QUESTION[3:18] + words(1, 5) + QUESTION[20:])),
    (1, " ".join(QUESTION[:9] + ["other"] + QUESTION[10:19])),
    (2, ",\n".join(QUESTION[:10]).replace("a", "A")),
    (3, "ÉA B_c éa b c"),
    (4, "a " * 25),
    *(
        (doc_id, " ".join(random.Random(doc_id).choices("abcd", k=30)))
        for doc_id in range(10, 30)
    ),
    *make_edge_case_rows(),
]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text).decode())


def brute_force_contamination(doc_id, text):
    items_by_ngram = {}
    for item_id, item_text in BENCHMARK:
        for start in range(
            max(len(split(item_text)) - 9, 1) if split(item_text) else 0
        ):
            items_by_ngram.setdefault(
                tuple(split(item_text)[start : start + 10]), set()
            ).add(item_id)
    tokens = split(text)
    matched_positions = set()
    matched_items = set()
    for size in {len(ngram) for ngram in items_by_ngram}:
        for start in range(len(tokens) - size + 1):
            if item_ids := items_by_ngram.get(tuple(tokens[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_items |= item_ids - {None}
    return (
        doc_id,
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_items)),
        bool(matched_positions),
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return PhraseIndex.build(
        make_partitioned_df(spark, ROWS),
        str(tmp_path_factory.mktemp("index") / "postings"),
    )


def test_index_has_one_posting_per_word_plus_end_marker(index):
    assert index.postings.count() == sum(
        len(split(text)) + 1 for _, text in drop_null_ids(ROWS)
    )


def test_contamination_matches_brute_force(spark, index, either_plan):
    result_df = measure_contamination(
        index, make_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert sorted(result_df.collect()) == [
        brute_force_contamination(*row) for row in drop_null_ids(ROWS)
    ]


def test_proximity_search_matches_words_within_slop(spark, index):
    phrases = [
        ["a", "b", "c", "d"],
        ["d", "d"],
        [QUESTION[7], QUESTION[8], QUESTION[10]],
    ]
    expected = [
        (phrase, doc_id, start)
        for doc_id, tokens in (
            (doc_id, split(text)) for doc_id, text in drop_null_ids(ROWS)
        )
        for phrase in phrases
        for start, token in enumerate(tokens)
        if token == phrase[0]
        and all(
            word in tokens[start + i - 1 : start + i + 2]
            for i, word in enumerate(phrase)
            if i
        )
    ]
    result_df = index.search(
        create_local_df(spark, zip(phrases), "words array<string>"), slop=1
    )
    assert (
        sorted(result_df.collect()) == sorted(expected)
        and (phrases[2], 1, 7) in expected
    )


def test_empty_benchmark_or_corpus_has_no_hits(spark):
    assert find_contamination(
        make_partitioned_df(spark, [(1, "a b")]),
        make_partitioned_df(spark, [], BENCHMARK_SCHEMA),
    ).collect() == [(1, 2, 0, [], False)]
    assert find_contamination(
        make_partitioned_df(spark, []),
        make_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        queries_sql.BENCHMARK_HITS,
        sample_dir,
    )
