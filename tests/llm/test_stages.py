from __future__ import annotations

from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

import corpus_pipeline
from talentloom.llm import stages
from talentloom.llm.fuzzy_lines import find_duplicate_lines
from talentloom.runtime import create_local_df, get_shared_dir
from tests.llm.corpora import (
    make_partitioned_df,
    make_corrupted_text,
    make_edge_case_rows,
    make_prose,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows, benchmark_text):
    make_partitioned_df(spark, rows, DOCS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean = {doc_id: make_prose(doc_id, 40 + doc_id) for doc_id in range(160)}
    corrupted = {200 + index: make_corrupted_text(index, 60) for index in range(40)}
    duplicates = {300: clean[5], 301: clean[150] + " One more."}
    contaminated = {400: f"{make_prose('own', 45)} {make_prose('question', 18)}"}
    edge_cases = make_edge_case_rows()
    rows = [
        *(clean | corrupted | duplicates | contaminated).items(),
        *edge_cases[:3],
        *edge_cases[-3:],
    ]
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    docs = write_tables(spark, tmp_path, rows, make_prose("question", 18))

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    ids = [sorted(row.doc_id for row in rows) for rows in stage_outputs]
    assert ids[:3] == [
        [*clean, *duplicates, *contaminated, 9099, 9099],
        [*clean, *contaminated, 9099],
        [*clean, 9099],
    ]
    assert ids[4] == ids[3] and set(stage_outputs[3]) < set(stage_outputs[2])
    word_counts = Counter(
        row.source for row in stage_outputs[3] for _ in row.text.split()
    )
    assert [
        round(6 * word_counts[source] / word_counts.total(), 1)
        for source in ("a", "b", None)
    ] == [1, 2, 3]


def test_every_token_stream_prefix_matches_target_mix(spark, tmp_path, many_tasks):
    rows = [
        (doc_id, make_prose(doc_id, 200), "a" if doc_id < 600 else "bc"[doc_id >= 800])
        for doc_id in range(1000)
    ]
    write_tables(spark, tmp_path, rows, "a question")
    output_df = stages.run_stages(spark, corpus_pipeline.STAGES[3:], str(tmp_path))
    stream = [row.doc_id for row in output_df.sort("start").collect()]
    assert (
        len(stream) == 1000
        and sum(first == second for first, second in pairwise(stream)) < 3
    )
    word_counts = Counter()
    for doc_id in stream:
        word_counts[rows[doc_id][2]] += 200
        assert all(
            abs(word_counts[name] - word_counts.total() * weight / 6) < 2.5 * 2048
            for weight, name in enumerate("abc", 1)
        )


def test_rejects_duplicate_id_with_conflicting_texts(spark, tmp_path):
    docs = write_tables(
        spark,
        tmp_path,
        [(1, make_prose(1, 50), "a"), (1, make_prose(2, 50), "a")],
        "a question",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        with pytest.raises(ValueError, match="share the doc_id 1"):
            stage(spark, docs, str(tmp_path))
    with pytest.raises(ValueError, match="share the doc_id 1"):
        find_duplicate_lines(docs)


def test_pipeline_handles_empty_corpus_and_cleans_up_scratch_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], "a question")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))
