from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import regex

from talentloom.llm import queries
from talentloom.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    sgd_step,
    identify_languages,
    find_threshold_for_precision,
    spelled_out,
    subword_buckets,
    train_language_model,
)
from tests.llm.corpora import make_partitioned_df, make_edge_case_rows, drop_null_ids
from tests.support import collect_records, get_sample_dir, read_table_records

SCHEMA = "doc_id long, text string, lang string"
TRAINING = LanguageTrainingConfig(min_steps=300)

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "ka": "ka lo mi nu pe ra si to".split(),
    "ko": "ka lo mi nu pe ra düs bré".split(),
    "ру": "ка ло ми ну пе ра".split(),
}


def make_text(language: str, seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ).capitalize()


def make_labelled_rows(count=600):
    """Generate class-imbalanced training rows, with two thirds of the documents in one language."""
    languages = ["ka", "ka", "ko", "ka", "ka", "ру"]
    return [
        (doc_id, make_text(languages[doc_id % 6], doc_id, 400), languages[doc_id % 6])
        for doc_id in range(count)
    ]


def make_random_model(n_languages: int) -> LanguageModel:
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(256, 4))
    embeddings[0] = 0
    return LanguageModel(
        np.array(list("abcdefgh"[:n_languages])),
        embeddings,
        rng.normal(size=(4, n_languages)),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_partitioned_df(spark, make_labelled_rows(), SCHEMA), TRAINING
    )


@pytest.mark.parametrize("n_languages", [2, 8])
def test_logits_equal_mean_subword_embedding_times_output_layer(n_languages):
    model = make_random_model(n_languages)
    texts = [
        "A",
        "Über-all, 42 mal!",
        "नमस्ते x",
        make_text("ka", 0, 15_000) + " конец",
        "ab",
    ]
    logits, counts = model.logits(*spelled_out(pa.array(texts))[:2])
    for text, text_logits, count in zip(texts, logits, counts, strict=True):
        padded_words = [
            f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        ]
        subwords = [
            word[start : start + n]
            for word in padded_words
            for n in range(1, 5)
            for start in range(len(word) - n + 1)
        ]
        bucket_by_subword = {
            s: subword_buckets(np.array(list(map(ord, s)), np.uint32), 1, 8)[
                len(s) - 1, 0
            ]
            for s in set(subwords)
        }
        buckets = [bucket_by_subword[subword] for subword in subwords if subword != " "]
        assert count == len(buckets)
        assert text_logits == pytest.approx(
            model.embeddings[buckets].mean(axis=0) @ model.output
        )


def test_sgd_step_matches_numerical_gradient():
    model = make_random_model(8)
    labels = np.array([1, 5])
    characters, offsets, _ = spelled_out(pa.array(["kalo mi", "nupe kalo"]))

    def compute_loss(**layers) -> float:
        modified_model = replace(model, **layers)
        return -np.log(
            modified_model.probabilities(*modified_model.logits(characters, offsets))[
                [0, 1], labels
            ]
        ).sum()

    updated_model = replace(
        model, embeddings=model.embeddings.copy(), output=model.output.copy()
    )
    sgd_step(updated_model, characters, offsets, labels, 1.0)
    active_bucket = subword_buckets(characters, 2, 8)[0, 1]
    for layer, index, scale in [
        ("embeddings", (active_bucket, 2), 1),
        ("output", (3, 5), len(labels)),
    ]:
        perturbed = getattr(model, layer).copy()
        perturbed[index] += 1e-6
        step = (getattr(model, layer) - getattr(updated_model, layer))[index]
        assert step * scale == pytest.approx(
            (compute_loss(**{layer: perturbed}) - compute_loss()) / 1e-6, rel=1e-3
        )


def test_scores_are_calibrated_and_accepted_predictions_have_high_precision(
    spark, model
):
    languages = ["ka", "ka", "ko", "ka", "ka", "ру"] * 500
    rows = [
        (n, make_text(lang, 10_000 + n, [1, 2, 4, 20, 80][n % 5]), None)
        for n, lang in enumerate(languages)
    ]
    predictions = sorted(
        collect_records(
            identify_languages(make_partitioned_df(spark, rows, SCHEMA), model)
        ),
        key=lambda row: row["doc_id"],
    )
    is_correct = np.array(
        [
            row["lang_pred"] == language
            for row, language in zip(predictions, languages, strict=True)
        ]
    )
    scores = np.array([row["score"] for row in predictions])
    is_accepted = np.array([r["reliable_lang"] != "und" for r in predictions])
    assert is_correct[4::5].all() and is_accepted[4::5].all()
    assert not is_correct[::5].all()
    assert abs(scores[::5].mean() - is_correct[::5].mean()) < 0.06
    assert is_correct[is_accepted].mean() > 0.98 > 0.9 > is_correct[~is_accepted].mean()


def test_finds_lowest_threshold_meeting_target_precision():
    scores = np.array([0.99, 0.9, 0.9, 0.8, 0.7, 0.6])
    is_correct = np.array([1, 1, 0, 1, 0, 0], bool)
    assert [
        find_threshold_for_precision(scores, is_correct, precision)
        for precision in (1, 0.75, 0.5)
    ] == [0.99, 0.8, 0.6]
    assert find_threshold_for_precision(scores, ~is_correct, 0.9) == np.inf


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rows = [*make_edge_case_rows(), (1, "123 !?"), (2, "\u0301"), (3, "日本語 の 文章")]
    rows.append((4, make_text("ka", 1, 20_000) + " " + make_text("ру", 1, 60_000)))
    predictions = collect_records(
        identify_languages(make_partitioned_df(spark, rows), model)
    )
    assert sorted(row["doc_id"] for row in predictions) == sorted(
        doc_id for doc_id, _ in drop_null_ids(rows)
    )
    by_id = {row["doc_id"]: row for row in predictions}
    for doc_id, text in drop_null_ids(rows):
        row, has_letter = by_id[doc_id], any(map(str.isalpha, text or ""))
        assert (
            (row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1)
            if has_letter
            else row["score"] == 0
        )
        assert has_letter or row["lang_pred"] == row["reliable_lang"] == "und"
    assert (by_id[3]["reliable_lang"], by_id[4]["reliable_lang"]) == ("und", "ру")
    assert identify_languages(make_partitioned_df(spark, []), model).isEmpty()


def test_training_ignores_partitioning_duplicates_and_unlabelled_rows_and_model_reloads(
    spark, model, tmp_path
):
    rows = [
        *reversed(make_labelled_rows()),
        *make_labelled_rows(50),
        (900, "Unlabelled", None),
        (None, "No id", "ka"),
    ]
    train_language_model(
        make_partitioned_df(spark, rows, SCHEMA).repartition(7), TRAINING
    ).save(spark, str(tmp_path / "model.npz"))
    reloaded_model = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    assert (
        np.array_equal(reloaded_model.embeddings, model.embeddings)
        and reloaded_model.threshold == model.threshold
    )


def test_small_training_sample_includes_rarest_language(spark):
    rows = [
        *(row for row in make_labelled_rows() if row[2] != "ру"),
        (999, make_text("ру", 0, 50), "ру"),
        (998, None, "xx"),
    ]
    sampled_model = train_language_model(
        make_partitioned_df(spark, rows, SCHEMA), replace(TRAINING, max_rows=12)
    )
    assert sampled_model.languages.tolist() == list(SYLLABLES)
    assert sampled_model.predict(pa.array([make_text("ру", 1, 20)]))[0] == ["ру"]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "Text", None), (2, "42", "ka")]],
    ids=["empty", "nothing to learn"],
)
def test_predicts_undetermined_without_training_examples(spark, rows):
    empty_model = train_language_model(make_partitioned_df(spark, rows, SCHEMA))
    assert identify_languages(
        make_partitioned_df(spark, [(1, "Text")]), empty_model
    ).first() == (1, "und", 0, "und")


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_records(data_dir, "documents")
    }
    predictions = collect_records(queries.language_id(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
