"""Text classifiers that score pairs from the employee's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.numbers import softmax_probability
from talentloom.functions.vectors import bind_once
from talentloom.models.encoding import TextEncoding
from talentloom.models.pretrained import predict_logits
from talentloom.models.runs import RunRegistry
from talentloom.models.training import (
    FoldedData,
    Learner,
    choose_num_partitions,
    make_linear_text_learner,
)
from talentloom.operators.ensemble import average_fold_scores
from talentloom.operators.folds import group_kfold
from talentloom.operators.metrics import auc_and_accuracy
from talentloom.operators.tokens import tokenize_documents
from talentloom.plans.delivery import INTEREST_TASK, combine_predictions
from talentloom.plans.documents import (
    MAX_TOKENS,
    TEXT_FOLDS,
    UNLABELLED,
    default_tokenizer,
    folded_pairs,
    history_documents,
    pair_texts,
)
from talentloom.plans.scores import write_submission
from talentloom.plans.tables import StaffTables
from talentloom.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    repartition_for_parallelism,
)
from talentloom.sources import files
from talentloom.sources.csv import read_csv_typed, write_csv, write_csv_ordered
from talentloom.sources.staff import (
    CATEGORY,
    EMPLOYEE,
    PAIR,
    SOURCE_COLUMNS,
    TARGET,
    get_declared_schema,
)
from talentloom.sources.store import TableStore

PROMPT_FILES = {"train_pairs": "train_prompts.csv", "test_pairs": "test_prompts.csv"}
PROMPT_FOLDS = range(1, 6)
PROMPT_SEED = 2025


def encode_pair_texts(
    tables: StaffTables, encoding: TextEncoding
) -> tuple[FoldedData, DataFrame]:
    """Encode the pair texts and return the training data with its folds, and the test pairs.

    A pair's text is its category followed by the employee's history, which is tokenized once per employee. Pairs are
    partitioned by employee before encoding, so each history is shuffled once and feature vectors are never shuffled.
    """

    def tokenize_histories() -> DataFrame:
        categories_df = tables.pairs().select(CATEGORY).distinct()
        max_category_len = (
            categories_df.agg(F.max(F.size(encoding.words(F.col(CATEGORY))))).first()[0]
            or 0
        )

        # Duplicate words only affect the truncation point, so drop them when the text fits the token limit.
        def deduplicate_if_fits(words: Column) -> Column:
            return F.when(
                F.size(words) + max_category_len <= encoding.max_tokens,
                F.array_distinct(words),
            ).otherwise(words)

        history_col = bind_once(
            encoding.words(F.col("text")), deduplicate_if_fits
        ).alias("history")
        return materialize(history_documents(tables).select(EMPLOYEE, history_col))

    history_df, pairs_df = run_concurrently(
        tables.spark, tokenize_histories, lambda: materialize(folded_pairs(tables))
    )
    train_df = pairs_df.filter(F.col("labels") != UNLABELLED).select(
        *PAIR, F.col("labels").alias(TARGET), "fold"
    )
    test_df = pairs_df.filter(F.col("labels") == UNLABELLED).select(*PAIR)
    n_rows = train_df.count()

    def encode(df: DataFrame, n_rows: int) -> DataFrame:
        num_partitions = choose_num_partitions(
            tables.spark, n_rows * encoding.values_per_row
        )
        partitioned_df = df.repartition(num_partitions, EMPLOYEE).sortWithinPartitions(
            *PAIR
        )
        texts_df = partitioned_df.join(
            history_df.repartition(num_partitions, EMPLOYEE).hint("merge"), EMPLOYEE
        )
        return encoding.apply(
            texts_df.withColumn("text", F.col(CATEGORY)),
            df.columns,
            continued_by="history",
        )

    data = FoldedData(
        checkpoint(encode(train_df, n_rows)),
        INTEREST_TASK,
        encoding,
        range(TEXT_FOLDS),
        n_rows=n_rows,
    )
    return data, encode(test_df, test_df.count())


def text_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "text",
    learner: Learner | None = None,
) -> DataFrame:
    """Cross-validate a classifier on the pair texts and return out-of-fold scores and fold-averaged test scores.

    The run writes the CSV outputs ``out_of_fold_csv``, ``test_folds_csv`` and ``submission``. The first and
    last are sorted by employee and category.
    """
    run = RunRegistry(TableStore.at(spark, output_dir))[run_name]
    data, test_df = encode_pair_texts(
        StaffTables(spark, data_dir), TextEncoding(max_tokens=MAX_TOKENS)
    )
    predictions = run.cross_validate(
        data, test_df, learner or make_linear_text_learner()
    )

    oof_df, test_scores_df = predictions
    fold_scores_df = test_scores_df.select(
        *PAIR, F.posexplode("fold_predictions").alias("fold", "prediction")
    )
    run_concurrently(
        spark,
        lambda: write_csv_ordered(
            oof_df, run.tables.folder, "out_of_fold_csv", PAIR, oof_df.columns
        ),
        lambda: write_csv(fold_scores_df, run.tables.folder, "test_folds_csv"),
        lambda: write_submission(
            run.tables, "submission", test_scores_df, "prediction", order=PAIR
        ),
    )
    return combine_predictions(predictions)


def export_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write both pair tables as CSV with each pair's text in a ``prompt`` column, and return the output directory."""
    prompt_dir = TableStore.at(spark, output_dir).folder
    prompts_df = materialize(
        pair_texts(StaffTables(spark, data_dir))
    ).withColumnRenamed("text", "prompt")

    def export_split(split: str) -> str:
        table = f"{split}_pairs"
        split_df = prompts_df.filter(F.col("split") == split).select(
            *SOURCE_COLUMNS[table], "prompt"
        )
        return write_csv(split_df, prompt_dir, PROMPT_FILES[table])

    run_concurrently(spark, lambda: export_split("train"), lambda: export_split("test"))
    return prompt_dir


def train_on_prompt_files(
    spark: SparkSession,
    prompt_dir: str,
    output_dir: str | None = None,
    run_name: str = "prompts",
    learner: Learner | None = None,
) -> DataFrame:
    """Cross-validate a text classifier using only the ``PROMPT_FILES``, with five random folds grouped by employee.

    The run records AUC and accuracy per fold. Its CSV outputs are ``out_of_fold_csv`` and, in test input
    order, ``test_scores_csv`` (with IDs) and ``submission`` (without IDs).
    """
    run = RunRegistry(TableStore.at(spark, output_dir))[run_name]
    train_df, test_df = (
        read_csv_typed(
            spark,
            files.child_path(prompt_dir, name),
            f"{get_declared_schema(table)}, prompt string",
        )
        for table, name in PROMPT_FILES.items()
    )
    folds_df = group_kfold(
        materialize(train_df), EMPLOYEE, len(PROMPT_FOLDS), PROMPT_SEED
    )
    renumbered_df = folds_df.withColumn("fold", F.col("fold") + PROMPT_FOLDS.start)
    data = FoldedData.encode(
        renumbered_df,
        INTEREST_TASK,
        TextEncoding(("prompt",), MAX_TOKENS),
        PROMPT_FOLDS,
    )
    predictions = run.cross_validate(
        data, test_df, learner or make_linear_text_learner()
    )

    oof_df, scores_df = predictions
    run_concurrently(
        spark,
        lambda: run.tables.write(
            "fold_metrics", auc_and_accuracy(oof_df, "prediction", TARGET, ["fold"])
        ),
        lambda: write_csv(oof_df, run.tables.folder, "out_of_fold_csv"),
        lambda: write_csv_ordered(
            scores_df,
            run.tables.folder,
            "test_scores_csv",
            ["row_no"],
            [*PAIR, "prediction"],
        ),
        lambda: write_submission(run.tables, "submission", scores_df, "prediction"),
    )
    return combine_predictions(predictions)


def prompt_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`export_prompts` followed by :func:`train_on_prompt_files`."""
    prompt_dir = export_prompts(spark, data_dir, output_dir)
    return train_on_prompt_files(spark, prompt_dir, prompt_dir)


def pretrained_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model_files: Sequence[str],
    tokenizer_file: str | None = None,
    output_dir: str | None = None,
    special_tokens: bool = False,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Score every pair's text with fine-tuned ONNX classifiers, one per fold, and return the mean probability.

    Each fold's logits and probability are stored as ``fold_scores``. The CSV output ``submission`` contains
    the test pairs in input order. ``max_tokens`` is the models' context length.
    """
    store = TableStore.at(spark, output_dir)
    texts_df = repartition_for_parallelism(
        pair_texts(StaffTables(spark, data_dir)), PAIR
    )
    tokens_df = tokenize_documents(
        texts_df,
        "text",
        tokenizer_file or default_tokenizer(),
        max_tokens,
        special_tokens,
    )
    keys = [*PAIR, "row_no", TARGET]
    logits_df = predict_logits(tokens_df, keys, model_files)
    probability = softmax_probability(F.col("logit_0"), F.col("logit_1"))
    scores_df = average_fold_scores(
        store.write("fold_scores", logits_df.withColumn("prediction", probability)),
        keys,
    )
    write_submission(
        store, "submission", scores_df.filter("row_no IS NOT NULL"), "prediction"
    )
    return scores_df
