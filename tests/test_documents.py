from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer
from talentloom.operators.tokens import tokenize_documents
from talentloom.plans import documents_sql
from talentloom.runtime import create_local_df
from tests.made_up import write_tables
from tests.support import run_sql, read_table_records


def expected_examples(data_dir: str) -> dict:
    texts = {
        row["employee_id"]: row["text"]
        for row in run_sql(documents_sql.EMPLOYEE_DOCUMENTS, data_dir).to_pylist()
    }
    return {
        (row["employee_id"], row["category"]): (
            f"{row['category']}\n{texts[row['employee_id']]}",
            row.get("target", -1),
        )
        for row in read_table_records(data_dir, "train_pairs")
        + read_table_records(data_dir, "test_pairs")
    }


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_tokens", [False, True])
def test_token_ids_match_tokenizer_with_whitespace_around_newlines(
    spark, vocabulary, special_tokens
):
    rng = random.Random(2)
    alphabet = [
        "\n",
        "\n",
        "\n",
        " ",
        "\r",
        "\t",
        "　",
        "\x85",
        "\x1c",
        "᠎",
        "a",
        "'s",
        "7",
        "回",
        "-",
        "🌱",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1500)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.enable_truncation(64)
    df = create_local_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    for row in tokenize_documents(df, "text", path, 64, special_tokens).collect():
        assert (
            row.input_ids
            == tokenizer.encode(row.text, add_special_tokens=special_tokens).ids
        )
