from __future__ import annotations

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentloom.llm import pfor, token_files
from talentloom.llm.tokenizing import Encoder
from tests.llm.corpora import (
    make_partitioned_df,
    make_corrupted_text,
    make_edge_case_rows,
    make_prose,
    drop_null_ids,
)

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
EDGE_CASE_FRAGMENTS = [
    *"aZs1.,'  \n\t\r\x1c\x85  　éß×日😀́",
    "'ll",
    "'s",
    " the",
    "ing",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def vocabulary(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@HYPOTHESIS_SETTINGS
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, np.where(rng.random(count) < 0.05, 1 << outlier_bits, 1 << typical_bits)
    ).astype(np.uint32)
    for input_values in (values, ~values):
        assert np.array_equal(
            pfor.decode_blocks(*pfor.encode_blocks(input_values, percentile))[:count],
            input_values,
        )


def test_outliers_are_patched_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 60_000
    data, block_offsets = pfor.encode_blocks(values)
    assert block_offsets.tolist() == [0] and len(data) == 7 + 128 * 3 // 8 + 2 * 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(vocabulary(name).read_bytes())
    reference_tokenizer = Tokenizer.from_file(str(vocabulary(name)))

    @HYPOTHESIS_SETTINGS
    @given(EDGE_CASE_TEXTS, st.sampled_from(["", "", "  <|endoftext|>"]))
    def assert_ids_match(texts, suffix):
        texts[0] += suffix
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_token_files_are_ordered_by_doc_id_and_support_random_access(spark, tmp_path):
    rows = [
        (index * 7 % 200 - 50, make_prose(index, index) + make_corrupted_text(index, 9))
        for index in range(200)
    ]
    rows += [*make_edge_case_rows(), (3, "a tie")]
    output_dir = str(tmp_path / "ids")
    reference_tokenizer = Tokenizer.from_file(str(vocabulary()))
    manifest = token_files.write_token_files(
        make_partitioned_df(spark, rows),
        output_dir,
        str(vocabulary()),
        2,
        file_tokens=20_000,
    )
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in drop_null_ids(rows))
    ids = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(sorted_rows, starts, ids)
    ]
    assert sorted(token_files.read_token_files(spark, output_dir).collect()) == expected
    checksums = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4").tobytes())) for row in expected
    ]
    assert sorted(token_files.token_checksums(spark, output_dir).collect()) == checksums

    file_names = sorted(row.file for row in manifest.collect())
    assert len(file_names) > 3
    with pa.OSFile(f"{output_dir}/{file_names[0]}") as file:
        assert (
            token_files.TokenReader(file).read(1000, 1300).tolist()
            == sum(ids[:100], [])[1000:1300]
        )
    with pytest.raises(ValueError):
        token_files.TokenReader(
            pa.BufferReader(Path(output_dir, file_names[0]).read_bytes()[:-1])
        )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert token_files.write_token_files(
        make_partitioned_df(spark, []), str(tmp_path / "ids"), str(vocabulary()), 2
    ).isEmpty()
    assert token_files.token_checksums(spark, str(tmp_path / "ids")).isEmpty()
