from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from talentloom.llm import arrays
from talentloom.llm.compact_windows import compact_windows, has_min_overlap_depth
from tests.llm.corpora import shingle_set

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAb é\n\t.\x00", "long" * 5]), max_size=20).map(
        "".join
    ),
    min_size=1,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_map_one_to_one(texts):
    words = arrays.Words.of(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    actual = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingle_counts_match_reference(texts, width):
    words = arrays.Words.of(pa.array(texts))
    _, offsets = arrays.sorted_unique_per_row(
        *arrays.shingles(words.hashes(), words.bounds, width)
    )
    assert np.diff(offsets).tolist() == [
        len(shingle_set(text.encode().split(), width)) for text in texts
    ]


def test_rebatch_by_key_keeps_equal_keys_in_one_batch():
    keys = pa.record_batch({"key": np.repeat(np.arange(6), [1, 9, 2, 1, 14, 3])})
    batches = [keys[start : start + 4] for start in range(0, 30, 4)]
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, ["key"], 1)
    ]
    assert sum(rebatched, []) == keys["key"].to_pylist() and len(rebatched) > 2
    assert all(left[-1] != right[0] for left, right in pairwise(rebatched))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_passage_maps_to_one_window_with_its_min_hash(rows, width):
    hashes = arrays.mix64(np.array(sum(rows, []), np.uint64))
    offsets = arrays.sizes_to_offsets([len(row) for row in rows])
    left, centre, right = compact_windows(hashes, offsets, width)
    for row_start, row_end in pairwise(offsets):
        for start in range(row_start, row_end):
            for stop in range(start + width, row_end + 1):
                (window,) = np.flatnonzero(
                    (left <= start)
                    & (start <= centre)
                    & (centre < stop)
                    & (stop <= right)
                )
                assert hashes[centre[window]] == hashes[start:stop].min()


def test_window_count_is_bounded_for_distinct_and_repeated_tokens():
    for hashes in (
        arrays.mix64(np.arange(50_000, dtype=np.uint64)),
        np.ones(50_000, np.uint64),
    ):
        assert (
            compact_windows(hashes, np.array([0, 50_000]), 49).shape[1]
            < 2.2 * 50_000 / 50
        )


def test_interval_join_keeps_intervals_with_min_overlap_depth():
    starts, ends = np.array([[0, 4], [3, 6], [4, 9], [7, 8], [20, 30], [25, 26]]).T
    assert has_min_overlap_depth(starts, ends, 3).tolist() == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
