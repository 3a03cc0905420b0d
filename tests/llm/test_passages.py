from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from talentloom.llm.alignment import find_similar_ranges
from talentloom.llm.first_holders import FirstOccurrenceSearch
from talentloom.llm.passages import (
    PassageMatchConfig,
    remove_passages,
    find_repeated_passages,
)
from talentloom.runtime import create_local_df
from tests.llm.corpora import (
    make_partitioned_df,
    jaccard,
    lower,
    make_edge_case_rows,
    shingle_set,
    drop_null_ids,
    words,
)


def surround_with_filler(seed, passage):
    prefix = words(("before", seed), 30 + seed % 17)
    suffix = words(("after", seed), 45)
    return " ".join([*prefix, str(seed), *passage, str(seed), *suffix])


def make_corpus_with_duplicates():
    source = words("near", 200)
    near_duplicate = [
        *source[:40],
        "changed",
        *source[41:85],
        *source[86:130],
        "added",
        *source[130:170],
    ]
    texts = {
        doc_id: surround_with_filler(doc_id, words(("short", doc_id // 2), 50))
        for doc_id in range(60)
    }
    texts |= {
        doc_id: surround_with_filler(doc_id, words("everywhere", 80))
        for doc_id in range(100, 200)
    }
    texts |= {
        doc_id: surround_with_filler(doc_id, words("too short", 49))
        for doc_id in range(200, 210)
    }
    texts |= {
        300: surround_with_filler(300, source),
        301: surround_with_filler(301, near_duplicate),
    }
    texts |= {
        310: "\n".join(words("case", 60)),
        311: "  ".join(words("case", 60)).replace("k", "K"),
    }
    texts |= {400 + i: " ".join(words(("whole", i // 2), 50)) for i in range(20)}
    texts |= {
        320: "la " * 400,
        321: "x " + "la " * 60,
        330: " ".join(words("own", 60) * 3),
    }
    return [
        *texts.items(),
        *make_edge_case_rows(),
        (9100, make_edge_case_rows()[7][1][500_000:502_000]),
    ]


def expected_exact_duplicate_bytes(rows, window_size):
    """Return each document's byte offsets covered by ``window_size``-word windows also found under a smaller ID."""
    first_id_by_hash, covered = {}, defaultdict(set)
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"\S+", lower(text)))
        tokens = [match[0] for match in matches]
        for start in range(len(matches) - window_size + 1):
            if (
                first_id_by_hash.setdefault(
                    hash(tuple(tokens[start : start + window_size])), doc_id
                )
                < doc_id
            ):
                covered[doc_id].update(
                    range(
                        matches[start].start(), matches[start + window_size - 1].end()
                    )
                )
    return covered


def covered_bytes(passages):
    covered = defaultdict(set)
    for passage in passages:
        covered[passage.doc_id].update(range(passage.start, passage.end))
    return covered


@pytest.fixture(scope="module")
def planted(spark):
    rows = make_corpus_with_duplicates()
    return (
        dict(drop_null_ids(rows)),
        find_repeated_passages(make_partitioned_df(spark, rows)).collect(),
    )


def test_finds_all_exact_and_near_duplicates_without_false_positives(planted):
    texts, passages = planted
    covered = covered_bytes(passages)
    assert len(covered.pop(301)) > 0.95 * len(
        " ".join(words("near", 200)[:170]).encode()
    )
    assert covered == expected_exact_duplicate_bytes(texts.items(), 50)


def test_each_passage_is_long_and_similar_to_its_earlier_source(planted):
    texts, passages = planted
    for passage in passages:
        passage_tokens = lower(texts[passage.doc_id])[
            passage.start : passage.end
        ].split()
        source_tokens = lower(texts[passage.source_id])[
            passage.source_start : passage.source_end
        ].split()
        assert passage.source_id < passage.doc_id and len(passage_tokens) >= 50
        assert (
            jaccard(shingle_set(passage_tokens, 5), shingle_set(source_tokens, 5))
            == passage.jaccard
            >= 0.8
        )


def test_shared_passage_is_reported_once_per_duplicate_document(planted):
    id_pairs = [
        (row.doc_id, row.source_id) for row in planted[1] if 100 <= row.doc_id < 200
    ]
    assert sorted(id_pairs) == [(doc_id, 100) for doc_id in range(101, 200)]


def test_finds_duplicate_when_all_its_minhashes_first_occur_in_other_documents(spark):
    passage = words("patchwork", 12)
    rows = [(doc_id, f"{word} " * 10) for doc_id, word in enumerate(passage)]
    rows += [(50, " ".join(passage)), (51, "new " + " ".join(passage))]
    (result,) = find_repeated_passages(
        make_partitioned_df(spark, rows), PassageMatchConfig(min_words=10, width=1)
    ).collect()
    n_bytes = len(rows[-2][1].encode())
    assert result == (51, 4, 4 + n_bytes, 50, 0, n_bytes, 1.0)


def replace_words_at(passage, *positions):
    return [
        f"changed{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def make_edited_copies():
    """Return synthetic (source, edited copy) pairs by case name, where each copy is a near duplicate as a whole."""
    base = words("plain", 80)
    with_repeat = [*base[:35], *base[5:10], *base[40:]]
    return {
        "changed word": (base[:60], replace_words_at(base[:60], 30)),
        "recurring phrase": (with_repeat, replace_words_at(with_repeat, 45)),
        "phrase recurs in the copy only": (
            replace_words_at(with_repeat, 37),
            with_repeat,
        ),
        "swapped halves": (base, [*base[40:], *base[:40]]),
        "long insertion": (
            long_base := words("long", 96),
            [*long_base[:48], *words("inserted", 12), *long_base[48:]],
        ),
        "false start": (
            [*base[:70], *words("filler", 30), *base],
            replace_words_at(base, 40),
        ),
    }


@pytest.mark.parametrize("case", make_edited_copies())
def test_edited_copy_is_matched_in_full(spark, case):
    source, copy = (" ".join(tokens) for tokens in make_edited_copies()[case])
    (result,) = find_repeated_passages(
        make_partitioned_df(spark, [(10, source), (11, copy)])
    ).collect()
    source_tokens = (
        source.encode()[result.source_start : result.source_end].decode().split()
    )
    assert result[:4] == (11, 0, len(copy.encode()), 10)
    assert (
        result.jaccard
        == jaccard(shingle_set(copy.split(), 5), shingle_set(source_tokens, 5))
        >= 0.8
    )


def test_repeated_phrase_does_not_extend_match_over_new_text(spark):
    passage = words("echoed", 200)
    rows = [
        (10, " ".join(passage)),
        (11, " ".join([*passage, *words("new", 20), *passage[50:55]])),
    ]
    assert covered_bytes(
        find_repeated_passages(make_partitioned_df(spark, rows)).collect()
    ) == expected_exact_duplicate_bytes(rows, 50)


def make_fragmented_corpus():
    """Build synthetic near duplicates whose phrases all occur in earlier documents, in fragments too short to match."""
    passages = [words(("patchwork", i), 60) for i in range(12)]
    fragments = [
        passage[start : start + 12] for passage in passages for start in range(0, 56, 8)
    ]
    texts = [fragment * 5 for fragment in fragments]
    for i, passage in enumerate(passages[:9]):
        texts += [passage, replace_words_at(passage, 26 + i)]
    # Three cases: many near duplicates of one passage, a matching pair preceded by many similar
    # non-matches, and a copy that partially matches an earlier document.
    frequent, obscured, partial = passages[9:]
    texts += [[*frequent[:30], f"own{i}", *frequent[31:]] for i in range(40)]
    texts += [
        [*obscured[:20], f"a{i}", *obscured[21:40], f"b{i}", *obscured[41:]]
        for i in range(60)
    ]
    texts += [obscured, replace_words_at(obscured, 30), replace_words_at(obscured, 30)]
    texts += [partial[:52], replace_words_at(partial, 30), partial]
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(texts)]


def expected_near_duplicate_bytes(rows):
    """Return each document's byte offsets covered by passages similar to the same word range of an earlier document."""
    shingles_by_range = defaultdict(list)
    covered = defaultdict(set)
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"\S+", lower(text)))
        for start in range(len(matches)):
            for end in range(start + 50, len(matches) + 1):
                shingles = shingle_set([match[0] for match in matches[start:end]], 5)
                if any(
                    jaccard(shingles, candidate) >= 0.8
                    for candidate in shingles_by_range[start, end]
                ):
                    covered[doc_id].update(
                        range(matches[start].start(), matches[end - 1].end())
                    )
                shingles_by_range[start, end].append(shingles)
    return covered


def test_near_duplicates_match_brute_force_when_phrases_occur_in_earlier_documents(
    spark,
):
    rows = make_fragmented_corpus()
    passages = find_repeated_passages(make_partitioned_df(spark, rows)).collect()
    expected = expected_near_duplicate_bytes(rows)
    assert len(expected) == 52 and covered_bytes(passages) == expected
    test_each_passage_is_long_and_similar_to_its_earlier_source((dict(rows), passages))


def make_shifted_copies():
    """Build synthetic excerpts of a few passages at random offsets, with words replaced, inserted and deleted."""
    rng = random.Random(8)
    passages = [words(("shifted", i), 110) for i in range(4)]
    texts = [
        " ".join(passage[start : start + 12] * 5)
        for passage in passages[:2]
        for start in range(0, 104, 8)
    ]
    for i in range(100):
        start = rng.randrange(30)
        excerpt = passages[i % 4][start : start + rng.randint(55, 80)]
        for edit_idx in range(rng.randint(1, 3)):
            pos = rng.randrange(len(excerpt))
            excerpt[pos : pos + 1] = rng.choice(
                [[f"new{i}x{edit_idx}"], [excerpt[pos], f"new{i}x{edit_idx}"], []]
            )
        texts.append(surround_with_filler(i, excerpt))
    return list(enumerate(texts))


def expected_near_duplicate_words(rows):
    """Return (doc_id, byte offset) for each word in a 50-word window similar to any window of an earlier document.

    The earlier window must contain the later window's first and last shingles. Otherwise, a 45-word duplicate
    would qualify by including five new words.
    """
    matches_by_doc = {
        doc_id: list(re.finditer(rb"\S+", lower(text))) for doc_id, text in rows
    }
    window_starts = [
        (doc_id, start)
        for doc_id, matches in matches_by_doc.items()
        for start in range(len(matches) - 49)
    ]
    windows = [
        tuple(match[0] for match in matches_by_doc[doc_id][start : start + 50])
        for doc_id, start in window_starts
    ]
    shingle_sets = [shingle_set(window, 5) for window in windows]
    doc_freq = Counter(
        shingle
        for matches in matches_by_doc.values()
        for shingle in shingle_set([match[0] for match in matches], 5)
    )
    shared_shingles = [shingle for shingle, count in doc_freq.items() if count > 1]
    membership = np.array(
        [
            [shingle in shingles for shingle in shared_shingles]
            for shingles in shingle_sets
        ],
        np.float32,
    )
    boundary_counts = np.array(
        [
            list(map([window[:5], window[-5:]].count, shared_shingles))
            for window in windows
        ],
        np.float32,
    )
    ids, sizes, duplicate_mask = (
        np.array(window_starts)[:, 0],
        np.array(list(map(len, shingle_sets))),
        [],
    )
    for doc_id in matches_by_doc:
        intersection = membership[ids == doc_id] @ membership[ids < doc_id].T
        is_similar = 5 * intersection >= 4 * (
            sizes[ids == doc_id, None] + sizes[ids < doc_id] - intersection
        )
        duplicate_mask += (
            (
                is_similar
                & (boundary_counts[ids == doc_id] @ membership[ids < doc_id].T == 2)
            )
            .any(axis=1)
            .tolist()
        )
    return {
        (doc_id, match.start())
        for doc_id, start in compress(window_starts, duplicate_mask)
        for match in matches_by_doc[doc_id][start : start + 50]
    }


def test_recall_against_brute_force_sliding_window_comparison(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr("talentloom.llm.corpus.MAX_BROADCAST_ROWS", 0)
    rows = make_shifted_copies()
    expected = expected_near_duplicate_words(rows)
    passages = find_repeated_passages(make_partitioned_df(spark, rows)).collect()
    test_each_passage_is_long_and_similar_to_its_earlier_source((dict(rows), passages))
    covered = covered_bytes(passages)
    recall = np.mean([offset in covered[doc_id] for doc_id, offset in expected])
    assert len(expected) > 2000 and recall >= 0.98


@pytest.mark.parametrize("n_words", [2, 4])
def test_alignment_is_fast_for_long_texts_with_small_vocabulary(n_words):
    rng = random.Random(n_words)
    texts = [" ".join(rng.choices("abcd"[:n_words], k=2000)) for _ in range(2)]
    (_, target), (_, source) = PassageMatchConfig().stretches(
        [pa.record_batch({"start": [0, 0], "text": texts})]
    )
    start_time = time.process_time()
    matches = find_similar_ranges(target.shingles, source.shingles, 46, 0.8, 15)
    assert time.process_time() - start_time < 1 and bool(matches) == (n_words == 2)


def test_shared_keys_are_returned_with_first_doc_id(spark, many_tasks):
    entry_dtype = np.dtype([("key", "<i8"), ("id", "<i8")])

    def extract_entries(batch):
        rows = batch.to_pylist()
        return np.array(
            [
                (int(key) << 50, row["doc_id"])
                for row in rows
                for key in row["text"].split()
            ],
            entry_dtype,
        )

    def build_columns(pack, entries, first_ids):
        return {
            "key": entries["key"] >> 50,
            "id": entries["id"].copy(),
            "first_id": first_ids,
        }

    rng = random.Random(0)
    keys_by_doc = {
        doc_id: [7, *rng.choices(range(-2000, 2000), k=9)] for doc_id in range(300)
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, keys in keys_by_doc.items():
        for key in keys:
            doc_ids_by_key[key].add(doc_id)
    docs_df = make_partitioned_df(
        spark,
        [(doc_id, " ".join(map(str, keys))) for doc_id, keys in keys_by_doc.items()],
    ).select("doc_id", "text")
    actual = (
        FirstOccurrenceSearch(entry_dtype, extract_entries)
        .run(docs_df, 13, build_columns, "key long, id long, first_id long")
        .collect()
    )
    expected = [
        (key, doc_id, min(doc_ids_by_key[key]))
        for doc_id in keys_by_doc
        for key in keys_by_doc[doc_id]
        if len(doc_ids_by_key[key]) > 1
    ]
    assert sorted(actual) == sorted(expected)


def test_rejects_conflicting_texts_for_same_doc_id(spark):
    with pytest.raises(ValueError, match="share the doc_id 3"):
        find_repeated_passages(
            make_partitioned_df(
                spark, [(2, "same"), (2, "same"), (3, "one"), (3, "other")]
            )
        )


def test_overlapping_passages_are_removed_once(spark):
    docs_df = make_partitioned_df(
        spark,
        [
            (1, "é0123456789"),
            (2, "all"),
            (3, None),
            (4, "kept"),
            (4, "kept"),
            (None, "no id"),
        ],
    )
    spans = [(1, 3, 6, 0), (1, 4, 5, -1), (1, 5, 8, 0), (1, 10, 11, 0), (2, 0, 3, 1)]
    result_df = remove_passages(
        docs_df,
        create_local_df(
            spark, spans, "doc_id long, start long, end long, source_id long"
        ),
    )
    unchanged_rows = [(3, 0, 0, [], ""), *[(4, 0, 0, [], "kept")] * 2]
    assert sorted(result_df.collect()) == [
        (1, 4, 6, [-1, 0], "é0679"),
        (2, 1, 3, [1], ""),
        *unchanged_rows,
    ]


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_partitioned_df(spark, [])).isEmpty()
