from __future__ import annotations

import random
import re

import pytest

from talentloom.llm.licenses import (
    LICENSE_NAMES,
    NOTICE_WORDINGS,
    Notice,
    NoticeFinder,
    scan_licenses,
)
from tests.llm.corpora import (
    make_partitioned_df,
    lower,
    make_edge_case_rows,
    make_prose,
    drop_null_ids,
)

# The misspellings are synthetic and intentional.
TEXTS = [
    "Préface: the GNU\nGeneral -- Public LICENSE, and the MIT license.",
    "cc by cc by; CC-BY-NC",
    "submit license, mit licensed, acc by, cc bye",
    "Été 😀. Al rights reservd!",
    "Licensed under the Apahe Licence.",
    make_prose("far", 50_000) + " apache_license",
]


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def expected_exact_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text).decode())
    phrases = {notice.label: notice.wording.split() for notice in LICENSE_NAMES}
    hits = [
        (start, label)
        for start in range(len(words))
        for label, p in phrases.items()
        if words[start : start + len(p)] == p
    ]
    positions = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted(
        scan_licenses(
            make_partitioned_df(spark, [*enumerate(TEXTS), *make_edge_case_rows()])
        ).collect()
    )


def test_license_names_match_whole_words_at_any_position(scanned):
    assert [row[:6] for row in scanned] == [
        expected_exact_matches(*row)
        for row in drop_null_ids([*enumerate(TEXTS), *make_edge_case_rows()])
    ]


def test_fuzzy_matches_add_labels_with_spans_in_original_text(scanned):
    labels = [row.labels for row in scanned[:6]]
    assert labels == [
        "gpl,mit",
        "cc-by,cc-by-nc",
        "",
        "all-rights-reserved",
        "apache",
        "apache",
    ]
    (match,) = scanned[3].matches
    assert (TEXTS[3][match.start : match.end], match.word, match.errors) == (
        "Al rights reservd",
        2,
        2,
    )
    assert (
        TEXTS[0][scanned[0].matches[0].start : scanned[0].matches[0].end]
        == "GNU\nGeneral -- Public LICENSE"
    )
    assert [row.score for row in scanned[1:4]] == [1.0, 0.0, 1 - 2 / 19]
    assert all(row.score == 0 and row.matches == [] for row in scanned[6:])


def test_fuzzy_matching_requires_short_license_names_to_match_exactly():
    def find_labels(text):
        return {
            match["label"]
            for match in NoticeFinder(NOTICE_WORDINGS).find(text.encode())
        }

    for name in ("MPL", "site", "MIR", "ISC", "MTL", "mint", "IT", "RMIT", "limit"):
        assert find_labels(f"Released under the {name} license.") == set()
    assert find_labels("The Sun General Public License") == set()
    assert find_labels("Released undr the MIT licence.") == {"mit"} and find_labels(
        "GNU Generl Public Licence"
    ) == {"gpl"}


def test_seed_filter_finds_all_matches_within_max_edit_distance():
    rng = random.Random(4)
    pattern = "all rights reserved"
    finder = NoticeFinder([Notice("reserved", pattern, 3)])
    for _ in range(400):
        chars = list(pattern)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "e", "r"]
            )
        text = " ".join(
            f"{rng.choice(['', 'so all rig'])} {''.join(chars)} {rng.choice(['', 'erved'])}".split()
        )
        distance = min_substring_edit_distance(pattern, f" {text} ")
        assert [match["errors"] for match in finder.find(text.encode())] == (
            [distance] if distance <= 3 else []
        )


def test_rejects_notice_too_short_for_allowed_errors():
    with pytest.raises(ValueError):
        NoticeFinder([Notice("short", "cc", 2)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_partitioned_df(spark, [])).isEmpty()
