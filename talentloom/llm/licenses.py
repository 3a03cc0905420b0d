"""Detect short license notices in text using fuzzy matching.

A notice that allows ``k`` errors is split into ``k + 1`` seeds, so every match contains at least one seed exactly.
One Aho-Corasick pass finds the seeds, and the slower fuzzy regex runs only on the windows around them.

Texts and notices are normalized to words (runs of letters and digits, with A to Z lowercased) joined by single
spaces, so punctuation and line breaks do not count as errors. An error is a single-character insertion, deletion or
substitution.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import LETTER_OR_DIGIT, chunk_text_batches
from talentloom.llm.corpus import Batches, map_batches, select_texts


@dataclass(frozen=True)
class Notice:
    """A license label, the wording to search for, and the maximum edit distance of a match.

    A few edits can turn one short license name into another, so if ``name`` is set, a match must contain that exact
    word.
    """

    label: str
    wording: str
    max_errors: int = 0
    name: str | None = None


# License names, matched exactly and only on word boundaries.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

# Common license notice wordings. Each error limit is below the edit distance to any other wording.
NOTICE_WORDINGS = (
    Notice("gpl", "gnu general public license", 2, name="gnu"),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("mit", "under the mit license", 2, name="mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if is_alnum else _SPACE for byte, is_alnum in enumerate(LETTER_OR_DIGIT)
).lower()
_MATCH_SCHEMA = "struct<notice int, label string, word long, start long, end long, errors int, similarity double>"


def _normalize_text(text: bytes) -> tuple[str, np.ndarray]:
    """Return the normalized, space-padded text and a mask of the bytes retained from the padded input."""
    normalized = np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized != _SPACE
    keep_mask = np.concatenate([[True], is_word_byte[1:] | is_word_byte[:-1]])
    return normalized[keep_mask].tobytes().decode(), keep_mask


class NoticeFinder:
    """Match a list of notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._wordings = [
            _normalize_text(notice.wording.encode())[0].strip(" ") for notice in notices
        ]
        seeds = defaultdict(list)
        for notice_idx, (notice, wording) in enumerate(
            zip(notices, self._wordings, strict=True)
        ):
            if not 0 <= notice.max_errors < len(wording):
                raise ValueError(f"{notice} needs more characters than errors.")
            n_seeds = notice.max_errors + 1
            for start, end in pairwise(
                len(wording) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[wording[start:end]].append((notice_idx, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(wording)}){{e<={errors}}}")
                for errors in range(notice.max_errors + 1)
            ]
            for notice, wording in zip(notices, self._wordings, strict=True)
        ]

    def _best_matches(
        self, notice_idx: int, normalized: str, start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the match with the fewest errors, then repeat on the ranges before and after it."""
        pending = [(start, end)]
        while pending:
            start, end = pending.pop()
            for errors, pattern in enumerate(self._patterns[notice_idx]):
                if match := pattern.search(normalized[start:end]):
                    yield start + match.start(), start + match.end(), errors
                    pending += [
                        (start, start + match.start()),
                        (start + match.end(), end),
                    ]
                    break

    def _verify(
        self, notice_idx: int, normalized: str, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        length = len(self._wordings[notice_idx])
        max_errors = self._notices[notice_idx].max_errors
        if max_errors == 0:
            yield from (
                (pos, pos + length, 0)
                for pos in starts
                if normalized[pos - 1] == normalized[pos + length] == " "
            )
            return
        windows: list[list[int]] = []
        for pos in starts:
            if windows and pos - max_errors < windows[-1][1]:
                windows[-1][1] = pos + length + max_errors
            else:
                windows.append([max(pos - max_errors, 0), pos + length + max_errors])
        name = self._notices[notice_idx].name
        for window in windows:
            for start, end, errors in self._best_matches(
                notice_idx, normalized, *window
            ):
                if (
                    name is None
                    or f" {name} " in normalized[max(start - 1, 0) : end + 1]
                ):
                    yield start, end, errors

    def find(self, text: bytes) -> list[dict]:
        """Return the matches in a UTF-8 text, ordered by position."""
        normalized, keep_mask = _normalize_text(text)
        candidates = defaultdict(set)
        for seed_end, occurrences in self._seeds.iter(normalized):
            for notice_idx, seed_end_in_wording in occurrences:
                candidates[notice_idx].add(seed_end - seed_end_in_wording)
        spans = sorted(
            (*span, i)
            for i, starts in candidates.items()
            for span in self._verify(i, normalized, sorted(starts))
        )
        if not spans:
            return []
        is_char_start = np.frombuffer(b" %b " % text, np.uint8) & 0xC0 != 0x80
        original_offsets = np.flatnonzero(keep_mask[is_char_start]) - 1
        matches, n_spaces, prev_start = [], 0, 0
        for start, end, errors, notice_idx in spans:
            start = start + (normalized[start] == " ")
            end = end - (normalized[end - 1] == " ")
            n_spaces = n_spaces + normalized.count(" ", prev_start, start)
            prev_start = start
            matches.append(
                {
                    "notice": notice_idx,
                    "label": self._notices[notice_idx].label,
                    "word": n_spaces - 1,
                    "start": original_offsets[start],
                    "end": original_offsets[end - 1] + 1,
                    "errors": errors,
                    "similarity": 1 - errors / len(self._wordings[notice_idx]),
                }
            )
        return matches


def _count_words(text: bytes) -> int:
    return (text + b" ").translate(LETTER_OR_DIGIT).count(b"\x01\x00")


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NAMES + NOTICE_WORDINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each document, without a shuffle.

    Each match has ``notice`` (its index in ``notices``), ``label``, ``word`` (the zero-based index of its first word),
    ``start`` and ``end`` (character offsets in the original text), ``errors`` and ``similarity`` (at most 1). A notice
    that allows no errors matches whole words only. A null or empty text has no words and no matches.
    """
    notices = tuple(notices)
    if not notices:
        raise ValueError("There must be a notice to look for.")

    def scan_batches(batches: Batches):
        finder = NoticeFinder(notices)
        for chunk in chunk_text_batches(batches):
            texts = chunk["text"].cast("binary").to_pylist()
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": [_count_words(text) for text in texts],
                "matches": [finder.find(text) for text in texts],
            }

    return map_batches(
        select_texts(docs),
        scan_batches,
        f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>",
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    names: Sequence[Notice] = LICENSE_NAMES,
    wordings: Sequence[Notice] = NOTICE_WORDINGS,
) -> DataFrame:
    """Summarize the license matches in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches of ``names``. ``labels`` also
    includes matches of ``wordings``. ``score`` is the highest similarity of any match, or 0 if there are none.
    """
    matches = F.col("matches")
    name_matches = F.filter(matches, lambda match: match["notice"] < len(names))
    return find_notices(docs, [*names, *wordings]).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        _format_labels(name_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
        "matches",
    )
