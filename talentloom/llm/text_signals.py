"""Vectorized text quality signals and hashed n-gram features for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from talentloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    mix64,
    ngram_hashes,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)

REPEAT_WIDTH = 5
REPEAT_LOOKBACK = 4

FeatureFamily = tuple[np.ndarray, np.ndarray]


def byte_table(chars: str) -> bytes:
    """Build a 256-byte lookup table with a 1 for each ASCII character in ``chars``."""
    return bytes(chr(byte) in chars for byte in range(256))


def _character_class(character: str) -> str:
    if character >= "\x80" or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


SYMBOLS = byte_table("#*$%&|<>")
PUNCTUATION = byte_table(string.punctuation)

_UTF8_CONTINUATION = bytes(0x80 <= byte < 0xC0 for byte in range(256))
_CHARACTER_CLASSES = np.array(
    [ord(_character_class(chr(byte))) for byte in range(256)], np.uint64
)


class TextSignals:
    """Lazily computed statistics for a batch of texts, with words split on whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self._data = np.frombuffer(self.words.data, np.uint8)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return row_sums(mask, self.words.bounds)

    def starts_with(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the words whose first byte is set in ``lookup_table``."""
        return np.frombuffer(lookup_table, bool)[self._data[self.words.starts]]

    def ends_with(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the words whose last byte is set in ``lookup_table``."""
        return np.frombuffer(lookup_table, bool)[self._data[self.words.ends - 1]]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.words.hashes()

    @cached_property
    def _extra_bytes(self) -> np.ndarray:
        return self.words.count_bytes(_UTF8_CONTINUATION)

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of code points in each text."""
        return np.diff(self.words.text_bounds) - 1 - self._extra_bytes

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each text, excluding the whitespace around words."""
        return (
            row_sums(self.words.ends - self.words.starts, self.words.bounds)
            - self._extra_bytes
        )

    @cached_property
    def lines(self) -> np.ndarray:
        """Line counts per text: non-blank lines in row 0, and those that duplicate an earlier line in row 1."""
        counts = []
        for start, end in pairwise(self.words.text_bounds.tolist()):
            lines = [
                line for line in self.words.data[start:end].split(b"\n") if line.strip()
            ]
            counts.append((len(lines), len(lines) - len(set(lines))))
        return np.array(counts, np.int64).T

    @cached_property
    def repeat_words(self) -> np.ndarray:
        """The number of words in each text covered by a five-word n-gram that occurs more than once in that text."""
        ngrams, offsets = ngram_hashes(self.hashes, self.words.bounds, REPEAT_WIDTH)
        keys = (
            ngrams + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        starts = concat_ranges(self.words.bounds[:-1], np.diff(offsets))[
            order[np.append(duplicates, duplicates + 1)]
        ]
        is_covered = np.zeros(len(self.hashes), bool)
        for shift in range(REPEAT_WIDTH):
            is_covered[starts + shift] = True
        return self.count_words(is_covered)

    @cached_property
    def echoes(self) -> np.ndarray:
        """The distance from each word to its previous occurrence in the text, or 0 if none is within four words."""
        keys = (
            self.hashes
            + offsets_to_row_indices(self.words.bounds).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        distances = np.zeros(len(keys), np.uint64)
        for distance in range(REPEAT_LOOKBACK, 0, -1):
            distances[distance:][keys[distance:] == keys[:-distance]] = distance
        return distances


def word_ngrams(signals: TextSignals) -> Iterator[FeatureFamily]:
    """Yield hashed word unigrams and bigrams."""
    yield signals.hashes, signals.words.bounds
    yield ngram_hashes(signals.hashes, signals.words.bounds, 2)


def shape_ngrams(signals: TextSignals) -> Iterator[FeatureFamily]:
    """Yield hashed word shapes (first and last character class), repeat distances, and bigrams of the two combined.

    Low-quality text can use any vocabulary, so these features help generalize to words not seen in training.
    """
    words = signals.words
    data = np.frombuffer(signals.words.data, np.uint8)
    shapes = mix64(
        _CHARACTER_CLASSES[data[words.starts]] << 16
        | _CHARACTER_CLASSES[data[words.ends - 1]] << 8
    )
    yield shapes, words.bounds
    yield mix64(signals.echoes + GOLDEN_RATIO_64), words.bounds
    yield ngram_hashes(shapes + signals.echoes, words.bounds, 2)


def character_ngrams(signals: TextSignals) -> Iterator[FeatureFamily]:
    """Yield hashed character bigrams and trigrams."""
    code_points = np.frombuffer(
        signals.words.data.decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = sizes_to_offsets(signals.characters + 1)
    for ngram_size in (2, 3):
        yield ngram_hashes(code_points, offsets, ngram_size)
