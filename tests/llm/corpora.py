"""Synthetic text generators and reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.runtime import create_local_df

SYLLABLES = "ka lo mi nu pe ra si to va ze bré düs ño qui chen dra".split()

# Column names that an input table may share with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id group key size words start score kept count target payload row reads".split()
)


def words(seed: Hashable, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: Hashable, count: int) -> str:
    """Generate random sentences totalling ``count`` words."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def replace_random_words(
    original: Sequence[str], seed: Hashable, num_replacements: int
) -> list[str]:
    """Return a copy of ``original`` with words replaced at ``num_replacements`` random positions."""
    result = list(original)
    for position, word in zip(
        random.Random(repr(seed)).sample(range(len(result)), num_replacements),
        words(seed, num_replacements),
    ):
        result[position] = word
    return result


def make_corrupted_text(seed: int, count: int) -> str:
    """Generate text with one of four types of corruption, selected by ``seed``."""
    tokens = words(seed, count)
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[: count // 3] for _ in range(3)),
    ][seed % 4]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, tiny, Unicode and very long texts, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n\r\n",
        "x",
        "X",
        "É é İ ß 😀 \x00 a b c\x1cd",
        "y" * 70_000,
        make_prose("long", 120_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        *[(first_id + 99, make_prose("repeated", 70))] * 2,
        (None, make_prose("no id", 70)),
    ]


def make_partitioned_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def drop_null_ids(rows: Iterable[Sequence]) -> list:
    """Filter out rows with a null ID, as the operators do."""
    return [row for row in rows if row[0] is not None]


def lower(text: str | None) -> bytes:
    """Encode the text and lowercase ASCII letters. Calling ``split`` on the result splits on ASCII whitespace only."""
    return (text or "").encode().lower()


def shingle_set(tokens: Sequence, width: int) -> set:
    """Return the set of ``width``-token shingles. A shorter, non-empty sequence yields a single shingle."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets, or 0 if either is empty."""
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def brute_force_connected_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels.update(
                {node: low for node, label in labels.items() if label == high}
            )
    return labels
