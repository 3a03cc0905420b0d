"""Detect benchmark contamination in training documents using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.corpus import StepStore, salted_join
from talentloom.llm.phrase_index import PhraseIndex, tokenize_words


def build_item_windows(items: DataFrame, width: int) -> DataFrame:
    """Return ``item_id`` and ``words`` for each distinct sliding window of ``width`` words in an item's ``text``.

    An item shorter than ``width`` produces a single window, and an item without words produces none.
    """
    tokenized = items.select(
        "item_id", tokenize_words(F.col("text").cast("string")).alias("words")
    ).filter(F.size("words") > 0)
    window_start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    )
    windows = tokenized.withColumn("first", window_start).select(
        "item_id", F.slice("words", F.col("first"), width).alias("words")
    )
    return windows.distinct()


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the sorted ``item_ids`` matched by each ``doc_id``.

    The join is salted because one window can occur in a very large number of documents.
    """
    window_hash = F.xxhash64("words").alias("window")
    with StepStore(matches.sparkSession) as steps:
        window_items = steps.store(
            windows.select(window_hash, F.col("item_id").cast("string"))
        )
        item_matches = salted_join(
            matches.select(window_hash, "doc_id", "start"),
            window_items,
            "window",
            steps,
        )
        return steps.result(
            item_matches.groupBy("doc_id").agg(
                F.array_sort(F.collect_set("item_id")).alias("item_ids")
            )
        )


def measure_contamination(
    index: PhraseIndex, items: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (the matched items,
    as sorted strings) and ``contaminated``. ``slop`` lets a window's words be up to that many positions from where they
    are expected; a match still covers as many words as the window has. Items that share an id are treated as one.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    windows = build_item_windows(items, width)
    matches = index.search(windows, slop)
    covered_position = F.explode(
        F.sequence("start", F.col("start") + F.size("words") - 1)
    ).alias("position")
    hit_counts = (
        matches.select("doc_id", covered_position)
        .groupBy("doc_id")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    return (
        index.lengths()
        .join(
            hit_counts.join(_collect_matched_items(matches, windows), "doc_id"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Run :func:`measure_contamination` against a temporary index that is deleted after the search."""
    with StepStore(docs.sparkSession) as steps:
        return steps.result(
            measure_contamination(
                PhraseIndex.build(docs, steps.new_path()), items, width, slop
            )
        )
