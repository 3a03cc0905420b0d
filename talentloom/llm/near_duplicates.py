"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Hash each document's word shingles with a single hash function and keep the ``k`` smallest values as its sketch.
2. Build an inverted index on the sketch values. Documents in the same posting list are candidates.
3. Estimate each candidate pair's Jaccard similarity and drop pairs far below the threshold. The ``k`` smallest values
   of two merged sketches are a random sample of the documents' union, and the estimate is the fraction found in both.
4. Verify the documents that remain connected against their full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_utf8,
    concat_ranges,
    shingles,
    sorted_unique_per_row,
    chunk_text_batches,
)
from talentloom.llm.components import connected_components
from talentloom.llm.corpus import (
    Batches,
    StepStore,
    skew_join_with_counts,
    map_batches,
    require_one_text_per_id,
    prepare_for_text_join,
    select_texts,
)
from talentloom.llm.linking import (
    PairPredicate,
    make_jaccard_comparator,
    link_within_groups,
)

# An estimate may be this many standard errors below the threshold. For pairs at a threshold of exactly 0.8, the false
# negative rate is under one in a million.
_STANDARD_ERRORS = 5.5
_PADDING_CODE = np.iinfo(np.uint16).max


def word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word shingle hashes of all texts and the offsets that delimit each text."""
    words = Words.of(texts, lower=True)
    hashes, offsets = shingles(words.hashes(), words.bounds, width)
    return hashes.view(np.int64), offsets


def quantize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Quantize hashes to order-preserving 16-bit floating-point codes, with the most precision for the smallest values.

    A sketch is shuffled once per posting list, so compressing it reduces shuffle size. The few resulting collisions
    can only increase an estimate.
    """
    unsigned_high_bits = (hashes >> 32) + (1 << 31) | 1
    exponent_and_mantissa = (
        unsigned_high_bits.astype(np.float32).view(np.int32) >> 12
    ) - (127 << 11)
    return np.minimum(exponent_and_mantissa, _PADDING_CODE - 1).astype("<u2")


def bottom_k_sketches(docs: DataFrame, width: int, k: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set ``fingerprint``, the ``sketch`` and its ``codes``."""

    def compute_sketches(batches: Batches):
        for chunk in chunk_text_batches(batches):
            hashes, offsets = sorted_unique_per_row(
                *word_shingles(chunk["text"], width)
            )
            sketch_sizes = np.minimum(np.diff(offsets), k)
            min_hashes = hashes[concat_ranges(offsets[:-1], sketch_sizes)]
            yield {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(row)
                    for row in np.split(hashes, offsets[1:-1])
                ],
                "sketch": to_list_array(min_hashes, sizes_to_offsets(sketch_sizes)),
                "codes": to_binary_array(
                    quantize_hashes(min_hashes).tobytes(),
                    sizes_to_offsets(2 * sketch_sizes),
                ),
            }

    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>, codes binary"
    return map_batches(select_texts(docs), compute_sketches, schema)


def _estimate_lower_bound(n_shingles: Column, threshold: float, k: int) -> Column:
    """Return a lower confidence bound on a true match's estimate. There is no error if the whole union is sampled."""
    max_union_size = n_shingles / threshold
    population_correction = F.when(
        max_union_size > k, (max_union_size - k) / (max_union_size - 1)
    ).otherwise(0.0)
    return (
        threshold
        - _STANDARD_ERRORS
        * F.sqrt(threshold * (1 - threshold) / k * population_correction)
        - 1e-9
    )


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the row-wise Jaccard similarity of two arrays of sketches, each padded to ``k`` values."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_sample = (np.cumsum(~is_duplicate, axis=1, dtype=np.int32) <= left.shape[1]) & (
        merged != _PADDING_CODE
    )
    return np.count_nonzero(in_sample & is_duplicate, axis=1) / np.count_nonzero(
        in_sample & ~is_duplicate, axis=1
    )


def _compare_sketches(payloads: pa.StructArray, k: int) -> PairPredicate:
    (codes, offsets), lower_bounds = (
        flatten_utf8(payloads.field("codes")),
        payloads.field("lowest").to_numpy(),
    )
    padded = np.full((len(payloads), k), _PADDING_CODE, np.int32)
    padded[np.arange(k) < np.diff(offsets)[:, None] // 2] = np.frombuffer(codes, "<u2")
    return lambda left, right: estimate_jaccard(
        padded[left], padded[right]
    ) >= np.maximum(lower_bounds[left], lower_bounds[right])


def _build_inverted_index(distinct_sets: DataFrame, steps: StepStore) -> DataFrame:
    """Return an inverted index of ``group`` (a sketch value) and ``id``, pruned by prefix filtering.

    Two sketches that pass the estimate share at least ``overlap`` values, so they still share one after each drops its
    ``overlap - 1`` most frequent values. This removes the long posting lists of common phrases.
    """
    min_overlap = F.greatest(F.ceil(F.col("lowest") * F.size("sketch")), F.lit(1)).cast(
        "int"
    )
    postings = distinct_sets.select(
        "id", min_overlap.alias("overlap"), F.explode("sketch").alias("group")
    )
    shared_counts = steps.store(
        postings.groupBy("group").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "group")))["group"]
    # A document's postings are spread across tasks, so partial aggregation would only increase the shuffle size.
    postings_with_counts = skew_join_with_counts(
        postings, shared_counts, "group"
    ).repartition("id")
    ranked = postings_with_counts.groupBy("id", "overlap").agg(
        rarest_first.alias("groups")
    )
    prefix = F.slice(
        "groups", 1, F.greatest(F.size("groups") - F.col("overlap") + 1, F.lit(0))
    )
    return steps.store(ranked.select(F.explode(prefix).alias("group"), "id"))


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    k: int = 64,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (true for that id).

    Each document is represented by its set of ``width``-word shingles, split on whitespace with A to Z lowercased. A
    shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least ``threshold``, and
    groups are the connected components. A text without words has no shingles and forms its own group. Identical shingle
    sets are deduplicated before the search. A task compares at most two blocks of about ``block_size`` documents from
    a group at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    require_one_text_per_id(select_texts(docs))
    with StepStore(docs.sparkSession) as steps:
        doc_sketches = steps.store(bottom_k_sketches(docs, width, k))
        distinct_sets = steps.store(
            doc_sketches.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("count"),
                *(F.first(name).alias(name) for name in ("sketch", "codes")),
            )
            .withColumn(
                "lowest", _estimate_lower_bound(F.col("n_shingles"), threshold, k)
            )
        )
        sketch_payloads = distinct_sets.select(
            "id", F.struct("codes", "lowest").alias("payload")
        )
        sketch_comparator = partial(_compare_sketches, k=k)
        candidate_edges = link_within_groups(
            _build_inverted_index(distinct_sets, steps),
            sketch_payloads,
            sketch_comparator,
            block_size,
            steps,
        )
        candidate_groups = connected_components(
            candidate_edges, steps
        ).withColumnRenamed("component", "group")

        texts = (
            select_texts(docs)
            .toDF("id", "payload")
            .join(prepare_for_text_join(candidate_groups), "id", "semi")
        )
        texts = steps.store(texts.dropDuplicates(["id"]))
        exact_comparator = make_jaccard_comparator(
            partial(word_shingles, width=width), threshold
        )
        groups = connected_components(
            link_within_groups(
                candidate_groups, texts, exact_comparator, block_size, steps
            ),
            steps,
        )

        grouped_sets = steps.store(
            distinct_sets.select("fingerprint", "id", "count").join(
                groups, "id", "left"
            )
        )
        grouped_docs = skew_join_with_counts(
            doc_sketches, grouped_sets, "fingerprint", "left"
        )
        component_id = F.coalesce("component", "id", "doc_id")
        return steps.result(
            grouped_docs.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )
