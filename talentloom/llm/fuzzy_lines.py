"""Remove exact and near-duplicate lines across a corpus using MinHash LSH.

Each line is represented as a set of character shingles. Its MinHash signature is split into bands, lines that share a
band are verified by exact Jaccard similarity, and union-find merges the matches into clusters. The first line of each
cluster, ordered by ``doc_id`` and then by line number, is kept as the canonical line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    flatten_utf8,
    mix64,
    shingles,
)
from talentloom.llm.collisions import find_key_collisions
from talentloom.llm.components import connected_components
from talentloom.llm.corpus import (
    StepStore,
    bind_once,
    skew_join_with_counts,
    require_one_text_per_id,
    prepare_for_text_join,
    select_texts,
)
from talentloom.llm.linking import make_jaccard_comparator, link_within_groups

_BAND_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("id", "<i8")])
_EMPTY_BIN = np.iinfo(np.uint64).max

# Matches the seed of Spark's xxhash64, so a line gets the same id in Python and in the JVM.
_LINE_ID_SEED = 42


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    A pair with Jaccard similarity ``s`` shares a band with probability ``1 - (1 - s^rows)^bands``. With the defaults
    that is about 0.999 at the threshold, and over 0.99998 for similarities of 0.85 or more.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6
    block_size: int = 512

    def shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each line's shingles of ``width`` characters. A shorter line produces a single shingle."""
        code_points = np.frombuffer(
            flatten_utf8(lines)[0].decode().encode("utf-32-le"), "<u4"
        )
        return shingles(
            code_points.astype(np.uint64),
            sizes_to_offsets(pc.utf8_length(lines).to_numpy()),
            self.width,
        )

    @cached_property
    def _lenders(self) -> np.ndarray:
        n_bins = self.bands * self.rows
        return np.argsort(
            mix64(
                np.arange(n_bins * n_bins, dtype=np.uint64) + GOLDEN_RATIO_64
            ).reshape(n_bins, n_bins),
            axis=0,
        )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute a MinHash signature of ``bands * rows`` values per line, using one-permutation hashing.

        Each shingle is assigned to a bin by its hash. Empty bins are densified: each copies the first non-empty bin in
        its own random probe order, so two lines agree on any bin with probability equal to their similarity.
        """
        n_bins = self.bands * self.rows
        hashes, offsets = self.shingles(lines)
        flat_indices = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        flat_indices += np.repeat(np.arange(len(lines)) * n_bins, np.diff(offsets))
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, flat_indices, hashes)
        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        empty_bins = empty_indices % n_bins
        for probe_bins in self._lenders:
            if len(empty_indices) == 0:
                break
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices - empty_bins + probe_bins[empty_bins]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            empty_bins = empty_bins[still_empty]
        return densified.reshape(len(lines), n_bins)

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Hash each band of each line's signature, returning one row of keys per line."""
        banded = self.signatures(lines).reshape(len(lines), self.rows, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = keys * GOLDEN_RATIO_64 + banded[:, row]
        return mix64(keys).view(np.int64)

    def band_entries(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return (band key, line id) entries for the distinct non-blank lines in a batch of documents."""
        text = b"\n".join(docs["text"].cast(pa.binary()).to_pylist())
        lines = [line for line in dict.fromkeys(text.split(b"\n")) if line.strip()]
        ids = np.fromiter(
            (xxhash.xxh64_intdigest(line, _LINE_ID_SEED) for line in lines),
            np.uint64,
            len(lines),
        )
        entries = np.empty((len(lines), self.bands), _BAND_ENTRY_DTYPE)
        entries["key"] = self.band_keys(pa.array(lines, pa.binary()).view(pa.string()))
        entries["id"] = ids.view(np.int64)[:, None]
        return entries.ravel()


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "id", F.xxhash64("line")
    )


def _fetch_line_payloads(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``id`` and ``payload`` for the materialized ``candidates``, reading only each ``first`` occurrence."""
    line_nos_by_doc = candidates.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list("first.line_no").alias("asked")
    )
    selected_lines = bind_once(
        F.split("text", "\n"),
        lambda doc_lines: F.transform("asked", lambda line_no: doc_lines[line_no]),
    )
    payloads = texts.join(
        prepare_for_text_join(line_nos_by_doc, made_from=candidates), "doc_id"
    ).select(F.explode(selected_lines).alias("payload"))
    return payloads.distinct().select(F.xxhash64("payload").alias("id"), "payload")


def _find_canonical_lines(
    lines: DataFrame, components: DataFrame, steps: StepStore
) -> DataFrame:
    """Return ``id``, ``count`` and the cluster's first occurrence (``kept``) for lines in clusters with duplicates."""
    clustered = lines.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    clustered = steps.store(clustered)
    clusters = clustered.groupBy("component").agg(
        F.min("first").alias("kept"), F.sum("count").alias("count")
    )
    members = clustered.select("component", "id", F.col("count").alias("copies"))
    duplicated = skew_join_with_counts(
        members, steps.store(clusters.filter(F.col("count") > 1)), "component"
    )
    return steps.store(duplicated.select("id", F.col("copies").alias("count"), "kept"))


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``kept_doc_id`` and ``kept_line_no`` for each line but the first of its cluster.

    Lines are split on line feeds, numbered from 0 and identified by a 64-bit hash. Whitespace-only lines are ignored,
    so null and empty texts have no duplicates. A line can duplicate another line in the same document.

    Exact duplicates are counted before the shuffle, and only one copy of each line is ever shuffled or compared.
    """
    texts = select_texts(docs)
    require_one_text_per_id(texts)
    with StepStore(docs.sparkSession) as steps:
        occurrences = steps.store(_explode_lines(texts).drop("line"))
        position = F.struct("doc_id", "line_no")
        collisions = find_key_collisions(
            texts,
            config.band_entries,
            _BAND_ENTRY_DTYPE,
            occurrences.count() * config.bands,
        )
        buckets = steps.store(collisions.withColumnRenamed("key", "group").distinct())
        distinct_lines = steps.store(
            occurrences.groupBy("id").agg(
                F.min(position).alias("first"), F.count("*").alias("count")
            )
        )
        candidates = steps.store(
            distinct_lines.join(buckets.select("id").distinct(), "id").select("first")
        )
        comparator = make_jaccard_comparator(config.shingles, config.threshold)
        edges = link_within_groups(
            buckets,
            steps.store(_fetch_line_payloads(texts, candidates)),
            comparator,
            config.block_size,
            steps,
        )

        canonical_lines = _find_canonical_lines(
            distinct_lines, connected_components(edges, steps), steps
        )
        duplicates = skew_join_with_counts(occurrences, canonical_lines, "id").filter(
            position != F.col("kept")
        )
        canonical_cols = (
            F.col("kept")[name].alias(f"kept_{name}") for name in ("doc_id", "line_no")
        )
        return steps.result(duplicates.select("doc_id", "line_no", *canonical_cols))


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given ``lines`` (``doc_id``, ``line_no``) from each document.

    Returns ``doc_id``, ``n_lines`` (before removal), ``n_removed`` and the remaining ``text``.
    """

    def join_remaining_lines(doc_lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    removals_by_doc = lines.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("removed")
    )
    is_unchanged = F.col("removed").isNull()
    doc_lines = F.split("text", "\n")
    return (
        select_texts(docs)
        .join(prepare_for_text_join(removals_by_doc, made_from=lines), "doc_id", "left")
        .select(
            "doc_id",
            F.size(doc_lines).cast("long").alias("n_lines"),
            F.when(is_unchanged, 0)
            .otherwise(F.size("removed"))
            .cast("long")
            .alias("n_removed"),
            F.when(is_unchanged, F.col("text"))
            .otherwise(bind_once(doc_lines, join_remaining_lines))
            .alias("text"),
        )
    )
