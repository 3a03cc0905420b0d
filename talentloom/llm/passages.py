"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, compute compact windows that give the min-hash of every passage in a document.
2. Group windows by min-hash and pair each with the first document in its group (its *partner*). A passage shared by a
   million documents therefore produces a million candidate pairs rather than a quadratic number.
3. Run two interval joins. A *region* is a document range where the shared windows of enough hash functions overlap. A
   *span* is a range where enough of those windows also have the same partner. Text is only fetched after this step.
4. Align each span with its partner's range and verify the match by the Jaccard similarity of their shingles.

The first document in a group may not contain the whole passage. The unmatched parts of each region are therefore
compared with all other candidate partners (:mod:`talentloom.llm.further_partners`), so that the probability of
detecting a duplicate does not depend on which document had its min-hashes first.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentloom.llm.alignment import drop_nested_matches, find_similar_ranges
from talentloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    ngram_hashes,
    chunk_text_batches,
)
from talentloom.llm.compact_windows import (
    compact_windows,
    label_merged_intervals,
    has_min_overlap_depth,
)
from talentloom.llm.corpus import (
    Batches,
    StepStore,
    bind_once,
    map_batches,
    require_one_text_per_id,
    prepare_for_text_join,
    select_texts,
)
from talentloom.llm.first_holders import FirstOccurrenceSearch
from talentloom.llm.further_partners import PASSAGE_SCHEMA, find_additional_passages
from talentloom.runtime import get_shuffle_partitions

# A window represents the minimum-length passages that start between bytes ``first`` and ``last`` and end by ``end``.
_WINDOW_DTYPE = np.dtype(
    [("key", "<i8"), ("id", "<i8"), ("first", "<i4"), ("last", "<i4"), ("end", "<i4")]
)
# The first document with a given min-hash, and the byte range covered by its windows with that min-hash.
_PARTNER_DTYPE = np.dtype([("id", "<i8"), ("first", "<i4"), ("end", "<i4")])
_DOCUMENTS_PER_BUCKET = 512

# Request kinds. A pack is verified in this order: all regions, then each cited partner range followed by its spans.
_REGION, _CITED, _SPAN = range(3)
_REQUEST_COLUMNS = (
    "pack",
    "cited",
    "kind",
    "doc_id",
    "start",
    "end",
    "region_start",
    "source_start",
    "source_end",
)


@dataclass(frozen=True)
class WordSpan:
    """Consecutive words of a document, with their start and end byte offsets and the shingle starting at each word."""

    starts: np.ndarray
    ends: np.ndarray
    shingles: np.ndarray

    def byte_span(self, first: int, end: int) -> tuple[int, int]:
        """Return the start and end byte offsets of the words covered by the shingles in ``[first, end)``."""
        return int(self.starts[first]), int(
            self.ends[end - 1 + len(self.ends) - len(self.shingles)]
        )

    def between(self, start: int, end: int) -> WordSpan:
        """Return the words in the byte range ``[start, end)``, which must contain at least one shingle."""
        first, stop = self.starts.searchsorted([start, end]).tolist()
        shingles = self.shingles[first : stop - len(self.ends) + len(self.shingles)]
        return WordSpan(self.starts[first:stop], self.ends[first:stop], shingles)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage matching.

    Passages of at least ``min_words`` words match if the Jaccard similarity of their ``width``-word shingles reaches
    ``threshold``. Candidates must agree on ``min_hashes`` of ``hashes`` min-hashes. With the defaults, a passage of
    minimum length and similarity becomes a candidate with probability 0.9988; recall is higher for longer or more
    similar passages.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    hashes: int = 8
    min_hashes: int = 3

    def __post_init__(self):
        if not (
            0 < self.width <= self.min_words and 0 < self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A shingle must fit in a passage, and at most all of the hashes can be required."
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.width + 1

    def windows(self, docs: pa.RecordBatch) -> np.ndarray:
        """Compute the compact windows of a batch of documents for every hash function."""
        words = Words.of(docs["text"], lower=True)
        shingles, bounds = ngram_hashes(words.hashes(), words.bounds, self.width)
        windows_per_hash = []
        for salt in np.arange(self.hashes, dtype=np.uint64) * GOLDEN_RATIO_64:
            hashes = mix64(shingles + salt)
            left, centre, right = compact_windows(hashes, bounds, self.min_shingles)
            doc_idx = np.searchsorted(bounds, centre, side="right") - 1
            word_offset = words.bounds[doc_idx] - bounds[doc_idx]
            doc_start = words.text_bounds[doc_idx]
            first = np.maximum(left, centre - self.min_shingles + 1) + word_offset
            last = np.minimum(centre, right - self.min_shingles) + word_offset
            windows = np.empty(len(centre), _WINDOW_DTYPE)
            windows["key"], windows["id"] = (
                hashes[centre].view(np.int64),
                docs["doc_id"].to_numpy()[doc_idx],
            )
            windows["first"], windows["last"] = (
                words.starts[first] - doc_start,
                words.starts[last] - doc_start,
            )
            windows["end"] = words.ends[last + self.min_words - 1] - doc_start
            windows_per_hash.append(windows)
        return np.concatenate(windows_per_hash)

    def requests(
        self, pack_id: int, windows: np.ndarray, partners: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build a pack's verification requests: its regions, its spans and the partner ranges those spans cite."""
        ids, firsts, lasts, ends = (
            windows[name].astype(np.int64) for name in _WINDOW_DTYPE.names[1:]
        )
        doc_idx, partner_idx = (
            np.unique(column, return_inverse=True)[1]
            for column in (ids, partners["id"])
        )

        def filter_and_merge_windows(
            rows: np.ndarray, group: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            mask = has_min_overlap_depth(
                (group << 32) + firsts[rows],
                (group << 32) + lasts[rows],
                self.min_hashes,
            )
            return rows[mask], label_merged_intervals(
                group[mask], firsts[rows[mask]], ends[rows[mask]]
            )

        rows, region_idx = filter_and_merge_windows(np.arange(len(ids)), doc_idx)
        regions = _group_extents(region_idx, ids[rows], firsts[rows], ends[rows])
        region_start = np.zeros(len(ids), np.int64)
        region_start[rows] = regions[1][region_idx]

        rows = rows[partners["id"][rows] < ids[rows]]
        rows, span_idx = filter_and_merge_windows(
            rows,
            np.unique(
                doc_idx[rows] * len(ids) + partner_idx[rows], return_inverse=True
            )[1],
        )
        spans = _group_extents(span_idx, ids[rows], firsts[rows], ends[rows])
        sources = _group_extents(
            span_idx, *(partners[name][rows] for name in _PARTNER_DTYPE.names)
        )
        cited_idx = label_merged_intervals(
            np.unique(sources[0], return_inverse=True)[1], *sources[1:]
        )
        cited_ranges = _group_extents(cited_idx, *sources)
        parts = [
            (-1, _REGION, *regions, 0, 0, 0),
            (np.arange(len(cited_ranges[0])), _CITED, *cited_ranges, 0, 0, 0),
            (
                cited_idx,
                _SPAN,
                *spans,
                _group_extents(span_idx, region_start[rows], firsts[rows], ends[rows])[
                    0
                ],
                *sources[1:],
            ),
        ]
        return dict(
            zip(
                _REQUEST_COLUMNS,
                np.hstack([np.broadcast_arrays(pack_id, *part) for part in parts]),
                strict=True,
            )
        )

    def stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[dict, WordSpan]]:
        """Yield each row with a ``WordSpan`` of its ``text``, an excerpt starting at byte ``start`` of its document."""
        for chunk in chunk_text_batches(batches):
            words = Words.of(chunk["text"], lower=True)
            shingles, bounds = ngram_hashes(words.hashes(), words.bounds, self.width)
            shift = np.repeat(
                chunk["start"].to_numpy() - words.text_bounds[:-1], words.counts
            )
            starts = words.starts + shift
            ends = words.ends + shift
            row_ranges = zip(
                pairwise(words.bounds.tolist()), pairwise(bounds.tolist()), strict=True
            )
            for row, (word_range, shingle_range) in zip(
                chunk.to_pylist(), row_ranges, strict=True
            ):
                yield row, WordSpan(
                    starts[slice(*word_range)],
                    ends[slice(*word_range)],
                    shingles[slice(*shingle_range)],
                )

    def _matches(self, target: WordSpan, source: WordSpan) -> list[tuple]:
        return find_similar_ranges(
            target.shingles,
            source.shingles,
            self.min_shingles,
            self.threshold,
            max_gap=3 * self.width,
        )

    def verify(self, requests: Iterable[tuple[dict, WordSpan]]) -> list[tuple]:
        """Return ``(doc_id, start, text, passages)`` for each region in a pack. ``text`` is None for exact duplicates."""
        regions = {}
        texts = {}
        passages = defaultdict(list)
        for row, word_span in requests:
            if row["kind"] == _REGION:
                (
                    regions[row["doc_id"], row["start"]],
                    texts[row["doc_id"], row["start"]],
                ) = (word_span, row["text"])
            elif row["kind"] == _CITED:
                source_id, cited_words = row["doc_id"], word_span
            elif (key := (row["doc_id"], row["region_start"])) in texts:
                target = regions[key].between(row["start"], row["end"])
                source = cited_words.between(row["source_start"], row["source_end"])
                for first, end, source_first, source_end, jaccard in self._matches(
                    target, source
                ):
                    target_range = target.byte_span(first, end)
                    source_range = source.byte_span(source_first, source_end)
                    passages[key].append(
                        (*target_range, source_id, *source_range, jaccard)
                    )
                    if np.array_equal(
                        regions[key].shingles, source.shingles[source_first:source_end]
                    ):
                        del texts[key]
        return [
            (*key, texts.get(key), drop_nested_matches(passages[key]))
            for key in regions
        ]


def _group_extents(
    group: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the shared id, minimum start and maximum end of each group. Groups must be numbered from 0."""
    extents = np.empty((3, group.max(initial=-1) + 1), np.int64)
    extents[:, group] = ids, starts, ends
    np.minimum.at(extents[1], group, starts.astype(np.int64))
    np.maximum.at(extents[2], group, ends.astype(np.int64))
    return extents


def _find_partners(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    partners = np.empty(len(starts), _PARTNER_DTYPE)
    partners["id"], partners["first"] = windows["id"][starts], np.minimum.reduceat(
        windows["first"], starts
    )
    partners["end"] = np.maximum.reduceat(windows["end"], starts)
    return partners


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the document's bytes from ``start`` to ``end`` as ``text`` to each row of the materialized ``ranges``.

    Only the excerpts are shuffled, not the full texts.
    """
    excerpt = (
        F.col("text")
        .cast("binary")
        .substr(F.col("start") + 1, F.col("end") - F.col("start"))
    )
    return texts.join(prepare_for_text_join(ranges), "doc_id").withColumn(
        "text", excerpt
    )


def _verify_regions(
    texts: DataFrame, requests: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return each region with its ``passages`` and ``text``. Exact duplicates get a null ``text``, as it is not needed."""

    def verify_packs(batches: Batches):
        for _, rows in groupby(config.stretches(batches), lambda item: item[0]["pack"]):
            yield dict(
                zip(
                    ("doc_id", "start", "text", "passages"),
                    zip(*config.verify(rows)),
                    strict=True,
                )
            )

    spans = requests.filter(F.col("kind") == _SPAN).withColumn("text", F.lit(b""))
    ranges = requests.filter(F.col("kind") != _SPAN).drop(
        "region_start", "source_start", "source_end"
    )
    requests_with_text = _extract_excerpts(texts, ranges).unionByName(
        spans, allowMissingColumns=True
    )
    sorted_requests = requests_with_text.repartition("pack").sortWithinPartitions(
        "pack", "cited", "kind"
    )
    return map_batches(
        sorted_requests,
        verify_packs,
        f"doc_id long, start long, text binary, passages array<struct<{PASSAGE_SCHEMA}>>",
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller id.

    Returns ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` and ``jaccard``. Offsets
    are in UTF-8 bytes, and passages within a document may overlap. Words are split on whitespace, and only A-Z are
    lowercased. A passage begins and ends with a shingle that also occurs in its source. Texts with too few words
    produce no passages, and repetition within a single document is not reported.
    """
    texts = select_texts(docs)
    n_documents = require_one_text_per_id(texts)
    n_buckets = max(
        math.ceil(n_documents / _DOCUMENTS_PER_BUCKET),
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    search = FirstOccurrenceSearch(
        _WINDOW_DTYPE, config.windows, _PARTNER_DTYPE, _find_partners
    )
    request_schema = " long, ".join(_REQUEST_COLUMNS) + " long"
    with StepStore(docs.sparkSession) as steps:
        requests = steps.store(
            search.run(texts, n_buckets, config.requests, request_schema)
        )
        regions = steps.store(_verify_regions(texts, requests, config))
        additional_passages = find_additional_passages(
            regions.filter(F.col("text").isNotNull()), config, n_buckets, steps
        )
        passages = regions.select("doc_id", F.inline("passages")).union(
            additional_passages
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            "start", F.desc("end"), "source_id", "source_start"
        )
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        passages = passages.withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
        return steps.result(
            passages.filter(F.col("end") > F.col("reached")).drop("reached")
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the document texts.

    Returns ``doc_id``, ``n_passages``, ``removed_bytes``, ``source_ids`` and ``text``.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_gap = F.when(
        F.col("start") > F.col("resume"), F.struct("resume", "start")
    )
    removals = (
        passages.withColumn(
            "resume", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_passages"),
            F.array_sort(F.collect_set("source_id")).alias("source_ids"),
            F.array_sort(F.collect_list(preceding_gap)).alias("gaps"),
            F.max("end").alias("resume"),
        )
    )
    gaps = F.array_append(
        "gaps", F.struct("resume", F.octet_length("text").cast("long").alias("start"))
    )
    segments = bind_once(
        F.col("text").cast("binary"),
        lambda text_bytes: F.transform(
            gaps,
            lambda gap: text_bytes.substr(
                gap["resume"] + 1, gap["start"] - gap["resume"]
            ),
        ),
    )
    remaining_text = F.when(F.col("gaps").isNull(), F.col("text")).otherwise(
        F.array_join(segments.cast("array<string>"), "")
    )
    return (
        select_texts(docs)
        .join(prepare_for_text_join(removals, passages), "doc_id", "left")
        .withColumn("rest", remaining_text)
        .select(
            "doc_id",
            F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
            (F.octet_length("text") - F.octet_length("rest"))
            .cast("long")
            .alias("removed_bytes"),
            F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
            F.col("rest").alias("text"),
        )
    )
