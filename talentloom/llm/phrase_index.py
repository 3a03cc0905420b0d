"""Positional inverted index with phrase and proximity search, using only built-in DataFrame functions.

A word is a run of letters and digits, with A-Z lowercased. The index has one row per word occurrence: ``term`` (the
word's hash), ``doc_id`` and ``position``. Each file is sorted by term, so a posting list is stored as contiguous runs
of rows across many files, and no task has to hold the entire posting list of a frequent term.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentloom.llm.corpus import (
    StepStore,
    bind_once,
    skew_join_with_counts,
    salted_join,
    require_one_text_per_id,
    prepare_for_text_join,
    select_texts,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words are never empty, so the empty term is a safe end-of-document sentinel. Its position equals the word count.
_END_SENTINEL = ""

_LISTS_TO_INTERSECT = 2
_MAX_BROADCAST_TERMS = 500_000


def _extract_raw_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ASCII words use ``lower``, which gives the same result as ``translate`` but is much faster."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(text: Column) -> Column:
    """Tokenize text the same way as the index. Null text returns an empty array."""
    return F.transform(_extract_raw_words(F.coalesce(text, F.lit(""))), _ascii_lower)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index over ``docs``, backed by the persisted ``postings`` table."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of every document into a new Parquet table, without shuffling any text."""
        require_one_text_per_id(select_texts(docs))
        words = F.posexplode(
            F.concat(_extract_raw_words("text"), F.array(F.lit(_END_SENTINEL)))
        ).alias("position", "word")
        term = F.xxhash64(_ascii_lower(F.col("word"))).alias("term")
        postings = (
            select_texts(docs)
            .select("doc_id", words)
            .select(term, "doc_id", "position")
        )
        # Parquet v2 uses delta encoding, and the deltas within a posting list are small.
        writer = postings.sortWithinPartitions("term").write.option(
            "parquet.writer.version", "v2"
        )
        writer.option("parquet.enable.dictionary", "false").parquet(
            str(path), compression="zstd"
        )
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Load an index previously built from ``docs``."""
        reader = docs.sparkSession.read.schema("term long, doc_id long, position int")
        return cls(select_texts(docs), reader.parquet(str(path)))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_SENTINEL))
        )
        return sentinels.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def _frequencies(self, terms: DataFrame) -> DataFrame:
        """Return the posting list length of each of the materialized ``terms`` as ``count``.

        Postings are aggregated before any shuffle.
        """
        if terms.count() <= _MAX_BROADCAST_TERMS:
            return (
                self.postings.join(F.broadcast(terms), "term", "semi")
                .groupBy("term")
                .count()
            )
        return self.postings.groupBy("term").count().join(terms, "term")

    def _rarest_terms(self, phrases: DataFrame, steps: StepStore) -> DataFrame:
        """Return each phrase's rarest terms and their offsets, skipping phrases with a term missing from the corpus."""
        terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase", "offset", F.xxhash64("word").alias("term"))
        frequencies = steps.store(
            self._frequencies(steps.store(terms.select("term").distinct()))
        )
        phrase_window = Window.partitionBy("phrase")
        ranked = terms.join(frequencies, "term", "left").withColumns(
            {
                "rank": F.row_number().over(phrase_window.orderBy("count", "offset")),
                "lists": F.least(
                    F.count("*").over(phrase_window), F.lit(_LISTS_TO_INTERSECT)
                ).cast("int"),
                "possible": F.every(F.col("count").isNotNull()).over(phrase_window),
            }
        )
        rarest = ranked.filter(F.col("possible") & (F.col("rank") <= F.col("lists")))
        return steps.store(rarest.select("term", "phrase", "offset", "lists"))

    def _candidates(self, phrases: DataFrame, slop: int, steps: StepStore) -> DataFrame:
        """Find candidate start positions by intersecting the offset-adjusted postings of each phrase's rarest terms."""
        term_postings = salted_join(
            self.postings, self._rarest_terms(phrases, steps), "term", steps
        )
        start = F.col("position") - F.col("offset")
        starts = term_postings.withColumn(
            "start",
            F.explode(F.sequence(start - slop, start + slop)) if slop else start,
        )
        hit_counts = (
            starts.filter(F.col("start") >= 0)
            .groupBy("phrase", "lists", "doc_id", "start")
            .count()
        )
        return hit_counts.filter(F.col("count") >= F.col("lists")).select(
            "phrase", "doc_id", "start"
        )

    def search(self, queries: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the phrases in the ``words`` array column. Returns ``words``, ``doc_id``, ``start``.

        The first word is at ``start``, and every other word is within ``slop`` positions of its expected position.
        A ``slop`` of 0 matches exact phrases; larger values also allow inserted or transposed words.

        Intersecting the posting lists of the rarest terms leaves few candidates. These are verified against the
        document text, which is cheaper than shuffling the posting lists of common terms and rules out hash collisions.
        """

        def matches_phrase(doc_words: Column, candidate: Column) -> Column:
            def is_within_slop(word: Column, offset: Column) -> Column:
                position = candidate["start"] + offset
                tolerance = F.when(offset > 0, slop).otherwise(0)
                return F.exists(
                    F.sequence(position - tolerance, position + tolerance),
                    lambda i: _ascii_lower(F.get(doc_words, i)).eqNullSafe(word),
                )

            return F.forall(
                F.transform(candidate["words"], is_within_slop),
                lambda is_match: is_match,
            )

        with StepStore(queries.sparkSession) as steps:
            distinct_queries = (
                queries.select("words").filter(F.size("words") > 0).distinct()
            )
            phrases = steps.store(
                distinct_queries.withColumn("phrase", F.xxhash64("words"))
            )
            candidates = steps.store(self._candidates(phrases, slop, steps))
            phrase_counts = steps.store(
                candidates.groupBy("phrase").count().join(phrases, "phrase")
            )
            candidate_list = F.collect_list(F.struct("words", "start")).alias("places")
            candidates_by_doc = steps.store(
                skew_join_with_counts(candidates, phrase_counts, "phrase")
                .groupBy("doc_id")
                .agg(candidate_list)
            )
            candidate_docs = self.docs.join(
                prepare_for_text_join(candidates_by_doc.select("doc_id")),
                "doc_id",
                "semi",
            )
            verified = bind_once(
                _extract_raw_words("text"),
                lambda doc_words: F.filter(
                    "places", lambda candidate: matches_phrase(doc_words, candidate)
                ),
            )
            matches = (
                candidate_docs.join(candidates_by_doc, "doc_id")
                .select("doc_id", F.inline(verified))
                .distinct()
            )
            return steps.result(matches.select("words", "doc_id", "start"))
