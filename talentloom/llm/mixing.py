"""Interleave corpus sources evenly according to target weights, using only DataFrame functions.

Each source's documents are shuffled once per epoch and split into fixed-size blocks. Blocks are scheduled by mapping
the van der Corput sequence through the sources' cumulative weights. The first ``2^m`` points of the sequence cover
each multiple of ``2^-m`` once, so every source gets exactly its quota of blocks and any contiguous range of the stream
approximates the target mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentloom.llm.corpus import (
    require_one_text_per_id,
    prepare_for_text_join,
    select_texts,
)
from talentloom.operators.ranking import with_row_number, with_running_count
from talentloom.runtime import broadcast_if_small, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Points are mapped to sources by an equi-join on this many leading bits, followed by an exact range filter.
_CELL_BITS = 12


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted sources and the null source get ``default``."""
    cases = [
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        source_idx % len(weights)
    ]


def compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, allocating a ``share`` of all words by ``weight``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Sources saturate in order of limit per unit of weight. Assuming that any number of them are
    saturated can only underestimate the words per unit of weight for the rest, so the maximum estimate is the true
    level and no iteration is needed.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    limit = F.col("source_size") * max_epochs
    sources = sources.withColumns(
        {"weight": F.greatest(weight, F.lit(0.0)), "limit": limit}
    )
    saturation_window = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * float(share) - F.coalesce(
        F.sum("limit").over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    levels = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    target = F.least(
        F.col("limit"),
        F.col("weight") * F.coalesce(F.max("level").over(all_rows), F.lit(0.0)),
    )
    return levels.select("source", "source_size", target.alias("target"))


def _van_der_corput(index: Column, n_bits: int) -> Column:
    """Return the van der Corput point at ``index``, scaled by ``2^n_bits``, by reversing the bits of the index."""
    return sum(
        (
            F.shiftleft(F.shiftright(index, bit).bitwiseAND(1), n_bits - 1 - bit)
            for bit in range(n_bits)
        ),
        F.lit(0),
    )


def build_block_schedule(quotas: DataFrame) -> DataFrame:
    """Interleave the ``blocks`` of each ``source_no``: one row per zero-based ``slot``, with its next ``block``."""
    cumulative_window = Window.orderBy("source_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    end = F.sum("blocks").over(cumulative_window)
    intervals = quotas.filter(F.col("blocks") > 0).select(
        "source_no", (end - F.col("blocks")).alias("first"), (end - 1).alias("last")
    )
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    shift = max(n_bits - _CELL_BITS, 0)
    cell_range = F.sequence(F.shiftright("first", shift), F.shiftright("last", shift))
    cells = intervals.withColumn("cell", F.explode(cell_range))
    point = _van_der_corput(F.col("id"), n_bits)
    slots = with_row_number(
        quotas.sparkSession.range(1 << n_bits).filter(point < total_blocks),
        ["id"],
        "slot",
    )
    points = slots.select("slot", point.alias("point")).withColumn(
        "cell", F.shiftright("point", shift)
    )
    assigned = points.join(broadcast_if_small(cells), "cell").filter(
        "point BETWEEN first AND last"
    )
    return with_row_number(
        assigned.select("slot", "source_no"), ["slot"], "block", by=["source_no"]
    )


def _shuffle_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents, take words up to its ``quota``, and split documents at block boundaries."""
    epoch = F.explode(
        F.sequence(F.lit(0), F.expr("(quota - 1) div source_size").cast("int"))
    )
    doc_epochs = docs.filter((F.col("size") > 0) & (F.col("quota") > 0)).select(
        "source_no", "quota", "doc_id", "size", "row_id", epoch.alias("epoch")
    )
    # row_id depends on partitioning, but it only breaks ties between interchangeable rows.
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id"),
        "doc_id",
        "size",
        "row_id",
    ]
    spans = with_running_count(
        doc_epochs, sort_keys, "size", "begin", by=["source_no"]
    ).filter(F.col("begin") < F.col("quota"))
    spans = spans.withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.col("quota"))
    )
    block_range = F.sequence(
        F.expr(f"begin div {block_words:d}"), F.expr(f"(end - 1) div {block_words:d}")
    )
    piece_start = F.greatest(F.col("begin"), F.col("block") * block_words)
    piece_end = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    return spans.withColumn("block", F.explode(block_range)).select(
        "source_no",
        "block",
        (piece_start % block_words).alias("offset"),
        "doc_id",
        "row_id",
        "epoch",
        (piece_start - F.col("begin")).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
        ((F.col("end") - F.col("begin")) / F.col("size")).alias("read_share"),
    )


@dataclass(frozen=True)
class MixPlan:
    """The planned output stream and its per-document statistics.

    ``pieces`` is the stream, to be read in ``slot`` and ``offset`` order. Each row covers ``n_words`` words of document
    ``doc_id``, starting at ``first_word``. ``read_share`` is the fraction of the document sampled in that epoch.

    ``documents`` has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the document's word count in the
    stream, including repeats), ``source``, ``first_slot`` and ``last_slot``. The last two are the first and last slots
    containing any of its words, and are null if the document was not sampled.
    """

    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``share`` times the corpus word count, sampling each ``source`` according to ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``, such as :func:`named_weights`. Words are split on
    whitespace. Each source contributes its target rounded to the nearest word, so its last block may be partial, and
    is read at most ``max_epochs`` times. Null is treated as a regular source. Texts without words are never sampled,
    and duplicate rows count as separate documents. The plan is deterministic for the same rows and ``seed``.
    """
    doc_sizes = select_texts(docs, "source").select(
        "doc_id",
        F.col("source").cast("string"),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_id", F.monotonically_increasing_id())
    )
    targets = compute_source_targets(doc_sizes, weight, share, max_epochs).withColumns(
        {
            "source_no": F.row_number().over(Window.orderBy("source")),
            "quota": F.round("target").cast("long"),
        }
    )
    targets = materialize(
        targets.withColumn("blocks", F.ceil(F.col("quota") / block_words))
    )
    target_lookup = broadcast_if_small(targets).withColumnRenamed("source", "name")
    docs_with_targets = doc_sizes.join(
        target_lookup, F.col("source").eqNullSafe(F.col("name"))
    )
    pieces = _shuffle_into_blocks(docs_with_targets, block_words, seed).join(
        build_block_schedule(targets), ["source_no", "block"]
    )
    slot_aggs = F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    doc_stats = pieces.groupBy("row_id").agg(
        F.sum("n_words").alias("taken"), *slot_aggs
    )
    documents = docs_with_targets.join(doc_stats, "row_id", "left").fillna(0, "taken")
    return MixPlan(
        pieces.select(
            "slot", "offset", "doc_id", "epoch", "first_word", "n_words", "read_share"
        ),
        documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
            "last_slot",
        ),
    )


def select_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` in stream order, once for each position where the document starts.

    A document truncated by its source's target is included in full if at least half of it was planned, and is dropped
    otherwise.
    """
    doc_starts = materialize(
        plan.pieces.filter("first_word = 0 AND read_share >= 0.5").select(
            "doc_id", "slot", "offset"
        )
    )
    texts = select_texts(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    if require_one_text_per_id(texts) < texts.count():
        # Each duplicate row already has its own entries in the plan, so deduplicate to avoid join fan-out.
        rows = rows.dropDuplicates(["doc_id"])
    return (
        rows.join(prepare_for_text_join(doc_starts), "doc_id")
        .orderBy("slot", "offset")
        .select("row.*")
    )
