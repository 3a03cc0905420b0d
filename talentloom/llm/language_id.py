"""Identify the language of a text from its mean subword embedding (fastText; Joulin et al., 2017).

Text is lower-cased and tokenized into words of Unicode letters and marks. Subwords are the character 1- to 4-grams of
each word, including its two boundary markers. They are hashed into an embedding table, their embeddings are averaged,
and a linear layer with a softmax gives each language's probability. Both layers are trained by stochastic gradient
descent on variable-length snippets of the sampled texts.

Averaging discards text length, and with it the amount of evidence. Snippets from held-out documents are therefore used
to calibrate a temperature that decreases with the subword count, and then the minimum score for accepting a prediction.
Embeddings are initialized to zero, so text in an unseen script gets near-uniform probabilities and is rejected.
"""

from __future__ import annotations

import io
import math
import sys
import unicodedata
from dataclasses import dataclass, fields, replace
from functools import cache, cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.llm.arrays import (
    sizes_to_offsets,
    flatten_utf8,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    chunk_text_batches,
)
from talentloom.llm.corpus import Batches, map_batches, select_texts
from talentloom.runtime import collect_at_most, create_local_df
from talentloom.sources import files

UNDETERMINED = "und"

_WORD_BOUNDARY = ord(" ")
_MAX_SUBWORD_LENGTH = 4
# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_CHARACTERS = 1 << 16
_MAX_SNIPPET_LENGTH = 256
_CALIBRATION_DIVISOR = 8


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language identification model.

    Training uses at most ``max_rows`` full documents, roughly balanced across languages. One in eight is held out for
    calibration, where at least ``precision`` of the accepted predictions must be correct. On a small sample, training
    runs for more than ``epochs`` epochs in order to reach ``min_steps`` steps.
    """

    max_rows: int = 4_000
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 1
    min_steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.5
    precision: float = 0.995
    seed: int = 0


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: lower case (a word boundary for non-word characters), and is-letter."""
    lowercase = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(character)[0] in "LM":
            lowercase[ord(character)], is_letter[ord(character)] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )
    return lowercase, is_letter


def spelled_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lower-case code points, with a boundary marker before each word.

    Returns the code points, each text's offsets into them, and a mask of the texts that contain a letter.
    """
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    code_points = np.frombuffer(
        flatten_utf8(prefixed)[0].decode().encode("utf-32-le"), "<u4"
    )
    bounds, (lowercase, is_letter) = (
        sizes_to_offsets(pc.utf8_length(prefixed).to_numpy()),
        _character_tables(),
    )
    characters = lowercase.take(code_points)
    keep_mask = characters != _WORD_BOUNDARY
    keep_mask[:-1] |= keep_mask[1:]
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), bounds[:-1])
    return (
        characters[keep_mask],
        sizes_to_offsets(row_sums(keep_mask, bounds)),
        has_letter,
    )


def subword_buckets(characters: np.ndarray, n_positions: int, bits: int) -> np.ndarray:
    """Return the hash bucket of the subword of each length starting at each of the first ``n_positions`` positions.

    Bucket 0 is reserved for positions where no such subword starts, and its embedding stays zero.
    """
    padded = np.full(n_positions + _MAX_SUBWORD_LENGTH, _WORD_BOUNDARY, np.uint32)
    padded[: min(len(characters), len(padded))] = characters[: len(padded)]
    buckets = np.empty((_MAX_SUBWORD_LENGTH, n_positions), np.uint32)
    hashes = np.zeros(n_positions, np.uint32)
    within_word = np.ones(n_positions, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[offset : offset + n_positions]
        ) * _MULTIPLIER
        if offset > 1:
            within_word &= (
                padded[offset - 1 : offset - 1 + n_positions] != _WORD_BOUNDARY
            )
        buckets[offset] = np.maximum(hashes >> (32 - bits), 1) * (
            within_word if offset else padded[:n_positions] != _WORD_BOUNDARY
        )
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Embedding and output layers, plus calibration: logits are multiplied by ``sharpness * subwords ** growth``."""

    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    @cached_property
    def _layers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two linear layers, fused to reduce work when there are fewer languages than dimensions."""
        if len(self.languages) < len(self.output):
            return self.embeddings @ self.output, np.eye(len(self.languages))
        return self.embeddings, self.output

    def logits(
        self, characters: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword counts of normalized texts. Long texts are summed in chunks."""
        (table, output), bits = self._layers, len(self.embeddings).bit_length() - 1
        sums = np.zeros((len(bounds) - 1, table.shape[1]))
        counts = np.zeros(len(bounds) - 1)
        for start in range(0, len(characters), _BATCH_CHARACTERS):
            chunk_offsets = (bounds - start).clip(0, _BATCH_CHARACTERS)
            buckets = subword_buckets(characters[start:], chunk_offsets[-1], bits)
            rows = np.flatnonzero(np.diff(chunk_offsets))
            sums[rows] += np.add.reduceat(
                table.take(buckets, axis=0).sum(axis=0),
                chunk_offsets[rows],
                dtype=float,
            )
            counts += row_sums((buckets > 0).sum(axis=0, dtype=np.uint8), chunk_offsets)
        return sums / np.maximum(counts, 1)[:, None] @ output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(logits * (self.sharpness * counts**self.growth)[:, None])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, or ``und`` and 0 if it has no letters."""
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        characters, bounds, has_letter = spelled_out(texts)
        # Round off floating-point noise that depends on a text's position in the batch.
        probabilities = self.probabilities(*self.logits(characters, bounds)).round(9)
        predictions = self.languages[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> LanguageModel:
        """Deserialize a model produced by :meth:`to_bytes`."""
        return cls(
            **{name: value[()] for name, value in np.load(io.BytesIO(content)).items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a file on any file system that Spark can access."""
        files.write_bytes(spark, path, self.to_bytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        return cls.from_bytes(files.read_bytes(spark, path))


@dataclass(frozen=True)
class _Snippets:
    """Word-aligned spans of normalized texts, each labelled with its language index."""

    characters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    def __getitem__(self, index: np.ndarray) -> _Snippets:
        return _Snippets(
            self.characters, self.starts[index], self.sizes[index], self.labels[index]
        )

    def spelled_out(self) -> tuple[np.ndarray, np.ndarray]:
        return self.characters[
            concat_ranges(self.starts, self.sizes)
        ], sizes_to_offsets(self.sizes)


def _snippet_starts(
    characters: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return start offsets that split all texts into contiguous snippets with log-uniform word counts."""
    word_starts = np.flatnonzero(characters == _WORD_BOUNDARY)
    split_points = np.cumsum(
        (_MAX_SNIPPET_LENGTH ** rng.random(len(word_starts))).astype(np.int64)
    )
    return np.union1d(
        word_starts[split_points[split_points < len(word_starts)]],
        bounds[bounds < len(characters)],
    )


def sgd_step(
    model: LanguageModel,
    characters: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one SGD step on a batch's summed log loss to both layers. Only its subwords' embeddings are updated."""
    buckets = subword_buckets(
        characters, len(characters), len(model.embeddings).bit_length() - 1
    )
    used_buckets = np.flatnonzero(np.bincount(buckets.ravel()))
    bucket_to_column = np.zeros(len(model.embeddings), np.int64)
    bucket_to_column[used_buckets] = np.arange(len(used_buckets))
    counts = np.bincount(
        (
            offsets_to_row_indices(bounds) * len(used_buckets)
            + bucket_to_column[buckets]
        ).ravel(),
        minlength=len(labels) * len(used_buckets),
    )
    frequencies = counts.reshape(len(labels), -1).astype(np.float32) * (
        used_buckets > 0
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    hidden = frequencies @ model.embeddings[used_buckets]
    logit_grads = _softmax(hidden @ model.output)
    logit_grads[np.arange(len(labels)), labels] -= 1
    model.embeddings[used_buckets] -= (
        learning_rate * frequencies.T @ (logit_grads @ model.output.T)
    )
    # Every text contributes to the entire output layer, so average its gradient over the batch.
    model.output[:] -= learning_rate / len(labels) * hidden.T @ logit_grads


def _train_on_snippets(
    snippets: _Snippets, languages: np.ndarray, config: LanguageTrainingConfig, rng
) -> LanguageModel:
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    model = LanguageModel(
        languages,
        embeddings,
        rng.standard_normal((config.dimensions, len(languages)), np.float32),
    )
    n_batches = math.ceil(len(snippets.labels) / config.batch_size)
    n_epochs = max(config.epochs, math.ceil(config.min_steps / n_batches))
    learning_rates = iter(
        np.linspace(
            config.learning_rate, 0, n_epochs * n_batches, endpoint=False
        ).tolist()
    )
    for _ in range(n_epochs):
        for batch_indices in np.array_split(
            rng.permutation(len(snippets.labels)), n_batches
        ):
            sgd_step(
                model,
                *snippets[batch_indices].spelled_out(),
                snippets.labels[batch_indices],
                next(learning_rates),
            )
    return model


def find_threshold_for_precision(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest score threshold that achieves ``precision``, or infinity if none does."""
    negated_scores, inverse = np.unique(-scores, return_inverse=True)
    meets_precision = (
        np.bincount(inverse, is_correct).cumsum()
        >= precision * np.bincount(inverse).cumsum()
    )
    return (
        float(-negated_scores[meets_precision][-1])
        if meets_precision.any()
        else math.inf
    )


def _calibrate_model(
    model: LanguageModel, snippets: _Snippets, precision: float
) -> LanguageModel:
    logits, counts = model.logits(*snippets.spelled_out())
    # Label smoothing as in Platt scaling: with n examples, assume each label is wrong with probability 1 / (n + 2).
    smoothing = 1 / (len(counts) + 2)

    def loss(candidate: LanguageModel) -> float:
        neg_log_probs = -np.log(candidate.probabilities(logits, counts) + 1e-300)
        return (
            (1 - smoothing) * neg_log_probs[np.arange(len(counts)), snippets.labels]
            + smoothing * neg_log_probs.mean(axis=1)
        ).sum()

    grid = product(np.geomspace(1 / 64, 4, 25).tolist(), np.linspace(0, 1, 6).tolist())
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=loss,
    )
    probabilities = model.probabilities(logits, counts).round(9)
    is_correct = probabilities.argmax(axis=1) == snippets.labels
    return replace(
        model,
        threshold=find_threshold_for_precision(
            probabilities.max(axis=1), is_correct, precision
        ),
    )


def fit_language_model(
    texts: pa.Array, languages: np.ndarray, config: LanguageTrainingConfig
) -> LanguageModel | None:
    """Train and calibrate a model on a sample, or return None if no text contains a letter.

    Calibration is skipped if the sample is too small to hold out any documents.
    """
    rng = np.random.default_rng(config.seed)
    normalized_chunks = [
        spelled_out(chunk["text"])
        for chunk in chunk_text_batches([pa.record_batch({"text": texts})])
    ]
    characters, sizes, has_letter = (
        np.concatenate(arrays)
        for arrays in zip(*((c, np.diff(b), h) for c, b, h in normalized_chunks))
    )
    if not has_letter.any():
        return None
    known_languages = np.unique(languages[has_letter])
    bounds = sizes_to_offsets(sizes)
    is_holdout = np.zeros(len(languages), bool)
    for language in known_languages:
        doc_indices = np.flatnonzero(has_letter & (languages == language))
        is_holdout[doc_indices[_CALIBRATION_DIVISOR - 1 :: _CALIBRATION_DIVISOR]] = True
    starts = _snippet_starts(characters, bounds, rng)
    snippet_to_doc = bounds.searchsorted(starts, "right") - 1
    labels = known_languages.searchsorted(languages)[snippet_to_doc]
    snippets = _Snippets(characters, starts, np.diff(starts, append=bounds[-1]), labels)
    model = _train_on_snippets(
        snippets[(has_letter & ~is_holdout)[snippet_to_doc]],
        known_languages,
        config,
        rng,
    )
    return (
        _calibrate_model(model, snippets[is_holdout[snippet_to_doc]], config.precision)
        if is_holdout.any()
        else model
    )


def _sample_by_language(docs: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Draw a stratified sample of at most ``max_rows`` labelled documents, by id to avoid shuffling unsampled text.

    A document's hash times its language's document count is roughly proportional to its rank within that language.
    Taking the lowest products therefore balances the languages without shuffling a whole language into one partition.
    """
    labelled = select_texts(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    ids = labelled.select("doc_id", "lang").distinct()
    if (
        language_counts := collect_at_most(ids.groupBy("lang").count(), config.max_rows)
    ) is None:
        raise ValueError(
            f"A sample of {config.max_rows} documents cannot hold all languages."
        )
    ids_with_counts = ids.join(
        F.broadcast(
            create_local_df(
                docs.sparkSession, language_counts, "lang string, size double"
            )
        ),
        "lang",
    )
    approx_rank = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id"), 1
    ) * F.col("size")
    sampled_ids = ids_with_counts.orderBy(approx_rank, "doc_id", "lang").limit(
        config.max_rows
    )
    sampled_docs = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "semi")
    return sampled_docs.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from a bounded sample of the labelled documents.

    Training runs on a single executor, and only the model is collected to the driver. The result does not depend on row
    order or partitioning. Rows are deduplicated by id and language. If no labelled text contains a letter, the returned
    model has no languages.
    """

    def fit_partition(batches: Batches):
        if record_batches := list(batches):
            sample = pa.concat_batches(record_batches).sort_by(
                [("doc_id", "ascending"), ("lang", "ascending")]
            )
            if model := fit_language_model(
                sample["text"], np.array(sample["lang"].to_pylist()), config
            ):
                yield {"model": [model.to_bytes()]}

    model_rows = map_batches(
        _sample_by_language(docs, config).repartition(1), fit_partition, "model binary"
    ).collect()
    if not model_rows:
        return LanguageModel(np.array([], str), np.zeros((2, 1)), np.zeros((1, 0)))
    return LanguageModel.from_bytes(model_rows[0].model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, its probability ``score`` and ``reliable_lang``.

    ``reliable_lang`` is the prediction if its score is above 0.5 and at least the model's threshold, and ``und``
    otherwise. Null texts, texts without letters, and all texts when the model has no languages get ``und`` in both
    columns and a score of 0. Predictions use only the text, without truncation; ties go to the language sorting first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.to_bytes())

    def predict_partition(batches: Batches):
        local_model = LanguageModel.from_bytes(broadcast_model.value)
        for chunk in chunk_text_batches(batches):
            language, score = local_model.predict(chunk["text"])
            reliable_lang = np.where(
                (score > 0.5) & (score >= local_model.threshold), language, UNDETERMINED
            )
            yield {
                "doc_id": chunk["doc_id"],
                "lang_pred": language,
                "score": score,
                "reliable_lang": reliable_lang,
            }

    return map_batches(
        select_texts(docs),
        predict_partition,
        "doc_id long, lang_pred string, score double, reliable_lang string",
    )
