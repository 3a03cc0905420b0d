"""Encode DataFrame columns as the feature vector for a classifier.

An encoding has two stages. The first is stateless, so it is applied once for all folds. The optional second stage is
fitted on each fold's training rows and saved with that fold's model. This prevents data leakage between folds.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import quoted
from talentloom.operators.keys import require_columns

VECTOR_COL = "_vector"

# During training, MLlib stores a bin index for each input feature of a tree, and an index and a value for each entry
# of a sparse vector.
BINNED_BYTES = 4
SPARSE_BYTES = 12

# MLlib rejects missing values, so they are encoded as the implicit zeros of a sparse vector, which add no training cost.
# This offset is added to all other values. It only changes true zeros, so a split can distinguish them from missing values.
_NONZERO_OFFSET = "1e-30D"
# Round to about nine decimals. Otherwise a split could separate values that differ only by floating-point error.
_ROUNDING_SCALE = f"{2**30}D"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def get_feature_names(df: DataFrame, exclude: Collection[str]) -> tuple[str, ...]:
    """Return all column names except ``exclude``, sorted so that the result does not depend on join order."""
    return tuple(sorted(set(df.columns) - set(exclude)))


def feature_array(features: Sequence[str]) -> Column:
    """The features as one ``array<double>``, with nulls where they are missing."""
    return F.expr(
        f"array({', '.join(f'CAST({quoted(name)} AS double)' for name in features)})"
    )


def _finite_or_zero(value: str) -> str:
    # Infinity times zero is NaN, so infinite values are also treated as missing.
    return f"coalesce(nanvl(rint({value} * {_ROUNDING_SCALE}) / {_ROUNDING_SCALE} + ({value} * 0D + {_NONZERO_OFFSET}), 0D), 0D)"


@dataclass(frozen=True)
class Encoding(ABC):
    """Base class that defines a model's feature columns and how they are encoded. Fields are serialized as JSON."""

    features: tuple[str, ...]

    @property
    @abstractmethod
    def values_per_row(self) -> int:
        """Approximate number of values in an encoded row."""

    @property
    def bytes_per_row(self) -> int:
        """Approximate training memory per row, in bytes."""
        return BINNED_BYTES * self.values_per_row

    @abstractmethod
    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Apply the first stage and return the ``keep`` columns and ``VECTOR_COL``.

        Features are resolved by name, and a missing column raises an error.
        """

    def fit(self, train_df: DataFrame) -> pa.Table | None:
        """Fit the second stage on a fold's training rows. Its state is a table with at most one row per model input."""
        return None

    def finish(self, fitted: pa.Table) -> Column:
        """Apply the second stage, which turns the first stage's ``VECTOR_COL`` into the classifier's feature vector."""
        return F.col(VECTOR_COL)


@dataclass(frozen=True)
class NumericEncoding(Encoding):
    """Assembles numeric columns into a vector in a fixed order."""

    @property
    def values_per_row(self) -> int:
        return len(self.features)

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        require_columns(df, self.features, "The table to encode")
        values_sql = ", ".join(
            _finite_or_zero(f"double({quoted(name)})") for name in self.features
        )
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        dense_df = df.select(
            *keep,
            array_to_vector(F.expr(f"array({values_sql})")).alias(
                "_dense", metadata=metadata
            ),
        )
        assembled_df = VectorAssembler(
            inputCols=["_dense"], outputCol=VECTOR_COL
        ).transform(dense_df)
        return assembled_df.select(
            *keep, F.col(VECTOR_COL).alias(VECTOR_COL, metadata=metadata)
        )


@dataclass(frozen=True)
class TextEncoding(Encoding):
    """Hashed bag of words, plus feature crosses of each word with the text's first line.

    The first line identifies the prediction target, such as a job category. The crosses let a linear
    model weight the same history differently for each target.
    """

    features: tuple[str] = ("text",)
    max_tokens: int = 1024
    buckets: int = 1 << 15

    @property
    def values_per_row(self) -> int:
        return self.max_tokens // 4

    @property
    def bytes_per_row(self) -> int:
        return SPARSE_BYTES * self.values_per_row

    def words(self, text: Column) -> Column:
        """Tokenize a text and return its first ``max_tokens`` words."""
        return F.slice(
            F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0),
            1,
            self.max_tokens,
        )

    def apply(
        self, df: DataFrame, keep: Sequence[str], continued_by: str | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns and the feature vector for the text's first ``max_tokens`` words.

        When many texts share the same trailing lines, tokenize those once with :meth:`words` and pass the name of
        the resulting column as ``continued_by``.
        """
        require_columns(df, self.features, "The table to encode")
        text = F.col(self.features[0])
        words = (
            self.words(text)
            if continued_by is None
            else F.concat(self.words(text), continued_by)
        )
        tokens_df = df.select(
            *keep,
            F.xxhash64(self.words(F.substring_index(text, "\n", 1))).alias("_heading"),
            F.array_distinct(F.slice(words, 1, self.max_tokens)).alias("_words"),
        )
        terms = F.expr(
            "concat(transform(_words, w -> hash(w)), transform(_words, w -> hash(_heading, w)))"
        )
        hasher = HashingTF(
            inputCol="_terms",
            outputCol=VECTOR_COL,
            numFeatures=self.buckets,
            binary=True,
        )
        return hasher.transform(tokens_df.withColumn("_terms", terms)).select(
            *keep, VECTOR_COL
        )


def ensure_encoded(df: DataFrame, encoding: Encoding, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and ``VECTOR_COL``, applying the encoding only if that column is absent."""
    return (
        df.select(*keep, VECTOR_COL)
        if VECTOR_COL in df.columns
        else encoding.apply(df, keep)
    )
