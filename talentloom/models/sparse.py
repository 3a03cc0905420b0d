"""Sparse encoding for count features with too many labels for one column each, such as courses or subword tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from talentloom.functions.vectors import sum_count_maps
from talentloom.models.encoding import SPARSE_BYTES, VECTOR_COL, Encoding
from talentloom.operators.keys import require_columns

# MLlib keeps a linear model's coefficients on the driver, where the optimiser holds about twenty copies of them.
MAX_INPUTS = 1 << 25


@dataclass(frozen=True)
class SparseEncoding(Encoding):
    """L2-normalised TF-IDF encoding of label counts, with IDF weights fitted on a fold's training rows.

    All ``features`` except the last are maps from label index (below ``n_labels``) to count, and are summed. The last
    is a segment code (below ``n_segments``), such as a job category. The vector contains the weighted counts twice, in
    a shared block and in a block for the row's segment, plus a segment indicator. This lets a linear model learn
    per-segment coefficients for each label. Rows without a known segment populate only the shared block.

    A label that occurs in ``d`` of ``N`` training rows has weight ``ln((N + 1) / (d + 1))``; unseen labels are ignored.
    ``damped`` enables sublinear TF scaling, which first replaces a count ``n`` with ``1 + ln(n)``.
    """

    n_labels: int
    n_segments: int
    damped: bool = False
    labels_per_row: int = 100

    def __post_init__(self):
        if self.n_inputs > MAX_INPUTS:
            raise ValueError(
                f"A model cannot have {self.n_inputs} inputs. With n_segments=0, it has one per label."
            )

    @property
    def n_inputs(self) -> int:
        """The size of the final feature vector."""
        return self.n_labels + self.n_segments * (self.n_labels + 1)

    @property
    def values_per_row(self) -> int:
        return 2 * self.labels_per_row

    @property
    def bytes_per_row(self) -> int:
        return SPARSE_BYTES * self.values_per_row

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and a struct of ascending ``labels``, their ``counts`` and the ``segment``."""
        require_columns(df, self.features, "The table to encode")
        *count_maps, segment_code = map(F.col, self.features)
        segment = (
            F.when(segment_code.between(0, self.n_segments - 1), segment_code)
            .otherwise(-1)
            .cast("int")
        )
        return df.select(
            *keep,
            sum_count_maps(*count_maps).withField("segment", segment).alias(VECTOR_COL),
        )

    def fit(self, train_df: DataFrame) -> pa.Table:
        """Compute the document frequency (``rows``) and IDF ``weight`` of each ``label_no``."""
        seen = (
            train_df.select(F.explode(F.col(VECTOR_COL)["labels"]).alias("label"))
            .groupBy("label")
            .count()
            .toArrow()
        )
        doc_freq = np.zeros(self.n_labels, np.int64)
        doc_freq[seen["label"].to_numpy()] = seen["count"].to_numpy()
        idf = np.where(
            doc_freq > 0, np.log((train_df.count() + 1) / (doc_freq + 1)), 0.0
        )
        return pa.table(
            {"label_no": np.arange(self.n_labels), "rows": doc_freq, "weight": idf}
        )

    def finish(self, fitted: pa.Table) -> Column:
        """Build the feature vector column with an Arrow UDF, since Spark SQL has no sparse vector constructor."""
        idf = fitted["weight"].to_numpy()
        vector_type = to_arrow_type(VectorUDT())
        n_labels = self.n_labels
        n_inputs = self.n_inputs
        sublinear_tf = self.damped

        @F.arrow_udf(VectorUDT())
        def to_vectors(
            sizes: pa.Array, labels: pa.Array, counts: pa.Array, segments: pa.Array
        ) -> pa.Array:
            labels = labels.flatten().to_numpy()
            counts = counts.flatten().to_numpy()
            segments = segments.to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes.to_numpy())
            values = idf[labels] * (1 + np.log(counts) if sublinear_tf else counts)
            row, labels, values = (
                row[values != 0],
                labels[values != 0],
                values[values != 0],
            )
            values /= np.sqrt(np.bincount(row, values**2))[row]

            block_start = n_labels + segments * (n_labels + 1)
            segment_rows = np.flatnonzero(segments >= 0)
            has_segment = segments[row] >= 0
            indices = np.concatenate(
                [
                    labels,
                    (block_start[row] + labels)[has_segment],
                    block_start[segment_rows] + n_labels,
                ]
            )
            values = np.concatenate(
                [values, values[has_segment], np.ones(len(segment_rows))]
            )
            row = np.concatenate([row, row[has_segment], segment_rows])
            order = np.argsort(row, kind="stable")
            offsets = np.cumulative_sum(
                np.bincount(row, minlength=len(sizes)),
                dtype=np.int32,
                include_initial=True,
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries[order])
                for entries in (indices, values)
            ]
            is_dense = np.zeros(len(sizes), np.int8)
            vector_size = np.full(len(sizes), n_inputs, np.int32)
            return pa.StructArray.from_arrays(
                [is_dense, vector_size, *list_arrays], vector_type.names
            ).cast(vector_type)

        encoded = F.col(VECTOR_COL)
        vector = to_vectors(
            F.size(encoded["labels"]),
            encoded["labels"],
            encoded["counts"],
            encoded["segment"],
        )
        return vector.alias(VECTOR_COL, metadata={"ml_attr": {"num_attrs": n_inputs}})
