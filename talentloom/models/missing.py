"""An encoding that lets a single tree split route a feature's missing values to either side or isolate them.

MLlib trees do not support missing values, so each feature is encoded three times: imputed below all training values,
imputed above them, and as a missing indicator. A split on the first or second groups missing values with the low or
high values (Twala et al., 2008), and a split on the indicator gives them their own branch. The indicator also
distinguishes a missing value from a real value that happens to equal a fill value at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.vectors import constant_array
from talentloom.models.encoding import VECTOR_COL, Encoding, feature_array
from talentloom.operators.keys import require_columns

_FILL_COLUMNS = ("low_fill", "high_fill")
_INPUTS_PER_FEATURE = len(_FILL_COLUMNS) + 1
# Larger magnitudes, including infinity, are treated as missing to keep the fill values and MLlib's thresholds finite.
_MAX_MAGNITUDE = 1e300


@dataclass(frozen=True)
class MissingAwareEncoding(Encoding):
    """Encodes numeric columns in a fixed order as three blocks: low-imputed, high-imputed and missing indicators."""

    @property
    def values_per_row(self) -> int:
        return _INPUTS_PER_FEATURE * len(self.features)

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and an array of raw feature values, with null for missing or non-finite ones."""
        require_columns(df, self.features, "The table to encode")
        values = F.transform(
            feature_array(self.features),
            lambda value: F.when(F.abs(value) <= _MAX_MAGNITUDE, value),
        )
        return df.select(*keep, values.alias(VECTOR_COL))

    def fit(self, train_df: DataFrame) -> pa.Table:
        """Compute the ``missing_rows`` count and the low and high fill values for each ``feature``.

        If a feature has no missing values in training, the trees cannot learn to route them, so its mean is imputed.
        """
        min_value = F.min("value")
        max_value = F.max("value")
        null_count = F.count_if(F.col("value").isNull())
        margin = F.greatest(F.abs(min_value), F.abs(max_value)) + 1
        fills = [
            F.coalesce(
                F.when(null_count > 0, sentinel).otherwise(F.avg("value")), F.lit(0.0)
            ).alias(name)
            for name, sentinel in zip(
                _FILL_COLUMNS, (min_value - margin, max_value + margin), strict=True
            )
        ]
        long_df = train_df.select(F.posexplode(VECTOR_COL).alias("place", "value"))
        stats = {
            row.place: row
            for row in long_df.groupBy("place")
            .agg(null_count.alias("missing_rows"), *fills)
            .collect()
        }
        rows = [
            stats.get(index, (index, 0, 0.0, 0.0))[1:]
            for index in range(len(self.features))
        ]
        return pa.table(
            [list(self.features), *map(list, zip(*rows))],
            ["feature", "missing_rows", *_FILL_COLUMNS],
        )

    def finish(self, fitted: pa.Table) -> Column:
        fills = [
            constant_array(fitted[name].to_pylist(), "double") for name in _FILL_COLUMNS
        ]
        imputed = [
            F.zip_with(
                VECTOR_COL,
                fill,
                lambda value, fill_value: F.coalesce(value, fill_value),
            )
            for fill in fills
        ]
        missing_flags = F.transform(
            VECTOR_COL, lambda value: value.isNull().cast("double")
        )
        metadata = {"ml_attr": {"num_attrs": self.values_per_row}}
        return array_to_vector(F.concat(*imputed, missing_flags)).alias(
            VECTOR_COL, metadata=metadata
        )

    def inputs_for(self, feature: str) -> Column:
        """Return the entries of the final feature vector that encode ``feature``."""
        indices = range(
            self.features.index(feature), self.values_per_row, len(self.features)
        )
        return F.array(
            *[vector_to_array(F.col(VECTOR_COL))[index] for index in indices]
        )
