"""Arithmetic on vectors: dense ones as ``array<double>``, and sparse counts as maps."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal rather than one literal per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def value_counts(values: Column) -> Column:
    """Map each distinct array element to its count, with keys in ascending order. The array must have no nulls."""

    def count_sorted(sorted_arr: Column) -> Column:
        def build_count_map(ends: Column) -> Column:
            lengths = F.transform(
                ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            )
            return F.map_from_arrays(
                F.transform(ends, lambda end: sorted_arr[end]),
                lengths.cast("array<long>"),
            )

        run_ends = F.transform(
            sorted_arr,
            lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_arr, i + 1)), i),
        )
        return bind_once(F.array_compact(run_ends), build_count_map)

    return bind_once(F.sort_array(values), count_sorted)


def sum_count_maps(*count_maps: Column) -> Column:
    """Sum integer-keyed count maps into a struct of ascending ``labels`` and their ``counts``.

    Null maps are treated as empty. Spark's map functions are interpreted entry by entry, so the merge runs on whole
    batches in an Arrow UDF instead.
    """

    @F.arrow_udf("struct<labels array<int>, counts array<long>>")
    def merge_counts(labels: pa.Array, counts: pa.Array) -> pa.Array:
        n_rows = len(labels)
        row_ids = np.repeat(np.arange(len(labels)), labels.value_lengths())
        labels = labels.flatten().cast(pa.int32()).to_numpy()
        counts = counts.flatten().to_numpy()
        composite_keys = (row_ids << 32) + labels
        order = np.argsort(composite_keys, kind="stable")
        group_starts = np.flatnonzero(
            np.diff(composite_keys[order], prepend=-(1 << 32))
        )
        bounds = (
            row_ids[group_starts].searchsorted(np.arange(n_rows + 1)).astype(np.int32)
        )
        sums = labels[order[group_starts]], np.add.reduceat(counts[order], group_starts)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(bounds, arr) for arr in sums],
            ["labels", "counts"],
        )

    maps = [
        F.coalesce(column, F.create_map().cast("map<long, long>"))
        for column in count_maps
    ]
    return merge_counts(
        F.concat(*map(F.map_keys, maps)),
        F.concat(*map(F.map_values, maps)).cast("array<long>"),
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine_similarity(
    left: Column, right: Column, norm_product: Column | None = None
) -> Column:
    """Compute cosine similarity, clamped to [-1, 1]. Return 0 if either vector is zero.

    Pass ``norm_product`` to reuse precomputed norms.
    """
    denominator = norm(left) * norm(right) if norm_product is None else norm_product
    cosine = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(dot(left, right), denominator))
    )
    return F.when(denominator == 0, 0.0).when(denominator > 0, cosine)
