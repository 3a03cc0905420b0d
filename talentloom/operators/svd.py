"""Truncated SVD: the leading right singular vectors of a distributed, sparse entity-by-item matrix A.

The method is a restarted block Krylov iteration on AᵀA. Each pass over the data multiplies a whole
block of vectors, so it needs only a few passes where MLlib's ``computeSVD`` needs about a hundred, and
it finds repeated singular values reliably.

The block has one row per item. Up to a configurable item limit it is broadcast, and each pass shuffles
only partial sums. Above the limit it is a DataFrame, and each pass joins it with the matrix twice,
broadcasting only the hot item and entity keys. The matrix is pre-partitioned once for each
join key, so a pass shuffles only vectors and partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.operators.relational import PrepartitionedTable, lookup_join
from talentloom.runtime import ScratchDirectory, checkpoint, materialize

MAX_BROADCAST_ITEMS = 100_000

_MAX_POPULAR_ITEMS = 50_000
_BLOCK_SIZE = 32
_NUM_RETAINED_VECTORS = 3 * _BLOCK_SIZE
_MAX_ITERATIONS = 200
# This relative residual bounds a vector's error at 0.25% when the gap to the next singular value is 1%.
_TOLERANCE = 5e-5
# Eigenvalues below this fraction of the largest are rounding error and lie beyond the numerical rank.
_NOISE_FLOOR = 1e-13


@dataclass(frozen=True)
class ItemFactors:
    """Each item's row of V, with the singular values in descending order."""

    singular_values: list[float]
    vectors: DataFrame
    key: Callable[[str], Column]
    max_broadcast: int

    def attach(
        self, df: DataFrame, item_col: str, output_col: str = "vector"
    ) -> DataFrame:
        """Add each row's item vector as ``output_col``, or null if the item is not in the matrix."""
        keyed_df = df.withColumn("_key", self.key(item_col))
        return lookup_join(
            keyed_df,
            self.vectors.toDF("_key", output_col),
            "_key",
            "left",
            self.max_broadcast,
        ).drop("_key")


@dataclass(frozen=True)
class _BroadcastBlock:
    """Item vectors held on the driver. ``rows`` has each entity's matrix entries, with items identified by hash."""

    rows: DataFrame
    hashes: np.ndarray
    values: np.ndarray

    def gram(self) -> np.ndarray:
        return self.values.T @ self.values

    def times(self, matrix: np.ndarray) -> _BroadcastBlock:
        return replace(self, values=self.values @ matrix)

    def peak_signs(self) -> np.ndarray:
        return np.where(self.values.max(axis=0) >= -self.values.min(axis=0), 1.0, -1.0)

    def with_product(self, width: int) -> _BroadcastBlock:
        """Append the product of AᵀA and the last ``width`` columns."""
        n_items = len(self.hashes)
        chunk_size = _BLOCK_SIZE
        padded_width = -(-width // chunk_size) * chunk_size
        broadcast_block = self.rows.sparkSession.sparkContext.broadcast(
            (self.hashes, self.values[:, -width:].T.copy())
        )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, vectors = broadcast_block.value
            product = np.zeros((padded_width, n_items))
            for batch in batches:
                entries = batch.column(0).flatten()
                entity_indices = np.repeat(
                    np.arange(batch.num_rows),
                    batch.column(0).value_lengths().to_numpy(),
                )
                item_indices = np.searchsorted(hashes, entries.field("hash").to_numpy())
                weights = entries.field("weight").to_numpy()
                for total, vector in zip(product, vectors):
                    scores = np.bincount(entity_indices, weights * vector[item_indices])
                    total += np.bincount(
                        item_indices,
                        weights * scores[entity_indices],
                        minlength=n_items,
                    )
            chunks = product.T.reshape(-1, chunk_size)
            nonzero_indices = np.flatnonzero(chunks.any(axis=1))
            yield pa.record_batch(
                [nonzero_indices, *chunks[nonzero_indices].T],
                ["strip", *(f"c{j}" for j in range(chunk_size))],
            )

        schema = "strip bigint, " + ", ".join(f"c{j} double" for j in range(chunk_size))
        sums = F.expr(f"array({', '.join(f'sum(c{j})' for j in range(chunk_size))})")
        totals = (
            self.rows.mapInArrow(multiply, schema).groupBy("strip").agg(sums).toArrow()
        )
        broadcast_block.destroy()
        chunks = np.zeros((n_items * padded_width // chunk_size, chunk_size))
        chunks[totals[0].to_numpy()] = (
            totals[1].combine_chunks().flatten().to_numpy().reshape(-1, chunk_size)
        )
        return replace(
            self,
            values=np.hstack(
                [self.values, chunks.reshape(n_items, padded_width)[:, :width]]
            ),
        )

    def to_factors(self, singular_values: list[float]) -> ItemFactors:
        offsets = np.arange(len(self.hashes) + 1, dtype=np.int32) * self.values.shape[1]
        table = pa.table(
            {
                "hash": self.hashes,
                "vector": pa.ListArray.from_arrays(offsets, self.values.ravel()),
            }
        )
        return ItemFactors(
            singular_values,
            self.rows.sparkSession.createDataFrame(table),
            F.xxhash64,
            len(table),
        )


@dataclass(frozen=True)
class _JoinedBlock:
    """Item vectors of size ``width`` in an (``item``, ``vector``) DataFrame, with the matrix partitioned by each join key."""

    by_item: PrepartitionedTable
    by_entity: PrepartitionedTable
    vectors: DataFrame
    width: int
    max_popular: int
    scratch: ScratchDirectory

    @classmethod
    def random(
        cls, entries: DataFrame, max_hot_keys: int, seed: int, scratch: ScratchDirectory
    ) -> _JoinedBlock:
        """Create a random initial block. A key is hot if its share of entries is one that at most ``max_hot_keys`` can reach.

        Entries of hot items stay sorted by entity, so most of each entity's sum is aggregated map-side.
        """
        sorted_entries = scratch.store(
            entries.repartitionByRange("entity", "item").sortWithinPartitions("entity")
        )
        by_item, by_entity = (
            PrepartitionedTable.store(sorted_entries, key, max_hot_keys, scratch)
            for key in ("item", "entity")
        )
        random_vector = F.expr(
            f"transform(sequence(1, {_BLOCK_SIZE}), j -> xxhash64({seed}, j, item) / pow(2, 63))"
        )
        vectors = entries.select("item").distinct().withColumn("vector", random_vector)
        return cls(by_item, by_entity, vectors, _BLOCK_SIZE, max_hot_keys, scratch)

    def gram(self) -> np.ndarray:
        width = self.width

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                values = batch.column(0).flatten().to_numpy().reshape(-1, width)
                total += values.T @ values
            yield pa.record_batch(
                [np.arange(total.size), total.ravel()], ["place", "value"]
            )

        partials = self.vectors.select("vector").mapInArrow(
            compute_partial_gram, "place bigint, value double"
        )
        return (
            partials.groupBy("place")
            .sum("value")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
            .reshape(width, width)
        )

    def times(self, matrix: np.ndarray) -> _JoinedBlock:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = (
                    batch["vector"].flatten().to_numpy().reshape(-1, len(matrix))
                    @ matrix
                )
                offsets = (
                    np.arange(batch.num_rows + 1, dtype=np.int32) * matrix.shape[1]
                )
                yield batch.set_column(
                    1, "vector", pa.ListArray.from_arrays(offsets, values.ravel())
                )

        schema = f"item {self.vectors.schema['item'].dataType.simpleString()}, vector array<double>"
        return replace(
            self,
            vectors=self.vectors.mapInArrow(multiply, schema),
            width=matrix.shape[1],
        )

    def peak_signs(self) -> np.ndarray:
        signs = [
            f"IF(max(vector[{j}]) >= -min(vector[{j}]), 1D, -1D)"
            for j in range(self.width)
        ]
        return np.array(self.vectors.selectExpr(*signs).first())

    def with_product(self, width: int) -> _JoinedBlock:
        """Append the product of AᵀA and the last ``width`` columns."""
        weighted_sum = F.expr(
            f"array({', '.join(f'sum(weight * part[{j}])' for j in range(width))})"
        ).alias("part")
        vectors = self.scratch.store(self.vectors)
        last_columns = vectors.select(
            "item", F.slice("vector", -width, width).alias("part")
        )
        scores = self.scratch.store(
            self.by_item.join(last_columns).groupBy("entity").agg(weighted_sum)
        )
        product = self.by_entity.join(scores).groupBy("item").agg(weighted_sum)
        extended = vectors.join(product, "item").withColumn(
            "vector", F.concat("vector", "part")
        )
        return replace(
            self,
            vectors=self.scratch.store(extended.drop("part")),
            width=self.width + width,
        )

    def to_factors(self, singular_values: list[float]) -> ItemFactors:
        return ItemFactors(
            singular_values, materialize(self.vectors), F.col, self.max_popular
        )


def _compute_ritz_pairs(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Ritz pairs of AᵀA in a basis S, largest first, from SᵀS and SᵀAᵀAS."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = gram_eigenvalues > 1e-6
    orthonormal = (
        scale[:, None]
        * gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
    )
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ ((projected + projected.T) / 2) @ orthonormal
    )
    return (
        ritz_values[::-1][:_NUM_RETAINED_VECTORS],
        (orthonormal @ rotation)[:, ::-1][:, :_NUM_RETAINED_VECTORS],
    )


def _iterate_until_converged(
    block: _BroadcastBlock | _JoinedBlock, n_new: int, rank: int
) -> ItemFactors:
    """Refine an initial block of ``n_new`` columns until the leading ``rank`` vectors have converged.

    Between iterations, the block's columns are the retained Ritz vectors, their images under AᵀA, and the
    unconverged residuals, which become the next iteration's search directions.
    """
    n_retained = 0
    for _ in range(_MAX_ITERATIONS):
        block = block.with_product(n_new)
        gram = block.gram()
        identity = np.eye(len(gram))
        basis = identity[:, np.r_[:n_retained, 2 * n_retained : 2 * n_retained + n_new]]
        images = identity[
            :, np.r_[n_retained : 2 * n_retained, 2 * n_retained + n_new : len(gram)]
        ]
        ritz_values, rotation = _compute_ritz_pairs(
            basis.T @ gram @ basis, basis.T @ gram @ images
        )
        basis = basis @ rotation
        images = images @ rotation

        residuals = (images - basis * ritz_values)[:, :_BLOCK_SIZE]
        residual_norms = np.sqrt(np.diag(block.times(residuals).gram()))
        unconverged = (
            residual_norms
            > _TOLERANCE * np.abs(ritz_values[:_BLOCK_SIZE])
            + _NOISE_FLOOR * ritz_values[0]
        )
        if not unconverged[:rank].any():
            effective_rank = int(
                np.sum(ritz_values[:rank] > _NOISE_FLOOR * ritz_values[0])
            )
            leading = np.pad(
                basis[:, :effective_rank], ((0, 0), (0, rank - effective_rank))
            )
            singular_values = np.pad(
                np.sqrt(ritz_values[:effective_rank]), (0, rank - effective_rank)
            )
            return block.times(leading * block.times(leading).peak_signs()).to_factors(
                singular_values.tolist()
            )
        block = block.times(np.hstack([basis, images, residuals[:, unconverged]]))
        n_retained = len(ritz_values)
        n_new = int(unconverged.sum())
    raise ArithmeticError(
        f"The singular vectors did not converge in {_MAX_ITERATIONS} passes."
    )


def compute_right_singular_vectors(
    matrix: DataFrame,
    entity_col: str,
    item_col: str,
    weight_col: str,
    rank: int = 8,
    seed: int = 42,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> ItemFactors:
    """Compute the uncentered truncated SVD of a matrix with one row per entry. The input should be materialized.

    Each vector's sign is chosen so that its largest-magnitude entry is positive. Vectors beyond the
    matrix's rank are zero. Entries with a null item are ignored.
    """
    if not 1 <= rank <= _BLOCK_SIZE:
        raise ValueError(f"rank must be from 1 to {_BLOCK_SIZE}.")
    entries = matrix.filter(F.col(item_col).isNotNull()).select(
        entity_col, item_col, F.col(weight_col).cast("double")
    )
    entries = entries.toDF("entity", "item", "weight")
    items = entries.select("item").distinct()
    item_hashes = (
        items.select(F.xxhash64("item"))
        .limit(max_broadcast_items + 1)
        .toArrow()[0]
        .to_numpy()
    )
    unique_hashes = np.unique(item_hashes)
    if len(item_hashes) == 0:
        return _BroadcastBlock(entries, unique_hashes, np.zeros((0, rank))).to_factors(
            [0.0] * rank
        )

    if len(item_hashes) > max_broadcast_items or len(unique_hashes) < len(item_hashes):
        with ScratchDirectory(entries.sparkSession) as scratch:
            block = _JoinedBlock.random(
                entries, min(max_broadcast_items, _MAX_POPULAR_ITEMS), seed, scratch
            )
            return _iterate_until_converged(block, _BLOCK_SIZE, rank)

    # An entity has at most one entry per item, so the item limit above also bounds the size of these lists.
    entry_list = F.collect_list(F.struct(F.xxhash64("item").alias("hash"), "weight"))
    # Each task emits partial sums for all of its items on every pass, so use at most one partition per core.
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    rows = entries.groupBy("entity").agg(entry_list).drop("entity").coalesce(n_cores)
    if len(unique_hashes) <= _NUM_RETAINED_VECTORS + _BLOCK_SIZE:
        return _iterate_until_converged(
            _BroadcastBlock(rows, unique_hashes, np.eye(len(unique_hashes))),
            len(unique_hashes),
            rank,
        )
    initial_vectors = np.random.default_rng(seed).standard_normal(
        (len(unique_hashes), _BLOCK_SIZE)
    )
    return _iterate_until_converged(
        _BroadcastBlock(checkpoint(rows), unique_hashes, initial_vectors),
        _BLOCK_SIZE,
        rank,
    )
