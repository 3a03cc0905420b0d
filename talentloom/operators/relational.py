"""Unions, reshaping, and joins for attaching features and labels by key."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from talentloom.functions.names import deduplicate_names, quoted
from talentloom.functions.vectors import constant_array
from talentloom.operators.keys import require_columns
from talentloom.runtime import (
    ScratchDirectory,
    collect_at_most,
    create_local_df,
    materialize,
    get_shuffle_partitions,
    repartition_for_parallelism,
)

MAX_INLINE_MEMBERS = 1_000
MAX_BROADCAST_KEYS = 100_000
_MIN_TILES = 32
_UNION_BATCH_SIZE = 32
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class KeyedFeatures(NamedTuple):
    """A feature table that is unique on ``keys``, and the prefix added to its non-key columns when joined."""

    table: DataFrame
    keys: tuple[str, ...]
    prefix: str = ""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_in_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Apply :func:`union_all` to any number of DataFrames, materializing batches to keep query plans small."""
    while len(dfs) > _UNION_BATCH_SIZE:
        dfs = [
            materialize(union_all(batch)) for batch in batched(dfs, _UNION_BATCH_SIZE)
        ]
    return union_all(dfs)


def split_by_value(
    df: DataFrame, column: str, values: Sequence[str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return a DataFrame for each of ``values`` found in ``column``, and one for the unmatched rows.

    The input is written once, partitioned by value, so each result reads only its own files.
    """
    part_ids_df = create_local_df(
        df.sparkSession, enumerate(values), "_part int, _value string"
    )
    tagged_df = df.join(
        part_ids_df, F.col(column).cast("string") == F.col("_value"), "left"
    ).drop("_value")
    partitioned_df = materialize(tagged_df.fillna(-1, "_part"), partition_by="_part")
    present_parts = sorted(
        part
        for (part,) in partitioned_df.filter("_part >= 0")
        .select("_part")
        .distinct()
        .collect()
    )
    dfs_by_value = {
        values[part]: partitioned_df.filter(F.col("_part") == part).drop("_part")
        for part in present_parts
    }
    return dfs_by_value, partitioned_df.filter("_part < 0").drop("_part")


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that holds each one's key in the mapping."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def split_labeled(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into labeled rows for training and unlabeled rows for scoring."""
    return df.filter(F.col(label_col).isNotNull()), df.filter(F.col(label_col).isNull())


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format with the ``keep`` columns, ``column_name`` and ``value``, retaining nulls."""
    cast_exprs = ", ".join(
        f"CAST({quoted(column)} AS {value_type})" for column in columns
    )
    values = F.expr(f"CAST(array({cast_exprs}) AS array<{value_type}>)")
    return df.select(*keep, F.posexplode(values).alias("_position", "value")).select(
        *keep,
        constant_array(columns, "string")[F.col("_position")].alias("column_name"),
        "value",
    )


def with_overall_segment(df: DataFrame, segment_col: str) -> DataFrame:
    """Duplicate each row under the segment 'all', so one aggregation yields per-segment and overall results.

    The added ``scope`` column is 'all' for the duplicates and the segment column's name otherwise.
    """
    exploded_df = df.withColumn(
        "scope", F.explode(F.array(F.lit(segment_col), F.lit("all")))
    )
    return exploded_df.withColumn(
        segment_col,
        F.when(F.col("scope") == "all", "all").otherwise(
            F.col(segment_col).cast("string")
        ),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key, breaking ties by the highest remaining column values."""
    value_cols = [column for column in df.columns if column not in (*keys, order_col)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(order_col, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def cross_join_dimension(
    df: DataFrame, dimension_df: DataFrame, max_inline: int = MAX_INLINE_MEMBERS
) -> DataFrame:
    """Cross join with a dimension table, such as months or job categories.

    A dimension of up to ``max_inline`` rows is inlined in the query plan as a literal, avoiding a shuffle.
    Larger dimensions use a tiled sort-merge join, so neither side has to fit in a single task.
    """
    json_rows = collect_at_most(
        dimension_df.select(F.to_json(F.struct("*"), _LOSSLESS_TIMESTAMP_OPTIONS)),
        max_inline,
    )
    if json_rows is not None:
        json_literal = F.lit(f"[{','.join(row[0] for row in json_rows)}]")
        return df.select(
            "*",
            F.inline(
                F.from_json(
                    json_literal,
                    ArrayType(dimension_df.schema),
                    _LOSSLESS_TIMESTAMP_OPTIONS,
                )
            ),
        )

    n_tiles = max(_MIN_TILES, 2 * isqrt(get_shuffle_partitions(df.sparkSession)))

    def assign_tiles(side_df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        tile = F.pmod(F.hash(*map(quoted, side_df.columns)), F.lit(n_tiles))
        return side_df.select(
            "*",
            tile.alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias(replica_col),
        )

    tile_cols = ["_row_tile", "_member_tile"]
    return (
        assign_tiles(df, *tile_cols)
        .join(assign_tiles(dimension_df, *reversed(tile_cols)).hint("merge"), tile_cols)
        .drop(*tile_cols)
    )


def _find_hot_keys(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return, as ``_hot``, the keys with at least ``1 / max_keys`` of the rows. There are at most ``max_keys``."""
    counts_df = df.groupBy(F.col(key).alias("_hot")).count()
    return counts_df.filter(F.col("count") * max_keys >= df.count()).drop("count")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Inner or left join a possibly skewed DataFrame to a narrow, materialized lookup table that is unique on ``key``.

    The whole lookup is broadcast if it has at most ``max_broadcast`` keys. Otherwise only the hot keys (those with
    at least ``1 / max_broadcast`` of the rows) are broadcast, and only the rows of the remaining keys are shuffled.
    """
    if lookup_df.count() <= max_broadcast:
        return df.join(F.broadcast(lookup_df), key, how)
    hot_keys_df = F.broadcast(materialize(_find_hot_keys(df, key, max_broadcast)))
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_df = df.join(hot_keys_df, is_hot, "semi").join(
        F.broadcast(lookup_df.join(hot_keys_df, is_hot, "semi")), key, how
    )
    return hot_df.unionByName(
        df.join(hot_keys_df, is_hot, "anti").join(lookup_df, key, how)
    )


@dataclass(frozen=True)
class PrepartitionedTable:
    """A table that is written once so it can be joined repeatedly on ``key`` without being shuffled.

    Rows with hot keys keep their original partitioning and use a broadcast join. All other rows are bucketed.
    """

    key: str
    hot_keys: DataFrame
    hot: DataFrame
    others: DataFrame

    @classmethod
    def store(
        cls, df: DataFrame, key: str, max_broadcast: int, scratch: ScratchDirectory
    ) -> PrepartitionedTable:
        """Split a materialized table into hot-key and bucketed parts, with at most ``max_broadcast`` hot keys."""
        hot_keys_df = F.broadcast(
            scratch.store(_find_hot_keys(df, key, max_broadcast).toDF(key))
        )
        hot_df, non_hot_df = (
            df.join(hot_keys_df, key, how) for how in ("semi", "anti")
        )
        return cls(
            key,
            hot_keys_df,
            scratch.store(hot_df),
            scratch.store_bucketed(non_hot_df, key),
        )

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join to a narrow, materialized lookup table with one row per key."""
        hot_lookup_df = F.broadcast(lookup_df.join(self.hot_keys, self.key, "semi"))
        return self.hot.join(hot_lookup_df, self.key).unionByName(
            self.others.join(lookup_df, self.key)
        )


def lookup_join_by_digest(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run :func:`lookup_join` on the MD5 digest of a potentially long join key, such as a title.

    Only the digest is shuffled or broadcast, and the key column is dropped from the result.
    """
    digest = F.unhex(F.md5(F.col(key).cast("string")))
    return lookup_join(
        df.withColumn(key, digest), lookup_df.withColumn(key, digest), key, how
    ).drop(key)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, right_rows_per_task: int = 64
) -> DataFrame:
    """Inner join with salting, for a many-to-many key that may be skewed on both sides.

    Adaptive query execution detects skew from input sizes, so it misses joins where only the output is large.
    Here each key's right rows are split across salt values, and only that key's left rows are replicated for each.
    """
    salt_counts_df = materialize(
        right_df.groupBy(key).agg(
            F.ceil(F.count("*") / right_rows_per_task).alias("_shares")
        )
    )
    salt = F.pmod(F.xxhash64(*map(quoted, right_df.columns)), "_shares")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    replicated_df = (
        left_df.join(salt_counts_df, key)
        .withColumn("_share", all_salts)
        .drop("_shares")
    )
    salted_df = (
        right_df.join(salt_counts_df, key).withColumn("_share", salt).drop("_shares")
    )
    join_keys = [key, "_share"]
    return (
        repartition_for_parallelism(replicated_df, join_keys)
        .join(repartition_for_parallelism(salted_df, join_keys), join_keys)
        .drop("_share")
    )


def join_labels(
    scores_df: DataFrame, labeled_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Inner join scores to their labels. Rows are matched by key, never by position."""
    return scores_df.join(labeled_df.select(*keys, label_col), list(keys))


def _left_join_all(
    base_df: DataFrame, dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, base_df)


def assemble_features(
    spine_df: DataFrame,
    blocks: Sequence[KeyedFeatures],
    coverage: Mapping[tuple[str, ...], str] | None = None,
) -> DataFrame:
    """Left join feature blocks onto a spine without adding or dropping rows.

    Blocks with the same join keys share one partitioning, and the widest group is joined last, so the wide
    rows are never shuffled. Each block is packed into a single struct, which joins copy as a unit. Feature
    names that still collide after prefixing get a numeric suffix. ``coverage`` maps join keys to the name of
    an output column that counts how many blocks with those keys have a matching row.
    """
    feature_cols = [
        [column for column in block.table.columns if column not in block.keys]
        for block in blocks
    ]
    dfs_by_keys, widths = defaultdict(list), Counter()
    for index, (block, columns) in enumerate(zip(blocks, feature_cols, strict=True)):
        require_columns(block.table, block.keys, f"Feature block {index}")
        struct_expr = (
            f"struct({', '.join(map(quoted, columns)) or 'true'}) AS _block_{index}"
        )
        dfs_by_keys[block.keys].append(
            block.table.selectExpr(*map(quoted, block.keys), struct_expr)
        )
        widths[block.keys] += len(columns)

    joined_df = spine_df
    for keys in sorted(dfs_by_keys, key=widths.get):
        dfs = dfs_by_keys[keys]
        if (
            len(dfs) > 1
            and len(keys) < max(map(len, dfs_by_keys))
            and not spine_df.isStreaming
        ):
            # Pre-join coarser-grained blocks on the distinct keys, so the much larger spine is joined only once.
            dfs = [_left_join_all(spine_df.select(*keys).distinct(), dfs, keys)]
        joined_df = _left_join_all(joined_df, dfs, keys)

    exprs = [
        f"_block_{index}.{quoted(column)}"
        for index, columns in enumerate(feature_cols)
        for column in columns
    ]
    prefixed_names = [
        block.prefix + column
        for block, columns in zip(blocks, feature_cols, strict=True)
        for column in columns
    ]
    output_names = deduplicate_names([*spine_df.columns, *prefixed_names])[
        len(spine_df.columns) :
    ]
    for keys, name in (coverage or {}).items():
        match_flags = [
            f"int(_block_{index} IS NOT NULL)"
            for index, block in enumerate(blocks)
            if block.keys == keys
        ]
        exprs.append(" + ".join(["0", *match_flags]))
        output_names.append(name)
    select_exprs = [
        f"{expr} AS {quoted(name)}"
        for expr, name in zip(exprs, output_names, strict=True)
    ]
    return joined_df.selectExpr(*map(quoted, spine_df.columns), *select_exprs)
