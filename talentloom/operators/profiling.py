"""Table and column profiling.

Operators that take a mapping of tables profile all their columns in one job, and key each result
row by ``table_name`` and ``column_name``. Both null and NaN are treated as missing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import quoted
from talentloom.functions.numbers import nan_to_null
from talentloom.functions.vectors import constant_array
from talentloom.operators.cleaning import nans_to_null
from talentloom.operators.ranking import with_row_number, with_running_count
from talentloom.operators.relational import union_all, union_with_tag
from talentloom.runtime import create_local_df, materialize

Tables = Mapping[str, DataFrame]

COLUMN_KEYS = ["table_name", "column_name"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _count_column_values(tables: Tables, value_type: str) -> DataFrame:
    """Count each ``value`` per column, including null. Columns are keyed by index until after the aggregation."""
    column_keys, long_dfs = [], []
    for name, df in tables.items():
        values = F.expr(
            f"array({', '.join(f'CAST({quoted(column)} AS {value_type})' for column in df.columns)})"
        )
        exploded_df = df.select(F.posexplode(values).alias("number", "value"))
        long_dfs.append(
            exploded_df.withColumn("number", F.col("number") + len(column_keys))
        )
        column_keys += [
            {"table_name": name, "column_name": column} for column in df.columns
        ]
    column_key = constant_array(
        column_keys, "struct<table_name: string, column_name: string>"
    )[F.col("number")]
    counts_df = union_all(long_dfs).groupBy("number", "value").count()
    return counts_df.withColumn("name", column_key).select("name.*", "value", "count")


def _build_column_catalog(tables: Tables) -> DataFrame:
    rows = [
        (name, column, len(df.columns), dtype)
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, n_columns int, data_type string",
    )


def _aggregate_each_column(tables: Tables, template: str) -> DataFrame:
    """Apply a SQL aggregate template with a ``{column}`` placeholder to every column, in one pass per table."""
    results = {}
    for name, df in tables.items():
        aggs = {
            column: F.expr(f"struct({template.format(column=quoted(column))}) AS s")
            for column in df.columns
        }
        structs = [
            F.struct(F.lit(column).alias("column_name"), agg)
            for column, agg in aggs.items()
        ]
        aggregated_df = nans_to_null(df).agg(F.array(*structs).alias("columns"))
        results[name] = aggregated_df.select(F.inline("columns")).select(
            "column_name", "s.*"
        )
    return union_with_tag(results, "table_name")


def table_shapes(tables: Tables) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each table."""
    shapes = {
        name: df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")
        for name, df in tables.items()
    }
    return union_with_tag(shapes, "table_name")


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's table shape, data type, exact distinct count, and missing count and percentage."""

    def normalize_floats(df: DataFrame) -> DataFrame:
        # Values are compared as strings, so add zero to normalize -0.0 to 0.0.
        float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
        return df.withColumns(
            {name: nan_to_null(F.col(quoted(name))) + 0.0 for name in float_cols}
        )

    counts_df = (
        _count_column_values(
            {name: normalize_floats(df) for name, df in tables.items()}, "string"
        )
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("missing"),
        )
    )
    return (
        _build_column_catalog(tables)
        .join(counts_df, COLUMN_KEYS, "left")
        .fillna(0, ["n_rows", "distinct_values", "missing"])
        .select(
            *COLUMN_KEYS,
            "n_rows",
            "n_columns",
            "data_type",
            "distinct_values",
            "missing",
        )
        .withColumn("missing_pct", F.try_divide(100.0 * F.col("missing"), "n_rows"))
    )


def approximate_profile(tables: Tables) -> DataFrame:
    """Compute exact ``n_rows`` and ``missing``, and a HyperLogLog ``distinct_estimate`` (standard error below 1%)."""
    sketch = "hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), 15)"
    return _aggregate_each_column(
        tables,
        "count(*) AS n_rows, count_if({column} IS NULL) AS missing, "
        f"hll_sketch_estimate({sketch}) AS distinct_estimate",
    )


def approximate_quartiles(tables: Tables, rank_error: float = 1e-4) -> DataFrame:
    """Compute exact ``n``, min and max of numeric columns, and quartiles accurate to ``rank_error * n`` ranks."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    summary_df = _aggregate_each_column(
        tables,
        "count({column}) AS n, double(min({column})) AS minimum, double(max({column})) AS maximum, "
        f"approx_percentile(double({{column}}), array({probabilities}), {math.ceil(1 / rank_error)}) AS found",
    )
    quartiles = [
        F.col("found")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(*COLUMN_KEYS, "n", "minimum", *quartiles, "maximum")


def numeric_summary(tables: Tables) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of numeric columns.

    Spark's exact ``percentile`` collects all of a column's values in one task. To avoid that, this counts
    each distinct value and uses a distributed running count to find the range of ranks it covers.
    """
    counts_df = _count_column_values(tables, "double").filter(
        "NOT isnan(value) AND value IS NOT NULL"
    )
    ranked_df = with_running_count(counts_df, ["value"], "count", "before", COLUMN_KEYS)
    totals_df = ranked_df.groupBy(*COLUMN_KEYS).agg(
        F.sum("count").alias("n"), F.expr("sum(value * count) / sum(count) AS mean")
    )

    def value_at_rank(rank: str) -> str:
        return f"max(CASE WHEN {rank} >= before AND {rank} < before + count THEN value END)"

    def quantile(probability: float) -> Column:
        rank = f"({probability}D * (n - 1))"
        lower = value_at_rank(f"floor{rank}")
        upper = value_at_rank(f"ceil{rank}")
        return F.expr(
            f"IF({lower} = {upper}, {lower}, {lower} + ({rank} - floor{rank}) * ({upper} - {lower}))"
        )

    summary_df = (
        ranked_df.join(F.broadcast(totals_df), COLUMN_KEYS)
        .groupBy(*COLUMN_KEYS, "n", "mean")
        .agg(
            F.expr("sqrt(try_divide(sum(count * pow(value - mean, 2)), n - 1)) AS std"),
            F.min("value").alias("minimum"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").alias("maximum"),
        )
    )
    return (
        _build_column_catalog(tables)
        .select(*COLUMN_KEYS)
        .join(summary_df, COLUMN_KEYS, "left")
        .fillna(0, ["n"])
    )


def _rank_by_frequency(
    counts_df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    return with_row_number(
        counts_df, [F.desc("n_rows"), value_col], "place", by, first=1
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each non-null value per group, and its 1-based rank by descending count as ``place``."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n_rows"))
    )
    return _rank_by_frequency(counts_df, column, by)


def label_frequencies(tables: Tables) -> DataFrame:
    """Compute :func:`value_counts` for every column, with each value cast to a string in ``label``."""
    counts_df = (
        _count_column_values(tables, "string")
        .filter("value IS NOT NULL")
        .toDF(*COLUMN_KEYS, "label", "n_rows")
    )
    return _rank_by_frequency(counts_df, "label", COLUMN_KEYS)


def coverage_distribution(df: DataFrame, entity_col: str, value_col: str) -> DataFrame:
    """Count ``entities`` by their number of non-null ``observations``."""
    observations_df = df.groupBy(entity_col).agg(
        F.count(value_col).alias("observations")
    )
    return observations_df.groupBy("observations").agg(F.count("*").alias("entities"))


def histogram(
    df: DataFrame, value_col: str, bins: int, density: bool = False
) -> DataFrame:
    """Count values in equal-width bins from min to max, returning ``bin``, its edges and ``n_rows``.

    The last bin includes its upper edge, and empty bins are kept. The result is empty if there are no values.
    With ``density``, adds a Gaussian kernel density estimate (Scott's bandwidth) at each bin's midpoint.
    """
    values_df = df.select(
        nan_to_null(F.col(value_col).cast("double")).alias("x")
    ).dropna()
    counts_df = materialize(values_df.groupBy("x").count())
    n, low, high, total = counts_df.selectExpr(
        "sum(count)", "min(x)", "max(x)", "sum(x * count)"
    ).first()
    bins_df = df.sparkSession.range(bins if n else 0, numPartitions=1).select(
        F.col("id").cast("int").alias("bin")
    )
    low, span = (low, high - low) if n else (0.0, 0.0)

    def edge(offset: float) -> Column:
        return low + (F.col("bin") + offset) * span / bins

    bin_index = (
        F.least(F.floor(bins * (F.col("x") - low) / span), F.lit(bins - 1))
        if span
        else F.lit(0)
    )
    bin_counts_df = counts_df.groupBy(bin_index.cast("int").alias("bin")).agg(
        F.sum("count").alias("n_rows")
    )
    result_df = bins_df.join(bin_counts_df, "bin", "left").select(
        "bin",
        edge(0).alias("lower_edge"),
        edge(1).alias("upper_edge"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )
    if not density:
        return result_df
    if not span:
        return result_df.withColumn("density", F.lit(None).cast("double"))

    sum_of_squares = counts_df.agg(
        F.sum(F.col("count") * (F.col("x") - total / n) ** 2)
    ).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n ** (-1 / 5)
    kernel = F.exp(-(((F.col("x") - edge(0.5)) / bandwidth) ** 2) / 2) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    density_df = (
        counts_df.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy("bin")
        .agg(F.sum(F.col("count") * kernel).alias("density"))
    )
    return result_df.join(density_df, "bin")
