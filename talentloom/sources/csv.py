"""Read and write RFC 4180 CSV: a header line, doubled quotes, and line breaks inside quoted fields.

Spark does not split multiline CSV files. If a file is larger than a partition, these readers use
:mod:`talentloom.sources.csv_splits`, which returns the same rows in up to three passes; ``split``
overrides that choice. Pass ``multi_line=False`` when no field contains a line break, so that Spark
splits the files natively in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import IntFlag, auto
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talentloom.functions.names import deduplicate_names, quoted
from talentloom.operators.ranking import with_row_number
from talentloom.sources import files
from talentloom.sources.csv_splits import read_in_splits

_RECORD_OPTIONS = {"escape": '"', "mode": "FAILFAST"}
READ_OPTIONS = {
    **_RECORD_OPTIONS,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_LINES = 1_000

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity|[iI]nf)|NaN)\z"


class _FieldKind(IntFlag):
    """Bit flags that classify a field value for type inference."""

    WHOLE = auto()
    HUGE = auto()
    FRACTION = auto()
    FLAG = auto()
    OTHER = auto()


# Inference rules as (allowed field kinds, column kind, Spark type). The first matching rule applies.
_COLUMN_TYPES = (
    (_FieldKind(0), "text", "string"),
    (_FieldKind.WHOLE, "integer", "bigint"),
    (_FieldKind.WHOLE | _FieldKind.HUGE, "integer", "double"),
    (_FieldKind.WHOLE | _FieldKind.HUGE | _FieldKind.FRACTION, "float", "double"),
    (_FieldKind.FLAG, "boolean", "boolean"),
    (~_FieldKind(0), "text", "string"),
)


class InferredColumn(NamedTuple):
    """The inferred type and row counts of one column, based on a full scan."""

    column_name: str
    column_no: int
    kind: str
    n_rows: int
    filled: int
    data_type: str


def _create_reader(
    spark: SparkSession, multi_line: bool, **overrides: str | bool
) -> DataFrameReader:
    return spark.read.options(**{**READ_OPTIONS, "multiLine": multi_line, **overrides})


def _needs_splitting(
    spark: SparkSession, path: str, multi_line: bool, split: bool | None
) -> bool:
    if not multi_line or split is not None:
        return multi_line and split
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if (fingerprint := files.fingerprint(spark, path)) and fingerprint[
        0
    ] <= max_partition_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") > max_partition_bytes)
        .isEmpty()
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multi_line: bool = True,
    split: bool | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema. A header or record that does not match it fails the job."""
    if _needs_splitting(spark, path, multi_line, split):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return read_in_splits(spark, path, schema, schema.names, _RECORD_OPTIONS)
    return _create_reader(spark, multi_line).schema(schema).csv(path)


def _detect_line_separator(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the ``lineSep`` reader option if the header spans multiple lines, otherwise no options.

    Spark treats the first line break as the record separator, but spreadsheets write LF inside a field and
    CRLF after a record.
    """
    quote_count = 0
    for line_index, (line,) in enumerate(
        spark.read.text(path, lineSep="\n").take(_MAX_HEADER_LINES)
    ):
        quote_count += line.count('"')
        if quote_count % 2 == 0:
            return (
                {"lineSep": "\r\n" if line.endswith("\r") else "\n"}
                if line_index
                else {}
            )
    raise ValueError(f"{path} does not start with a complete header.")


def _validate_headers_match(df: DataFrame, path: str) -> None:
    indexed_df = df.select(
        "*",
        F.col("_metadata.file_path"),
        F.monotonically_increasing_id().alias("_position"),
    )
    headers_df = (
        indexed_df.groupBy("file_path")
        .agg(F.min_by(F.struct(*df.columns), "_position"))
        .drop("file_path")
    )
    if headers_df.distinct().count() > 1:
        raise ValueError(f"The files in {path} do not share one header.")


def read_csv_text(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    clean: Callable[[str], str] = str,
    split: bool | None = None,
) -> DataFrame:
    """Read every column as a string, normalizing header names with ``clean`` and numbering duplicates.

    All files must have the same header. Spark validates this while reading, unless a column was renamed.
    """
    line_sep_option = _detect_line_separator(spark, path)
    raw_df = _create_reader(spark, multi_line, header=False, **line_sep_option).csv(
        path
    )
    header = list(raw_df.first())
    names = deduplicate_names([clean(field or "") or "unnamed" for field in header])
    schema = StructType([StructField(name, StringType()) for name in names])
    if _needs_splitting(spark, path, multi_line, split):
        return read_in_splits(spark, path, schema, header, _RECORD_OPTIONS)
    if names != header:
        _validate_headers_match(raw_df, path)
    return (
        _create_reader(
            spark, multi_line, enforceSchema=names != header, **line_sep_option
        )
        .schema(schema)
        .csv(path)
    )


def _field_kind_sql(field: str) -> str:
    """Build the SQL that classifies a field. Cheap checks run first, so most text skips the regexes."""
    return f"""CASE
        WHEN {field} IS NULL THEN 0
        WHEN octet_length({field}) > length('Infinity') AND ({field} >= 'A' OR contains({field}, ':'))
            THEN {_FieldKind.OTHER}
        WHEN octet_length({field}) <= length('false') AND lower({field}) IN ('true', 'false') THEN {_FieldKind.FLAG}
        WHEN NOT contains({field}, '.') AND {field} RLIKE r'{_INTEGER_PATTERN}'
            THEN IF(try_cast({field} AS bigint) IS NULL, {_FieldKind.HUGE}, {_FieldKind.WHOLE})
        WHEN {field} RLIKE r'{_NUMBER_PATTERN}' THEN {_FieldKind.FRACTION}
        ELSE {_FieldKind.OTHER} END"""


def infer_column_types(df: DataFrame) -> list[InferredColumn]:
    """Classify string columns as integer, float, boolean or text, in one pass over all records.

    This is stricter than Spark's schema inference, which parses ``1d`` and ``1,000`` as numbers and
    dates as timestamps in the session time zone.
    """
    agg_exprs = [
        f"struct(coalesce(bit_or({_field_kind_sql(field)}), 0) AS shapes, count({field}) AS present, "
        f"count_if({field} = 'NaN') AS nans)"
        for field in map(quoted, df.columns)
    ]
    n_rows, *column_stats = df.selectExpr("count(*)", *agg_exprs).first()
    columns = []
    for column_no, (name, stats) in enumerate(
        zip(df.columns, column_stats, strict=True), start=1
    ):
        kind, data_type = next(
            types
            for allowed, *types in _COLUMN_TYPES
            if _FieldKind(stats.shapes) in allowed
        )
        n_non_missing = stats.present - (stats.nans if kind == "float" else 0)
        columns.append(
            InferredColumn(name, column_no, kind, n_rows, n_non_missing, data_type)
        )
    return columns


def read_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool = True, split: bool | None = None
) -> DataFrame:
    """Read CSV and cast each column to the type inferred by :func:`infer_column_types`."""
    text_df = read_csv_text(spark, path, multi_line, split=split)
    types = {
        column.column_name: column.data_type for column in infer_column_types(text_df)
    }
    return text_df.select(
        [
            F.col(quoted(name)).cast(data_type).alias(name)
            for name, data_type in types.items()
        ]
    )


def write_csv(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> str:
    """Write ``df`` as the CSV output ``name`` in ``folder``, replacing any previous version, and return its path.

    Strings are written unchanged. Nulls in a single-column table become ``""``, since readers skip
    empty lines. ``compression`` is a Spark codec name; readers detect the codec from the file extension.
    """
    if len(df.columns) == 1:
        column_name = df.columns[0]
        df = df.select(
            F.coalesce(F.col(quoted(column_name)).cast("string"), F.lit("")).alias(
                column_name
            )
        )
    with files.replacing(df.sparkSession, folder, name) as staging_path:
        df.write.options(**_WRITE_OPTIONS).csv(staging_path, compression=compression)
    return files.child_path(folder, name)


def write_csv_ordered(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    single_file: bool = False,
) -> str:
    """Write ``columns`` sorted by ``order_by``, both within each file and across files in file name order.

    ``single_file`` sends all rows through one task, so use it only for small outputs.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if single_file
        else df.orderBy(*order_by)
    )
    return write_csv(sorted_df.select(*columns), folder, name)


def read_csv_with_line_numbers(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a sorted output of single-line records, adding each record's 1-based position as ``line_no``."""
    df = read_csv_typed(spark, path, schema, multi_line=False)
    indexed_df = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_position"),
    )
    return with_row_number(
        indexed_df, ["_file", "_block", "_position"], "line_no", first=1
    ).select("line_no", *df.columns)
