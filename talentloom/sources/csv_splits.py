"""Read a multiline CSV file in parallel.

Spark reads such a file in a single task, since a split may begin inside a quoted field. This module reads it by line:

1. Each split tracks the quote state of its lines for both initial states: outside and inside a quoted field.
2. Chaining these per-split summaries determines the actual initial state of every split.
3. Each split then assembles its complete records locally. Only the lines of records that cross a split boundary
   are shuffled.

Records end with LF or CRLF. As in Spark's reader, a quote opens a quoted field only if it is the first character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talentloom.functions.vectors import constant_array
from talentloom.runtime import create_local_df, ship_package

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_QUOTE_PATTERN}\z'
)

_SPLIT_KEYS = ["file", "block"]
_QUOTE_STATE_COLUMNS = ["open_if_outside", "open_if_inside"]
_SPLIT_SUMMARY_SCHEMA = (
    "file long, block long, first long, last long, first_filled long, "
    "ways array<struct<is_open boolean, first_end long, last_end long>>"
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its split, its ``position``, and its ending quote state for both initial states."""
    scan_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Spark sizes splits by the cores available when a job starts. All passes must share one scan, or losing an
    # executor between them would shift the split boundaries.
    lines_df = DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )
    has_quote = F.col("line").contains('"')
    open_if_outside = has_quote & F.col("line").rlike(_ENDS_IN_QUOTES_PATTERN)
    open_if_inside = ~has_quote | F.concat(F.lit('"'), "line").rlike(
        _ENDS_IN_QUOTES_PATTERN
    )
    return lines_df.withColumns(
        dict(zip(_QUOTE_STATE_COLUMNS, (open_if_outside, open_if_inside), strict=True))
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line. A line resets, toggles or preserves the state."""
    open_if_outside, open_if_inside = (
        lines[name].to_numpy(zero_copy_only=False) for name in _QUOTE_STATE_COLUMNS
    )
    toggled = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
    last_reset = np.maximum.accumulate(
        np.where(open_if_outside == open_if_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset < 0, starts_open, (open_if_outside ^ toggled)[last_reset])
        ^ toggled
    )


def _group_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _SPLIT_KEYS])
        for start, end in pairwise(
            [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(batch)]
        ):
            yield keys[start].tolist(), batch.slice(start, end - start)


def _collect_split_summaries(lines_df: DataFrame) -> list[Row]:
    """Collect one summary row per split. This is safe because the driver already holds a list of all splits.

    ``ways`` holds the outcomes of starting outside and inside a quoted field, in that order.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SUMMARY_SCHEMA))

    def summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_key, chunks in groupby(
            _group_batches_by_split(batches), itemgetter(0)
        ):
            is_open, record_ends, bounds, non_blank = [False, True], [[], []], [], []
            for _, chunk in chunks:
                positions = chunk["position"].to_numpy()
                bounds += positions[[0, -1]].tolist()
                non_blank += (
                    chunk["position"].filter(chunk["is_filled"])[:1].to_pylist()
                )
                for initial_state, state_ends in enumerate(record_ends):
                    states = _compute_quote_states(chunk, is_open[initial_state])
                    is_open[initial_state], chunk_ends = (
                        bool(states[-1]),
                        positions[~states],
                    )
                    state_ends += chunk_ends[:1].tolist() + chunk_ends[-1:].tolist()
            outcomes = [
                (state, min(ends, default=None), max(ends, default=None))
                for state, ends in zip(is_open, record_ends)
            ]
            summary = (
                *split_key,
                bounds[0],
                bounds[-1],
                min(non_blank, default=None),
                outcomes,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, summary, strict=True))], schema
            )

    flags_df = lines_df.withColumn("is_filled", ~F.col("line").isin("", "\r")).drop(
        "line"
    )
    return sorted(
        flags_df.mapInArrow(summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect(),
        key=attrgetter(*_SPLIT_KEYS),
    )


def _compute_line_ranges(summaries: Sequence[Row]) -> tuple[list[tuple], list[tuple]]:
    """Return each split's line ranges for complete records and for partial records, which cross a split boundary.

    A partial record is identified by the position of its first line.
    """
    complete_ranges, partial_ranges = [], []
    for _, splits in groupby(summaries, attrgetter("file")):
        splits, record_start = list(splits), None
        header_position = next(
            (split.first_filled for split in splits if split.first_filled is not None),
            None,
        )
        for file, block, first, last, _, outcomes in splits:
            outcome = outcomes[record_start is not None]
            if record_start is not None:
                end = last if outcome.first_end is None else outcome.first_end
                partial_ranges.append(
                    (file, block, header_position, first, end, record_start)
                )
                first = end + 1
            if outcome.last_end is not None:
                complete_ranges.append(
                    (file, block, header_position, first, outcome.last_end, None)
                )
                first, record_start = outcome.last_end + 1, None
            if first <= last:
                partial_ranges.append(
                    (file, block, header_position, first, last, record_start := first)
                )
    return complete_ranges, partial_ranges


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_lines = []
    for batch in batches:
        lines = pa.concat_batches([*pending_lines, batch])
        offsets = np.append(
            0, np.flatnonzero(~_compute_quote_states(lines, False)) + 1
        ).astype(np.int32)
        pending_lines = [lines.slice(offsets[-1])]
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["line"].cast(pa.string())), "\n"
        )
        yield pa.record_batch(
            {"is_header": lines["is_header"].take(offsets[:-1]), "record": records}
        )


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the text of each CSV ``record`` under ``path`` with an ``is_header`` flag. Blank lines are skipped."""
    ship_package(spark)
    lines_df = _read_lines(spark, path)

    def filter_lines(ranges: list[tuple]) -> DataFrame:
        ranges_df = create_local_df(
            spark,
            ranges,
            "file long, block long, header long, first long, last long, start long",
        )
        in_range_df = lines_df.join(F.broadcast(ranges_df), _SPLIT_KEYS).where(
            "position BETWEEN first AND last"
        )
        return in_range_df.withColumn(
            "is_header", F.col("position").eqNullSafe(F.col("header"))
        )

    complete_ranges, partial_ranges = _compute_line_ranges(
        _collect_split_summaries(lines_df)
    )
    complete_lines_df = filter_lines(complete_ranges).select(
        "is_header", "line", *_QUOTE_STATE_COLUMNS
    )
    records_df = complete_lines_df.mapInArrow(
        _assemble_records, "is_header boolean, record string"
    )
    if partial_ranges:
        record_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("block", "position", "line")))["line"],
            "\n",
        )
        records_df = records_df.union(
            filter_lines(partial_ranges)
            .groupBy("start")
            .agg(F.max("is_header"), record_text)
            .drop("start")
        )
    # Match Spark's reader, which normalizes CRLF line breaks to LF when records end with CRLF.
    record = F.col("record")
    normalized = F.replace(
        F.left(record, F.length(record) - 1), F.lit("\r\n"), F.lit("\n")
    )
    non_blank_df = records_df.where(~record.isin("", "\r"))
    return non_blank_df.withColumn(
        "record", F.when(record.endswith("\r"), normalized).otherwise(record)
    )


def read_in_splits(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: Sequence[str | None],
    options: Mapping[str, str],
) -> DataFrame:
    """Parse the output of :func:`split_records`. Fails if a file does not start with ``header`` (case-insensitive)."""
    parsed_header = F.from_csv(
        "record", ", ".join(f"c{i} string" for i in range(len(header))), dict(options)
    )
    actual_names = F.array(
        *[F.lower(parsed_header[f"c{i}"]) for i in range(len(header))]
    )
    mismatch_error = F.raise_error(
        F.concat(F.lit(f"A header in {path} is not {list(header)}, but: "), "record")
    )
    header_matches = actual_names == F.transform(
        constant_array(header, "string"), lambda name: F.lower(name)
    )
    records_df = split_records(spark, path).where(
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(mismatch_error)
    )
    return records_df.select(
        F.inline(F.array(F.from_csv("record", schema.toDDL(), dict(options))))
    )
