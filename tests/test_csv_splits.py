"""Tests that split CSV reads match Spark's single-task reader. All records are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from talentloom.runtime import settings
from talentloom.sources.csv import read_csv_inferred, read_csv_text, read_csv_typed

SCHEMA = "id int, title string, note string, score double"
FIELDS = ["plain", "", "a,b", 'say "hi"', "two\nlines", "\n\n", '"\n"', "1,x,y,2\n" * 3]
FIELDS += [" 長い\n" * 90, "cr\r\nlf", '",', "back\\"]


def override_split_size(spark, split_bytes: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "1",
        },
    )


def make_csv_content(n_records: int, line_terminator: str, seed: int = 0) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    rows = [
        (n, rng.choice(FIELDS), rng.choice(FIELDS), rng.choice([1.5, "NaN", ""]))
        for n in range(n_records)
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("id", "title", "note", "score"), *rows]
    )
    return buffer.getvalue()


def collect_sorted(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(("record_end", "split_bytes"), [("\n", 311), ("\r\n", 2500)])
def test_split_read_matches_unsplit_read(spark, tmp_path, record_end, split_bytes):
    edge_cases = [
        '900,5" disk,x,1',
        "",
        '901,stray"quote,"then\nopen",2',
        "902,no line end,,3",
    ]
    (path := tmp_path / "t.csv").write_bytes(
        (
            "\ufeff" + make_csv_content(80, record_end) + record_end.join(edge_cases)
        ).encode()
    )
    unsplit_df = read_csv_typed(spark, str(path), SCHEMA)
    with override_split_size(spark, split_bytes), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        split_df = read_csv_typed(spark, str(path), SCHEMA)
        assert (
            collect_sorted(split_df) == collect_sorted(unsplit_df)
            and unsplit_df.count() == 83
        )
    # Splits are fixed at planning time, regardless of later changes to the config or core count.
    partition_counts = split_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 3
        and sum(row["count"] for row in partition_counts) == 83
    )


def test_split_read_handles_small_empty_and_header_only_files(spark, tmp_path):
    for name, text in {
        "a": make_csv_content(60, "\n"),
        "b": make_csv_content(3, "\r\n", 1),
        "c": make_csv_content(0, "\n"),
        "d": "",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    with override_split_size(spark, 3000):
        assert collect_sorted(
            read_csv_typed(spark, str(tmp_path), SCHEMA)
        ) == collect_sorted(read_csv_typed(spark, str(tmp_path), SCHEMA, split=False))
    assert read_csv_typed(spark, str(tmp_path / "d.csv"), SCHEMA, split=True).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        "a,b\n1,x\n",
        "a,b\n1\n",
        "a,b\n1,2,3\n",
        "a\n1\n",
        "b,a\n1,2\n",
        'a,b\n"1,2\n3,4\n',
    ],
)
def test_malformed_input_fails_in_split_and_unsplit_reads(spark, tmp_path, text):
    (path := tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_typed(spark, str(path), "a int, b int").collect()
    with override_split_size(spark, 3), pytest.raises(
        Exception, match="MALFORMED|A header"
    ):
        read_csv_typed(spark, str(path), "a int, b int").collect()


def test_infers_schema_when_header_spans_splits(spark, tmp_path):
    header = 'id,"a question\nover ""several""\nlines",ID\n'
    (tmp_path / "a.csv").write_text(header + '1,"yes,\nsure",2\n' * 10 + "2,no,2.5\n")
    unsplit_df = read_csv_inferred(spark, str(tmp_path))
    with override_split_size(spark, 20):
        split_df = read_csv_inferred(spark, str(tmp_path))
        assert (split_df.dtypes, collect_sorted(split_df)) == (
            unsplit_df.dtypes,
            collect_sorted(unsplit_df),
        )
        (tmp_path / "b.csv").write_text("id,other,ID\n3,x,4\n")
        with pytest.raises(Exception, match="A header"):
            read_csv_text(spark, str(tmp_path)).collect()
