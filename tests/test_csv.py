from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talentloom.functions.names import clean_header
from talentloom.runtime import create_local_df
from talentloom.runtime import settings
from talentloom.sources import files
from talentloom.sources.csv import (
    read_csv_inferred,
    read_csv_with_line_numbers,
    read_csv_text,
    read_csv_typed,
    write_csv,
    write_csv_ordered,
)
from talentloom.sources.store import TableStore
from tests.support import read_csv_records


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "\n\n",
        " padded ",
        "\t",
        '"',
        '""',
        "back\\",
        '\\"',
        "#x",
        "NA",
        "NaN",
        "a,b",
        "長" * 9000,
        None,
    ]
    df = create_local_df(
        spark,
        [(text, index) for index, text in enumerate(texts)],
        "text string, place int",
    )
    reloaded_df = read_csv_typed(spark, write_csv(df, tmp_path, "texts"), df.schema)
    assert [row.text for row in reloaded_df.orderBy("place").collect()] == texts


# The malformed records are synthetic test data.
@pytest.mark.parametrize(
    "content", ["a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n", "a\n1\n", "b,a\n1,2\n"]
)
def test_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_typed(spark, str(tmp_path / "t.csv"), "a int, b int").collect()


def test_schema_inference_uses_all_records(spark, tmp_path):
    lines = [
        "whole,late.float,flag,code,day,blank,huge",
        *["1,2,true,1d,2024-01-01,,1"] * 300,
    ]
    (tmp_path / "t.csv").write_text(
        "\r\n".join([*lines, f"-5000000000,NaN,False,2f,,,{10**30}", ""])
    )
    df = read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
        "double",
    ]
    assert df.filter("whole < 0").first().flag is False


def test_free_text_headers_are_cleaned_and_must_match_across_files(spark, tmp_path):
    header = 'id,"1on1 が\n役立つ",1ON1が役立つ\n'
    (tmp_path / "a.csv").write_text(header + 'x,"1\nyes",2\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(header + "y,3,\n", encoding="utf-8")
    df = read_csv_text(spark, str(tmp_path), clean=clean_header)
    assert df.columns == ["id", "1on1が役立つ", "1ON1が役立つ_2"]
    assert sorted(map(tuple, df.collect())) == [("x", "1\nyes", "2"), ("y", "3", None)]
    (tmp_path / "c.csv").write_text("id,other,questions\nz,1,2\n")
    with pytest.raises(ValueError, match="one header"):
        read_csv_text(spark, str(tmp_path), clean=clean_header)


@pytest.mark.parametrize("single_file", [False, True])
def test_ordered_export_preserves_row_order_and_nulls(
    spark, tmp_path, many_tasks, single_file
):
    df = spark.range(500).select(
        (-F.col("id")).alias("row_no"),
        F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"),
    )
    expected = [value if value % 7 else None for value in reversed(range(500))]
    write_csv_ordered(df.limit(3), tmp_path, "out", ["row_no"], ["v"])
    path = write_csv_ordered(df, tmp_path, "out", ["row_no"], ["v"], single_file)
    assert (len(list(Path(path).glob("part-*.csv"))) == 1) == single_file
    assert [
        int(row["v"]) if row["v"] else None for row in read_csv_records(path)
    ] == expected
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert sorted(
            map(tuple, read_csv_with_line_numbers(spark, path, "v int").collect())
        ) == list(enumerate(expected, start=1))


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b"])
def test_child_path_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="plain"):
        files.child_path("/data", name)


def test_write_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "mine").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path, "mine")
    with pytest.raises(FileExistsError):
        TableStore(spark, str(tmp_path)).write("mine", spark.range(1))
    assert (tmp_path / "mine").read_text() == "keep me"


@pytest.mark.parametrize("mark", ["", "\ufeff"])
@pytest.mark.parametrize(
    ("record_end", "inner_break"), [("\r\n", "\n"), ("\n", "\r\n")]
)
def test_reads_spreadsheet_exports_with_mixed_line_endings_and_bom(
    spark, tmp_path, mark, record_end, inner_break
):
    def write_and_read(header, reader):
        lines = [mark + header, f'a,"1{inner_break}2"', "b,", "c,3", ""]
        (tmp_path / "t.csv").write_bytes(record_end.join(lines).encode())
        df = reader(str(tmp_path / "t.csv"))
        return [tuple(df.columns), *map(tuple, df.collect())]

    rows = [("a", f"1{inner_break}2"), ("b", None), ("c", "3")]
    assert write_and_read(
        "id,v", lambda path: read_csv_typed(spark, path, "id string, v string")
    ) == [("id", "v"), *rows]
    multiline_col = f"two{inner_break}lines"
    assert write_and_read(
        f'id,"{multiline_col}"', lambda path: read_csv_text(spark, path)
    ) == [("id", multiline_col), *rows]


def test_failed_overwrite_preserves_existing_table_and_export(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    failing_df = spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) id")
    store.write("table", spark.range(3))
    write_csv(spark.range(3), tmp_path, "export")
    for write in (
        lambda: store.write("table", failing_df),
        lambda: write_csv(failing_df, tmp_path, "export"),
    ):
        with pytest.raises(Exception, match="lost"):
            write()
    with pytest.raises(Exception, match="lost"):
        store.write("new", failing_df)
    assert (
        store.read("table").count() == len(read_csv_records(tmp_path / "export")) == 3
    )
    assert not (tmp_path / "new").exists()


def test_overwriting_table_from_itself_retains_previous_version(spark, store):
    assert (
        store.write(
            "table", store.write("table", spark.range(3)).filter("id > 0")
        ).count()
        == 2
    )
    (backup_path,) = Path(store.path("_replaced")).glob("table-*")
    assert spark.read.parquet(str(backup_path)).count() == 3
