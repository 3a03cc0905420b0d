from __future__ import annotations

import base64
import hashlib
import struct

import pytest
import zstandard

from talentloom.llm import queries, queries_sql, warc
from tests.llm.corpora import make_partitioned_df, make_prose, drop_null_ids
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_page(seed, n_words=30):
    """Return a synthetic HTML page with boilerplate markup shared across pages."""
    return f"<html><head><title>{seed}</title></head><nav>{make_prose('menu', 60)}</nav><p>{make_prose(seed, n_words)}</p></html>"


ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", make_html_page(page_id))
        for page_id in range(300)
    ),
    *(
        (page_id, "https://example.org/same", make_html_page("same", 200))
        for page_id in (400, 402, 402, 401, 401)
    ),
    *((page_id, None, "é" * 500) for page_id in (410, 411)),
    *((page_id, "", "x" * 999) for page_id in (420, 421)),
    (
        430,
        "https://example.org/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (431, "https://example.org/ü", None),
    (-432, "https://example.org/long", make_html_page("long", 600_000)),
    (None, "https://example.org/no-id", "left out"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    warc.write_archives(
        make_partitioned_df(spark, ROWS, PAGES_SCHEMA),
        str(path),
        dictionary_bytes=8000,
        file_bytes=20_000,
    )
    return path


def test_payloads_round_trip_and_large_payloads_are_deduplicated(spark, folder):
    original_by_duplicate = {400: 402, 401: 402, 410: 411}
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in drop_null_ids(ROWS)
    ]
    records = warc.read_archives(spark, str(folder))
    stored = sorted((row.page_id, bytes(row.payload)) for row in records.collect())
    assert stored == sorted(
        (page_id, b"" if page_id in original_by_duplicate else payload)
        for page_id, payload in payloads
    )
    record_types = dict.fromkeys(original_by_duplicate, "revisit")
    assert sorted(warc.describe_payloads(records).collect()) == sorted(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_types.get(page_id, "response"),
            original_by_duplicate.get(page_id),
        )
        for page_id, payload in payloads
    )


def test_record_decompresses_from_offset_and_header_dictionary(spark, folder):
    records = {
        row.page_id: row
        for row in warc.read_archives(spark, str(folder)).drop("payload").collect()
    }
    assert len({record.file for record in records.values()}) > 3
    content = (folder / records[7].file).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    ).decompressobj()
    record = decompressor.decompress(content[records[7].offset :])
    headers, payload = warc.parse_record(record)
    assert record.startswith(b"WARC/1.1\r\n") and payload == make_html_page(7).encode()
    assert (
        headers["WARC-Payload-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    )
    assert len(content) - records[7].offset - len(decompressor.unused_data) < 0.6 * len(
        zstandard.compress(record)
    )
    assert records[410].url == records[420].url == "about:blank"
    assert records[430].url == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"


@pytest.mark.parametrize("rows", [[], [(1, "u", "too little to train on")]])
def test_archives_empty_and_single_page_inputs(spark, tmp_path, rows):
    warc.write_archives(
        make_partitioned_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "few")
    )
    assert warc.describe_payloads(
        warc.read_archives(spark, str(tmp_path / "few"))
    ).count() == len(rows)
    magic_bytes = [
        path.read_bytes()[:4] for path in (tmp_path / "few").glob("*.warc.zst")
    ]
    assert magic_bytes == [struct.pack("<I", warc.DICTIONARY_MAGIC)] * len(rows)


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(make_partitioned_df(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_round_trip_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir),
        queries_sql.ARCHIVED_PAYLOADS,
        sample_dir,
    )
