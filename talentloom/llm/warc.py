"""Read and write web pages as WARC 1.1 archives compressed with a Zstandard dictionary.

Pages share a lot of markup, which per-record compression cannot exploit on its own. A dictionary is therefore trained
on sample records and stored in a skippable frame at the start of each ``.warc.zst`` file. Each record is a separate
frame, so reading it requires only its offset and the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.llm import shards
from talentloom.llm.corpus import Batches, StepStore, skew_join_with_counts, map_batches
from talentloom.runtime import create_local_df
from talentloom.sources import files

# Header of the skippable frame that holds a .warc.zst file's dictionary: magic number, then length.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SAMPLE_BYTES = 32 << 20
_SPLIT_BYTES = 4 << 20

_RECORD_COLUMNS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "payload": "binary",
    "file": "string",
    "offset": "long",
}


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC response record, or as a revisit record if its ``original`` is set."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["size"]
    )
    block += _BLANK_LINE
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
    }
    if page["original"] is None:
        block += page["payload"]
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["digest"], date)
        fields["WARC-Refers-To-Date"] = date
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and payload."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("The frame does not hold exactly one WARC record.")
    return fields, body[:content_length].partition(_BLANK_LINE)[2]


def _sample_records(
    pages: DataFrame, digests_df: DataFrame, date: str, max_records: int
) -> list[bytes]:
    """Sample complete records in order of page id hash, skipping any that exceed the remaining ``_SAMPLE_BYTES``."""
    sample_keys, remaining_bytes = [], _SAMPLE_BYTES
    for page in (
        digests_df.orderBy(F.xxhash64("page_id"), "digest").limit(max_records).collect()
    ):
        if page.size <= remaining_bytes:
            sample_keys.append((page.page_id, page.size))
            remaining_bytes -= page.size
    keys_df = F.broadcast(
        create_local_df(pages.sparkSession, sample_keys, "page_id long, size int")
    )
    sample_df = (
        pages.drop("digest")
        .join(keys_df, keys_df.columns, "semi")
        .dropDuplicates(keys_df.columns)
    )
    responses_df = sample_df.withColumns(
        {"digest": F.sha1("payload"), "original": F.lit(None).cast("long")}
    )
    return sorted(format_record(page.asDict(), date) for page in responses_df.collect())


def _train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to a raw-content dictionary built from the records.
        return b"".join([_REVISIT_PROFILE.encode(), *records])[:size]


def _write_files(
    records: Iterator[bytes],
    folder: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
):
    """Write records to shards, rolling over at ``file_bytes``, and yield each shard's splits as manifest entries."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for shard_index, first_record in zip(count(), records):
        file_name = shards.shard_name(shard_index, ".warc.zst")
        splits = []
        split_bytes = _SPLIT_BYTES
        with shards.create_shard(folder, file_name) as stream:
            stream.write(
                _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
            for record in chain([first_record], records):
                if split_bytes >= _SPLIT_BYTES:
                    splits.append((stream.tell(), []))
                    split_bytes = 0
                splits[-1][1].append(stream.write(compressor.compress(record)))
                split_bytes += len(record)
                if stream.tell() >= file_bytes:
                    break
        offsets, frame_sizes = zip(*splits, strict=True)
        yield {
            "file": [file_name] * len(splits),
            "offset": offsets,
            "frame_sizes": frame_sizes,
        }


def _to_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    sample_records: int = 2000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return its manifest.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisits that reference it. The dictionary is trained on at most ``sample_records``
    complete records and 32 MiB of payload; these limits affect only the compression ratio. Every file starts with
    the dictionary.

    A null ``html`` becomes an empty payload, and a missing ``url`` becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows are all written, with the same record id. Rows with a null
    ``page_id`` are dropped, extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = shards.resolve_new_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = (
        pages.filter(F.col("page_id").isNotNull())
        .select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        .withColumns({"size": F.length("payload"), "digest": F.sha1("payload")})
    )
    with StepStore(spark) as steps:
        # Shuffle only the digest rows by digest. Full pages are shuffled by id, so a common payload causes no skew.
        digests_df = steps.store(pages.select("page_id", "size", "digest"))
        large_df = digests_df.filter(F.col("size") >= revisit_bytes)
        originals_df = large_df.groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count("*").alias("count")
        )
        revisits_df = steps.store(
            skew_join_with_counts(
                large_df, steps.store(originals_df.filter(F.col("count") > 1)), "digest"
            )
            .filter(F.col("page_id") != F.col("original"))
            .select("page_id", "digest", "original")
        )
        dictionary = _train_dictionary(
            _sample_records(pages, digests_df, date, sample_records),
            dictionary_bytes,
            level,
        )

        def write_partition(batches: Batches):
            chunks = (
                batch.slice(start, 256)
                for batch in batches
                for start in range(0, len(batch), 256)
            )
            records = (
                format_record(page, date)
                for chunk in chunks
                for page in chunk.to_pylist()
            )
            return _write_files(records, folder, dictionary, level, file_bytes)

        join_keys = ["page_id", "digest"]
        sorted_df = pages.join(
            revisits_df.dropDuplicates(join_keys), join_keys, "left"
        ).sortWithinPartitions(*join_keys)
        return shards.write_manifest(
            map_batches(
                sorted_df,
                write_partition,
                "file string, offset long, frame_sizes array<long>",
            ),
            folder,
        )


def _read_split(folder: str, split: dict) -> Iterator[tuple]:
    with shards.open_shard(folder, split["file"]) as archive:
        magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
        decompressor = zstandard.ZstdDecompressor(
            _to_zstd_dictionary(
                archive.read(size) if magic == DICTIONARY_MAGIC else b""
            )
        )
        frames = memoryview(archive.read_at(sum(split["frame_sizes"]), split["offset"]))
    frame_offset = 0
    for size in split["frame_sizes"]:
        fields, payload = parse_record(
            decompressor.decompress(frames[frame_offset : frame_offset + size])
        )
        header_values = map(
            fields.get,
            ("WARC-Target-URI", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To"),
        )
        yield int(fields["WARC-Page-ID"]), *header_values, payload, split[
            "file"
        ], split["offset"] + frame_offset
        frame_offset += size


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder written by :func:`write_archives`. Each file's splits are read in parallel.

    Revisit records have an empty ``payload``; ``refers_to_record`` is the ``record_id`` of the record that stores it.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches):
        for batch in batches:
            for split in batch.to_pylist():
                yield dict(
                    zip(
                        _RECORD_COLUMNS,
                        zip(*_read_split(folder, split), strict=True),
                        strict=True,
                    )
                )

    schema = ", ".join(
        f"{col_name} {col_type}" for col_name, col_type in _RECORD_COLUMNS.items()
    )
    return map_batches(
        shards.repartition_manifest(shards.read_manifest(spark, folder)),
        read_partition,
        schema,
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and digest, resolving revisits to the response they reference.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type`` and ``refers_to``, which
    for a revisit is the ``page_id`` of the referenced response.
    """
    stat_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    with StepStore(records.sparkSession) as steps:
        stats_df = steps.store(
            records.withColumns(stat_cols).drop("payload", "url", "file", "offset")
        )
        responses_df = stats_df.filter(F.col("record_type") == "response")
        targets_df = responses_df.select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            *stat_cols,
        )
        revisits_df = stats_df.filter(F.col("record_type") == "revisit").drop(
            *stat_cols
        )
        referenced_df = steps.store(
            revisits_df.groupBy("refers_to_record")
            .count()
            .join(targets_df.distinct(), "refers_to_record")
        )
        resolved_df = skew_join_with_counts(
            revisits_df, referenced_df, "refers_to_record", "left"
        )
        combined_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
        return steps.result(
            combined_df.select("page_id", *stat_cols, "record_type", "refers_to")
        )
