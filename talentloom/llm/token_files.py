"""Store a corpus as a single stream of token ids in compressed, random-access files.

Documents are concatenated in order (by ``doc_id`` by default), each followed by an end-of-document token. The stream
is sharded at document boundaries, and file names sort in stream order. Each file has this little-endian layout:

- the token ids, as patched frame-of-reference blocks (see :mod:`talentloom.llm.pfor`);
- the byte offset of each block, then the end offset of the last block (8 bytes each);
- the ``doc_id`` values, then each document's token offset and the total token count (8 bytes each);
- a footer with the block count, the document count (8 bytes each), and the magic bytes ``PFORIDS1``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentloom.llm import pfor, shards
from talentloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    chunk_bounds,
    chunk_text_batches,
)
from talentloom.llm.corpus import Batches, map_batches, select_texts
from talentloom.llm.tokenizing import shared_encoder
from talentloom.operators.tokens import MAX_TOKENIZER_BYTES
from talentloom.sources import files

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_TEXT_BATCH_BYTES = 2 << 20
_ID_BATCH_SIZE = 1 << 19


class TokenWriter:
    """Streaming writer for a token file. Only the indexes and one partial block are buffered in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_starts = []
        self._doc_ids = []
        self._sizes = []
        self.n_tokens = 0

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, block_offsets = pfor.encode_blocks(token_ids, self._percentile)
        self._block_starts.append(block_offsets + self._stream.tell())
        self._stream.write(data)

    def append(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given the token count of each and their concatenated token ids."""
        self._doc_ids.append(np.array(doc_ids))
        self._sizes.append(token_counts)
        self.n_tokens += len(token_ids)
        token_ids = np.append(self._waiting, token_ids)
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the indexes and footer."""
        self._write_blocks(self._waiting)
        block_offsets = np.concatenate(self._block_starts)
        doc_ids = np.concatenate(self._doc_ids)
        indexes = [
            block_offsets,
            [self._stream.tell()],
            doc_ids,
            sizes_to_offsets(np.concatenate(self._sizes)),
        ]
        self._stream.write(np.concatenate(indexes).astype("<i8").tobytes())
        self._stream.write(_FOOTER.pack(len(block_offsets), len(doc_ids), _MAGIC))


class TokenReader:
    """Random-access reader for a token file. Document ``doc_ids[i]`` spans tokens ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        n_blocks, n_docs, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a complete token file.")
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        indexes = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._file = file
        self._block_starts, self.doc_ids, self.bounds = np.split(
            indexes, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        offsets = self._block_starts[
            start // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode_blocks(data, offsets[:-1] - offsets[0])[
            start % pfor.BLOCK_SIZE :
        ][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 27,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize all texts into a new folder of token files and return its manifest (``file``, ``n_tokens``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file; ``end_id`` is the only special token added. The writer rolls over
    to a new file after reaching ``file_tokens`` tokens. A null or empty text is encoded as just ``end_id``. Rows that
    share a ``doc_id`` are all written, sorted by text. ``order`` overrides the default sort key, ``doc_id``.
    """
    spark = docs.sparkSession
    folder = shards.resolve_new_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_bytes(spark, tokenizer_file, MAX_TOKENIZER_BYTES)
    )

    def tokenize_batches(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for chunk in chunk_text_batches(batches, min(_TEXT_BATCH_BYTES, file_tokens)):
            token_ids, offsets = shared_encoder(tokenizer_broadcast.value).encode(
                chunk["text"]
            )
            yield chunk["doc_id"].to_numpy(), np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], end_id
            )

    def write_partition(batches: Batches):
        chunks = tokenize_batches(batches)
        for shard_index, first_chunk in zip(count(), chunks):
            file_name = shards.shard_name(shard_index, ".ids")
            with shards.create_shard(folder, file_name) as stream:
                writer = TokenWriter(stream, percentile)
                for chunk in chain([first_chunk], chunks):
                    writer.append(*chunk)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield {"file": [file_name], "n_tokens": [writer.n_tokens]}

    keyed_df = select_texts(
        docs, (F.col("doc_id").cast("long") if order is None else order).alias("place")
    )
    sorted_df = (
        keyed_df.repartitionByRange("place")
        .sortWithinPartitions("place", "text")
        .drop("place")
    )
    return shards.write_manifest(
        map_batches(sorted_df, write_partition, "file string, n_tokens long"), folder
    )


def _read_documents(
    spark: SparkSession,
    folder: str,
    col_name: str,
    col_type: str,
    convert: Callable[[np.ndarray, np.ndarray], object],
) -> DataFrame:
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shards.open_shard(folder, entry["file"]) as file:
                reader = TokenReader(file)
                for start, end in chunk_bounds(np.diff(reader.bounds), _ID_BATCH_SIZE):
                    offsets = reader.bounds[start : end + 1]
                    yield {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        col_name: convert(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }

    shard_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df = shards.repartition_manifest(
        shards.read_manifest(spark, folder).withColumn("start", shard_start)
    )
    return map_batches(
        manifest_df,
        read_partition,
        f"doc_id long, start long, n_tokens long, {col_name} {col_type}",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, end token included."""
    return _read_documents(
        spark,
        folder,
        "ids",
        "array<long>",
        lambda ids, offsets: to_list_array(ids.astype(int), offsets),
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as 32-bit integers."""

    def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        return [
            zlib.crc32(doc_tokens)
            for doc_tokens in np.split(
                token_ids.astype("<u4", copy=False), offsets[1:-1]
            )
        ]

    return _read_documents(spark, folder, "ids_crc32", "long", compute_checksums)
