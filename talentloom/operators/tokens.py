"""Tokenization of text columns into token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.sources import files

MAX_TOKENIZER_BYTES = 128 << 20

_LINE_END_PATTERN = r"(?U)(?=\n)(?<=\S)"


def get_default_tokenizer_path() -> str:
    """Return the URI of the 50,000-token byte-level BPE tokenizer in the local directory ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass tokenizer_file, or set TOKENIZER_DIR to a folder that holds byte_bpe_50k.json."
        )
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').absolute()}"


def _can_tokenize_by_line(config: dict) -> bool:
    """Check that no token can span a non-whitespace character and the newline after it, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def tokenize_documents(
    df: DataFrame,
    text_col: str,
    tokenizer_file: str,
    max_tokens: int = 1024,
    special_tokens: bool = False,
) -> DataFrame:
    """Add ``input_ids``, ``attention_mask`` and ``n_tokens``, unpadded and by default without special tokens.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format. Each text is encoded in full, then
    truncated to the model's context length, ``max_tokens``. Rendered documents share most of their lines,
    so each batch encodes its distinct lines only once, provided that this yields the same ids.
    """
    spark = df.sparkSession
    tokenizer_bytes = files.read_bytes(spark, tokenizer_file, MAX_TOKENIZER_BYTES)
    split_by_line = not special_tokens and _can_tokenize_by_line(
        json.loads(tokenizer_bytes)
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_bytes)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        # Spark already runs one task per core, so avoid oversubscribing the CPUs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(broadcast_tokenizer.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        for texts in batches:
            segments = texts.flatten().dictionary_encode()
            encodings = tokenizer.encode_batch_fast(
                segments.dictionary.to_pylist(), add_special_tokens=special_tokens
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            ).take(segments.indices)
            document_offsets = ids.offsets.take(
                pc.subtract(texts.offsets, texts.offsets[0])
            )
            yield pc.list_slice(
                pa.ListArray.from_arrays(document_offsets, ids.values), 0, max_tokens
            )

    document = F.coalesce(F.col(text_col), F.lit(""))
    n_tokens = F.size("input_ids")
    segments = (
        F.split(document, _LINE_END_PATTERN) if split_by_line else F.array(document)
    )
    return df.withColumn("input_ids", encode(segments)).withColumns(
        {"attention_mask": F.array_repeat(F.lit(1), n_tokens), "n_tokens": n_tokens}
    )
