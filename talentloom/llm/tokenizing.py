"""Tokenize texts with a ``tokenizers`` definition, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from talentloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_utf8,
    byte_mask,
)

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 48
_PIECES_PER_CALL = 256

_ASCII_LETTER = bytes(byte < 0x80 and chr(byte).isalpha() for byte in range(256))
_ASCII_OTHER = bytes(byte < 0x80 and not chr(byte).isalpha() for byte in range(256))


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where tokens map directly to input bytes and never cross word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _piece_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that split texts only where byte-level BPE is guaranteed to start a new token.

    A split is safe between an ASCII letter and an ASCII non-letter, and before a space that follows a visible ASCII
    character or a two-byte character at or above U+00C0.
    """
    raw = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        byte_mask(data, _ASCII_LETTER)[:-1] & byte_mask(data, _ASCII_OTHER)[1:]
    )
    is_visible = (raw[1:-1] > 0x20) & (raw[1:-1] < 0x7F) | (raw[:-2] >= 0xC3) & (
        raw[:-2] <= 0xDF
    )
    is_boundary[2:-1] |= is_visible & (raw[2:] == 0x20)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching tokenizer wrapper. Output matches the tokenizer's without special tokens, padding or truncation."""

    def __init__(self, definition: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._by_piece = _is_plain_byte_level_bpe(config)
        self._added_tokens = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known = pa.record_batch(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.large_binary()))
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode space-prefixed words as one text, which is twice as fast, then split the ids by word byte length."""
        ids = self._ids_of(b"".join(words))
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, words))),
        )
        return (
            to_binary_array(ids.tobytes(), 4 * offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_new(self, pieces: Sequence[bytes]) -> list[bytes]:
        mask = [
            self._by_piece and piece[:1] == b" " and piece[-1:].isalpha()
            for piece in pieces
        ]
        word_ids = iter(self._encode_words(list(compress(pieces, mask))))
        return [
            next(word_ids) if is_word else self._ids_of(piece).tobytes()
            for piece, is_word in zip(pieces, mask)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces through an LRU cache, kept in Arrow arrays that use a fifth of a dict's memory."""
        match_indices = pc.index_in(self._known["piece"], pieces)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        batches = batched(
            pieces.take(misses).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_new(batch)],
            pa.large_binary(),
        )
        ids = pa.concat_arrays(
            [self._known["ids"].filter(match_indices.is_valid()), new_ids]
        )
        encoded = pa.record_batch(
            {"piece": pieces, "ids": ids.take(np.argsort(np.append(hits, misses)))}
        )
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
        )
        self._known = self._known.filter(match_indices.is_null())
        self._known = pa.concat_batches([cacheable, self._known])[:_MAX_CACHED_PIECES]
        return encoded["ids"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, text_offsets = flatten_utf8(texts)
        can_split = self._by_piece and not any(
            token in data for token in self._added_tokens
        )
        piece_offsets = (
            _piece_bounds(data, text_offsets) if can_split else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_utf8(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, "<u4"),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: bytes) -> Encoder:
    """Return one encoder per Python worker, so that the worker's tasks share its cache."""
    return Encoder(definition)
