"""Column expression that tokenizes full texts into token IDs.

Words repeat heavily in a corpus, so texts are split into pieces at boundaries where the tokenizer is guaranteed
to split too. Each worker caches the encoded pieces and only tokenizes cache misses.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from basketline.functions.columns import ColumnOrName
from basketline.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_by_size,
    use_system_allocator,
)
from basketline.llm.expressions import text_or_empty
from basketline.sources.tasks import ship_package

_REMEMBERED_BYTES = 32 * 1024 * 1024
_REMEMBERED_BATCHES = 1000
_PIECES_PER_CALL = 4096
_ENCODED = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
# Pre-tokenizer regex used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder(Protocol):
    def encode(self, texts: list[str]) -> Iterable[Sequence[int]]: ...


class LibraryEncoder:
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str):
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def token_ids(
    text: ColumnOrName,
    tokenizer_path: str,
    id_bytes: int = 4,
    end_id: int | None = None,
    encoder_factory: Callable[[str], Encoder] = LibraryEncoder,
) -> Column:
    """Tokenize ``text`` into a binary value of little-endian ``id_bytes``-wide IDs, appending ``end_id`` if given.

    Null or empty text produces no IDs other than ``end_id``. Special-token strings are encoded as special tokens.
    """
    tokenizer_broadcast = broadcast_tokenizer(tokenizer_path)

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from worker_encoder(
                tokenizer_broadcast.value, id_bytes, encoder_factory
            ).encode_blocks(texts)

    ids = encode_batches(text_or_empty(text))
    return (
        ids if end_id is None else concat(ids, lit(end_id.to_bytes(id_bytes, "little")))
    )


def narrowest_id_bytes(tokenizer_path: str) -> int:
    """Return 2 if every token ID fits in 16 bits, otherwise 4."""
    return (
        2
        if max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 2**16
        else 4
    )


def broadcast_tokenizer(tokenizer_path: str) -> Broadcast[str]:
    """Broadcast the tokenizer JSON and ship this package, so executors need neither preinstalled."""
    spark = SparkSession.active()
    ship_package(spark)
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def worker_encoder(
    tokenizer_json: str, id_bytes: int, encoder_factory: Callable[[str], Encoder]
) -> PieceEncoder:
    """Return the per-worker encoder, whose cache is reused across tasks."""
    use_system_allocator()
    return PieceEncoder(tokenizer_json, id_bytes, encoder_factory(tokenizer_json))


class PieceEncoder:
    """Encodes text arrays piece by piece, using a bounded cache of each piece's token IDs."""

    def __init__(self, tokenizer_json: str, id_bytes: int, encoder: Encoder):
        self._encoder = encoder
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._cut_between, self._cut_before = _build_safe_split_tables(
            json.loads(tokenizer_json)
        )
        self._known: list[pa.RecordBatch] = []

    def encode_blocks(self, texts: pa.Array) -> Iterator[pa.BinaryArray]:
        """Yield the packed token IDs of each text, one size-limited block of texts at a time."""
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
            data, offsets = to_bytes_and_offsets(texts[row_slice])
            split_offsets = self._cuts(data, offsets)
            pieces = to_binary_array(data, split_offsets).dictionary_encode()
            ids, id_offsets = to_bytes_and_offsets(
                self._ids_of(pieces.dictionary).take(pieces.indices)
            )
            yield to_binary_array(
                ids, id_offsets[np.searchsorted(split_offsets, offsets)]
            )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_mask = np.zeros(len(data) + 1, dtype=bool)
        split_mask[1 : 1 + len(byte_pairs)] = self._cut_between[byte_pairs]
        split_mask[: len(byte_pairs)] |= self._cut_before[byte_pairs]
        # Don't split before a text's last byte: its lookahead byte belongs to the next text.
        split_mask[np.maximum(offsets - 1, 0)] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _ids_of(self, unique_pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Look up each piece's IDs, encoding cache misses. The Arrow cache uses a fifth of the memory of a dict."""
        cache = pa.Table.from_batches(self._known, _ENCODED)
        match_indices = pc.index_in(cache["piece"], unique_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(unique_pieces)) == 0
        )
        uncached = unique_pieces.take(miss_indices)
        new_batches = [
            self._encoded(uncached[i : i + _PIECES_PER_CALL])
            for i in range(0, len(uncached), _PIECES_PER_CALL)
        ]
        self._remember(new_batches)
        ids = [
            *cache["ids"].filter(match_indices.is_valid()).chunks,
            *(batch["ids"] for batch in new_batches),
        ]
        return (
            pa.chunked_array(ids, pa.binary())
            .combine_chunks()
            .take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        )

    def _encoded(self, pieces: pa.BinaryArray) -> pa.RecordBatch:
        raw_pieces = pieces.to_numpy(zero_copy_only=False)
        encoded = list(
            self._encoder.encode(
                [piece.decode(errors="replace") for piece in raw_pieces]
            )
        )
        flat_ids = np.array([token for ids in encoded for token in ids], self._id_type)
        offsets = (
            sizes_to_offsets(np.array([len(ids) for ids in encoded]))
            * self._id_type.itemsize
        )
        return pa.record_batch(
            [pa.array(raw_pieces, pa.binary()), to_binary_array(flat_ids, offsets)],
            _ENCODED,
        )

    def _remember(self, new_batches: list[pa.RecordBatch]) -> None:
        """Cache new batches. Frequent pieces appear early, so evict from the middle, keeping the oldest and newest."""
        self._known += new_batches
        cached_bytes = sum(batch.get_total_buffer_size() for batch in self._known)
        while (
            cached_bytes > _REMEMBERED_BYTES or len(self._known) > _REMEMBERED_BATCHES
        ):
            cached_bytes -= self._known.pop(
                len(self._known) // 2
            ).get_total_buffer_size()


def _build_safe_split_tables(spec: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build byte-pair lookup tables of guaranteed splits: between the two bytes, and before the first.

    Splits occur at the start of whitespace, before punctuation that follows a letter or digit, and before a
    word's leading space. Tokenizers not known to follow these rules get no splits and receive whole texts.
    """
    split_between, split_before = np.zeros((2, 256, 256), dtype=bool)
    if _splits_into_words(spec):
        alphanumeric = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        split_between[np.ix_(alphanumeric + punctuation, list(b" \t\n\r"))] = True
        split_between[np.ix_(alphanumeric, punctuation)] = True
        split_before[ord(" "), ord("!") :] = True
        split_before[ord(" "), _WIDE_SPACE_LEADS] = False
        for token in spec["added_tokens"]:
            content = list(token["content"].encode())
            split_between[content[:-1], content[1:]] = False
    return split_between.ravel(), split_before.ravel()


def _splits_into_words(spec: dict) -> bool:
    def get_steps(component: str, key: str) -> list[dict]:
        return (
            []
            if spec[component] is None
            else spec[component].get(key, [spec[component]])
        )

    def is_safe_normalizer(step: dict) -> bool:
        collapses_spaces = (step.get("pattern"), step.get("content")) == (
            {"Regex": r"\s+"},
            " ",
        )
        return collapses_spaces or step["type"] in ("NFC", "Lowercase")

    def is_literal_token(token: dict) -> bool:
        options = map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        return " " not in token["content"] and not any(options)

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_on_words = True
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel"},
        ]:
            splits_on_words = pattern == _WORD_END_PATTERN
        case _:
            splits_on_words = False
    return (
        splits_on_words
        and all(map(is_safe_normalizer, get_steps("normalizer", "normalizers")))
        and all(map(is_literal_token, spec["added_tokens"]))
    )
