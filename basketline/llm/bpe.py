"""Byte-pair encoding (BPE) and decoding, with text split at boundaries that no merge can cross.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can join them, so
the text can be split between them regardless of context. The resulting fragments are merged independently, with
results cached for repeated short fragments, and their token ids are concatenated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from tokenizers import Tokenizer

from basketline.llm.batches import (
    BLOCK_BYTES,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_by_size,
)
from basketline.llm.expressions import text_or_empty
from basketline.llm.tokenizing import broadcast_tokenizer, worker_encoder

_FRAGMENT_CACHE_SIZE = 100_000
_SHORT_FRAGMENT_LENGTH = 32
# Byte-level vocabularies map these bytes to the same code points, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + n: byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with each full text's token ids, using a byte-level BPE file in ``tokenizers`` format.

    Null or empty text yields an empty array. Special tokens are not added, but are recognised if present in the text.
    Rows are encoded independently, regardless of their ids or of duplicates. An existing ``ids`` column is
    overwritten, and empty input returns no rows.
    """
    tokenizer_json = broadcast_tokenizer(tokenizer_path)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _encode_to_id_lists(tokenizer_json.value, texts)

    return docs.withColumn("ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, and a null array yields an empty string. If the tokenizer has no decoder, the
    raw vocabulary tokens are joined with spaces. Otherwise invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_json = broadcast_tokenizer(tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).to_numpy(), BLOCK_BYTES // 4
            ):
                yield _get_worker_decoder(tokenizer_json.value).decode(ids[row_slice])

    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", array())))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    tokenizer_json = broadcast_tokenizer(tokenizer_path)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in _encode_to_id_lists(tokenizer_json.value, texts):
                decoded = _get_worker_decoder(tokenizer_json.value).decode(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    unpacked = {name: col("ids")[name] for name in ("ids", "decoded")}
    return docs.withColumn("ids", round_trip_udf(text_or_empty())).withColumns(unpacked)


class FragmentEncoder:
    """Applies BPE merges to the fragments of each word produced by the configured normaliser and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = _get_validated_model(spec)
        self._vocabulary: dict[str, int] = model["vocab"]
        self._word_end: str = model["end_of_word_suffix"] or ""
        self._merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[self._vocabulary[left], self._vocabulary[right]] = (
                rank,
                self._vocabulary[left + right],
            )
        self._joinable = {
            pair for token in self._vocabulary for pair in pairwise(token)
        }
        self._short_fragment_ids = lru_cache(_FRAGMENT_CACHE_SIZE)(self._fragment_ids)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        empty_tokenizer = Tokenizer.from_str(json.dumps(spec | empty_vocab_overrides))
        self._normalizer = empty_tokenizer.normalizer
        self._pre_tokenizer = empty_tokenizer.pre_tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._text_ids(text) for text in texts]

    def fragments(self, word: str) -> list[str]:
        """Split a word (one character per byte) at the boundaries that no merge can cross."""
        if self._joinable.issuperset(pairwise(word)):
            return [word]
        boundaries = [
            pos
            for pos, pair in enumerate(pairwise(word), 1)
            if pair not in self._joinable
        ]
        return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]

    def _text_ids(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                fragments = self.fragments(word)
                for i, fragment in enumerate(fragments, 1):
                    encode_fn = (
                        self._short_fragment_ids
                        if len(fragment) <= _SHORT_FRAGMENT_LENGTH
                        else self._fragment_ids
                    )
                    ids += encode_fn(fragment, i == len(fragments))
        return ids

    def _fragment_ids(self, fragment: str, is_word_end: bool) -> tuple[int, ...]:
        """Apply merges in rank order, leftmost first on ties. Runs in O(n log n) using a heap and a linked list."""
        tokens = [*fragment[:-1], fragment[-1] + self._word_end * is_word_end]
        # The trailing None is a sentinel for both ends. A symbol merged into its left neighbour is also set to None.
        symbols = [*map(self._vocabulary.__getitem__, tokens), None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            right = next_pos[pos]
            if get_merge((symbols[pos], symbols[right])) is not merge:
                continue
            merged_id = merge[1]
            left = prev_pos[pos]
            new_right = next_pos[right]
            symbols[pos], symbols[right], next_pos[pos], prev_pos[new_right] = (
                merged_id,
                None,
                new_right,
                pos,
            )
            if merge := get_merge((symbols[left], merged_id)):
                heappush(heap, (merge, left))
            if merge := get_merge((merged_id, symbols[new_right])):
                heappush(heap, (merge, pos))
        return tuple([symbol for symbol in symbols if symbol is not None])


class Decoder:
    """Decodes arrays of token ids to text with a vectorised vocabulary lookup."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._as_bytes = spec["decoder"] is not None
        if self._as_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"can't decode with a {spec['decoder']['type']} decoder")
        id_to_bytes = {
            token_id: (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if self._as_bytes
                else token.encode()
            )
            for token, token_id in _get_validated_model(spec)["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._spellings = pa.array(
            [*map(id_to_bytes.get, range(max(id_to_bytes) + 2))], pa.binary()
        )
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        # The last entry is a null sentinel, and all out-of-range ids are clipped to it.
        flat_ids = np.clip(
            ids.flatten().fill_null(-1).to_numpy(), -1, len(self._known) - 1
        )
        is_known = self._known[flat_ids]
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(flat_ids[is_known])
        )
        if not self._as_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


@lru_cache(maxsize=1)
def _get_worker_decoder(tokenizer_json: str) -> Decoder:
    return Decoder(tokenizer_json)


def _encode_to_id_lists(tokenizer_json: str, texts: pa.Array) -> Iterator[pa.ListArray]:
    for packed in worker_encoder(tokenizer_json, 4, FragmentEncoder).encode_blocks(
        texts
    ):
        data, offsets = to_bytes_and_offsets(packed)
        yield pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def _get_validated_model(spec: dict) -> dict:
    model = spec["model"]
    unsupported = list(
        filter(
            model.get,
            ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"),
        )
    )
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("the tokenizer isn't a byte-level BPE")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which isn't supported"
        )
    return model
