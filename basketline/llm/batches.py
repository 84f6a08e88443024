"""Vectorised helpers for splitting Arrow text batches into bounded-size blocks and hashing their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 * 1024 * 1024

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def use_system_allocator() -> None:
    """Use the system allocator on this worker. Arrow's default pool retains freed memory, and workers outlive tasks."""
    pa.set_memory_pool(pa.system_memory_pool())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting about ``BLOCK_BYTES`` of a batch at a time."""
    for batch in batches:
        step = max(1, len(batch) * BLOCK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield from batch[start : start + step].to_pylist()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of a string or binary array and the offsets of its values in that buffer."""
    _, offset_buffer, data = values.buffers()
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    all_offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = all_offsets[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort 64-bit hashes by packing indices into the low bits, which is several times faster than ``argsort``."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    reordered = hashes[order]
    # Hashes that differ only in those low bits may still be out of order.
    return (
        order[np.argsort(reordered, kind="stable")]
        if (reordered[1:] < reordered[:-1]).any()
        else order
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and each input hash's index among them."""
    encoded = pc.dictionary_encode(hashes)
    distinct = encoded.dictionary.to_numpy()
    order = argsort_hashes(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks.take(encoded.indices.to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def chain(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next item."""
    return mix64(prefix_hash * 0x9E3779B97F4A7C15 + item_hash)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word and the word count of each text.

    Words are delimited by ASCII whitespace.
    """
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = chain(
        mix64(lengths.astype(np.uint64)),
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = chain(
            hashes[pending],
            u64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))
