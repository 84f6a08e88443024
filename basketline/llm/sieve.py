"""A Bloom filter that lets tasks drop hashes known to be rare before a shuffle.

Hashes that collide in a slot are counted together. A saturated filter produces more false positives but never
rejects a frequent hash, so its size affects only shuffle volume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketline.limits import BROADCAST_BYTES, get_limit
from basketline.llm.batches import iter_rows, find_run_starts
from basketline.llm.planes import PlaneCodec
from basketline.llm.ranges import get_shuffle_partitions
from basketline.sources.tasks import map_batches

_PAGE_SLOTS = 1 << 20
_PAGE_SCHEMA = "page long, packet binary"


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hash_range_index(hashes, 8 * len(self.bits))
        return (self.bits.take(slots >> 3) >> (slots & 7) & 1).astype(bool)


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to the index of one of ``n_ranges`` equal-width ranges."""
    return ((hashes >> 32) * n_ranges >> 32).astype(np.uint32)


def build_sieve(
    df: DataFrame,
    extract_hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    min_count: int,
    n_slots: int,
) -> BloomFilter:
    """Build a filter that passes every hash occurring at least ``min_count`` times.

    The filter has about ``n_slots`` bits, capped by the broadcast size limit.
    """
    n_pages = max(
        1, min(n_slots, 8 * get_limit(df, BROADCAST_BYTES), 1 << 32) // _PAGE_SLOTS
    )

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PlaneCodec()
        for hashes in filter(len, extract_hashes(batches)):
            occupied_slots, counts = np.unique(
                hash_range_index(hashes, n_pages * _PAGE_SLOTS), return_counts=True
            )
            page_ids, offsets = np.divmod(occupied_slots, np.uint32(_PAGE_SLOTS))
            starts, counts = find_run_starts(page_ids), counts.astype(np.uint32)
            packets = [
                codec.pack(
                    np.diff(offsets[start:stop], prepend=np.uint32(0)),
                    counts[start:stop],
                )
                for start, stop in pairwise([*starts, len(occupied_slots)])
            ]
            yield pa.record_batch(
                {"page": page_ids[starts].astype(np.int64), "packet": packets}
            )

    def build_page_bitmaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = PlaneCodec()
        for page, page_rows in groupby(iter_rows(batches), key=lambda row: row["page"]):
            totals = np.zeros(_PAGE_SLOTS, np.int64)
            for row in page_rows:
                deltas, counts = codec.unpack(row["packet"])
                np.add.at(
                    totals, np.cumsum(deltas, dtype=np.int64), counts.astype(np.int64)
                )
            bitmap = np.packbits(totals >= min_count, bitorder="little").tobytes()
            yield pa.record_batch({"page": [page], "packet": [bitmap]})

    partial_counts_df = map_batches(df, count_hashes, _PAGE_SCHEMA).repartitionById(
        min(n_pages, get_shuffle_partitions(df)), col("page").cast("int")
    )
    bits = np.zeros((n_pages, _PAGE_SLOTS // 8), np.uint8)
    for page, bitmap in map_batches(
        partial_counts_df.sortWithinPartitions("page"), build_page_bitmaps, _PAGE_SCHEMA
    ).collect():
        bits[page] = np.frombuffer(bitmap, np.uint8)
    return BloomFilter(bits.ravel())
