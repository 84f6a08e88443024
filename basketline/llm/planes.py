"""Bit-plane and byte-plane compression for integer arrays.

A plane holds the same bit or byte position of every value. High-order planes are nearly constant and low-order
planes nearly random, so they compress better separately than interleaved.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

_COMPRESSION_LEVEL = 1
# Array header: element count, original byte width and stored byte width. Plane header: compressed length.
_ARRAY_HEADER = struct.Struct("<IBB")
_PLANE_HEADER = struct.Struct("<I")


class PlaneCodec:
    """Transposes unsigned integers into planes of ``plane_bits`` (1 or 8) and compresses each with Zstandard."""

    def __init__(self, plane_bits: int = 8):
        if plane_bits not in (1, 8):
            raise ValueError("planes are 1 or 8 bits deep")
        self._by_bit = plane_bits == 1
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, write_checksum=True
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def split(self, values: np.ndarray) -> list[bytes]:
        """Split ``values`` into compressed planes, least significant first."""
        planes = (
            np.ascontiguousarray(values, f"<u{values.itemsize}")
            .view(np.uint8)
            .reshape(-1, values.itemsize)
            .T
        )
        if self._by_bit:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [
            self._compressor.compress(np.ascontiguousarray(plane)) for plane in planes
        ]

    def join(self, compressed: Sequence[bytes], count: int) -> np.ndarray:
        """Reconstruct ``count`` integers from their compressed planes."""
        planes = [
            np.frombuffer(self._decompressor.decompress(plane), np.uint8)
            for plane in compressed
        ]
        if self._by_bit:
            planes = np.packbits(
                np.unpackbits(np.stack(planes), axis=1, count=count),
                axis=0,
                bitorder="little",
            )
        return np.stack(planes, axis=1).view(f"<u{len(planes)}").ravel()

    def pack(self, *arrays: np.ndarray) -> bytes:
        """Serialize several arrays into one compressed binary value to reduce shuffle size."""
        parts = []
        for values in arrays:
            unsigned = values.astype(f"<u{values.itemsize}", copy=False)
            downcast = unsigned.astype(
                np.min_scalar_type(unsigned.max(initial=0)), copy=False
            )
            parts.append(
                _ARRAY_HEADER.pack(len(values), values.itemsize, downcast.itemsize)
            )
            parts.extend(
                _PLANE_HEADER.pack(len(plane)) + plane for plane in self.split(downcast)
            )
        return b"".join(parts)

    def unpack(self, packed: bytes) -> list[np.ndarray]:
        """Deserialize the output of ``pack`` into unsigned integer arrays."""
        arrays, offset = [], 0
        while offset < len(packed):
            count, width, stored_width = _ARRAY_HEADER.unpack_from(packed, offset)
            offset += _ARRAY_HEADER.size
            planes = []
            for _ in range(stored_width * (8 if self._by_bit else 1)):
                (size,) = _PLANE_HEADER.unpack_from(packed, offset)
                offset += _PLANE_HEADER.size + size
                planes.append(packed[offset - size : offset])
            arrays.append(self.join(planes, count).astype(f"<u{width}", copy=False))
        return arrays
