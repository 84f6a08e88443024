"""WARC/1.1 records (ISO 28500), each compressed as a separate gzip member to allow random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record: WARC headers, HTTP response headers and the response body."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes

    def compressed(self) -> bytes:
        block = _serialize_header("HTTP/1.1 200 OK", self.http_fields) + self.payload
        fields = self.fields | {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
        compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
        return (
            compressor.compress(
                _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE
            )
            + compressor.flush()
        )


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each record. Raise if the archive is corrupt or truncated."""
    offset, pending = 0, b""
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            data = pending or file.read(_READ_BYTES)
            if not data:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(data))
            pending = decompressor.unused_data
            length += len(data) - len(pending)
        yield offset, length, _parse_record(b"".join(chunks))
        offset += length


def _serialize_header(start_line: str, fields: dict[str, str]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.decode(errors="replace").partition(":")
        for line in header.split(b"\r\n")[1:]
    )
    return {name: value.strip(" \t") for name, _, value in lines}, body


def _parse_record(data: bytes) -> Record:
    fields, body = _split_header(data)
    length = int(fields.get("Content-Length", -1))
    if not data.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a gzip member doesn't hold exactly one WARC record")
    if not fields.get("Content-Type", "").startswith("application/http"):
        return Record(fields, {}, body[:length])
    return Record(fields, *_split_header(body[:length]))
