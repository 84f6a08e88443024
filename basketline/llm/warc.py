"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    pmod,
    sha2,
    substring,
    timestamp_add,
    translate,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketline.llm.batches import BLOCK_BYTES, iter_rows
from basketline.llm.expressions import NULL_ID_SENTINEL, fill_null_id, text_or_empty
from basketline.llm.ranges import get_shuffle_partitions
from basketline.llm.warc_records import Record, read_records
from basketline.operators.joins import lookup_join
from basketline.sources import paths, task_files
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import map_batches

UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_HEADER_BYTES = 500
_MANIFEST_SCHEMA = "number long, archive string"
_PLACEHOLDER_URL = "about:invalid"
_ID_PREFIX = "urn:page:"
_RECORD_ID = re.compile(rf"<{_ID_PREFIX}(-?[0-9]+):")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a
    response record and the rest become revisit records referring to it. Rows with that same ID and payload are also
    responses. Record dates come from the ``fetched_at`` timestamp column, defaulting to ``UNKNOWN_TIME``. Null HTML
    becomes an empty payload, null IDs sort last, and whitespace and control characters in URLs are percent-encoded.
    Other columns are ignored, pages are never split across records, and empty input produces no archives.

    Each archive holds up to roughly ``archive_bytes`` of payloads. The manifest is committed last.
    """
    spark = pages.sparkSession
    paths.require_empty(spark, path)
    base_uri = paths.uri(spark, path)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        fill_null_id("page_id").alias("page_id"),
        "url",
        _fetch_time(pages).alias("fetched_at"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    by_payload = hashed_pages.groupBy("digest", "payload_bytes")
    payload_stats = checkpoint(
        by_payload.agg(F.min("page_id").alias("original"), count("*").alias("copies"))
    )
    should_deduplicate = (col("copies") > 1) & (
        col("payload_bytes") >= min_revisit_bytes
    )
    duplicate_payloads = payload_stats.where(should_deduplicate).select(
        "digest", "original"
    )
    estimated_bytes = (
        payload_stats.agg(
            F.sum(col("payload_bytes") + _HEADER_BYTES * col("copies"))
        ).first()[0]
        or 0
    )
    num_archives = max(
        get_shuffle_partitions(pages), -(-estimated_bytes // archive_bytes)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_number, rows in groupby(
            iter_rows(batches), key=lambda row: row["archive"]
        ):
            name = f"part-{archive_number:06d}.warc.gz"
            with task_files.created(f"{base_uri}/archives/{name}") as file:
                for row in rows:
                    file.write(_page_to_record(row).compressed())
            yield pa.record_batch({"number": [archive_number], "archive": [name]})

    refers_to = nullif(col("original"), col("page_id"))
    records = lookup_join(
        hashed_pages, duplicate_payloads, ["digest"], "left"
    ).withColumns(
        {
            "refers_to": refers_to,
            "payload": when(refers_to.isNull(), col("payload")),
            "archive": pmod(
                xxhash64("page_id", "url", "digest"), lit(num_archives)
            ).cast("int"),
        }
    )
    partitioned_records = records.repartitionById(num_archives, "archive")
    sorted_records = partitioned_records.sortWithinPartitions(
        "archive", "page_id", "url", "fetched_at", "digest"
    )
    map_batches(sorted_records, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record under ``path``, with its ``archive``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed from the body for
    responses and read from the headers for revisits. Set ``with_payloads`` to include each response's ``payload``.
    """
    base_uri = paths.uri(spark, path)
    schema = (
        _CAPTURE_SCHEMA
        if with_payloads
        else _CAPTURE_SCHEMA.remove(_CAPTURE_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            captures, buffered_bytes = [], 0
            with task_files.open_input_file(f"{base_uri}/archives/{name}") as file:
                for offset, length, record in read_records(file):
                    if record.fields["WARC-Type"] in ("response", "revisit"):
                        captures.append(
                            _record_to_capture(record)
                            | {"archive": name, "offset": offset, "length": length}
                        )
                        buffered_bytes += _HEADER_BYTES + len(record.payload)
                    if buffered_bytes > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, schema)
                        captures, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(captures, schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    partitioned_manifest = manifest.repartitionById(
        max(1, manifest.count()), col("number").cast("int")
    )
    return map_batches(partitioned_manifest, read_partition, from_arrow_schema(schema))


def _fetch_time(pages: DataFrame) -> Column:
    """Format ``fetched_at`` in UTC regardless of the session time zone. ``timestamp_ntz`` is assumed to be UTC."""
    match dict(pages.dtypes).get("fetched_at"):
        case "timestamp":
            utc_timestamp = timestamp_add(
                "SECOND",
                unix_seconds("fetched_at"),
                lit("1970-01-01").cast("timestamp_ntz"),
            )
        case "timestamp_ntz":
            utc_timestamp = col("fetched_at")
        case _:
            return lit(UNKNOWN_TIME)
    truncated_timestamp = substring(utc_timestamp.cast("string"), 1, 19)
    return coalesce(
        concat(translate(truncated_timestamp, " ", "T"), lit("Z")), lit(UNKNOWN_TIME)
    )


def _page_to_record(page: dict) -> Record:
    url = (
        _PLACEHOLDER_URL
        if page["url"] is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"])
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], page["digest"]),
        "WARC-Date": page["fetched_at"],
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["refers_to"] is not None:
        refers_to = _format_record_id(page["refers_to"], page["digest"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(page["payload_bytes"]),
    }
    return Record(fields, http_fields, page["payload"] or b"")


def _record_to_capture(record: Record) -> dict:
    fields = record.fields
    if fields["WARC-Type"] == "response":
        payload = record.payload
        size = len(record.payload)
        digest = hashlib.sha256(record.payload).hexdigest()
    else:
        _, _, digest = fields["WARC-Payload-Digest"].partition(":")
        payload = None
        size = int(record.http_fields["Content-Length"])
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "fetched_at": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_record_id(page_id: int, digest: str) -> str:
    return f"<{_ID_PREFIX}{page_id}:{digest[:16]}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _RECORD_ID.match(record_id)
    return int(match[1]) if match and int(match[1]) != NULL_ID_SENTINEL else None
