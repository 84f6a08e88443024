"""Token id storage: a single stream in ``doc_id`` order, stored as chunks of compressed bit or byte planes.

::

    planes/part-000000.bin   the planes for one range of documents, in chunk order
    chunks/                  the chunk index, as Parquet

Every chunk except the last in a part holds a fixed number of ids. Its index row records its file offset, plane
sizes, stream offset and the documents that end in it, which allows random access to any token range. The index is
committed last, so a store is not considered to exist until it has one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from basketline.llm.batches import to_binary_array, sizes_to_offsets, iter_rows
from basketline.llm.expressions import fill_null_id
from basketline.llm.planes import PlaneCodec
from basketline.llm.ranges import compute_balanced_ranges, get_shuffle_partitions
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.sources import paths, task_files
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import map_batches

_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file_offset": pa.int64(),
        "plane_bits": pa.int32(),
        "plane_sizes": pa.list_(pa.int32()),
        "first_token": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKEN_RANGE_SCHEMA = pa.schema({"start": pa.int64(), "ids": pa.binary()})

# A chunk's token ids, and the (doc_id, length) of each document that ends in it.
_Chunk = tuple[np.ndarray, list[tuple[int, int]]]


def write_tokens(
    encoded: DataFrame,
    path: str,
    id_bytes: int = 4,
    plane_bits: int = 8,
    chunk_tokens: int = 1 << 16,
    docs_per_part: int = 200_000,
) -> None:
    """Write ``doc_id`` and ``ids``, in the packed format returned by ``token_ids``, to a new store.

    Null ``ids`` are treated as empty. Rows with a duplicate ``doc_id`` are all stored, ordered by their bytes, and
    rows with a null ``doc_id`` sort last. Long documents span multiple chunks. Other columns are ignored, and empty
    input produces an empty store.
    """
    spark = encoded.sparkSession
    paths.require_empty(spark, path)
    store_uri = paths.uri(spark, path)
    key = struct(fill_null_id().alias("doc_id"))
    ranges = compute_balanced_ranges(
        encoded, key, lit(1), get_shuffle_partitions(encoded), docs_per_part
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(iter_rows(batches), key=lambda row: row["part"]):
            documents = (
                (row["doc_id"], np.frombuffer(row["ids"], f"<u{id_bytes}"))
                for row in rows
            )
            yield _write_part(
                store_uri, part, _iter_chunks(documents, chunk_tokens), plane_bits
            )

    partitioned = (
        encoded.select(
            ranges.number_of(key).alias("part"),
            "doc_id",
            coalesce("ids", lit(b"")).alias("ids"),
        )
        .repartitionById(len(ranges.splitters) + 1, "part")
        .sortWithinPartitions("part", fill_null_id(), "ids")
    )
    chunk_index = checkpoint(
        map_batches(partitioned, write_parts, from_arrow_schema(_INDEX_SCHEMA))
    )
    _apply_global_offsets(chunk_index).write.parquet(f"{path}/chunks")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/chunks")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (four bytes per id)."""
    store_uri = paths.uri(spark, path)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for chunk, ids in _decode_chunks(store_uri, batches):
            buffer.append(ids)
            if chunk["doc_ids"]:
                ids = np.concatenate(buffer)
                offsets = sizes_to_offsets(np.array(chunk["doc_lengths"]))
                starts = (
                    chunk["first_token"] + chunk["n_tokens"] - len(ids) + offsets[:-1]
                )
                columns = [
                    chunk["doc_ids"],
                    starts,
                    np.diff(offsets),
                    to_binary_array(ids, 4 * offsets),
                ]
                yield pa.record_batch(columns, _DOCUMENT_SCHEMA)
                buffer = [ids[offsets[-1] :]]

    return map_batches(
        _repartition_by_part(read_chunk_index(spark, path)),
        read_parts,
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping chunk."""
    store_uri = paths.uri(spark, path)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(store_uri, batches):
            offset = max(0, start - chunk["first_token"])
            ids_in_range = ids[offset : stop - chunk["first_token"]]
            yield pa.record_batch(
                [[chunk["first_token"] + offset], [ids_in_range.tobytes()]],
                _TOKEN_RANGE_SCHEMA,
            )

    overlaps = greatest("first_token", lit(start)) < least(
        col("first_token") + col("n_tokens"), lit(stop)
    )
    chunks = _repartition_by_part(read_chunk_index(spark, path).where(overlaps))
    return map_batches(chunks, read_chunks, from_arrow_schema(_TOKEN_RANGE_SCHEMA))


def _part_path(store_uri: str, part: int) -> str:
    return f"{store_uri}/planes/part-{part:06d}.bin"


def _write_part(
    store_uri: str, part: int, chunks: Iterable[_Chunk], plane_bits: int
) -> pa.RecordBatch:
    """Write one part file and return its index rows, with ``first_token`` relative to the start of the part."""
    codec = PlaneCodec(plane_bits)
    index = []
    first_token = 0
    with task_files.created(_part_path(store_uri, part)) as file:
        for ids, completed_docs in chunks:
            planes = codec.split(ids)
            index.append(
                {
                    "part": part,
                    "file_offset": file.tell(),
                    "plane_bits": plane_bits,
                    "plane_sizes": [len(plane) for plane in planes],
                    "first_token": first_token,
                    "n_tokens": len(ids),
                    "doc_ids": [doc_id for doc_id, _ in completed_docs],
                    "doc_lengths": [length for _, length in completed_docs],
                }
            )
            file.write(b"".join(planes))
            first_token += len(ids)
    return pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)


def _iter_chunks(
    documents: Iterable[tuple[int, np.ndarray]], chunk_size: int
) -> Iterator[_Chunk]:
    buffer, n_buffered, completed_docs = [], 0, []
    for doc_id, ids in documents:
        remaining = ids
        while n_buffered + len(remaining) > chunk_size:
            yield np.concatenate(
                [*buffer, remaining[: chunk_size - n_buffered]]
            ), completed_docs
            remaining = remaining[chunk_size - n_buffered :]
            buffer = []
            n_buffered = 0
            completed_docs = []
        buffer.append(remaining)
        n_buffered += len(remaining)
        completed_docs.append((doc_id, len(ids)))
    yield np.concatenate(buffer), completed_docs


def _apply_global_offsets(chunks: DataFrame) -> DataFrame:
    """Convert ``first_token`` from a part-relative offset to a global stream offset.

    The unpartitioned window only processes one row per part.
    """
    totals = chunks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("earlier"),
    )
    with_offsets = lookup_join(chunks, checkpoint(offsets), ["part"])
    return with_offsets.withColumn(
        "first_token", col("first_token") + col("earlier")
    ).select(*_INDEX_SCHEMA.names)


def _repartition_by_part(chunks: DataFrame) -> DataFrame:
    return repartition_for_fanout(chunks, "part").sortWithinPartitions(
        "part", "file_offset"
    )


def _decode_chunks(
    store_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each index row with its chunk's decoded token ids. Raises if a corrupt plane fails its checksum."""
    rows = (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )
    for (part, plane_bits), chunks in groupby(
        rows, key=lambda chunk: (chunk["part"], chunk["plane_bits"])
    ):
        codec = PlaneCodec(plane_bits)
        with task_files.open_input_file(_part_path(store_uri, part)) as file:
            for chunk in chunks:
                data = file.read_at(sum(chunk["plane_sizes"]), chunk["file_offset"])
                planes = [
                    data[start:end]
                    for start, end in pairwise(
                        accumulate(chunk["plane_sizes"], initial=0)
                    )
                ]
                yield chunk, codec.join(planes, chunk["n_tokens"]).astype("<u4")
