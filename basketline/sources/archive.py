"""Query and restore landing area files archived as a table of (file_key, line_no, line_text)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from basketline.sources import paths, task_files
from basketline.sources.landing import LANDING_FOLDER, key_to_path
from basketline.sources.scratch import ScratchFolder
from basketline.sources.tasks import map_batches

LINES_PER_CHUNK = 100_000


def filter_landed_lines(archive: DataFrame) -> DataFrame:
    """Return the archived lines of files under the landing folder, excluding sibling paths."""
    return archive.filter(col("file_key").startswith(f"{LANDING_FOLDER}/"))


def summarize_files(archive: DataFrame) -> DataFrame:
    """Return the line count and byte size of each archived file, along with the total file count."""
    file_stats = archive.groupBy("file_key").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_size"),
    )
    return file_stats.withColumn(
        "total_files", archive.select(count_distinct("file_key")).scalar()
    )


def restore_files(
    archive: DataFrame, root: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Restore each archived file, byte for byte, to the path given by its key under ``root``.

    Large files are sorted in chunks by parallel tasks, so the final task only concatenates the chunks' bytes.
    """
    spark = archive.sparkSession
    with ScratchFolder(spark) as scratch:
        root_uri = paths.uri(spark, root)
        scratch_uri = paths.uri(spark, scratch.path)

        def get_output_uri(key: str) -> str:
            return f"{root_uri}/{quote(key_to_path(key))}"

        def get_chunk_uri(key: str, chunk_index: int) -> str:
            return f"{scratch_uri}/{hashlib.sha256(key.encode()).hexdigest()}-{chunk_index}"

        def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_metadata = batch.drop_columns("text")
                for row, text in zip(chunk_metadata.to_pylist(), batch["text"]):
                    key = row["file_key"]
                    with task_files.created(
                        get_output_uri(key)
                        if row["whole"]
                        else get_chunk_uri(key, row["piece"])
                    ) as file:
                        file.write(text.as_buffer())
                yield chunk_metadata

        def concatenate_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, chunk_count in zip(
                    batch["file_key"].to_pylist(), batch["pieces"].to_pylist()
                ):
                    task_files.concatenate(
                        [get_chunk_uri(key, i) for i in range(chunk_count)],
                        get_output_uri(key),
                    )
                yield batch

        sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))[
            "line_text"
        ]
        chunks = archive.groupBy(
            "file_key", floor((col("line_no") - 1) / lines_per_chunk).alias("piece")
        ).agg(
            (F.max("line_no") < lines_per_chunk).alias("whole"),
            concat_ws("\n", sorted_lines, lit("")).alias("text"),
        )
        written_chunks = map_batches(chunks, write_chunks, chunks.drop("text").schema)
        chunked_files = (
            written_chunks.filter(~col("whole"))
            .groupBy("file_key")
            .agg(count("*").alias("pieces"))
        )
        concatenated_files = map_batches(
            chunked_files, concatenate_chunks, chunked_files.schema
        )
        concatenated_files.write.format("noop").mode("append").save()
