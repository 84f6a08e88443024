"""List files in the landing area and read them as raw, unparsed lines.

A file's key is its path relative to the warehouse root, such as ``bronze/shop/2024-03.csv``. Files are listed
through the file system API, because Spark's own listing skips empty files and names such as ``_late.csv``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketline.schemas import LONG, TEXT, build_schema
from basketline.sources import paths, task_files
from basketline.sources.tables import create_empty_df, create_small_df
from basketline.sources.tasks import map_batches

LANDING_FOLDER = "bronze"

_HEADER_READERS = 16
_IN_PROGRESS_PATTERN = re.compile(
    rf"/_temporary/\d+/|/\.spark-staging-|{re.escape(task_files.IN_PROGRESS_SUFFIX)}$"
)
# Spark skips names that start with an underscore or a dot, and treats the other characters as glob syntax.
_UNREADABLE_BY_SPARK = re.compile(r"/[_.][^/]*$|[*?\[\]{}\\:]")

# Object stores allow keys that aren't valid file paths. These are percent-encoded and stored under this folder.
_ESCAPED_KEYS_FOLDER = "escaped-keys"
_MAX_NAME_BYTES = 200


class LandedFile(NamedTuple):
    key: str
    size: int
    modified: int
    path: str


def list_files(
    spark: SparkSession, root: str, folder: str = LANDING_FOLDER
) -> list[LandedFile]:
    """List all files under ``root/folder``, sorted by key, excluding success markers and in-progress files."""
    root = paths.qualify_path(spark, root)
    files = []
    for name, size, modified in paths.walk(spark, f"{root}/{folder}"):
        rel_path = f"{folder}/{name}"
        if not (
            _IN_PROGRESS_PATTERN.search(rel_path)
            or (rel_path.endswith("/_SUCCESS") and not size)
        ):
            files.append(
                LandedFile(path_to_key(rel_path), size, modified, f"{root}/{rel_path}")
            )
    return sorted(files)


def create_files_df(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    return create_small_df(
        spark,
        [(file.key, file.size) for file in files],
        build_schema(file_key=TEXT, byte_size=LONG),
    )


def key_to_path(key: str) -> str:
    """Convert a key to a root-relative path, escaping it unless it is already a valid, listable file path."""
    prefix, _, rest = key.partition("/")
    if not _is_safe_file_name(prefix):
        return key_to_path(f"{_ESCAPED_KEYS_FOLDER}/{key}")
    if all(map(_is_safe_file_name, key.split("/"))) and not (
        _IN_PROGRESS_PATTERN.search(key) or rest.startswith(_ESCAPED_KEYS_FOLDER)
    ):
        return key
    escaped = quote(rest, safe="").replace(".", "%2E").replace("_", "%5F")
    segments = [
        escaped[start : start + _MAX_NAME_BYTES]
        for start in range(0, len(escaped), _MAX_NAME_BYTES)
    ]
    return "/".join([prefix, _ESCAPED_KEYS_FOLDER, *segments, "file.txt"])


def path_to_key(rel_path: str) -> str:
    """Convert a root-relative path back to its key. The inverse of ``key_to_path``."""
    prefix, *segments = rel_path.split("/")
    is_escaped = segments[:1] == [_ESCAPED_KEYS_FOLDER] and segments[-1] == "file.txt"
    return f"{prefix}/{unquote(''.join(segments[1:-1]))}" if is_escaped else rel_path


def read_lines(
    spark: SparkSession, files: Sequence[LandedFile], staging_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of lines (``uri``, ``block``, ``line_text``) and headers (``uri``, ``file_key``, ``header``).

    Only the first line of each file is read to get its header. Files that Spark would skip or misread because of
    their names are first copied to ``staging_dir`` on the executors.
    """
    header_schema = build_schema(uri=TEXT, file_key=TEXT, header=TEXT)
    files = [file for file in files if file.size]
    if not files:
        return create_empty_df(
            spark, build_schema(uri=TEXT, block=LONG, line_text=TEXT)
        ), create_empty_df(spark, header_schema)
    readable_paths = _ensure_readable_paths(spark, files, staging_dir)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(
            pool.map(
                lambda path: (
                    paths.uri(spark, path),
                    paths.read_first_line(spark, path),
                ),
                readable_paths,
            )
        )
    lines_df = spark.read.text(readable_paths, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
    return lines_df, create_small_df(
        spark,
        [(uri, file.key, header) for file, (uri, header) in zip(files, headers)],
        header_schema,
    )


def _is_safe_file_name(name: str) -> bool:
    is_checksum = name.startswith(".") and name.endswith(".crc")
    return (
        name not in ("", ".", "..")
        and "\0" not in name
        and len(name.encode()) <= _MAX_NAME_BYTES
        and not is_checksum
    )


def _ensure_readable_paths(
    spark: SparkSession, files: Sequence[LandedFile], staging_dir: str
) -> list[str]:
    def get_staging_path(index: int, file: LandedFile) -> str:
        # Preserve the extension, since it determines the compression codec.
        return f"{staging_dir}/{index}.{re.sub('[^a-z0-9]', '', PurePosixPath(file.key).suffix)[:8] or 'txt'}"

    staging_paths = {
        file: get_staging_path(i, file)
        for i, file in enumerate(files)
        if _UNREADABLE_BY_SPARK.search(key_to_path(file.key))
    }
    if staging_paths:
        uri_pairs = [
            (paths.uri(spark, file.path), paths.uri(spark, target))
            for file, target in staging_paths.items()
        ]
        copy_df = map_batches(
            create_small_df(spark, uri_pairs, build_schema(source=TEXT, target=TEXT)),
            _copy_files,
            "target string",
        )
        copy_df.write.format("noop").mode("append").save()
    return [staging_paths.get(file, file.path) for file in files]


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            task_files.concatenate([row["source"]], row["target"])
        yield batch.select(["target"])
