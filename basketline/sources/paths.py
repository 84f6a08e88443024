"""Helpers for paths, directories and small files, using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

# Directory for a table's revision journal. Spark's readers ignore names that start with an underscore.
REVISIONS_FOLDER = "_revisions"

_JOB_OUTPUT_PATTERN = re.compile(
    rf"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\w+=.*|{REVISIONS_FOLDER}"
)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the file and directory names directly under ``path``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve(spark, path)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [child.getPath().getName() for child in children]


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the relative path, size and modification time (ms) of every file under ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    pending_dirs = [("", hadoop_path)] if file_system.exists(hadoop_path) else []
    while pending_dirs:
        prefix, directory = pending_dirs.pop()
        for status in file_system.listStatus(directory):
            child = status.getPath()
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{child.getName()}/", child))
            else:
                yield prefix + child.getName(), status.getLen(), status.getModificationTime()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_empty(spark: SparkSession, path: str) -> None:
    if list_child_names(spark, path):
        raise FileExistsError(f"won't write into {path}: it isn't empty")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark job output, to avoid overwriting a mistyped path."""
    for name in list_child_names(spark, path):
        if not _JOB_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"won't replace {path}: it holds {name!r}, which no job wrote"
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and host."""
    _, hadoop_path = resolve(spark, path)
    return hadoop_path.toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, matching Spark's ``_metadata.file_path``."""
    _, hadoop_path = resolve(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString().replace(":///", ":/", 1)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, failing if ``target`` already exists."""
    (file_system, source_path), (_, target_path) = resolve(spark, source), resolve(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"couldn't rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a UTF-8 text file, decompressing it if needed."""
    file_system, hadoop_path = resolve(spark, path)
    codec_factory = _get_java_class(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    with closing(file_system.open(hadoop_path)) as stream:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = _get_java_class(spark._jvm, "java.io.InputStreamReader")(
            decompressed, "UTF-8"
        )
        return _get_java_class(spark._jvm, "java.io.BufferedReader")(reader).readLine()


@lru_cache(maxsize=None)
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
