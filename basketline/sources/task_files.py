"""Executor-side file I/O for file names and formats that Spark's data sources don't support.

I/O goes through PyArrow, so both PyArrow and Spark must support the file system, e.g. HDFS or a shared mount.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# The suffix that Hadoop tools use for files that are still being written.
IN_PROGRESS_SUFFIX = "._COPYING_"

_COPY_BUFFER_BYTES = 8 * 1024 * 1024


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``uri`` on success.

    A failed task leaves no partial file at ``uri``, so retries are safe.
    """
    file_system, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def concatenate(sources: Iterable[str], target: str) -> None:
    with created(target) as stream:
        for source in sources:
            with open_input_file(source) as file:
                shutil.copyfileobj(file, stream, _COPY_BUFFER_BYTES)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='%/:@')}"
    )
