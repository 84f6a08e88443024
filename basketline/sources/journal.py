"""Crash-safe metadata log, stored as sequentially numbered JSON files that are each written atomically."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from basketline.sources import paths


class Journal:
    """An append-only log stored under ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._known = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        count = self._count()
        return self._read(count - 1) if count else {}

    def entries(self) -> list[dict]:
        return [self._read(index) for index in range(self._count())]

    def append(self, entry: dict) -> None:
        temp_path = f"{self.folder}/.{uuid.uuid4().hex}"
        paths.write_bytes(self._spark, temp_path, json.dumps(entry).encode())
        paths.rename(self._spark, temp_path, self._path(self._count()))

    def _count(self) -> int:
        """Count entries by exponential search. Numbering is contiguous, so no directory listing is needed."""
        stride = 1
        while stride:
            if paths.exists(self._spark, self._path(self._known + stride - 1)):
                self._known, stride = self._known + stride, 2 * stride
            else:
                stride //= 2
        return self._known

    def _read(self, index: int) -> dict:
        return json.loads(paths.read_bytes(self._spark, self._path(index)))

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:08d}.json"
