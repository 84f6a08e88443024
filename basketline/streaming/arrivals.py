"""Streaming source for new files in the landing area, including those Spark treats as hidden."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, unix_millis

from basketline.sources import landing, paths
from basketline.sources.journal import Journal
from basketline.sources.landing import LANDING_FOLDER, LandedFile
from basketline.sources.register import FileRegistry

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_RELAYED_FILES_SCHEMA = "files array<struct<size: long, modified: long, path: string>>"
# Spark's file source may skip a file if its name, or a parent directory's, starts with an underscore or a dot.
_HIDDEN_PATH_PATTERN = re.compile("/[_.]")


class LandedFileSource:
    """Discovers files with Spark's file source, relaying any it may skip through a journal in ``journal_dir``.

    Both inputs share the stream's checkpoint, so each file is reported once.
    """

    def __init__(self, spark: SparkSession, root: str, journal_dir: str):
        self._spark = spark
        self._root = paths.qualify_path(spark, root)
        self._register = FileRegistry(spark, root)
        self._relayed = Journal(spark, journal_dir)

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        landing_folder = f"{self._root}/{LANDING_FOLDER}"
        for folder in (landing_folder, self._relayed.folder):
            paths.make_folder(self._spark, folder)
        self.relay_skipped()
        listed_df = self._spark.readStream.load(
            landing_folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )
        relayed_df = self._spark.readStream.json(
            self._relayed.folder, _RELAYED_FILES_SCHEMA
        )
        return relayed_df.select(inline("files"), lit(True).alias("relayed")).union(
            listed_df.select(
                "length", unix_millis("modificationTime"), "path", lit(False)
            )
        )

    def relay_skipped(self) -> None:
        """Add new files that Spark may skip to the journal, so the next micro-batch picks them up."""
        seen_paths = {
            file["path"] for entry in self._relayed.entries() for file in entry["files"]
        }
        new_files = [
            file
            for file in self._register.files()
            if self._may_be_skipped(file.path) and file.path not in seen_paths
        ]
        if new_files:
            self._relayed.append({"files": [file._asdict() for file in new_files]})

    def files_of(self, batch_df: DataFrame) -> list[LandedFile]:
        """Return the files in a micro-batch, excluding those discarded by a reset."""
        files = [
            LandedFile(
                landing.path_to_key(row.path.removeprefix(f"{self._root}/")),
                row.size,
                row.modified,
                row.path,
            )
            for row in batch_df.collect()
            if row.relayed or not self._may_be_skipped(row.path)
        ]
        return self._register.without_discarded(files)

    def _may_be_skipped(self, path: str) -> bool:
        return bool(_HIDDEN_PATH_PATTERN.search(path.removeprefix(self._root)))
