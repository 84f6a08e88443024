"""Track which files under a warehouse root were written by the pipeline and which were discarded by a reset.

An externally delivered file may be the only copy, so a reset soft-deletes it: its key, size and modification time
are recorded, and later runs skip it. A redelivered file has a new modification time and is picked up again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketline.sources import csv_files, landing
from basketline.sources.journal import Journal
from basketline.sources.landing import LANDING_FOLDER, LandedFile


@dataclass(frozen=True)
class LandedFiles:
    """Landed files, split into monthly files written by the pipeline and externally delivered files."""

    monthly: Sequence[LandedFile]
    delivered: Sequence[LandedFile]

    @property
    def all(self) -> list[LandedFile]:
        return sorted([*self.monthly, *self.delivered])


class FileRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._journal = Journal(spark, f"{root}/file_register")

    def files(self, folder: str = LANDING_FOLDER) -> list[LandedFile]:
        """List the files under ``root/folder``, excluding those discarded by a reset."""
        return self.without_discarded(
            landing.list_files(self._spark, self._root, folder)
        )

    def without_discarded(self, files: Sequence[LandedFile]) -> list[LandedFile]:
        discarded_versions = set(
            map(tuple, self._journal.latest().get("discarded", []))
        )
        return [
            file for file in files if _get_file_version(file) not in discarded_versions
        ]

    def landed(self) -> LandedFiles:
        internal_folder = self._journal.latest().get("own_folder")
        files = self.files()
        return LandedFiles(
            monthly=[
                file for file in files if _is_internal_file(file, internal_folder)
            ],
            delivered=[
                file for file in files if not _is_internal_file(file, internal_folder)
            ],
        )

    def land(self, feed_df: DataFrame, *, keep_other_months: bool = True) -> None:
        """Write a quote feed as monthly CSV files to a folder whose random name is journaled before the first write."""
        state = self._journal.latest()
        if "own_folder" not in state:
            state["own_folder"] = (
                f"{LANDING_FOLDER}/monthly_quotes-{uuid.uuid4().hex[:12]}"
            )
            self._journal.append(state)
        folder = state["own_folder"]
        for file in landing.list_files(self._spark, self._root, folder):
            if not _is_internal_file(file, folder):
                raise FileExistsError(
                    f"won't land quotes in {folder}: it holds {file.key!r}, which no job wrote"
                )
        csv_files.write_monthly_quotes(
            feed_df, f"{self._root}/{folder}", keep_other_months=keep_other_months
        )

    def discard(self, *folders: str) -> list[str]:
        """Soft-delete all files currently under ``folders`` and return the newly discarded keys."""
        state = self._journal.latest()
        current_files = [
            file
            for folder in folders
            for file in landing.list_files(self._spark, self._root, folder)
        ]
        discarded_keys = [file.key for file in self.without_discarded(current_files)]
        other_entries = [
            entry
            for entry in state.get("discarded", [])
            if entry[0].partition("/")[0] not in folders
        ]
        self._journal.append(
            state
            | {"discarded": [*other_entries, *map(_get_file_version, current_files)]}
        )
        return discarded_keys


def _get_file_version(file: LandedFile) -> tuple[str, int, int]:
    return file.key, file.size, file.modified


def _is_internal_file(file: LandedFile, internal_folder: str | None) -> bool:
    name_pattern = r"part-\d+-[0-9a-f-]{36}\.c\d+\.csv(\.gz)?"
    return bool(
        internal_folder
        and re.fullmatch(rf"{internal_folder}/ym=\w+/{name_pattern}", file.key)
    )
