"""Working space in the folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so what is kept there outlives the loss of any of them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketline.sources import paths


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{paths.qualify_path(spark, configured_dir)}/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketline-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary directory, created by this run and therefore safe to delete.

    It is created in shared scratch space unless ``parent`` is given. As a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self.name = f"work-{uuid.uuid4().hex}"
        self._path = f"{parent or get_checkpoint_dir(spark)}/{self.name}"
        paths.make_folder(spark, self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    @property
    def path(self) -> str:
        return self._path

    def keep(self, rows: DataFrame, subdir: str, **options: str) -> DataFrame:
        """Write ``rows`` to a new subdirectory with the given Parquet ``options`` and read them back."""
        rows.write.options(**options).parquet(f"{self._path}/{subdir}")
        return self._spark.read.schema(rows.schema).parquet(f"{self._path}/{subdir}")

    def clear(self, subdir: str) -> None:
        """Delete an immediate subdirectory."""
        if not re.fullmatch(r"[\w=]+", subdir):
            raise ValueError(f"{subdir!r} is not the plain name of a subfolder")
        file_system, hadoop_path = paths.resolve(self._spark, f"{self._path}/{subdir}")
        file_system.delete(hadoop_path, True)

    def remove(self) -> None:
        file_system, hadoop_path = paths.resolve(self._spark, self._path)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this to ``checkpoint`` for large data that is only partly read later."""
    return ScratchFolder(rows.sparkSession).keep(rows, "rows", **options)
