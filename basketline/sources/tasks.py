"""Run this package's Python code on executors that may not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketline.sources import paths
from basketline.sources.scratch import ScratchFolder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package's source to executors once per application, unless it came as a zip via ``--py-files``."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{ScratchFolder(spark).path}/{_PACKAGE_DIR.name}-source.zip"
        paths.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
