"""SparkSession setup with defaults tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise keep the checkpoints of all its batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run generates more classes than the default codegen cache holds, so repeated steps would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Facts compress to a few bytes per row, so even small files and shuffles benefit from multiple tasks.
_TASK_SIZE_CONFIG = {
    _MAX_PARTITION_BYTES_KEY: "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, keeping explicitly set partition sizes and, by default, the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("basketline").config(
        map={**_STARTUP_CONFIG, **(extra_config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TASK_SIZE_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Apply the ``maxPartitionBytes`` default from ``build_session`` unless the session already sets it.

    Spark's default 128 MB partition holds tens of millions of facts, and a task that shuffles to more than
    200 partitions buffers them all. The config is read at query execution time, so it is left set.
    """
    spark.conf.set(
        _MAX_PARTITION_BYTES_KEY,
        spark.conf.get(
            _MAX_PARTITION_BYTES_KEY, _TASK_SIZE_CONFIG[_MAX_PARTITION_BYTES_KEY]
        ),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for the actions run inside a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
