"""Read input tables, each stored as a Parquet file or folder in a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.schemas import INPUT_SCHEMAS
from basketline.session import limit_scan_partition_size


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, applying ``limit_scan_partition_size``."""
    limit_scan_partition_size(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
