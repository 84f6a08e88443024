"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basketline.sources import paths

_MIN_REPARTITION_BYTES = 4 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``.

    Text processing is CPU-intensive, so a table too small to be scanned by every core is repartitioned across them.
    """
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < parallelism
        and _MIN_REPARTITION_BYTES
        < paths.get_total_size(spark, path)
        < _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism)
    return df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(directory, name))
