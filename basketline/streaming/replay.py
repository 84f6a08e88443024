"""Replay recorded data through a streaming job to rebuild its tables or test a change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from basketline.sources import archive
from basketline.sources.scratch import ScratchFolder
from basketline.sources.tables import PARQUET_OPTIONS
from basketline.streaming.facts import LandedFileFactsJob
from basketline.streaming.job import StreamingJob

NUM_DELIVERIES = 3


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split all rows into batches covering equal ranges of ``time_col``, which must not contain nulls."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return [df]
    batches, remaining_df = [], df
    for i in range(1, num_batches):
        boundary = lit(str(min_time + (max_time - min_time) * i / num_batches)).cast(
            df.schema[time_col].dataType
        )
        batches.append(remaining_df.filter(col(time_col) < boundary))
        remaining_df = df.filter(col(time_col) >= boundary)
    return [*batches, remaining_df]


def split_by_hash(
    df: DataFrame, *key_cols: str, num_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split all rows into batches by a hash of ``key_cols``, so rows with the same key share a batch."""
    bucket = pmod(xxhash64(*key_cols), lit(num_batches))
    return [df.filter(bucket == i) for i in range(num_batches)]


def replay(job: StreamingJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Append each batch to an input directory and restart the job to process it, then return the job's result."""
    spark = batches[0].sparkSession
    input_path = ScratchFolder(spark).path
    for batch_df in batches:
        batch_df.write.options(**PARQUET_OPTIONS).parquet(input_path, mode="append")
        job.start(
            spark.readStream.schema(batch_df.schema).parquet(input_path)
        ).awaitTermination()
    return job.read()


def replay_files(
    job: LandedFileFactsJob, batches: Sequence[DataFrame], root: str
) -> DataFrame:
    """Like ``replay``, but restore archived text files in full to the landing area under ``root``."""
    for batch_df in batches:
        archive.restore_files(batch_df, root)
        job.start(job.arrivals.stream()).awaitTermination()
    return job.read()
