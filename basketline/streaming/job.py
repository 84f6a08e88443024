"""Base class for ``foreachBatch`` streaming jobs that store their tables and checkpoint under one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    def __init__(self, job_dir: str):
        self._progress = f"{job_dir}/progress"

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as "5 minutes", or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).foreachBatch(self.absorb)
        return (
            writer.option("checkpointLocation", self._progress)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays a batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream
