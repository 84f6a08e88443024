"""Streaming jobs that maintain the daily facts, their corrections and the price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from basketline import schemas
from basketline.functions.dates import with_base_months
from basketline.operators.cleaning import filter_valid_quotes
from basketline.operators.corrections import get_latest_corrections, is_valid_correction
from basketline.operators.daily_index import drop_undefined, compute_fisher_levels
from basketline.operators.feed_lines import ValidatedLines
from basketline.operators.joins import lookup_join
from basketline.operators.matching import match_sides, build_year_ago_sides
from basketline.schemas import DOUBLE, LONG, TEXT, build_schema
from basketline.sources.scratch import checkpoint
from basketline.sources.tables import by_month
from basketline.sources.warehouse import FACT_ORDER, FACTS, RESULT_ORDER, RESULTS
from basketline.streaming.arrivals import LandedFileSource
from basketline.streaming.job import StreamingJob
from basketline.workflows.increments import (
    BatchLog,
    IncrementalFactTable,
    IncrementalTable,
    UpsertTable,
)


class LandedFileFactsJob(StreamingJob):
    """Ingests CSV files into daily facts as they land under ``root``. Pass its ``arrivals.stream()`` to ``start``.

    Checks for files that Spark skips by name, such as ``_late.csv``, at startup and after every micro-batch.
    """

    def __init__(self, spark: SparkSession, job_dir: str, root: str):
        super().__init__(job_dir)
        self._spark = spark
        self.arrivals = LandedFileSource(spark, root, f"{job_dir}/relayed")
        self._facts = IncrementalFactTable(spark, f"{job_dir}/{FACTS}")
        self.quarantine = BatchLog(
            spark, f"{job_dir}/quarantine", schemas.REJECTED_LINE_SCHEMA
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with ValidatedLines.from_files(
            self._spark, self.arrivals.files_of(batch_df)
        ) as lines:
            self.quarantine.append(lines.rejected(), batch_id)
            self._facts.absorb(lines.accepted(), batch_id)
        self.arrivals.relay_skipped()

    def read(self) -> DataFrame:
        return self._facts.read().select(*schemas.FACT_SCHEMA.names)


class YoyIndexJob(StreamingJob):
    """Incrementally updates the daily year-over-year index for all categories from raw quotes.

    A quote affects the index on its own date and on the same date a year later. Only those dates are
    recomputed, reading just the monthly fact partitions they need.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self._facts = IncrementalFactTable(spark, f"{job_dir}/{FACTS}")
        schema = build_schema(schemas.LEVEL_SCHEMA, index_value=DOUBLE)
        self._levels = UpsertTable(
            spark, f"{job_dir}/{RESULTS}", schema, RESULT_ORDER, by_month()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_facts_df = self._facts.absorb(filter_valid_quotes(batch_df), batch_id)
        affected_dates_df = checkpoint(
            build_year_ago_sides(batch_facts_df).select("date")
        )
        stored_months = self._facts.months()
        months = {
            month
            for month in self._levels.partitions_of(affected_dates_df)
            if with_base_months([month]) <= stored_months
        }
        broadcast_dates_df = broadcast(
            affected_dates_df
        )  # Safe to broadcast: at most two rows per calendar day
        sides_df = build_year_ago_sides(
            self._facts.read(with_base_months(months))
        ).join(broadcast_dates_df, "date", "left_semi")
        self._levels.absorb(compute_fisher_levels(match_sides(sides_df)), batch_id)

    def read(self) -> DataFrame:
        return drop_undefined(self._levels.read())


class FactCorrectionsJob(StreamingJob):
    """Maintains the latest correction per fact, keeping deletes as tombstones so older upserts can't undo them.

    Counting distinct corrections requires all their IDs. They are stored as rows in a history table
    rather than as a set per key, which could grow too large for a frequently corrected key.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self._history = IncrementalTable(
            spark,
            f"{job_dir}/history",
            schemas.CORRECTION_SCHEMA,
            FACT_ORDER,
            by_month(),
            lambda df: df.distinct(),
        )
        schema = build_schema(
            schemas.FACT_SCHEMA,
            correction_id=LONG,
            change_kind=TEXT,
            correction_count=LONG,
        )
        self._in_force = UpsertTable(
            spark, f"{job_dir}/in_force", schema, FACT_ORDER, by_month()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            batch_df.filter(is_valid_correction())
            .select(*schemas.CORRECTION_SCHEMA.names)
            .distinct()
        )
        affected_keys_df = checkpoint(
            self._history.absorb(valid_df, batch_id)
            .select(*schemas.FACT_KEY)
            .distinct()
        )
        history_df = self._history.read(self._history.partitions_of(affected_keys_df))
        affected_history_df = lookup_join(
            history_df, affected_keys_df, schemas.FACT_KEY, "left_semi"
        )
        self._in_force.absorb(
            get_latest_corrections(
                affected_history_df, count("*").alias("correction_count")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._in_force.read().select(
            *schemas.FACT_KEY,
            "correction_id",
            "change_kind",
            "price",
            "sales",
            "correction_count",
        )
