"""Load a large landing area in checkpointed steps so that an interrupted load can resume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, lit

from basketline.functions.columns import sum_columns
from basketline.operators import cleaning
from basketline.operators.feed_lines import ValidatedLines
from basketline.schemas import FACT_SCHEMA, INT, LONG, build_schema
from basketline.sources.journal import Journal
from basketline.sources.landing import LandedFile
from basketline.sources.register import FileRegistry
from basketline.sources.tables import PartitionedTable, Partitioning, by_month
from basketline.sources.warehouse import FACT_ORDER, FACTS

FILES_PER_STEP = 10_000


@dataclass(frozen=True)
class LoadStep:
    number: int
    files: Sequence[LandedFile]


class ResumableLoader:
    """Loads each landed file under ``root`` exactly once into the fact table under the same root.

    Each step writes the quote totals for its files before committing those files to a journal.
    Uncommitted totals are never read, and are overwritten by the next step that runs with the
    same step number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._register = FileRegistry(spark, root)
        self._finished = Journal(spark, f"{root}/finished_steps")
        totals_schema = build_schema(
            cleaning.FACT_SUMMARY, file_count=LONG, step_no=INT
        )
        by_step = Partitioning("step", col("step_no"))
        self._totals = PartitionedTable(
            spark, f"{root}/step_totals", totals_schema, (), by_step
        )
        facts_schema = build_schema(FACT_SCHEMA, quote_count=LONG, file_count=LONG)
        self.facts = PartitionedTable(
            spark, f"{root}/{FACTS}", facts_schema, FACT_ORDER, by_month()
        )

    def run(self, files_per_step: int = FILES_PER_STEP) -> None:
        """Load all pending files, then publish the fact table."""
        for step in self.remaining_steps(files_per_step):
            self.write(step)
            self.commit(step)
        committed_df = self._totals.read(range(len(self._finished.entries())))
        combined_df = cleaning.combine_summaries(
            committed_df, *sum_columns("file_count")
        )
        self.facts.replace(
            cleaning.finalise_facts(combined_df, "quote_count", "file_count")
        )

    def remaining_steps(self, files_per_step: int) -> list[LoadStep]:
        """Split the pending files from a single listing into steps, which must be committed in the order returned."""
        commits = self._finished.entries()
        loaded_keys = {key for entry in commits for key in entry["file_keys"]}
        pending_files = [
            file for file in self._register.files() if file.key not in loaded_keys
        ]
        offsets = range(0, len(pending_files), files_per_step)
        return [
            LoadStep(n, pending_files[start : start + files_per_step])
            for n, start in enumerate(offsets, len(commits))
        ]

    def write(self, step: LoadStep) -> None:
        with ValidatedLines.from_files(self._spark, step.files) as validated_lines:
            per_file_df = cleaning.summarise_quotes(
                validated_lines.accepted(), within=["file_key"]
            )
            totals_df = cleaning.combine_summaries(
                per_file_df, count("*").alias("file_count")
            )
            self._totals.replace_partitions(
                [step.number], totals_df.withColumn("step_no", lit(step.number))
            )

    def commit(self, step: LoadStep) -> None:
        self._finished.append({"file_keys": [file.key for file in step.files]})
