"""Parquet tables with a declared schema, a sort order and, for large tables, a partition column."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketline.functions.dates import year_month
from basketline.schemas import LOT
from basketline.sources import paths
from basketline.sources.journal import Journal
from basketline.sources.scratch import ScratchFolder

# Rows compress to a few bytes each, so a default-sized row group would hold too many rows for one task.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": 250_000}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Casting to a decimal rounds half up."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows via Arrow, avoiding the Python worker that a list-backed one needs."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True, eq=False)
class Partitioning:
    """The name of an integer partition column and the expression that computes it."""

    name: str
    value: Column


def by_month() -> Partitioning:
    return Partitioning("ym", year_month("date"))


def partition_by_hash(*columns: str, buckets: int) -> Partitioning:
    return Partitioning("bucket", pmod(xxhash64(*columns), lit(buckets)).cast("int"))


@dataclass(frozen=True, eq=False)
class Table:
    """A globally sorted table that is always overwritten in full."""

    spark: SparkSession
    path: str
    schema: StructType
    order: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return self.scan([self.path] if paths.exists(self.spark, self.path) else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        paths.require_replaceable(self.spark, self.path)
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def recreate(self) -> None:
        self.replace(create_empty_df(self.spark, self.schema))

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the Parquet files in ``folders`` using this table's schema."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*folders)
            .select(*self.schema.names)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            conform_to_schema(df, self.schema)
            .orderBy(*self.order)
            .write.options(**PARQUET_OPTIONS)
        )


@dataclass(frozen=True, eq=False)
class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten independently. Rows are sorted within each file."""

    partitioning: Partitioning

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        revision = self._revisions().latest()
        if partitions is None and not revision:
            return super().read()
        selected = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        stored_df = self.scan(
            [
                self._folder(value)
                for value in selected.difference(revision.get("partitions", ()))
            ]
        )
        if not revision:
            return stored_df
        return stored_df.union(
            self._saved_rows(revision).where(
                self.partitioning.value.isin(sorted(selected))
            )
        )

    def partitions(self) -> set[int]:
        """Return the partition values that exist on disk or belong to a pending revision."""
        parsed_names = (
            child.partition("=")
            for child in paths.list_child_names(self.spark, self.path)
        )
        stored_partitions = {
            int(value)
            for name, _, value in parsed_names
            if name == self.partitioning.name
        }
        return stored_partitions.union(self._revisions().latest().get("partitions", ()))

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        }

    def append(self, df: DataFrame) -> None:
        self._finish_revision()
        self._writer(df).parquet(self.path, mode="append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Old files are kept until every task has succeeded, so ``df`` may be derived from this table.
        """
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def replace_partitions(self, partitions: Collection[int], df: DataFrame) -> None:
        """Like ``overwrite_partitions``, but also truncate any of ``partitions`` that have no rows in ``df``."""
        existing = self.partitions().intersection(partitions)
        old_files = {
            value: set(paths.list_child_names(self.spark, self._folder(value)))
            for value in existing
        }
        self.overwrite_partitions(df)
        for value, file_names in old_files.items():
            # Every write generates new file names, so unchanged names mean the partition received no rows.
            if file_names == set(
                paths.list_child_names(self.spark, self._folder(value))
            ):
                create_empty_df(self.spark, self.schema).write.parquet(
                    self._folder(value), mode="overwrite"
                )

    def revise(self, partitions: Collection[int], df: DataFrame) -> None:
        """Atomically replace ``partitions`` with ``df``, even if the application crashes mid-write.

        The new rows are staged and recorded in the table's journal before any old file is deleted. While the revision
        is pending, ``read`` uses the staged rows. If it is interrupted, the next revision or append completes it.
        """
        journal = self._revisions()
        staging_dir = ScratchFolder(self.spark, journal.folder)
        staging_dir.keep(conform_to_schema(df, self.schema), "rows")
        self._finish_revision()
        journal.append(
            {"partitions": sorted(partitions), "rows": f"{staging_dir.name}/rows"}
        )
        self._finish_revision()
        staging_dir.remove()

    def _finish_revision(self) -> None:
        journal = self._revisions()
        if revision := journal.latest():
            self.replace_partitions(revision["partitions"], self._saved_rows(revision))
            journal.append({})

    def _revisions(self) -> Journal:
        """Return the revision journal. Its latest entry is the pending revision, or empty if there is none."""
        return Journal(self.spark, f"{self.path}/{paths.REVISIONS_FOLDER}")

    def _saved_rows(self, revision: dict) -> DataFrame:
        return self.scan([f"{self._revisions().folder}/{revision['rows']}"])

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_col = self.partitioning.name
        output_df = conform_to_schema(df, self.schema).withColumn(
            partition_col, self.partitioning.value
        )
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        return (
            (
                output_df
                if LOT in df.columns
                else output_df.hint("rebalance", partition_col)
            )
            .sortWithinPartitions(partition_col, *self.order)
            .write.partitionBy(partition_col)
            .options(**PARQUET_OPTIONS)
        )
