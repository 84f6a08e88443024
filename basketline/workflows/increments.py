"""Tables that are loaded incrementally in numbered batches, with the same result as a single full load."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from basketline.operators import cleaning
from basketline.operators.grouping import transform_by_key, repartition_by_month_bucket
from basketline.schemas import DATE, FACT_KEY, LONG, build_schema
from basketline.sources import paths
from basketline.sources.journal import Journal
from basketline.sources.scratch import ScratchFolder
from basketline.sources.tables import (
    PartitionedTable,
    Partitioning,
    by_month,
    conform_to_schema,
)
from basketline.sources.warehouse import FACT_ORDER

# Compact a partition's newest layers once it has this many layers.
_MOST_LAYERS = 8

# Maps each partition to the directory names of its layers, oldest first.
Layers = Mapping[int, Sequence[str]]


class BatchLog:
    """An append-only table partitioned by batch, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        by_batch = Partitioning("batch", col("batch_no"))
        self._table = PartitionedTable(
            spark, path, build_schema(schema, batch_no=LONG), (), by_batch
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    def append(self, rows: DataFrame, batch_no: int) -> None:
        self._table.overwrite_partitions(rows.withColumn("batch_no", lit(batch_no)))


class IncrementalTable:
    """A partitioned merge-on-read table of partial aggregates, stored in layers and merged by ``merge_fn``.

    Each batch is written as a new layer without reading or modifying existing ones. It becomes visible only once
    committed to the journal, so writes are atomic: a crash leaves the table in its state from before or after the
    batch. Replayed batches are skipped. Reads merge each partition's layers. Small, recent layers are periodically
    compacted, so a row is rewritten only a logarithmic number of times.

    Compacted layers are deleted only if this instance wrote them. Those from earlier runs stay on disk, unreferenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_cols: tuple[str, ...],
        partitioning: Partitioning,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._table = PartitionedTable(
            spark, f"{path}/layers", schema, sort_cols, partitioning
        )
        self._journal = Journal(spark, f"{path}/commits")
        self._combine = merge_fn
        self._written: dict[str, ScratchFolder] = {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        _, layers = self._committed()
        selected = {
            partition: names
            for partition, names in layers.items()
            if partitions is None or partition in partitions
        }
        single_layer_df = self._scan(
            {
                partition: names
                for partition, names in selected.items()
                if len(names) == 1
            }
        )
        multi_layer_df = self._scan(
            {
                partition: names
                for partition, names in selected.items()
                if len(names) > 1
            }
        )
        return single_layer_df.union(
            conform_to_schema(self._combine(multi_layer_df), self._table.schema)
        )

    def partitions(self) -> set[int]:
        return set(self._committed()[1])

    def partitions_of(self, rows: DataFrame) -> set[int]:
        return self._table.partitions_of(rows)

    def absorb(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Write and commit a pre-aggregated batch. Batch numbers must be strictly increasing.

        Returns the batch's rows for use in downstream steps.
        """
        last_batch_no, layers = self._committed()
        if batch_no <= last_batch_no:
            return batch_df
        layers = self._folded(last_batch_no, layers)
        new_layers = self._write(batch_df)
        self._commit(
            batch_no,
            {
                partition: [*layers.get(partition, ()), *new_layers.get(partition, ())]
                for partition in {*layers, *new_layers}
            },
        )
        return self._scan(new_layers)

    def _folded(self, last_batch_no: int, layers: Layers) -> Layers:
        to_compact = {
            partition: self._recent(partition, names)
            for partition, names in layers.items()
            if len(names) >= _MOST_LAYERS
        }
        if not to_compact:
            return layers
        compacted = self._write(self._combine(self._scan(to_compact)))
        updated = {
            partition: [
                *layers[partition][: -len(names)],
                *compacted.get(partition, ()),
            ]
            for partition, names in to_compact.items()
        }
        self._commit(last_batch_no, {**layers, **updated})
        for partition, names in to_compact.items():
            for name in self._written.keys() & set(names):
                self._written[name].clear(self._child(partition))
        return {**layers, **updated}

    def _recent(self, partition: int, layer_names: Sequence[str]) -> Sequence[str]:
        """Select the newest layers to compact, stopping before one over twice the total size of all newer layers."""
        sizes = [
            paths.get_total_size(self._table.spark, self._folder(partition, name))
            for name in layer_names
        ]
        start = len(layer_names) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layer_names[start:]

    def _write(self, rows: DataFrame) -> Layers:
        layer_dir = ScratchFolder(self._table.spark, self._table.path)
        self._written[layer_dir.name] = layer_dir
        layer = replace(self._table, path=layer_dir.path)
        layer.append(rows)
        return {partition: [layer_dir.name] for partition in layer.partitions()}

    def _scan(self, layers: Layers) -> DataFrame:
        return self._table.scan(
            [
                self._folder(partition, name)
                for partition, names in layers.items()
                for name in names
            ]
        )

    def _folder(self, partition: int, name: str) -> str:
        return f"{self._table.path}/{name}/{self._child(partition)}"

    def _child(self, partition: int) -> str:
        return f"{self._table.partitioning.name}={partition}"

    def _committed(self) -> tuple[int, Layers]:
        entry = self._journal.latest()
        return entry.get("batch_no", -1), {
            int(partition): names
            for partition, names in entry.get("layers", {}).items()
        }

    def _commit(self, batch_no: int, layers: Layers) -> None:
        self._journal.append({"batch_no": batch_no, "layers": layers})


class UpsertTable(IncrementalTable):
    """An ``IncrementalTable`` that upserts by ``key``, keeping the row from the latest batch for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: tuple[str, ...],
        partitioning: Partitioning,
    ):
        versioned_schema = build_schema(schema, batch_no=LONG)

        def get_latest_records(rows: DataFrame) -> DataFrame:
            value_cols = [name for name in versioned_schema.names if name not in key]
            return rows.groupBy(*key).agg(
                *[max_by(name, "batch_no").alias(name) for name in value_cols]
            )

        super().__init__(
            spark, path, versioned_schema, key, partitioning, get_latest_records
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return super().read(partitions).drop("batch_no")

    def absorb(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        return (
            super()
            .absorb(batch_df.withColumn("batch_no", lit(batch_no)), batch_no)
            .drop("batch_no")
        )


class IncrementalFactTable:
    """A fact table, partitioned by month, that merges late-arriving quotes into dates already loaded.

    It stores unrounded totals, so prices are unaffected by batch boundaries or intermediate rounding.
    """

    def __init__(self, spark: SparkSession, path: str):
        def merge_summaries(summaries_df: DataFrame) -> DataFrame:
            last_landed = F.max("last_landed").alias("last_landed")
            return transform_by_key(
                summaries_df,
                FACT_KEY,
                lambda df: cleaning.combine_summaries(df, last_landed),
            )

        schema = build_schema(cleaning.FACT_SUMMARY, last_landed=DATE)
        self._table = IncrementalTable(
            spark, path, schema, FACT_ORDER, by_month(), merge_summaries
        )

    def absorb(self, valid_df: DataFrame, batch_no: int) -> DataFrame:
        """Ingest a batch of valid quotes and return the distinct fact dates it affects."""
        landed_at = col("landed_at") if "landed_at" in valid_df.columns else lit(None)
        repartitioned_df = repartition_by_month_bucket(valid_df, cleaning.QUOTE_KEY)
        summaries_df = cleaning.summarise_quotes(
            repartitioned_df, F.max(landed_at.cast("date")).alias("last_landed")
        )
        return self._table.absorb(summaries_df, batch_no).select("date").distinct()

    def months(self) -> set[int]:
        return self._table.partitions()

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the facts with their ``quote_count`` and ``last_landed`` date (null without ``landed_at``)."""
        return cleaning.finalise_facts(
            self._table.read(months), "quote_count", "last_landed"
        )
