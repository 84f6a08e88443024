"""End-to-end pipeline runs and jobs that ingest quotes from a feed or landed files into the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from basketline.operators import cleaning
from basketline.operators.feed_lines import ValidatedLines
from basketline.plans import common
from basketline.schemas import (
    BOOLEAN,
    LEVEL_KEY,
    TEXT,
    VALID_QUOTE_SCHEMA,
    build_schema,
)
from basketline.sources import archive, csv_files
from basketline.sources.inputs import read_table
from basketline.sources.scratch import ScratchFolder
from basketline.sources.tables import PartitionedTable, by_month, create_small_df
from basketline.sources.warehouse import Warehouse
from basketline.workflows import modes, stages
from basketline.workflows.resumable import FILES_PER_STEP, ResumableLoader


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and byte size of each file in the archived landing area, without writing any data."""
    return archive.summarize_files(common.read_archive(spark, data_dir))


def import_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import landed files to build the facts, dimension, index and export, and return the stored index."""
    warehouse = common.create_warehouse_with_landed_files(spark, data_dir)
    modes.run(warehouse, "import")
    return common.cast_decimals_to_double(warehouse.results.read())


def import_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files with missing or unreliable sales using the Jevons calculator, and return the index."""
    warehouse = common.create_warehouse_with_landed_files(spark, data_dir)
    modes.run(warehouse, "import", settings=modes.Settings(calculator="jevons"))
    return common.cast_decimals_to_double(warehouse.results.read()).select(
        *LEVEL_KEY, "index_type", "index_value"
    )


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files regardless of filename and return the per-file reconciliation ledger."""
    warehouse = common.create_warehouse_with_landed_files(spark, data_dir)
    modes.run_stage(warehouse, "load", modes.Settings(reconcile=True))
    return warehouse.ledger.read()


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the quote feed, compute the index for the tracked categories, and return the chart data."""
    warehouse = Warehouse.temporary(spark)
    settings = modes.Settings(categories=common.read_tracked(spark, data_dir))
    modes.run(warehouse, "full", common.read_quotes(spark, data_dir), settings)
    return warehouse.chart.read()


def reset_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reset mode on copies of the stored tables and their export, and return row counts before and after."""
    warehouse = Warehouse.temporary(spark)
    warehouse.facts.replace(common.read_facts(spark, data_dir))
    warehouse.products.replace(read_table(spark, data_dir, "stored_products"))
    warehouse.results.replace(common.read_results(spark, data_dir))
    csv_files.write_export(warehouse.results.read(), warehouse.export)
    counts_before = {
        name: table.read().count() for name, table in warehouse.tables.items()
    }
    settings = modes.Settings(categories=common.read_tracked(spark, data_dir))
    modes.run(warehouse, "reset", common.read_quotes(spark, data_dir), settings)
    table_counts = [
        table.read().agg(
            lit(name).alias("table_name"),
            lit(counts_before[name]).cast("long").alias("rows_before"),
            count("*").alias("rows_after"),
        )
        for name, table in warehouse.tables.items()
    ]
    return reduce(DataFrame.union, table_counts)


def reset_then_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse containing landed files, then import. Return per-file deletion flags and fact table totals."""
    lines = read_table(spark, data_dir, "landed_lines")
    root = ScratchFolder(spark).path
    archive.restore_files(lines, root)
    reset_result = modes.run(
        Warehouse(spark, root), "reset", common.read_quotes(spark, data_dir)
    )
    reopened_warehouse = Warehouse(spark, root)
    modes.run(reopened_warehouse, "import")

    discarded_files = create_small_df(
        spark,
        [(key, True) for key in reset_result.discarded],
        build_schema(file_key=TEXT, discarded=BOOLEAN),
    )
    row_count, total_sales = (
        reopened_warehouse.facts.read().agg(count("*"), F.sum("sales")).first()
    )
    totals = {
        "fact_rows": lit(row_count).cast("long"),
        "fact_sales": lit(total_sales or 0).cast("long"),
    }
    files = archive.summarize_files(lines).select("file_key", "line_count")
    return (
        files.join(discarded_files, "file_key", "left")
        .fillna({"discarded": False})
        .withColumns(totals)
    )


def clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the load stage, appending facts from landed files to a copy of the stored fact table."""
    warehouse = common.create_warehouse_with_landed_files(spark, data_dir)
    warehouse.facts.replace(common.read_facts(spark, data_dir))
    stages.load(warehouse, append=True)
    return warehouse.facts.read()


def land_quotes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw quote feed to the landing area as monthly CSV files and read it back."""
    landing_dir = Warehouse.temporary(spark).landing
    csv_files.write_monthly_quotes(common.read_quotes(spark, data_dir), landing_dir)
    return csv_files.read_monthly_quotes(spark, landing_dir)


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted after one committed step and one uncommitted write, then resume it."""
    warehouse = common.create_warehouse_with_landed_files(spark, data_dir)
    interrupted_loader = ResumableLoader(spark, warehouse.root)
    files_per_step = min(len(warehouse.register.files()) // 3 + 1, FILES_PER_STEP)
    for committed_step in interrupted_loader.remaining_steps(files_per_step)[:1]:
        interrupted_loader.write(committed_step)
        interrupted_loader.commit(committed_step)
    for uncommitted_step in interrupted_loader.remaining_steps(1)[:1]:
        interrupted_loader.write(uncommitted_step)
    resumed_loader = ResumableLoader(spark, warehouse.root)
    resumed_loader.run()
    return resumed_loader.facts.read()


def scan_quotes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files into typed, uncleaned quotes, mapping columns by header name."""
    files = common.create_warehouse_with_landed_files(spark, data_dir).register.files()
    return ValidatedLines.from_files(spark, files).records()


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed lines to the accepted quotes or quarantine table and return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    accepted_table = PartitionedTable(
        spark,
        f"{warehouse.root}/accepted_quotes",
        VALID_QUOTE_SCHEMA,
        ("date",),
        by_month(),
    )
    with ValidatedLines.from_archive(common.read_archive(spark, data_dir)) as lines:
        accepted_table.replace(lines.accepted())
        warehouse.quarantine.replace(lines.rejected())
    return warehouse.quarantine.read()


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the quote feed and aggregate it to one fact row per product, category and day."""
    return cleaning.clean_quotes(common.read_quotes(spark, data_dir))
