"""Warehouse storage layout: the landing area, tables and output directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketline import schemas
from basketline.sources.landing import LANDING_FOLDER
from basketline.sources.register import FileRegistry
from basketline.sources.scratch import ScratchFolder
from basketline.sources.tables import PartitionedTable, Table, by_month

FACTS = "fact_price_daily"
PRODUCTS = "dim_product"
RESULTS = "index_result"
FACT_ORDER = ("date", "category_id", "sku_id")
RESULT_ORDER = ("dimension", "dimension_id", "date")

OUTPUT_FOLDER = "output"


class Warehouse:
    """Paths and tables under ``root``, which can be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.root = root
        self.landing = f"{root}/{LANDING_FOLDER}"
        self.register = FileRegistry(spark, root)
        self.output = f"{root}/{OUTPUT_FOLDER}"
        self.export = f"{self.output}/{RESULTS}"
        self.chart = Table(
            spark, f"{self.output}/chart", schemas.CHART_SCHEMA, ("series", "bucket")
        )
        self.facts = PartitionedTable(
            spark, f"{root}/{FACTS}", schemas.FACT_SCHEMA, FACT_ORDER, by_month()
        )
        self.products = Table(
            spark, f"{root}/{PRODUCTS}", schemas.PRODUCT_SCHEMA, ("sku_id",)
        )
        self.results = PartitionedTable(
            spark, f"{root}/{RESULTS}", schemas.RESULT_SCHEMA, RESULT_ORDER, by_month()
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            schemas.REJECTED_LINE_SCHEMA,
            ("file_key", "line_no"),
        )
        self.ledger = Table(
            spark, f"{root}/file_ledger", schemas.LEDGER_SCHEMA, ("file_key",)
        )
        self._scratch: ScratchFolder | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        scratch_dir = ScratchFolder(spark)
        warehouse = cls(spark, scratch_dir.path)
        warehouse._scratch = scratch_dir
        return warehouse

    @property
    def tables(self) -> dict[str, Table]:
        return {FACTS: self.facts, PRODUCTS: self.products, RESULTS: self.results}

    def discard_files(self) -> list[str]:
        """Exclude all current landing and output files from future runs, and return their keys.

        Files are physically deleted only if this run created the root. Under a user-supplied root they stay on disk.
        """
        discarded_keys = self.register.discard(LANDING_FOLDER, OUTPUT_FOLDER)
        if self._scratch:
            self._scratch.clear(LANDING_FOLDER)
            self._scratch.clear(OUTPUT_FOLDER)
        return discarded_keys

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run a SQL query with the fact, product and result tables registered as temporary views."""
        return query_temp_views(
            self.spark, {name: t.read() for name, t in self.tables.items()}, query, args
        )


def query_temp_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query``, binding ``:name`` parameters from ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, dict(args or {}))
