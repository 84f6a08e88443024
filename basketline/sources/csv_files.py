"""Read and write the CSV files these jobs produce: the monthly quote landing files and the result export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import StructType

from basketline.functions.dates import parse_quote_date, year_month
from basketline.schemas import EXPORT_SCHEMA, INT, QUOTE_SCHEMA, build_schema
from basketline.session import setting
from basketline.sources import paths
from basketline.sources.tables import conform_to_schema

# Standard CSV: quote characters are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Compressed and multiline CSV files aren't splittable, so each must be small enough for one task.
_ROWS_PER_FILE = 1_000_000
# Maximum concurrent writers per task, one per month. A task only sorts its remaining rows if it exceeds this limit.
_MAX_OPEN_MONTHS = 128
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_monthly_quotes(
    quotes: DataFrame,
    folder: str,
    *,
    keep_other_months: bool = True,
    compression: str = "gzip",
) -> None:
    """Write raw quotes partitioned by month (``ym=``), with a separate partition for quotes without a date.

    Each task writes the quotes it read, which avoids a shuffle. Use ``compression="none"`` for plain text.
    """
    paths.require_replaceable(quotes.sparkSession, folder)
    quotes_with_month = (
        conform_to_schema(quotes, QUOTE_SCHEMA)
        .withColumn("price", nanvl("price", lit(None)))
        .replace("", None, ["name", "change_date"])
        .withColumn("ym", year_month(parse_quote_date("change_date")))
    )
    with setting(
        quotes.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_MONTHS),
    ):
        (
            quotes_with_month.write.partitionBy("ym")
            .options(
                **_CSV_OPTIONS, **_FAST_GZIP_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
            )
            .option(
                "partitionOverwriteMode", "dynamic" if keep_other_months else "static"
            )
            .csv(folder, mode="overwrite", compression=compression)
        )


def read_monthly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quotes written by ``write_monthly_quotes``, including the ``ym`` partition column."""
    return _read(spark, folder, build_schema(QUOTE_SCHEMA, ym=INT)).select(
        "ym", *QUOTE_SCHEMA.names
    )


def read_monthly_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read specific files written by ``write_monthly_quotes``, adding each quote's source file path as ``uri``."""
    return _read(spark, list(files), QUOTE_SCHEMA).select(
        col("_metadata.file_path").alias("uri"), *QUOTE_SCHEMA.names
    )


def write_export(results: DataFrame, folder: str) -> None:
    """Overwrite the daily results export as gzip-compressed CSV with ISO dates."""
    paths.require_replaceable(results.sparkSession, folder)
    (
        conform_to_schema(results, EXPORT_SCHEMA)
        .hint("rebalance")
        .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        .csv(folder, mode="overwrite", compression="gzip")
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported results. They contain no nulls, so empty fields are restored as empty strings."""
    return _read(spark, folder, EXPORT_SCHEMA).fillna("")


def _read(
    spark: SparkSession, source: str | list[str], schema: StructType
) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        source, schema, multiLine=True, mode="FAILFAST"
    )
