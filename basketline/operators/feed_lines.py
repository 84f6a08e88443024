"""Validation of CSV files from external feeds, whose headers vary from file to file.

Spark's CSV source binds columns by position and doesn't report the line numbers of bad records. These
files are therefore read as splittable text, and each line is joined to its own file's header layout.
Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_if,
    get,
    least,
    monotonically_increasing_id,
    regexp_replace,
    transform,
    when,
)

from basketline.functions.dates import parse_quote_date
from basketline.functions.fields import (
    read_integer,
    read_number,
    read_text,
    split_fields,
)
from basketline.operators.cleaning import sales_or_zero, rejection_reason
from basketline.operators.joins import lookup_join
from basketline.schemas import (
    DOUBLE,
    LONG,
    QUOTE_SCHEMA,
    REJECTED_LINE_SCHEMA,
    TEXT,
    VALID_QUOTE_SCHEMA,
)
from basketline.sources import landing
from basketline.sources.landing import LandedFile
from basketline.sources.scratch import ScratchFolder, checkpoint

QUOTE_FIELDS = [name for name in QUOTE_SCHEMA.names if name != "name"]

_FIELD_PARSERS = {LONG: read_integer, DOUBLE: read_number, TEXT: read_text}


class ValidatedLines:
    """Lines that have been parsed and validated once, ready to be routed to several tables.

    They are persisted in scratch storage, which is cleaned up on exit when used as a context manager.
    """

    def __init__(self, lines_df: DataFrame):
        self._scratch = ScratchFolder(lines_df.sparkSession)
        self._lines = self._scratch.keep(lines_df, "lines")

    def __enter__(self) -> ValidatedLines:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.remove()

    @classmethod
    def from_archive(cls, archive_df: DataFrame) -> ValidatedLines:
        """Validate a table of (file_key, line_no, line_text)."""
        headers_df = archive_df.filter(col("line_no") == 1).select(
            "file_key", col("line_text").alias("header")
        )
        return cls(validate_lines(archive_df, headers_df, "file_key"))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        files: Sequence[LandedFile],
        require_sales: bool = True,
    ) -> ValidatedLines:
        """Validate landed files, reading each once. Sales are validated only if ``require_sales`` is true."""
        with ScratchFolder(spark) as scratch:
            lines_df, headers_df = landing.read_lines(spark, files, scratch.path)
            indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
            return cls(validate_lines(indexed_df, headers_df, "uri", require_sales))

    def records(self) -> DataFrame:
        """Return typed, unfiltered quotes for every data line whose field count matches its header."""
        return self._below_headers(self._lines.filter("well_formed")).select(
            "file_key", *QUOTE_FIELDS
        )

    def accepted(self) -> DataFrame:
        """Return the valid quotes. Headers always fail validation, so no line numbers are needed."""
        accepted_df = self._lines.filter(col("reason").isNull())
        return accepted_df.withColumn("sales", sales_or_zero()).select(
            *VALID_QUOTE_SCHEMA.names
        )

    def rejected(self) -> DataFrame:
        """Return invalid, non-empty data lines with their location and first rejection reason."""
        return self._below_headers(self._lines.filter(col("line_text") != "")).select(
            *REJECTED_LINE_SCHEMA.names
        )

    def ledger(self) -> DataFrame:
        """Return ingestion totals for each non-empty file, counting every data line exactly once."""
        is_header = col("line_no") == 1
        is_empty = col("line_text").eqNullSafe("")
        return compute_file_totals(
            self._numbered(self._lines),
            col("reason").isNull(),
            is_empty & ~is_header,
            is_header,
        )

    def _below_headers(self, df: DataFrame) -> DataFrame:
        return self._numbered(df).filter(col("line_no") > 1)

    def _numbered(self, df: DataFrame) -> DataFrame:
        if "line_no" in df.columns:
            return df
        with_offsets_df = lookup_join(df, self._shifts, ["uri", "block"])
        return with_offsets_df.withColumn("line_no", col("position") + col("shift"))

    @cached_property
    def _shifts(self) -> DataFrame:
        return checkpoint(_compute_line_offsets(self._lines))


def compute_file_totals(
    lines_df: DataFrame, accepted: Column, empty: Column, header: Column
) -> DataFrame:
    """Build ledger rows from lines with ``file_key``, ``date`` and ``sales``. Counts one header per file, even if absent."""
    return lines_df.groupBy("file_key").agg(
        (count_if(~header) + 1).alias("line_count"),
        count_if(empty).alias("empty_lines"),
        count_if(accepted).alias("accepted_lines"),
        count_if(~(accepted | empty | header)).alias("rejected_lines"),
        F.sum(when(accepted, sales_or_zero()).otherwise(0)).alias("accepted_sales"),
        F.min(when(accepted, col("date"))).alias("first_date"),
        F.max(when(accepted, col("date"))).alias("last_date"),
    )


def validate_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    file_column: str,
    require_sales: bool = True,
) -> DataFrame:
    """Add the typed fields, ``date``, ``well_formed`` and ``reason``. Only rejected lines keep their raw text."""
    typed_columns = {
        name: _FIELD_PARSERS[QUOTE_SCHEMA[name].dataType](col(name))
        for name in QUOTE_FIELDS
    }
    required_fields = [
        name for name in QUOTE_FIELDS if require_sales or name != "sales"
    ]
    format_error = when(~col("complete"), "header").when(~col("well_formed"), "fields")
    reason = format_error.otherwise(rejection_reason(require_sales))
    return (
        lookup_join(
            lines_df,
            _parse_header_layouts(headers_df, required_fields),
            [file_column],
            "left",
        )
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("well_formed", array_size("fields").eqNullSafe(col("width")))
        .withColumns({name: get("fields", col(name)) for name in QUOTE_FIELDS})
        .withColumns(typed_columns)
        .withColumn("date", parse_quote_date("change_date"))
        .withColumn("reason", reason)
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("fields", "width", "complete")
    )


def _parse_header_layouts(
    headers_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Return each header's ``width``, quote field indices and whether it has all required fields (``complete``)."""
    field_names = transform(
        split_fields(regexp_replace("header", "^\N{BYTE ORDER MARK}", "")), read_text
    )
    return (
        headers_df.withColumn("names", field_names)
        .withColumns(
            {
                name: array_position("names", name).cast("int") - 1
                for name in QUOTE_FIELDS
            }
        )
        .withColumns(
            {"width": array_size("names"), "complete": least(*required_fields) >= 0}
        )
        .fillna({"width": 0, "complete": False})
        .drop("header", "names")
    )


def _compute_line_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts a line's position in its task to its line number in the file."""
    cumulative_window = Window.partitionBy("uri").orderBy("block")
    offset = F.sum("lines").over(cumulative_window) - col("lines") + 1 - col("first")
    return (
        lines_df.groupBy("uri", "block")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select("uri", "block", offset.alias("shift"))
    )
