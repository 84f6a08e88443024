"""The load, index and report stages. Each reads the previous stage's persisted output, so it can run on its own."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from basketline.functions import formulas, labels
from basketline.functions.dates import months_to_span
from basketline.operators import cleaning, daily_index, matching, series
from basketline.operators.daily_index import Categories
from basketline.operators.feed_lines import ValidatedLines, compute_file_totals
from basketline.operators.grouping import repartition_by_month_bucket
from basketline.operators.products import derive_products
from basketline.schemas import (
    LEDGER_SCHEMA,
    LEVEL_KEY,
    LINE_COUNT_COLUMNS,
    VALID_QUOTE_SCHEMA,
)
from basketline.sources import csv_files, landing, paths
from basketline.sources.landing import LandedFile
from basketline.sources.register import LandedFiles
from basketline.sources.scratch import checkpoint
from basketline.sources.tables import create_empty_df
from basketline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Calculator:
    """An index formula, the matched-pair sums it requires, and its label in the result table."""

    index_type: str
    components: Sequence[str]
    formula: Callable[[], Column]
    needs_sales: bool


CALCULATORS = {
    "fisher": Calculator(
        labels.FISHER_YOY, formulas.COMPONENTS, formulas.fisher, needs_sales=True
    ),
    "jevons": Calculator(
        labels.JEVONS, formulas.JEVONS_COMPONENTS, formulas.jevons, needs_sales=False
    ),
}


class ReconciliationError(RuntimeError):
    """Raised when the sales loaded into the fact table don't match the accepted sales in the landed files."""


def load(
    warehouse: Warehouse,
    files: LandedFiles | None = None,
    *,
    append: bool = False,
    calculator: str = "fisher",
    reconcile: bool = False,
) -> None:
    """Clean and load the landed ``files`` (default: all) into the fact table, then rebuild the product dimension.

    Rejected lines from externally delivered files are quarantined. With ``append``, new facts are appended without
    deduplicating against existing keys. If the calculator doesn't need sales, invalid sales values are stored as 0
    and don't cause a quote to be rejected. With ``reconcile``, a ledger of per-file totals is written, and its
    accepted sales must equal the sales added to the fact table.
    """
    spark = warehouse.spark
    needs_sales = CALCULATORS[calculator].needs_sales
    files = files or warehouse.register.landed()
    sales_before = (
        _total(warehouse.facts.read(), "sales") if append and reconcile else 0
    )
    quote_dfs = [create_empty_df(spark, VALID_QUOTE_SCHEMA)]
    ledger_dfs = [create_empty_df(spark, LEDGER_SCHEMA)]
    with ExitStack() as stack:
        if files.monthly:
            internal_df = _read_internal_quotes(warehouse, files.monthly)
            is_valid = cleaning.rejection_reason(needs_sales).isNull()
            quote_dfs.append(
                internal_df.filter(is_valid)
                .withColumn("sales", cleaning.sales_or_zero())
                .select(*VALID_QUOTE_SCHEMA.names)
            )
            ledger_dfs.append(
                compute_file_totals(
                    internal_df, is_valid, empty=lit(False), header=lit(False)
                )
            )
        if files.delivered:
            validated_lines = stack.enter_context(
                ValidatedLines.from_files(spark, files.delivered, needs_sales)
            )
            warehouse.quarantine.replace(validated_lines.rejected())
            quote_dfs.append(validated_lines.accepted())
            if reconcile:
                ledger_dfs.append(validated_lines.ledger())
        facts_df = cleaning.build_daily_facts(
            repartition_by_month_bucket(
                reduce(DataFrame.union, quote_dfs), cleaning.QUOTE_KEY
            )
        )
        write_facts = warehouse.facts.append if append else warehouse.facts.replace
        # Drop prices that round to 0 when sales aren't used: log(0) is undefined and the row has no other use.
        write_facts(facts_df if needs_sales else facts_df.filter(col("price") > 0))
        if reconcile:
            _reconcile(
                warehouse, files, reduce(DataFrame.union, ledger_dfs), sales_before
            )
    warehouse.products.replace(derive_products(warehouse.facts.read()))


def index(
    warehouse: Warehouse,
    facts_df: DataFrame | None = None,
    categories: Categories = None,
    *,
    calculator: str = "fisher",
    jump_limit: float = series.JUMP_LIMIT,
    sku_rows: bool = False,
    month_over_month: bool = False,
) -> list[Row]:
    """Overwrite the result table with the daily year-over-year index of ``facts_df`` (default: the fact table).

    ``sku_rows`` adds a series per SKU, and ``month_over_month`` populates ``mom_pct``, which is otherwise 0. Jumps
    in the overall index are returned and logged as a warning, but don't block publishing the results.
    """
    index_calculator = CALCULATORS[calculator]
    aggregate_levels = daily_index.detailed_sums if sku_rows else daily_index.level_sums
    if facts_df is None:
        facts_df = warehouse.facts.read()
        span = matching.trim_first_year(months_to_span(warehouse.facts.partitions()))
    else:
        span = matching.get_comparable_span(facts_df)
    facts_df = daily_index.filter_by_categories(facts_df, categories)

    yoy_sums_df = aggregate_levels(
        matching.compute_year_ago_totals(facts_df, span=span),
        *index_calculator.components,
    )
    levels_df = checkpoint(
        yoy_sums_df.select(*LEVEL_KEY, index_calculator.formula().alias("index_value"))
    )
    jumps = _warn_of_jumps(levels_df, jump_limit)
    output_df = daily_index.drop_undefined(levels_df)
    if month_over_month:
        mom_sums_df = aggregate_levels(
            matching.compute_month_ago_totals(facts_df, span),
            *index_calculator.components,
        )
        mom_changes_df = mom_sums_df.select(
            *LEVEL_KEY, (index_calculator.formula() - 100).alias("mom_pct")
        )
        output_df = output_df.join(mom_changes_df, list(LEVEL_KEY), "left")
    warehouse.results.replace(
        daily_index.to_result_rows(output_df, index_calculator.index_type)
    )
    return jumps


def report(
    warehouse: Warehouse, freq: str = "D", *, calculator: str = "fisher"
) -> None:
    """Write the chart table at the given frequency and export all daily results to CSV."""
    results_df = warehouse.results.read()
    warehouse.chart.replace(
        series.build_chart_lines(results_df, freq, CALCULATORS[calculator].index_type)
    )
    csv_files.write_export(results_df, warehouse.export)


def _read_internal_quotes(
    warehouse: Warehouse, files: Sequence[LandedFile]
) -> DataFrame:
    """Read files landed by this pipeline. They need no line-level validation, and titles may contain newlines."""
    quotes_df = csv_files.read_monthly_files(
        warehouse.spark, [file.path for file in files]
    )
    file_key = substr("uri", lit(len(paths.uri(warehouse.spark, warehouse.root)) + 2))
    return cleaning.with_quote_date(quotes_df.withColumn("file_key", file_key))


def _reconcile(
    warehouse: Warehouse,
    files: LandedFiles,
    file_totals_df: DataFrame,
    sales_before: int,
) -> None:
    files_df = landing.create_files_df(warehouse.spark, files.all)
    warehouse.ledger.replace(
        files_df.join(file_totals_df, "file_key", "left").fillna(0, LINE_COUNT_COLUMNS)
    )
    source_sales = _total(warehouse.ledger.read(), "accepted_sales")
    loaded_sales = _total(warehouse.facts.read(), "sales") - sales_before
    if source_sales != loaded_sales:
        raise ReconciliationError(
            f"the landed files delivered {source_sales} units, but the fact table took {loaded_sales}"
        )


def _total(df: DataFrame, col_name: str) -> int:
    return int(df.agg(F.sum(col(col_name).cast("decimal(28,0)"))).first()[0] or 0)


def _warn_of_jumps(levels_df: DataFrame, jump_limit: float) -> list[Row]:
    jumps = sorted(
        series.find_overall_jumps(levels_df, jump_limit).collect()
    )  # At most one row per day
    if jumps:
        largest_jump = max(jumps, key=lambda jump: abs(jump.step))
        log.warning(
            "the overall index jumps on %d days, by up to %+.1f points on %s; the source data may be polluted",
            len(jumps),
            largest_jump.step,
            largest_jump.date,
        )
    return jumps
