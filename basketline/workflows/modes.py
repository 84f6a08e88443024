"""Single entry point for end-to-end pipeline runs, with four modes.

* ``deploy`` counts the landed files and changes nothing.
* ``import`` rebuilds the tables and the output from the landed files.
* ``full`` writes a quote feed to the landing area as monthly CSV files, then imports.
* ``reset`` discards the existing state and rebuilds everything from the feed alone.

Tables are overwritten, never appended to, so every mode is safe to rerun. Use ``run_stage`` to run a single stage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from basketline.functions.dates import FREQUENCIES
from basketline.operators.daily_index import Categories
from basketline.operators.series import JUMP_LIMIT
from basketline.schemas import QUOTE_SCHEMA
from basketline.sources import paths
from basketline.sources.warehouse import Warehouse
from basketline.workflows import stages

log = logging.getLogger(__name__)

MODES = ("deploy", "import", "full", "reset")
FEED_MODES = ("full", "reset")
STAGES = ("load", "index", "report")

# Default categories for the published index; can be overridden per run.
CONFIGURED_CATEGORIES = (1101010001, 1101010002, 1101010003, 1101010004, 1101010005)


@dataclass(frozen=True)
class Settings:
    categories: Categories = CONFIGURED_CATEGORIES
    calculator: str = "fisher"
    jump_limit: float = JUMP_LIMIT
    chart_freq: str = "D"
    sku_rows: bool = False
    month_over_month: bool = False
    reconcile: bool = False

    def __post_init__(self) -> None:
        _require_one_of("calculator", self.calculator, list(stages.CALCULATORS))
        _require_one_of("frequency", self.chart_freq, FREQUENCIES)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``discarded`` holds the keys of the landed and output files discarded by a reset."""

    landed_files: int
    discarded: Sequence[str] = ()
    published: bool = False
    jumps: Sequence[Row] = ()


def run(
    warehouse: Warehouse,
    mode: str = "full",
    feed: DataFrame | None = None,
    settings: Settings | None = None,
) -> RunReport:
    """Run the pipeline in the given mode. ``full`` and ``reset`` require a ``feed`` of raw quotes."""
    _require_one_of("mode", mode, MODES)
    settings = settings or Settings()
    discarded_keys: Sequence[str] = ()
    if mode in FEED_MODES:
        if feed is None or not set(QUOTE_SCHEMA.names) <= set(feed.columns):
            raise ValueError(
                f"mode {mode!r} needs a quote feed with the columns {', '.join(QUOTE_SCHEMA.names)}"
            )
        if mode == "reset":
            discarded_keys = _discard_old_state(warehouse)
        warehouse.register.land(feed, keep_other_months=mode != "reset")

    landed_files = warehouse.register.landed()
    file_count = len(landed_files.all)
    log.info("%d files have landed in %s", file_count, warehouse.landing)
    if mode == "deploy":
        return RunReport(file_count)
    if mode == "import" and not file_count:
        log.warning("there is nothing to import; the tables stay as they are")
        return RunReport(file_count)

    stages.load(
        warehouse,
        landed_files,
        calculator=settings.calculator,
        reconcile=settings.reconcile,
    )
    jumps = run_stage(warehouse, "index", settings)
    run_stage(warehouse, "report", settings)
    return RunReport(file_count, discarded_keys, published=True, jumps=jumps)


def run_stage(
    warehouse: Warehouse, stage: str, settings: Settings | None = None
) -> Sequence[Row]:
    """Run a single stage against the warehouse and return any index jumps it detects.

    ``load`` reads the landed files and is a no-op if there are none. ``index`` reads only the fact
    table, and ``report`` only the result table.
    """
    _require_one_of("stage", stage, STAGES)
    settings = settings or Settings()
    if stage == "index":
        return stages.index(
            warehouse,
            categories=settings.categories,
            calculator=settings.calculator,
            jump_limit=settings.jump_limit,
            sku_rows=settings.sku_rows,
            month_over_month=settings.month_over_month,
        )
    if stage == "report":
        stages.report(warehouse, settings.chart_freq, calculator=settings.calculator)
        log.info("the chart and the export are in %s", warehouse.output)
    elif (landed_files := warehouse.register.landed()).all:
        stages.load(
            warehouse,
            landed_files,
            calculator=settings.calculator,
            reconcile=settings.reconcile,
        )
    else:
        log.warning("there is nothing to load; the tables stay as they are")
    return ()


def _discard_old_state(warehouse: Warehouse) -> list[str]:
    """Recreate the tables and discard the files. Fails before any change if a directory can't be replaced."""
    tables = [*warehouse.tables.values(), warehouse.quarantine]
    if paths.exists(warehouse.spark, warehouse.ledger.path):
        tables.append(warehouse.ledger)
    for path in (
        warehouse.export,
        warehouse.chart.path,
        *(table.path for table in tables),
    ):
        paths.require_replaceable(warehouse.spark, path)
    for table in tables:
        table.recreate()
    discarded_keys = warehouse.discard_files()
    for key in discarded_keys:
        log.info("discarded %s", key)
    log.info("discarded %d landed and output files", len(discarded_keys))
    return discarded_keys


def _require_one_of(option_name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(choices)}"
        )
