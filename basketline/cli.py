"""Build a year-over-year price index from landed quotes."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from basketline.functions.dates import FREQUENCIES
from basketline.session import build_session
from basketline.sources.warehouse import Warehouse
from basketline.workflows import modes, stages


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    defaults = modes.Settings()
    parser = argparse.ArgumentParser(prog="basketline", description=__doc__)
    mode_or_stage = parser.add_mutually_exclusive_group()
    mode_or_stage.add_argument(
        "mode", nargs="?", choices=modes.MODES, help="default: full"
    )
    mode_or_stage.add_argument(
        "--stage",
        choices=modes.STAGES,
        help="run only this stage, on what the root holds",
    )
    parser.add_argument(
        "--root",
        required=True,
        help="folder that holds bronze/, the tables and output/",
    )
    parser.add_argument(
        "--feed", help="Parquet file or folder of raw quotes; needed by full and reset"
    )
    parser.add_argument(
        "--categories",
        nargs="*",
        type=int,
        default=defaults.categories,
        help="ids to index; none means all",
    )
    parser.add_argument(
        "--calculator", choices=stages.CALCULATORS, default=defaults.calculator
    )
    parser.add_argument(
        "--jump-limit", type=float, default=defaults.jump_limit, help="in index points"
    )
    parser.add_argument(
        "--chart-freq", choices=FREQUENCIES, default=defaults.chart_freq
    )
    parser.add_argument(
        "--sku-rows", action="store_true", help="also publish a series for every SKU"
    )
    parser.add_argument(
        "--month-over-month",
        action="store_true",
        help="fill mom_pct, which is otherwise 0",
    )
    parser.add_argument(
        "--reconcile",
        action="store_true",
        help="write a ledger of the files and check its totals",
    )
    args = parser.parse_args(argv)
    if not args.stage:
        args.mode = args.mode or "full"
    if args.mode in modes.FEED_MODES and not args.feed:
        parser.error(f"mode {args.mode} needs --feed")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("basketline").setLevel(logging.INFO)
    spark = build_session()
    feed = spark.read.parquet(args.feed) if args.feed else None
    options = {
        field.name: getattr(args, field.name) for field in fields(modes.Settings)
    }
    settings = modes.Settings(**options | {"categories": args.categories or None})
    warehouse = Warehouse(spark, args.root)
    if args.stage:
        modes.run_stage(warehouse, args.stage, settings)
    else:
        modes.run(warehouse, args.mode, feed, settings)
