"""Tests for end-to-end runs and table maintenance. The malformed lines are synthetic test data."""

import gzip
import logging
from dataclasses import replace
from operator import itemgetter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from basketline import cli, schemas
from basketline.operators.cleaning import filter_valid_quotes
from basketline.sources import archive, csv_files, landing, scratch
from basketline.sources.inputs import read_table
from basketline.sources.journal import Journal
from basketline.sources.tables import PartitionedTable, Table
from basketline.sources.warehouse import Warehouse
from basketline.workflows import increments, modes, stages, upkeep
from basketline.workflows.increments import IncrementalFactTable
from basketline.workflows.resumable import ResumableLoader
from tests.odd_tables import HEADER
from tests.rows import make_archive_rows, day, facts, make_df, plain, quotes, results

GRAINS = modes.CONFIGURED_CATEGORIES[0]
FEED = [
    (1, GRAINS, "two\nlines", 10, "2024-05-01", 5),
    (1, GRAINS, "a", 12, "2025-05-01", 5),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def write_landed_file(warehouse, name, *lines):
    path = Path(warehouse.landing, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]))
    return path


def content(warehouse):
    return {name: plain(table.read()) for name, table in warehouse.tables.items()}


def files_of(path, month):
    return sorted(Path(path, f"ym={month}").glob("*.parquet"))


def test_import_publishes_despite_index_jump_and_is_idempotent(warehouse, caplog):
    prices = {"2024-05-01": 10, "2024-05-02": 10, "2025-05-01": 12, "2025-05-02": 120}
    write_landed_file(
        warehouse,
        "shop/a.csv",
        *[f"1,{GRAINS},a,{price},{date},5" for date, price in prices.items()],
        "1,2",
    )
    write_landed_file(
        warehouse,
        "b.csv",
        "2,7,untracked,3,2024-05-01,1",
        "2,7,untracked,9,2025-05-01,1",
    )
    with caplog.at_level(logging.WARNING, "basketline"):
        report = modes.run(warehouse, "import")
    assert (report.landed_files, report.published) == (2, True)
    assert [jump.date for jump in report.jumps] == [day("2025-05-02")]
    assert "+1080.0 points on 2025-05-02" in caplog.text
    assert plain(warehouse.chart.read().filter("series = 'Overall'"), "yoy_pct") == [
        (20,),
        (1100,),
    ]
    assert plain(warehouse.quarantine.read()) == [
        ("bronze/shop/a.csv", 6, "fields", "1,2")
    ]
    assert plain(
        warehouse.sql(
            "SELECT count(*) FROM fact_price_daily WHERE category_id = :c", {"c": 7}
        )
    ) == [(2,)]
    snapshot = content(warehouse)
    modes.run(warehouse, "import")
    assert content(warehouse) == snapshot
    (export_path,) = Path(warehouse.export).glob("*.csv.gz")
    header, *lines = gzip.decompress(export_path.read_bytes()).decode().splitlines()
    assert (header, len(lines)) == ("date,dimension,dimension_id,yoy_pct", 4)
    assert "2025-05-01,overall,ALL,20.0000" in lines


@pytest.mark.parametrize(
    ("mode", "files"), [("import", 0), ("deploy", 0), ("deploy", 2)]
)
def test_deploy_or_empty_import_leaves_tables_unchanged(spark, warehouse, mode, files):
    warehouse.facts.replace(facts(spark, ("2020-01-01", 9, 9, 9, 9)))
    for i in range(files):
        write_landed_file(warehouse, f"{i}.csv")
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    assert modes.run(warehouse, mode) == modes.RunReport(files)
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before


def test_full_run_replaces_old_rows_and_loads_monthly_and_external_files(
    spark, configure, warehouse
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.facts.replace(facts(spark, ("2020-01-01", 9, 9, 9, 9)))
    write_landed_file(warehouse, "late.csv", f"1,{GRAINS},a,3,2025-05-01,2")
    modes.run(warehouse, feed=quotes(spark, *FEED))
    assert plain(warehouse.facts.read(), "date", "price", "sales") == [
        ("2024-05-01", 10, 5),
        ("2025-05-01", 6, 7),
    ]


def test_reset_clears_folders_in_temporary_warehouse(spark):
    warehouse = Warehouse.temporary(spark)
    old_files = dict.fromkeys(
        ["bronze/a.csv", "output/b.csv", "bronze_old/a.csv"],
        [HEADER, "9,9,old,9,2020-01-01,9"],
    )
    archive.restore_files(
        make_df(spark, "landed_lines", make_archive_rows(old_files)), warehouse.root
    )
    assert modes.run(warehouse, "reset", quotes(spark, *FEED)).discarded == [
        "bronze/a.csv",
        "output/b.csv",
    ]
    assert plain(warehouse.products.read(), "sku_id") == [(1,)]
    folders = ("bronze", "bronze_old", "output")
    remaining_keys = {
        file.key
        for folder in folders
        for file in landing.list_files(spark, warehouse.root, folder)
    }
    assert remaining_keys & set(old_files) == {"bronze_old/a.csv"}


def test_reset_persists_without_deleting_external_files(spark, warehouse):
    external_paths = [
        write_landed_file(warehouse, f"{sku}.csv", f"{sku},9,old,9,2020-01-01,9")
        for sku in (8, 9)
    ]
    warehouse.register.land(quotes(spark, (7, 7, "", 7, "2019-01-01", 7)))
    (managed_file,) = warehouse.register.landed().monthly
    assert modes.run(warehouse, "reset", quotes(spark, *FEED)).discarded == [
        "bronze/8.csv",
        "bronze/9.csv",
        managed_file.key,
    ]
    assert all(path.exists() for path in external_paths)
    assert plain(warehouse.products.read(), "sku_id") == [(1,)]

    write_landed_file(warehouse, "9.csv", "5,9,new,9,2020-01-01,9")
    modes.run_stage(Warehouse(spark, warehouse.root), "load")
    assert plain(warehouse.products.read(), "sku_id") == [(1,), (5,)]
    discarded_keys = warehouse.discard_files()
    assert "bronze/9.csv" in discarded_keys and "bronze/8.csv" not in discarded_keys
    assert any(key.startswith("output/index_result/") for key in discarded_keys)


def test_every_landed_file_is_loaded_and_recorded_in_ledger(spark, warehouse):
    for name in ("a.csv", "_late.csv", ".hidden", "monthly_quotes/a.csv"):
        write_landed_file(warehouse, name, "1,1,a,2,2025-01-01,3", "", "1,2")
    Path(warehouse.landing, "empty.csv").touch()
    warehouse.register.land(quotes(spark, *FEED, (None,) * 6))
    assert (
        modes.run(
            warehouse, "import", settings=modes.Settings(reconcile=True)
        ).landed_files
        == 8
    )
    ledger = {
        key.removeprefix("bronze/"): counts
        for key, *counts in plain(warehouse.ledger.read())
    }
    assert ledger.pop("empty.csv") == [0, 0, 0, 0, 0, None, None]
    for name in ("a.csv", "_late.csv", ".hidden", "monthly_quotes/a.csv"):
        assert ledger.pop(name) == [4, 1, 1, 1, 3, "2025-01-01", "2025-01-01"]
    assert [counts[:5] for counts in ledger.values()] == [
        [2, 0, 1, 0, 5],
        [2, 0, 1, 0, 5],
        [2, 0, 0, 1, 0],
    ]


def test_load_fails_reconciliation_when_sales_are_lost(warehouse, monkeypatch):
    write_landed_file(warehouse, "a.csv", "1,1,a,2,2025-01-01,3")
    monkeypatch.setattr(PartitionedTable, "replace", lambda table, df: None)
    with pytest.raises(stages.ReconciliationError, match="delivered 3 units"):
        stages.load(warehouse, reconcile=True)


@pytest.mark.parametrize("mode", ["full", "import"])
def test_jevons_does_not_require_sales(spark, warehouse, mode):
    feed_df = quotes(spark, *[(*quote[:-1], None) for quote in FEED])
    if mode == "import":
        lines = [
            "product_id,category_id,price,change_date",
            f"1,{GRAINS},10,2024-05-01",
            f"1,{GRAINS},12,2025-05-01",
        ]
        write_landed_file(warehouse, "a.csv").write_text("\n".join(lines))
    modes.run(warehouse, mode, feed_df, modes.Settings(calculator="jevons"))
    assert (
        plain(warehouse.results.read(), "index_type", "index_value")
        == [("jevons", 120)] * 2
    )
    assert warehouse.quarantine.read().isEmpty()


def test_cli_runs_each_stage_independently(spark, warehouse):
    prices = {"2024-05-01": 10, "2025-04-01": 16, "2025-05-01": 12}
    landed_path = write_landed_file(
        warehouse,
        "a.csv",
        *[f"1,7,a,{price},{date},5" for date, price in prices.items()],
    )
    cli.main(["--stage", "load", "--root", warehouse.root])
    assert warehouse.results.read().isEmpty()
    landed_path.write_text("would be rejected if read again")
    fact_files = files_of(warehouse.facts.path, 202505)

    cli.main(
        [
            "--stage",
            "index",
            "--root",
            warehouse.root,
            "--categories",
            "7",
            "--sku-rows",
            "--month-over-month",
        ]
    )
    published = plain(
        warehouse.results.read(), "dimension", "dimension_id", "yoy_pct", "mom_pct"
    )
    assert published == [
        ("category", "7", 20, -25),
        ("overall", "ALL", 20, -25),
        ("sku", "1", 20, -25),
    ]
    assert (
        files_of(warehouse.facts.path, 202505) == fact_files
        and not Path(warehouse.output).exists()
    )

    cli.main(["--stage", "report", "--root", warehouse.root])
    assert plain(warehouse.chart.read(), "series") == [("Cat 7",), ("Overall",)]


def test_invalid_arguments_are_rejected_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="unknown mode"):
        modes.run(warehouse, "purge")
    for invalid_feed in (None, facts(spark)):
        with pytest.raises(ValueError, match="needs a quote feed"):
            modes.run(warehouse, "reset", invalid_feed)
    with pytest.raises(ValueError, match="unknown calculator"):
        modes.Settings(calculator="carli")
    with pytest.raises(ValueError, match="subfolder"):
        scratch.ScratchFolder(spark).clear("../elsewhere")
    with pytest.raises(SystemExit):
        cli.main(["--root", warehouse.root])
    assert not list(tmp_path.iterdir())


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    writers = [
        Table(spark, str(tmp_path), schemas.FACT_SCHEMA, ("date",)).recreate,
        lambda: csv_files.write_export(results(spark), str(tmp_path)),
        lambda: csv_files.write_monthly_quotes(
            quotes(spark), str(tmp_path), keep_other_months=False
        ),
    ]
    for write in writers:
        with pytest.raises(FileExistsError, match="notes.txt"):
            write()
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_scratch_space_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert (
        scratch.checkpoint(spark.range(3)).count()
        == scratch.stage(spark.range(3)).count()
        == 3
    )
    (app_dir,) = tmp_path.iterdir()
    assert list(app_dir.glob("work-*/rows/*.parquet"))


def test_cli_defaults_to_full_mode(spark, warehouse, tmp_path):
    feed_df = quotes(
        spark, *[(1, 7, "", year - 2020, f"{year}-05-07", 0) for year in (2024, 2025)]
    )
    feed_df.write.parquet(f"{tmp_path}/in")
    options = ["--categories", "--calculator", "jevons", "--chart-freq", "M"]
    cli.main(["--root", warehouse.root, "--feed", f"{tmp_path}/in", *options])
    assert plain(warehouse.chart.read()) == [
        ("Cat 7", "2025-05-01", 25),
        ("Overall", "2025-05-01", 25),
    ]


@pytest.mark.parametrize(
    ("name", "source"),
    [("fact_price_daily", "stored_facts"), ("index_result", "stored_results")],
)
def test_files_are_partitioned_by_month_and_sorted(
    spark, warehouse, odd_dir, name, source
):
    table = warehouse.tables[name]
    df = read_table(spark, odd_dir, source)
    table.replace(df.repartition(7))
    rows_by_file = {
        path: pq.ParquetFile(path).read().to_pylist()
        for path in Path(table.path).glob("*/*.parquet")
    }
    assert sum(map(len, rows_by_file.values())) == df.count()
    for path, file_rows in rows_by_file.items():
        assert {
            f"ym={row['date'].year * 100 + row['date'].month}" for row in file_rows
        } == {path.parent.name}
        assert file_rows == sorted(file_rows, key=itemgetter(*table.order))


def test_backfill_overwrites_only_its_date_range(spark, warehouse):
    stale_dates = ["2025-01-31", "2025-02-01", "2025-02-20", "2025-03-05"]
    warehouse.results.replace(
        results(spark, *[(date, "overall", "ALL", 99) for date in stale_dates])
    )
    january_files = files_of(warehouse.results.path, 202501)
    facts_df = facts(spark, ("2024-02-29", 1, 1, 10, 5), ("2025-02-28", 1, 1, 11, 5))
    for _ in range(2):
        upkeep.backfill(
            warehouse.results, facts_df, (day("2025-02-10"), day("2025-03-31"))
        )
        overall_df = warehouse.results.read().filter("dimension = 'overall'")
        assert plain(overall_df, "date", "yoy_pct") == [
            ("2025-01-31", 99),
            ("2025-02-01", 99),
            ("2025-02-28", 10),
        ]
    assert files_of(warehouse.results.path, 202501) == january_files


def test_corrections_can_empty_a_partition_and_are_idempotent(spark, warehouse):
    warehouse.facts.replace(
        facts(spark, *[(f"2025-0{month}-01", 1, 1, 5, 5) for month in (1, 2, 2, 3, 3)])
    )
    january_files = files_of(warehouse.facts.path, 202501)
    table = replace(
        warehouse.facts,
        schema=schemas.build_schema(schemas.FACT_SCHEMA, corrected=schemas.BOOLEAN),
    )
    quarantine_table = Table(
        spark,
        f"{warehouse.root}/unusable",
        schemas.CORRECTION_SCHEMA,
        ("correction_id",),
    )
    corrections = [
        ("2025-02-01", 1, 1, None, None, 1, "2025-06-02", "delete"),
        ("2025-02-01", 1, 1, 6, 6, 2, "2025-06-01", "upsert"),
        ("2025-03-01", 1, 1, 7, 7, 3, "2025-06-01", "upsert"),
        ("2025-03-01", 1, 1, 8, 8, 4, "2025-06-01", "upsert"),
        ("2025-03-01", 1, 1, 0, 9, 5, "2025-06-09", "upsert"),
    ]
    for _ in range(2):
        upkeep.merge_corrections(
            table, make_df(spark, "fact_corrections", corrections), quarantine_table
        )
        assert plain(table.read(), "date", "price") == [
            ("2025-01-01", 5),
            ("2025-03-01", 8),
        ]
    assert plain(quarantine_table.read(), "correction_id") == [(5,)]
    assert files_of(table.path, 202501) == january_files


@pytest.mark.parametrize("next_job", ["revise", "append", "replace"])
def test_crash_during_partition_swap_loses_no_data(
    spark, warehouse, monkeypatch, next_job
):
    def truncate_february_and_fail(table, *_):
        facts(spark).write.parquet(f"{table.path}/ym=202502", mode="overwrite")
        raise OSError("made-up crash")

    table = warehouse.facts
    table.replace(
        facts(spark, *[(f"2025-0{month}-01", 1, 1, 5, 5) for month in (1, 2, 3)])
    )
    revised_df = table.read([202502]).union(
        facts(spark, ("2025-02-02", 1, 1, 6, 5), ("2025-04-01", 1, 1, 7, 5))
    )
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up crash"
    ):
        patched.setattr(
            PartitionedTable, "replace_partitions", truncate_february_and_fail
        )
        table.revise([202502, 202503, 202504], revised_df)
    expected = [
        ("2025-01-01", 5),
        ("2025-02-01", 5),
        ("2025-02-02", 6),
        ("2025-04-01", 7),
    ]
    assert plain(table.read(), "date", "price") == expected
    assert plain(table.read([202503, 202504]), "date", "price") == expected[3:]
    assert table.read([]).isEmpty()

    late_df = facts(spark, ("2025-04-02", 1, 1, 8, 5))
    if next_job == "revise":
        table.revise([202504], table.read([202504]).union(late_df))
    else:
        getattr(table, next_job)(late_df)
    expected = [*([] if next_job == "replace" else expected), ("2025-04-02", 8)]
    assert (
        plain(table.read(), "date", "price")
        == plain(spark.read.parquet(table.path), "date", "price")
        == expected
    )


def test_upsert_products_is_idempotent(spark, warehouse):
    warehouse.products.replace(
        make_df(spark, schemas.PRODUCT_SCHEMA, [(1, "a", 1, "x"), (2, "b", 1, "x")])
    )
    incoming_df = make_df(
        spark, schemas.PRODUCT_SCHEMA, [(2, "c", 2, "y"), (3, "d", 2, "y")]
    )
    for outcome in ("inserted", "replaced"):
        merged_df = upkeep.upsert_products(warehouse.products, incoming_df)
        assert plain(merged_df, "sku_id", "outcome") == [
            (1, "kept"),
            (2, "replaced"),
            (3, outcome),
        ]
        assert plain(warehouse.products.read(), "name") == [("a",), ("c",), ("d",)]


def make_quote_batch(spark, price, *months):
    return filter_valid_quotes(
        quotes(spark, *[(0, 1, "", price, f"2025-0{month}-01", 1) for month in months])
    )


def test_crash_during_commit_loses_no_data_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    IncrementalFactTable(spark, str(tmp_path)).absorb(
        make_quote_batch(spark, 0.00004, 1, 2, 3), 0
    )
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up crash"
    ):
        patched.setattr(
            "basketline.sources.paths.rename",
            Mock(side_effect=OSError("made-up crash")),
        )
        IncrementalFactTable(spark, str(tmp_path)).absorb(
            make_quote_batch(spark, 100_000, 2, 3), 1
        )
    table = IncrementalFactTable(spark, str(tmp_path))
    assert plain(table.read(), "price", "quote_count") == [(0, 1)] * 3
    for _ in range(2):
        table.absorb(make_quote_batch(spark, 100_000, 2, 3), 1)
        assert plain(table.read(), "price", "quote_count") == [(0, 1), (2, 2), (2, 2)]


def test_small_batches_are_compacted_without_reading_or_rewriting_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "_MOST_LAYERS", 3)
    table = IncrementalFactTable(spark, str(tmp_path))
    base_df = spark.range(20_000).selectExpr(
        "id AS product_id",
        "1L AS category_id",
        "DATE '2025-01-01' AS date",
        "1 + sqrt(id) AS price",
        "1L AS sales",
    )
    table.absorb(base_df, 0)
    base_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path, original_bytes in base_files.items():
        path.write_bytes(bytes(len(original_bytes)))
    for batch_id in range(1, 6):
        table.absorb(make_quote_batch(spark, 1, 1), batch_id)
    for path, original_bytes in base_files.items():
        assert not any(path.read_bytes())
        path.write_bytes(original_bytes)
    assert plain(table.read().filter("quote_count > 1"), "sku_id", "quote_count") == [
        (0, 6)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) <= len(base_files) + 2


def test_reopened_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    assert writer.latest() == {}
    for number in range(9):
        writer.append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


@pytest.mark.parametrize("finished_steps", [0, 2])
def test_restarted_load_counts_each_file_exactly_once(spark, warehouse, finished_steps):
    prices = {"1.csv": 1, "2.csv": 2, "_4.csv": 4}
    paths = [
        write_landed_file(warehouse, name, *[f"1,1,a,{price},2025-01-01,1"] * 2)
        for name, price in prices.items()
    ]
    interrupted_loader = ResumableLoader(spark, warehouse.root)
    steps = interrupted_loader.remaining_steps(1)
    for step, path in zip(steps[:finished_steps], paths):
        interrupted_loader.write(step)
        interrupted_loader.commit(step)
        path.write_text(f"{HEADER}\n1,1,would show if read again,1000,2025-01-01,1000")
    interrupted_loader.write(steps[finished_steps])
    restarted_loader = ResumableLoader(spark, warehouse.root)
    for _ in range(2):
        restarted_loader.run(files_per_step=2)
        assert plain(restarted_loader.facts.read()) == [
            ("2025-01-01", 1, 1, 2, 6, 6, 3)
        ]
