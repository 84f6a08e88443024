"""Tests for reading landing zone files. The malformed lines are synthetic test data."""

import csv
import gzip
import re
from itertools import product

import pytest
from pyspark.sql.functions import transform

from basketline.functions.fields import (
    read_integer,
    read_number,
    read_text,
    split_fields,
)
from basketline.operators.feed_lines import ValidatedLines, validate_lines
from basketline.schemas import TEXT, build_schema
from basketline.sources import csv_files, landing
from basketline.sources.archive import summarize_files, restore_files
from tests.odd_tables import HEADER, EDGE_CASE_FILES
from tests.rows import make_archive_rows, make_df, plain, quotes

LANDED_FILES = {
    key: lines for key, lines in EDGE_CASE_FILES.items() if key.startswith("bronze/")
}


def land(root, key, content):
    path = root / landing.key_to_path(key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def read_checked_lines(spark, root):
    return ValidatedLines.from_files(spark, landing.list_files(spark, str(root)))


def collect_line_outputs(lines):
    return plain(lines.records()), plain(lines.accepted()), plain(lines.rejected())


@pytest.fixture(scope="module")
def archive(spark):
    return make_df(spark, "landed_lines", make_archive_rows(LANDED_FILES))


def test_each_line_is_accepted_or_rejected_with_first_validation_error(archive):
    lines = ValidatedLines.from_archive(archive)
    reasons = plain(
        lines.rejected().filter("file_key LIKE '%茶%'"), "line_no", "reason"
    )
    assert reasons == [
        *[
            (4, "fields"),
            (7, "id"),
            (8, "fields"),
            (9, "id"),
            (10, "id"),
            (11, "fields"),
            (12, "fields"),
        ],
        *[(13, "id"), (14, "id"), (15, "date"), (16, "sales"), (17, "sales")],
        *[(line_no, "price") for line_no in range(18, 24)],
    ]
    assert plain(lines.accepted(), "price", "sales") == [
        (2.5, 3),
        (5, 1),
        (10, 4),
        (40, 7),
        (40, 7),
    ]
    data_line_count = archive.filter("line_no > 1 AND line_text <> ''").count()
    assert lines.accepted().count() + lines.rejected().count() == data_line_count


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_input_splits_preserve_file_keys_and_line_numbers(
    spark, configure, archive, tmp_path, ending
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    for key, lines in LANDED_FILES.items():
        land(tmp_path, key, "".join(line + ending for line in lines).encode())
    assert collect_line_outputs(
        read_checked_lines(spark, tmp_path)
    ) == collect_line_outputs(ValidatedLines.from_archive(archive))


@pytest.mark.parametrize("lines_per_piece", [3, 1000])
def test_restore_files_preserves_keys_and_content(
    spark, archive, tmp_path, lines_per_piece
):
    root = tmp_path / "a root"
    restore_files(archive.repartition(5), str(root), lines_per_piece)
    files_df = landing.create_files_df(spark, landing.list_files(spark, str(root)))
    assert plain(files_df) == plain(summarize_files(archive), "file_key", "byte_size")
    for key in ("bronze/odd/a b+c%20[茶].csv", "bronze/odd/_no_sales.csv"):
        assert (root / key).read_text(encoding="utf-8").splitlines() == LANDED_FILES[
            key
        ]
    assert [path.name for path in root.iterdir()] == ["bronze"]


def test_list_files_skips_only_marker_and_temporary_files(spark, tmp_path):
    for name in (
        "a.csv",
        "_late.csv",
        ".hidden",
        "_SUCCESS",
        "job/_temporary/0/part-0",
        "b.csv._COPYING_",
    ):
        (tmp_path / "bronze" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bronze" / name).touch()
    keys = [file.key for file in landing.list_files(spark, str(tmp_path))]
    assert keys == ["bronze/.hidden", "bronze/_late.csv", "bronze/a.csv"]


def test_reading_header_does_not_scan_entire_file(spark, tmp_path):
    compressed = gzip.compress("\n".join([HEADER, *map(str, range(500_000))]).encode())
    # Truncate the file so that any read that reaches the end fails.
    land(tmp_path, "bronze/a.csv.gz", compressed[:-1000])
    lines, headers = landing.read_lines(
        spark, landing.list_files(spark, str(tmp_path)), str(tmp_path)
    )
    assert plain(headers, "file_key", "header") == [("bronze/a.csv.gz", HEADER)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lines.count()


@pytest.mark.parametrize("name", ["a b+c%20茶.csv.gz", "_a.csv.gz"])
def test_reads_compressed_files_with_long_lines(spark, tmp_path, name):
    title = '"' + 'a,""' * 100_000 + '"'
    land(
        tmp_path,
        f"bronze/{name}",
        gzip.compress(f"{HEADER}\n1,2,{title},3,2025-01-01,4".encode()),
    )
    assert plain(read_checked_lines(spark, tmp_path).accepted().drop("file_key")) == [
        (1, 2, "2025-01-01", 3, 4)
    ]


def test_write_overwrites_only_month_partitions_in_feed(spark, tmp_path):
    first_feed = quotes(
        spark,
        (1, 1, "a", 1, "2025-01-01", 1),
        (1, 1, "a", 2, "2025-02-01", 1),
        (None,) * 6,
    )
    second_feed = quotes(spark, (1, 1, "a", 3, "2025-02-09", 1))
    for feed in (first_feed, first_feed, second_feed):
        csv_files.write_monthly_quotes(feed, str(tmp_path))
    assert plain(
        csv_files.read_monthly_quotes(spark, str(tmp_path)), "ym", "price"
    ) == [
        (202501, 1),
        (202502, 3),
        (None, None),
    ]


def test_numeric_parsing_matches_reference_regexes(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("01+-.ex d", repeat=length)
    ]
    texts += [
        "0x1p3",
        "1\t",
        "1_0",
        "１",
        "1１1",
        "NaN",
        "-Infinity",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    fields = make_df(
        spark,
        build_schema(text=TEXT, field=TEXT),
        [(t, f) for t in texts for f in (t, f'"{t}"')],
    )
    for text, integer, number in fields.select(
        "text", read_integer(fields.field), read_number(fields.field)
    ).collect():
        is_integer = (
            re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        )
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", text
        )
        assert (integer, number) == (
            int(text) if is_integer else None,
            float(text) if is_number else None,
        ), text


def test_split_fields_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    lines_df = make_df(spark, build_schema(line=TEXT), [(line,) for line in lines])
    for line, fields in lines_df.select(
        "line", transform(split_fields(lines_df.line), read_text)
    ).collect():
        record, *rest = csv.reader([line, "next"])
        assert fields == ([field or None for field in record] if rest else None), line


def test_line_validation_codegen_stays_below_jit_method_size_limit(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.adaptive.enabled": False})
    land(tmp_path, "bronze/a.csv", HEADER.encode())
    lines, headers = landing.read_lines(
        spark, landing.list_files(spark, str(tmp_path)), str(tmp_path)
    )
    validate_lines(lines, headers, "uri").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7500
    )
