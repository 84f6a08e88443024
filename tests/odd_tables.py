"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketline.schemas import INPUT_SCHEMAS
from tests.rows import make_archive_rows, make_arrow_table

NAN, INF = float("nan"), float("inf")
HEADER = "product_id,category_id,name,price,change_date,sales"

_SKUS = range(1, 13)
_CATEGORIES = (1101010001, 1101010002, 7, 8, 99)
_DAYS = [
    *(
        f"{year}-{month_day}"
        for year in (2023, 2024, 2025)
        for month_day in ("01-30", "01-31", "02-28", "03-01", "03-31")
    ),
    *(
        "2024-02-29",
        "2024-03-10",
        "2024-03-29",
        "2024-04-30",
        "2025-03-05",
        "2025-03-10",
    ),
    *(
        "2026-09-01",
        "2027-09-01",
        "2027-09-08",
        "2027-09-09",
        "2027-02-28",
        "2028-02-29",
    ),
]

EDGE_CASE_FILES = {
    "bronze/odd/a b+c%20[茶].csv": [
        "\N{BYTE ORDER MARK}" + HEADER,
        "1,1101010001,plain,2.5,2024-02-29,3",
        '+1,1101010001,"a, ""b""",10.,20240229T10,"4"',
        '1,1101010001,"never closed,2.5,2024-02-29,3',
        '1,1101010001,5" nails,.5e1,2025-02-28 23:30:00-08:00,1',
        "",
        HEADER,
        " ",
        ",,,,,",
        '"","","","","",""',
        "1,1101010001,short,2.5",
        "1,1101010001,long,2.5,2024-02-29,3,",
        " 1,1101010001,padded id,2.5,2024-02-29,3",
        "9223372036854775808,1101010001,id too large,2.5,2024-02-29,3",
        "1,1101010001,no such day,2.5,2023-02-29,3",
        "1,1101010001,fraction,2.5,2024-02-29,3.0",
        "1,1101010001,negative,2.5,2024-02-29,-3",
        *(
            f"1,1101010001,price,{price},2024-02-29,3"
            for price in ("NaN", "Infinity", "5d", "1e14", "0", "")
        ),
    ],
    "bronze/odd/reordered.csv": [
        'sales,"price",note,change_date,category_id,product_id',
        "7,40,,2024-02-29,1101010001,1",
        "7,40,,2024-02-29,1101010001,1",
    ],
    "bronze/odd/_no_sales.csv": [
        "product_id,category_id,price,change_date",
        "1,1101010001,2.5,2024-02-29",
        "1",
    ],
    f"bronze/{'deep/' * 60}down.csv": [HEADER, "1,1101010001,unsold,2.5,2024-02-29,"],
    "bronze/odd/header_only.csv": [HEADER],
    "bronze/odd/blank_header.csv": ["", HEADER, "lone"],
    "bronze/odd/broken_header.csv": [
        '"' + HEADER,
        "1,1101010001,plain,2.5,2024-02-29,3",
    ],
    **{
        f"bronze/{name}": [HEADER, "1,1101010001,no price,,2024-02-29,3"]
        for name in (
            ".hidden",
            "_SUCCESS",
            "_dir/12:30.txt",
            "monthly_quotes/a.csv",
            "../up.csv",
            "é" * 200,
        )
    },
    "output/notes.txt": ["left by an earlier run"],
    "Bronze/odd/elsewhere.csv": [HEADER, "1,1101010001,plain,999,2024-02-29,3"],
}


def _facts(choice):
    prices = (0, 0.0001, 1, 2.5, 4, 4.0001, 10, 10, 16, 40, 160.5)
    random_rows = [
        (
            choice(_DAYS),
            choice(_SKUS),
            choice(_CATEGORIES),
            choice(prices),
            choice((0, 1, 3, 50)),
        )
        for _ in range(1500)
    ]
    hot_key_days = ("2024-02-28", "2024-02-29", "2025-02-28")
    hot_key_rows = [
        (choice(hot_key_days), 1, 1101010001, choice(range(200)) / 4, choice(range(9)))
        for _ in range(300)
    ]
    zero_sales_rows = [
        (f"{year}-10-01", 1, 1101010001, year - 2020, 0) for year in (2026, 2027)
    ]
    unmatched_rows = [
        ("2029-05-05", 77, 7, 3, 1),
        ("0001-01-01", 78, 55, 3, 1),
        ("9999-12-31", 79, 55, 3, 1),
    ]
    extreme_price_rows = [
        ("2030-01-01", 80, 55, 0.0001, 1),
        ("2031-01-01", 80, 55, 9 * 10**13, 1),
    ]
    return (
        random_rows
        + hot_key_rows
        + zero_sales_rows
        + unmatched_rows
        + extreme_price_rows
    )


def _generate_quotes(choice):
    names = (
        None,
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#茶🎁",
        "x" * 5000,
    )
    prices = (
        None,
        NAN,
        INF,
        -1.0,
        0.0,
        1e14,
        1e-6,
        *(1.0, 2.0, 4.0, 8.0, 32.0, 19.99) * 4,
    )
    invalid_dates = (
        None,
        "",
        "2023-02-29",
        "0000-00-00",
        "2024-3-1",
        " 2024-03-01",
        "01/03/2024",
        "２０２４-03-01",
    )
    boundary_cases = {
        "0001-01-01": 1.0,
        "9999-12-31": 1.0,
        "2030-01-01": 0.0001,
        "2031-01-01": 9e13,
    }
    rows = [
        (80, 55, "extreme", price, day, 1, "2025-01-01")
        for day, price in boundary_cases.items()
    ]
    for _ in range(3000):
        day = choice(_DAYS)
        change_date = choice(
            (
                day,
                day,
                day,
                day.replace("-", ""),
                f"{day}T23:59:59-11:00",
                choice(invalid_dates),
            )
        )
        delay = dt.timedelta(
            hours=choice((-30, 0, 2, 47.99, 48, 72, 144.01, 24 * 367, 24 * 400))
        )
        ids = choice((*_SKUS, None)), choice((*_CATEGORIES, None))
        sales = choice((None, -2, 0, 1, 1, 5, 5, 30))
        landed_at = dt.datetime.fromisoformat(day) + delay
        rows += [
            (*ids, choice(names), choice(prices), change_date, sales, landed_at)
        ] * choice((1, 1, 3))
    return rows


def _generate_results(choice):
    series_keys = [
        ("overall", "ALL"),
        ("overall", ""),
        ("category", "007"),
        ("Category", "7"),
        ("sku", ' a,"b" '),
    ]
    yoy_changes = (0, 0, 50, 100, 100.0001, -50, 0.0001)
    return [
        (
            choice(_DAYS),
            *choice(series_keys),
            choice(("fisher_yoy", "jevons")),
            100 + int(yoy_pct),
            yoy_pct,
            0,
        )
        for yoy_pct in (choice(yoy_changes) for _ in range(400))
    ]


def _generate_corrections(choice):
    operations = ("upsert", "upsert", "delete", "delete", "UPSERT", " delete", None)
    rows = [
        (
            choice(_DAYS),
            choice(_SKUS[:3]),
            choice(_CATEGORIES),
            choice((None, -1, 0, 3, 9.5)),
            choice((None, -1, 0, 6)),
            i,
            choice(("2025-01-01 00:00", "2025-03-09 02:30")),
            choice(operations),
        )
        for i in range(600)
    ]
    return (
        rows
        + rows[::7]
        + [("2029-05-05", 77, 7, None, None, 600, "2025-01-01 00:00", "delete")]
    )


def _generate_catalog(choice):
    predecessors = {1: 2, 2: 3, 3: 1, 4: 3, 5: 5, 6: 404, 7: 404, 8: 9, 9: 10, 11: 10}
    brands = (None, "", " ", "Émile", "ÉMILE ", "acme")
    return [
        (
            product_id,
            choice((*_CATEGORIES, 1101010003, None)),
            choice((None, "", "123", "Rice 茶", " RICE 茶 ")),
            choice(brands),
            choice((None, 0, 100, 250)),
            choice((None, NAN, 0.0, 5.0, 12.0, 99.5)),
            choice((None, 0, 4)),
            predecessors.get(product_id),
        )
        for product_id in range(1, 60)
        if product_id != 12
    ]


def _generate_edge_case_rows():
    choice = random.Random(1).choice
    return {
        "stored_facts": _facts(choice),
        "price_quotes": _generate_quotes(choice),
        "stored_results": _generate_results(choice),
        "fact_corrections": _generate_corrections(choice),
        "product_catalog": _generate_catalog(choice),
        "landed_lines": make_archive_rows(EDGE_CASE_FILES),
        "stored_products": [
            (
                choice(_SKUS[:9]),
                choice(("", " a ")),
                choice(_CATEGORIES),
                choice(("Tea", "tea")),
                -i,
                "2024-01-01 00:00",
            )
            for i in range(30)
        ],
        "category_tree": [
            (7, 8, "in a loop", True, NAN),
            (8, 9, "in a loop", False, 2.0),
            (9, 7, "in a loop", False, -1.0),
            (55, 404, "orphan", True, INF),
            (56, 56, "its own parent", False, 0.0),
        ],
        "shop_quotes": [
            (
                -i,
                choice((1, 2, None)),
                choice((1, 2, None)),
                7,
                choice(_DAYS),
                choice((None, NAN, 0.0, 3.0, 9e13)),
                -1,
            )
            for i in range(1, 200)
        ]
        * 2,
        "quote_reviews": [
            (-i, choice((None, "unsure", "regular"))) for i in range(150, 250)
        ],
        "category_rates": [
            (7, "2024-02-29", 0.5),
            (8, "2024-02-29", -1.0),
            (8, "2024-03-01", NAN),
        ],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    for name, rows in _generate_edge_case_rows().items():
        edge_case_table = make_arrow_table(INPUT_SCHEMAS[name], rows)
        source_table = pq.read_table(
            source_dir / f"{name}.parquet", columns=edge_case_table.column_names
        ).cast(edge_case_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
