"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO  three\nfour",
    "a a a a a a a a a a a a",
    "same line\nsame line\n\n \n\nsame line\r\nother",
    "Éclair ÉCLAIR éclair İstanbul ΟΔΟΣ straße e\u0301 日本語のテキスト 🙂🙃 \U0001d4b3",
    "no\xa0break \u2003 wide \u2028 line \x85 next \x1c unit \x00 nul \ufeff mark",
    "it's they'LL we'd 'd ''s 1,234.50 a.b,c!? <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "trailing spaces   \n\n  leading  é  x \u3000y ",
    "x" * 3000 + " " + "ab" * 2000 + " " + "7" * 500,
]


def generate_prose(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            random.Random(word_id).choices(string.ascii_lowercase, k=2 + word_id % 7)
        )

    return (
        " ".join(
            generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
            for _ in range(n_words)
        )
        + "."
    )


def make_edge_case_rows() -> Rows:
    """Return edge-case texts, typical texts and one very long text, with sparse IDs that include non-positive values."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 20 + 15 * seed) for seed in range(20)),
        generate_prose(99, 30_000),
    ]
    return [(1000 * index - 3000, text) for index, text in enumerate(texts)]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in column_names])


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))
