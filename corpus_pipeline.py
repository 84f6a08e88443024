"""Build training sequences from raw documents: quality filtering, near-deduplication, PII redaction and packing.

Each stage takes a SparkSession, the previous stage's output documents and the input table directory.
All but the last preserve their input columns, regardless of column names. Texts are never truncated,
null ids sort last, and an empty input produces an empty output at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketline.llm.near_duplicates import drop_near_duplicates
from basketline.llm.packing import assign_sequences
from basketline.llm.pii import redact_pii
from basketline.llm.quality import keep_good, learn_quality_rules
from basketline.llm.queries import SEQUENCE_TOKENS, build_token_pieces
from basketline.llm.tables import read_corpus_table
from basketline.sources.scratch import stage


def filter_by_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``. Null and empty texts are too short."""
    return keep_good(
        docs_df,
        learn_quality_rules(docs_df, read_corpus_table(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row, with the smallest id, per near-duplicate group. Texts with no words are retained."""
    return drop_near_duplicates(docs_df)


def redact(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows with no PII or no text are unchanged."""
    return redact_pii(docs_df)


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence and offset. Null text yields only the EOS id."""
    return assign_sequences(build_token_pieces(docs_df), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in shared scratch storage."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs_df = stage(apply_stage(spark, docs_df, sf_dir))
    return docs_df
