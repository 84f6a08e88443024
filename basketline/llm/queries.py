"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``pages`` Parquet tables.

Each query runs one operator on a full table and returns one row per input, with checksums in place of large outputs.
Files are written to scratch space, never to the input directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from basketline.llm import bpe
from basketline.llm.capture_index import build_capture_histories
from basketline.llm.expressions import text_or_empty
from basketline.llm.language_model import fit_suffix_tree, score_documents
from basketline.llm.near_duplicates import find_duplicate_groups
from basketline.llm.packing import split_into_pieces, assign_sequences
from basketline.llm.pii import CORE_RECOGNIZERS, find_pii
from basketline.llm.quality import (
    VERDICT_COLUMNS,
    evaluate_quality,
    learn_quality_rules,
)
from basketline.llm.sharding import assign_shards
from basketline.llm.tables import read_corpus_table, resolve_tokenizer_path
from basketline.llm.token_store import read_documents, write_tokens
from basketline.llm.tokenizing import narrowest_id_bytes, token_ids
from basketline.llm.warc import read_archives, write_archives
from basketline.sources.scratch import ScratchFolder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
SHARDS = 16

_FOLDS = 7
_HELD_OUT_FOLD = 2


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )
    model = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores_df = score_documents(docs, model)
    return scores_df.withColumn("held_out", is_held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a byte-plane token store, read it back, and return each document's offset, token count and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    store_path = ScratchFolder(spark).path
    id_bytes = narrowest_id_bytes(tokenizer_path)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(
        docs.select(
            "doc_id", token_ids("text", tokenizer_path, id_bytes, END_ID).alias("ids")
        ),
        store_path,
        id_bytes,
    )
    return read_documents(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Encode each document with the word tokenizer, append ``END_ID``, and split into pieces that fit a sequence."""
    encoded_df = docs.select(
        "doc_id",
        token_ids("text", resolve_tokenizer_path(WORD_TOKENIZER), end_id=END_ID).alias(
            "ids"
        ),
    )
    return split_into_pieces(encoded_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return assign_sequences(
        build_token_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, resolve_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding a shard may move any document."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each record with its position in the merged capture index."""
    archive_dir = ScratchFolder(spark).path
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    index_df = build_capture_histories(read_archives(spark, archive_dir))
    return index_df.select(
        *record_columns, "url_key", "position", "capture_no", "n_captures"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).select("doc_id", *VERDICT_COLUMNS)
