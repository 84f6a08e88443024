"""Tests for the built-in queries and the corpus pipeline, run against sample and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketline.llm import queries
from basketline.llm.tables import resolve_tokenizer_path
from tests.llm import brute_force

QUERIES = [
    queries.suffix_tree_scores,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.bpe_round_trip,
    queries.personal_data,
    queries.balanced_shards,
    queries.archived_captures,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def no_corpus_dir(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: dict[int, str]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, no_corpus_dir, query):
    assert query(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.balanced_shards, queries.quality_verdicts]
)
def test_native_queries_use_no_python_udfs(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_root
):
    scores = queries.suffix_tree_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_stored_tokens(spark, sample_dir, texts):
    ids_with_eos = [
        [*ids, 0]
        for ids in encode_with_reference_tokenizer(
            queries.BYTE_TOKENIZER, texts
        ).values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(crc32, ids_with_eos),
    )
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == list(expected)


def test_packed_pieces(spark, sample_dir, texts):
    ids_with_eos = {
        doc_id: [*ids, 0]
        for doc_id, ids in encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, texts
        ).items()
    }
    pieces = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in ids_with_eos.items()
        for start in range(0, len(ids), 2048)
    ]
    actual = sorted(queries.packed_pieces(spark, sample_dir).collect())
    assert [row[:5] for row in actual] == [
        (doc_id, start // 2048, start, len(ids), crc32(ids))
        for doc_id, start, ids in pieces
    ]
    assert (
        len({row.sequence_id for row in actual})
        <= sum(row.length for row in actual) // 2048 + 2
    )


def test_bpe_round_trip(spark, sample_dir, texts):
    decode = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER)).decode
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, texts
        ).items()
    ]


def test_personal_data(spark, sample_dir, texts):
    for row in queries.personal_data(spark, sample_dir).collect():
        spans = brute_force.core_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(row.spans.split(","))


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, texts, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for stage_name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        apply_stage(spark, docs_df, sample_dir).write.parquet(
            str(tmp_path / stage_name)
        )
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )

    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        n_words, *_, n_repeat_words = brute_force.compute_text_counts(
            texts[label["doc_id"]]
        )
        assert (label["doc_id"] in filtered) == (
            label["quality"] == 1 and n_words >= max(50, 2 * n_repeat_words)
        )
    assert (
        set(deduplicated)
        == set(brute_force.duplicate_groups(list(filtered.items())).values())
        < set(filtered)
    )
    assert set(redacted) == set(deduplicated)
    assert any(map(brute_force.core_spans, deduplicated.values()))
    assert not any(map(brute_force.core_spans, redacted.values()))
    packed_ids = {doc_id: [] for doc_id in redacted}
    for piece in sorted(stage_outputs[3]):
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*ids, 0]
        for doc_id, ids in encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, redacted
        ).items()
    }
