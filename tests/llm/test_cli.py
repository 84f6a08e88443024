"""End-to-end tests of each CLI command, from Parquet input to output files. Texts and addresses are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from basketline.llm import cli
from basketline.llm.queries import BYTE_TOKENIZER
from basketline.llm.tables import resolve_tokenizer_path
from basketline.llm.token_store import read_documents
from tests.llm.corpus import generate_prose

TEXTS = [
    generate_prose(1, 300),
    generate_prose(1, 300) + " more",
    generate_prose(2, 200),
    "write to someone@example.com",
    None,
]


@pytest.fixture(scope="module")
def table(tmp_path_factory) -> str:
    """Write one Parquet table that serves as the documents, labels and pages input, and return its path."""
    path = tmp_path_factory.mktemp("input") / "table.parquet"
    ids = range(len(TEXTS))
    urls = [f"https://example.com/{page_id % 2}" for page_id in ids]
    columns = {
        "doc_id": ids,
        "text": TEXTS,
        "quality": [1] * len(ids),
        "page_id": ids,
        "url": urls,
        "html": TEXTS,
    }
    pq.write_table(pa.table(columns), path)
    return str(path)


@pytest.fixture
def run(spark, table, tmp_path):
    def run_command(command: str, *options: str):
        cli.main([command, table, str(tmp_path / command), *options])
        return tmp_path / command

    return run_command


def column(path, name: str, sort_key: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_cleaning_commands(run, table):
    assert column(run("filter", "--labels", table), "doc_id") == [0, 1, 2]
    assert column(run("dedup"), "doc_id") == [0, 2, 3, 4]
    assert column(run("redact"), "text") == [*TEXTS[:3], "write to [EMAIL]", None]


def test_fingerprint_and_score_commands(run, table):
    fingerprint_dir = run("fingerprint", "--radius", "4")
    near_duplicate_fingerprints = set(
        column(fingerprint_dir / "fingerprints", "fingerprint")[:2]
    )
    assert (
        column(fingerprint_dir / "near", "other", "other")
        == sorted(near_duplicate_fingerprints)[1:]
    )
    scores_dir = run("score", "--train", table)
    assert column(scores_dir, "n_known") == column(scores_dir, "n_tokens")


def test_token_commands(spark, run):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    ids = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            [text or "" for text in TEXTS]
        )
    ]
    ids_with_eos = [token_id for document in ids for token_id in (*document, 7)]
    assert column(run("encode", "--tokenizer", path), "ids") == ids

    store_dir = run("store", "--tokenizer", path, "--end-id", "7", "--plane-bits", "1")
    stream = b"".join(
        row.ids for row in sorted(read_documents(spark, str(store_dir)).collect())
    )
    assert np.frombuffer(stream, "<u4").tolist() == ids_with_eos

    sequences = column(
        run("pack", "--tokenizer", path, "--end-id", "7", "--length", "64"),
        "ids",
        "sequence_id",
    )
    assert max(map(len, sequences)) == 4 * 64
    assert sorted(np.frombuffer(b"".join(sequences), "<u4")) == sorted(ids_with_eos)


def test_shard_and_archive_commands(run):
    shards_dir = run("shard", "--shards", "2")
    assert column(shards_dir, "text") == TEXTS and set(column(shards_dir, "shard")) == {
        0,
        1,
    }
    assert column(run("archive") / "index", "capture_no", "position") == [0, 1, 2, 0, 1]


def test_rejects_existing_output_directory(spark, table, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["redact", table, str(tmp_path)])
