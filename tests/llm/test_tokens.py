from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketline.llm import bpe, tokenizing
from basketline.llm.tokenizing import LibraryEncoder, PieceEncoder, token_ids
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = [*"ab Z1.,'<|>!\n\t\r é\u0301\xa0\u2003\x85\x1c日Σİ🙂"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), max_size=4
)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    return Path(tokenizer_path).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[LibraryEncoder, bpe.FragmentEncoder])
def piece_encoder(request, definition):
    return PieceEncoder(definition, 2, request.param(definition))


def encode_with_reference_tokenizer(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, texts):
    blocks = encoder.encode_blocks(pa.array(texts, pa.string()))
    return [
        np.frombuffer(ids, "<u2").tolist()
        for block in blocks
        for ids in block.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_reference_tokenizer(piece_encoder, library, texts):
    assert encode_in_chunks(piece_encoder, texts) == [
        encode_with_reference_tokenizer(library, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(definition, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    encoder = PieceEncoder(definition, 2, LibraryEncoder(definition))
    for text in (generate_prose(seed, 300) for seed in range(4)):
        assert encode_in_chunks(encoder, [text]) == [
            encode_with_reference_tokenizer(library, text)
        ]


def test_unrecognised_tokenizer_falls_back_to_unsplit_text(definition):
    pre_tokenizer_config = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
        "use_regex": False,
    }
    modified_definition = json.dumps(
        json.loads(definition) | {"pre_tokenizer": pre_tokenizer_config}
    )
    text = "words, and more\nwords."
    encoder = PieceEncoder(modified_definition, 2, LibraryEncoder(modified_definition))
    assert encode_in_chunks(encoder, [text]) == [
        encode_with_reference_tokenizer(Tokenizer.from_str(modified_definition), text)
    ]


def test_tokens_do_not_span_fragment_boundaries(definition, library):
    encoder = bpe.FragmentEncoder(definition)
    rng = random.Random(0)
    split_count = 0
    for _ in range(200):
        (word, _), *_ = library.pre_tokenizer.pre_tokenize_str(
            "".join(rng.choices("qzxjaeßéжツ", k=12))
        )
        boundaries = np.cumsum(
            [len(fragment.encode()) for fragment in encoder.fragments(word)]
        )
        assert set(boundaries) <= {
            token.offsets[1] for token in library.model.tokenize(word)
        }
        split_count += len(boundaries) - 1
    assert split_count > 200


def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer_path, library):
    rows = [*make_edge_case_rows(), (5, "twice"), (5, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "decoded", "a.b")
    for result_df in (
        bpe.round_trip(docs_df, tokenizer_path),
        bpe.decode(bpe.encode(docs_df, tokenizer_path), tokenizer_path),
    ):
        actual = result_df.collect()
        assert len(actual) == len(rows)
        for row in actual:
            assert row.ids == encode_with_reference_tokenizer(library, row.text)
            assert (row.decoded, row["a.b"]) == (
                library.decode(row.ids, skip_special_tokens=False),
                "mine",
            )


def test_decode_handles_arbitrary_and_invalid_ids(spark, tokenizer_path, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(52_000 if length % 2 else 400) for _ in range(length)]
        for length in range(40)
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -5, 72]]], "ids array<int>"
    )
    for row in bpe.decode(encoded_df, tokenizer_path).collect():
        valid_ids = [
            token_id
            for token_id in row.ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == library.decode(valid_ids, skip_special_tokens=False)


def test_token_ids_appends_end_id(spark, tokenizer_path, library):
    docs_df = documents(spark, make_edge_case_rows())
    for row in docs_df.withColumn(
        "ids", token_ids("text", tokenizer_path, 4, end_id=7)
    ).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            *encode_with_reference_tokenizer(library, row.text),
            7,
        ]


def test_rejects_model_with_dropout(definition):
    config = json.loads(definition)
    with pytest.raises(ValueError, match="dropout"):
        bpe.FragmentEncoder(
            json.dumps(config | {"model": config["model"] | {"dropout": 0.1}})
        )
