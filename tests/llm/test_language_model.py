from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketline.llm import language_model
from basketline.llm.batches import factorize_hashes, argsort_hashes
from basketline.llm.language_model import fit_suffix_tree, score_documents
from basketline.llm.planes import PlaneCodec
from basketline.llm.sieve import BloomFilter
from basketline.llm.suffix_tree import END, ContextTree, Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def generate_phrases(seed: int) -> str:
    """Generate independently sampled phrases, where the word after "light is" depends on the word three positions back."""
    rng = random.Random(seed)
    fillers = [f"w{i}" for i in range(12)]
    return " ".join(
        rng.choice(["red light is stop", "green light is go", *fillers])
        for _ in range(150)
    )


@pytest.fixture(scope="module")
def training_rows():
    return [
        *make_edge_case_rows(),
        *((10**6 + seed, generate_phrases(seed)) for seed in range(40)),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_suffix_tree(
        with_conflicting_columns(documents(spark, training_rows), "shard", "count")
    )


def test_scores_match_brute_force(spark, training_rows, model):
    rows = [
        *training_rows,
        (-1, generate_phrases(500)),
        (-2, "never seen words red light is go"),
        (None, "red light"),
    ]
    reference = brute_force.SuffixTree(text for _, text in training_rows)
    docs_df = with_conflicting_columns(documents(spark, rows, 5), "score")
    scores = {row.doc_id: row[1:] for row in score_documents(docs_df, model).collect()}
    assert model.train_tokens == reference.total[()]
    assert len(np.unique(model.states)) == len(reference.retained) + 1
    assert scores == {
        doc_id: pytest.approx(reference.scores(text), rel=1e-10)
        for doc_id, text in rows
    }


def test_retains_rare_context_regardless_of_corpus_size(spark):
    texts = (
        ["a " * 10_000] * 220
        + ["a rare pair " + "a " * 10_000] * 20
        + ["rarer couple"] * 19
    )
    reference = brute_force.SuffixTree(texts, max_depth=1)
    assert ("rare",) in reference.retained and ("rarer",) not in reference.retained
    rows = [(1, "rare pair"), (2, "rarer couple")]
    scores_df = score_documents(
        documents(spark, rows),
        fit_suffix_tree(documents(spark, enumerate(texts)), max_depth=1),
    )
    assert [row[1:] for row in sorted(scores_df.collect())] == [
        pytest.approx(reference.scores(text)) for _, text in rows
    ]


@pytest.mark.parametrize(
    "share, crowded_sieve", [(0.01, False), (0.01, True), (3, False)]
)
def test_scores_are_independent_of_context_partitioning(
    spark, training_rows, monkeypatch, share, crowded_sieve
):
    monkeypatch.setattr(language_model, "_TRUNK_SHARE", share)
    if crowded_sieve:
        monkeypatch.setattr(
            language_model,
            "build_sieve",
            lambda *_: BloomFilter(np.full(1, 255, np.uint8)),
        )
    rows = [
        *training_rows,
        (-1, generate_phrases(500)),
        (-2, "never seen words red light is go"),
        (None, "red light"),
    ]
    reference = brute_force.SuffixTree(text for _, text in training_rows)
    model = fit_suffix_tree(documents(spark, training_rows))
    scores = {
        row.doc_id: row[1:]
        for row in score_documents(documents(spark, rows), model).collect()
    }
    assert len(np.unique(model.states)) < len(reference.retained)
    assert scores == {
        doc_id: pytest.approx(reference.scores(text), rel=1e-10)
        for doc_id, text in rows
    }


def test_branches_store_backoff_probabilities_from_trunk(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TRUNK_SHARE", 3)
    model = fit_suffix_tree(documents(spark, [(1, "a b " * 30)]), max_depth=1)
    probabilities = np.concatenate(
        [
            PlaneCodec().unpack(row.packet)[-1].view(float)
            for row in model.branches.collect()
        ]
    )
    assert sorted(probabilities) == pytest.approx([2 / 65, 31 / 65, 31 / 65])


def test_branches_with_same_anchor_share_probabilities(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TRUNK_SHARE", 3)
    text = "".join(f"w{i} a " for i in range(500)) * 20
    model = fit_suffix_tree(documents(spark, [(1, text)]), max_depth=1)
    probabilities = np.concatenate(
        [
            PlaneCodec().unpack(row.packet)[-1].view(float)
            for row in model.branches.collect()
        ]
    )
    assert 0 < np.isclose(probabilities, 10_001 / 20_504).sum() <= model.shards


def test_paths_serialize_to_about_two_bytes_per_word():
    rng = np.random.default_rng(0)
    root = np.zeros(1, np.uint32)
    word_hashes = rng.integers(2, 2**64, 20_000, np.uint64)
    tokens = rng.choice(word_hashes, 100_000)
    tokens[49::50] = END
    trunk = ContextTree(root.astype(np.uint64), root, root.astype(np.int64))
    nodes = np.zeros(len(tokens), np.uint32)
    bloom_filter = BloomFilter(np.full(1, 255, np.uint8))
    vocabulary = Vocabulary.ranked(word_hashes[100:], np.arange(100, len(word_hashes)))
    packets = language_model._pack_paths(
        tokens, nodes, trunk, bloom_filter, vocabulary, 4, 32
    )["packet"].to_pylist()
    assert sum(map(len, packets)) < 2.5 * 5 * len(tokens)
    columns = [
        language_model._unpack_paths(PlaneCodec().unpack(packet), trunk, vocabulary, 4)
        for packet in packets
    ]
    expected = [tokens, nodes, *trunk.paths_beyond(tokens, nodes, 4, None)]
    assert sorted(zip(*map(np.concatenate, zip(*columns)))) == sorted(zip(*expected))


def test_scores_are_independent_of_word_encoding_and_pass_count(
    spark, training_rows, monkeypatch
):
    for name, value in {
        "_TRUNK_SHARE": 0.01,
        "_FEWEST_SHARDS": 4,
        "_CODED_TOKENS": 4,
        "_SHARDS_PER_PASS": 2,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    rows = [
        *training_rows,
        (-1, generate_phrases(500)),
        (-2, "never seen words red light is go"),
        (None, "red light"),
    ]
    reference = brute_force.SuffixTree(text for _, text in training_rows)
    scores_df = score_documents(
        documents(spark, rows), fit_suffix_tree(documents(spark, training_rows))
    )
    scores = {row.doc_id: row[1:] for row in scores_df.collect()}
    assert len(
        {file.rpartition("/")[0] for file in scores_df.inputFiles()}
    ) == 2 and scores_df.count() == len(rows)
    assert scores == {
        doc_id: pytest.approx(reference.scores(text), rel=1e-10)
        for doc_id, text in rows
    }


def test_packet_column_has_no_parquet_compression_or_statistics(model):
    footers = [
        pq.read_metadata(uri)
        for df in (model.counts, model.branches)
        for uri in df.inputFiles()
    ]
    packet_columns = [
        footer.row_group(0).column(2) for footer in footers if footer.num_rows
    ]
    assert {(column.compression, column.is_stats_set) for column in packet_columns} == {
        ("UNCOMPRESSED", False)
    }


def test_codec_omits_unused_high_bytes():
    codec = PlaneCodec()
    arrays = [np.arange(200), np.array([-1, 300]), np.empty(0, np.uint32)]
    assert len(codec.pack(arrays[0])) == len(codec.pack(arrays[0].astype(np.uint8)))
    for decoded, original in zip(
        codec.unpack(codec.pack(*arrays)), arrays, strict=True
    ):
        assert (
            decoded.itemsize == original.itemsize
            and decoded.tobytes() == original.tobytes()
        )


@pytest.mark.parametrize(
    "values", [[], [7], [3, 2, 1, 2**64 - 1, 2**63, 0, 2, 2**64 - 2]]
)
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    unique_hashes, inverse_indices = factorize_hashes(hashes)
    assert hashes[argsort_hashes(hashes)].tolist() == sorted(values)
    assert (
        unique_hashes.tolist() == sorted(set(values))
        and unique_hashes[inverse_indices].tolist() == values
    )


def test_long_context_predicts_held_out_text(spark, model):
    rows = [
        (1, "w1 red light is stop"),
        (2, "w1 red light is go"),
        (3, generate_phrases(777)),
    ]
    correct, incorrect, held_out = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert correct.base_score == pytest.approx(incorrect.base_score, abs=0.1)
    assert correct.score > incorrect.score + 2
    assert held_out.score > held_out.base_score + 0.5 * held_out.n_tokens


def test_prunes_uninformative_contexts():
    tree = brute_force.SuffixTree(generate_phrases(seed) for seed in range(40))
    assert ("red", "light", "is") in tree.retained
    assert not {("w1", "w2"), ("w3", "red", "light", "is")} & tree.retained


def test_sums_scores_for_duplicate_doc_ids(spark, model):
    docs_df = documents(spark, [(doc_id, "red light") for doc_id in (1, 2, 2)])
    single, duplicated = sorted(score_documents(docs_df, model).collect())
    assert duplicated[1:] == pytest.approx([2 * metric for metric in single[1:]])


def test_handles_skewed_word_distribution(spark):
    rows = [(doc_id, f"the the the the rare{doc_id} the the") for doc_id in range(300)]
    docs_df = documents(spark, rows, 6)
    expected = brute_force.SuffixTree(text for _, text in rows).scores(rows[0][1])
    scores = score_documents(docs_df, fit_suffix_tree(docs_df)).collect()
    assert [row[1:] for row in scores] == [pytest.approx(expected)] * 300


def test_handles_empty_training_corpus(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, math.log10(1), math.log10(1))
    ]
