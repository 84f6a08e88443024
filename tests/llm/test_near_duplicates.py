from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketline.limits import BROADCAST_BYTES, ROWS_PER_TASK
from basketline.llm import tiles
from basketline.llm.batches import hash_words
from basketline.llm.components import connected_components, build_star_forest
from basketline.llm.minhash import SimilarityConfig
from basketline.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def family(seed: int, n_copies: int) -> list[str]:
    """Generate near-duplicates of one text, with many pairs on either side of the similarity threshold."""
    rng = random.Random(seed)
    original_words = generate_prose(seed, 150).split()
    mutation_rates = [rng.uniform(0, 0.04) for _ in range(n_copies)]
    return [
        " ".join(
            f"x{rng.random()}" if rng.random() < rate else word
            for word in original_words
        )
        for rate in mutation_rates
    ]


def assert_equal_to_brute_force(spark, rows):
    expected = brute_force.duplicate_groups(rows)
    actual = sorted(find_duplicate_groups(documents(spark, rows)).collect())
    assert actual == sorted(
        (i, len(brute_force.shingles(text)), expected[i], expected[i] == i)
        for i, text in rows
    )
    return expected


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAbé \n\t\x00\x1c", "abcdefgh", "x" * 60])).map(
            "".join
        ),
        max_size=6,
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert counts.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_forest_maps_nodes_to_min_id_in_component(edges):
    nodes, roots = build_star_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force.components(list(range(-20, 21)), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_across_many_partitions(spark, configure):
    configure({ROWS_PER_TASK: "250"})
    node_ids = random.Random(0).sample(range(10_000), 600)
    edges = [
        *zip(node_ids[:299], node_ids[1:300]),
        *((10**6, neighbor) for neighbor in node_ids[300:]),
    ]
    expected = brute_force.components([*node_ids, 10**6], edges)
    edges_df = spark.createDataFrame(edges, "a long, b long").selectExpr(
        "array(a, -a)", "array(b, -b)"
    )
    actual = sorted(connected_components(edges_df).collect())
    assert actual == sorted(
        ([node, -node], [root, -root])
        for node, root in expected.items()
        if node != root
    )


@pytest.mark.parametrize(
    ("shared", "banded", "surviving"),
    [(300, 1.0, 1.0), (200, 0.87, 0.0), (60, 0.016, 0.0)],
)
def test_lsh_banding_and_bayesian_filter_match_theoretical_rates(
    shared, banded, surviving
):
    config = SimilarityConfig()
    n_pairs = 1500
    n_exclusive = (400 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (n_pairs, 400), np.uint64)
    bands, sketches = config.signatures(
        [*unions[:, n_exclusive:], *unions[:, :-n_exclusive]]
    )
    assert (bands[:n_pairs] == bands[n_pairs:]).any(axis=1).mean() == pytest.approx(
        banded, abs=0.025 * (banded < 1)
    )
    candidates = config.plausible(
        sketches,
        np.full(2 * n_pairs, 400 - n_exclusive),
        np.arange(n_pairs),
        n_pairs + np.arange(n_pairs),
    )
    assert len(candidates) / n_pairs == pytest.approx(
        surviving, abs=0.002 * (surviving < 1)
    )


def test_duplicate_groups_match_brute_force(spark):
    at_threshold = [make_numbered_words("a", 0, 44), make_numbered_words("a", 0, 34)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    transitive_chain = [
        make_numbered_words("c", 10 * step, 10 * step + 100) for step in range(12)
    ]
    shared_passage = [
        generate_prose(200 + seed, 60) + make_numbered_words(" d", 0, 90)
        for seed in range(25)
    ]
    duplicates = ["Copy of  THIS", "copy OF\nthis"] * 40
    texts = [
        *at_threshold,
        *below_threshold,
        *transitive_chain,
        *shared_passage,
        *duplicates,
        "",
        None,
        *family(300, 30),
    ]
    ids = random.Random(0).sample(range(1, 1000), len(texts))
    groups = assert_equal_to_brute_force(
        spark, [*zip(ids, texts), *make_edge_case_rows()]
    )
    assert (
        groups[ids[0]] == groups[ids[1]]
        and groups[ids[2]] != groups[ids[3]]
        and groups[ids[4]] == groups[ids[15]]
    )


def test_groups_many_near_duplicates_with_small_tiles_and_no_broadcast(
    spark, configure, monkeypatch
):
    configure({BROADCAST_BYTES: "0"})
    monkeypatch.setattr(tiles, "_LOT_MEMBERS", 12)
    groups = assert_equal_to_brute_force(spark, list(enumerate(family(1, 160))))
    assert 5 < len(set(groups.values())) < 100


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    text_c = generate_prose(3, 200)
    near_duplicate = text_a + " more"
    rows = [
        (7, text_a),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (8, None),
        *[(9, None)] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "text_hash", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*rows[index], *["mine"] * 3) for index in (1, 4, 5, 6, 7)
    )
