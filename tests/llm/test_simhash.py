from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from basketline.llm import simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)

SPARK_HASH_SEED = 42


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    term_counts = Counter(
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        for word in words((text or "").lower())
    )
    bit_weights = [
        sum(
            min(n, 3) * (1 if term >> bit & 1 else -1)
            for term, n in term_counts.items()
        )
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        (5, "twice over"),
        (5, "twice over"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    assert dict(simhash.fingerprints(docs_df).collect()) == {
        doc_id: compute_reference_simhash(text) for doc_id, text in rows
    }


def test_hamming_distance_increases_with_edit_size(spark):
    text = generate_prose(1, 2000)
    other_text = generate_prose(2, 2000)
    rows = enumerate(
        [
            text,
            text + " one more",
            text[: len(text) // 2] + other_text[: len(other_text) // 2],
            other_text,
        ]
    )
    original, *variants = (
        row.fingerprint
        for row in sorted(simhash.fingerprints(documents(spark, rows)).collect())
    )
    small_edit_distance, large_edit_distance, unrelated_distance = (
        distance(original, fingerprint) for fingerprint in variants
    )
    assert small_edit_distance <= 3 < large_edit_distance < unrelated_distance


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_near_pairs_and_neighbour_counts_match_brute_force(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr(simhash, "_TILE", 16)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    ]
    unsigned_values = [
        rng.choice([centres[2], rng.choice(centres)]) ^ mask for mask in flip_masks
    ]
    values = list(map(signed, unsigned_values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    fingerprints_df = with_conflicting_columns(fingerprints_df, "n_near", "members")

    expected_pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if distance(a, b) <= radius
    ]
    assert (
        sorted(simhash.find_near_pairs(fingerprints_df, radius, blocks).collect())
        == expected_pairs
    )
    expected_counts = [
        (None, "mine", 0),
        *(
            (a, "mine", sum(distance(a, b) <= radius for b in values) - 1)
            for a in values
        ),
    ]
    assert Counter(
        map(tuple, simhash.count_neighbours(fingerprints_df, radius, blocks).collect())
    ) == Counter(expected_counts)


def test_rejects_too_few_blocks_for_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.find_near_pairs(spark.range(1).toDF("fingerprint"), radius=4, blocks=4)
