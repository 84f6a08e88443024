from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm.configurations import (
    solve_pricing_knapsack,
    plan_sequences,
    solve_configuration_lp,
)
from basketline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_sequences,
)
from tests.llm.corpus import with_conflicting_columns


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    patterns = plan_sequences(histogram, capacity)
    planned_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) <= capacity and pattern.repeats > 0
        for length in pattern.lengths:
            planned_counts[length] += pattern.repeats
    assert planned_counts == Counter(histogram)
    return sum(pattern.repeats for pattern in patterns)


@given(st.dictionaries(st.integers(3, 20), st.floats(0, 10), min_size=1, max_size=4))
def test_knapsack_matches_brute_force(price_by_size):
    sizes, prices = map(np.array, zip(*sorted(price_by_size.items())))
    candidates = product(*(range(20 // size + 1) for size in sizes))
    best_value = max(
        np.dot(counts, prices) for counts in candidates if np.dot(counts, sizes) <= 20
    )
    selected_indices = list(solve_pricing_knapsack(sizes, prices, 20))
    assert sizes[selected_indices].sum() <= 20 and prices[
        selected_indices
    ].sum() == pytest.approx(best_value)


@settings(max_examples=40, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(0, 5) | st.integers(1, 10**12), max_size=12
    )
)
def test_every_piece_is_planned_exactly_once(histogram):
    assert count_planned_sequences(histogram, 40) * 40 >= sum(
        length * count for length, count in histogram.items()
    )


def test_configuration_lp_meets_demand_and_is_near_optimal():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200.0, 600, 600, 600])
    solution = solve_configuration_lp(sizes, demand, 100)
    covered_demand = sum(
        weight * np.bincount(configuration, minlength=4)
        for configuration, weight in solution.items()
    )
    assert covered_demand == pytest.approx(demand)
    assert 900 <= round(sum(solution.values())) <= 930


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    # Best-fit decreasing needs 1,100 sequences for these lengths; the optimum is 900.
    assert count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) <= 920


@pytest.mark.parametrize("copies", [1, 10**7])
def test_realistic_lengths_need_minimal_padding(copies):
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 20_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    assert count_planned_sequences(histogram, 2048) <= 1.0003 * math.ceil(
        int(lengths.sum()) * copies / 2048
    )


@pytest.mark.parametrize("seed", range(3))
def test_packs_small_corpus_within_one_sequence_of_lower_bound(seed):
    lengths = (
        np.random.default_rng(seed).lognormal(6.2, 0.9, 1000).astype(int) % 2048 + 1
    )
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 2048)
        <= math.ceil(lengths.sum() / 2048) + 1
    )


def test_rejects_length_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_sequences({11: 1}, 10)


def test_packing_preserves_documents_and_splits_only_at_capacity(spark):
    rng = np.random.default_rng(1)
    lengths = [1, 31, 32, 33, 64, 3000, *rng.integers(1, 70, 100), *[9] * 150]
    rows = [
        (doc_id, rng.integers(0, 60_000, length).astype("<u2").tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    rows += [rows[3], (None, rows[1][1]), (-1, None), (-2, b"")]
    pieces_df = split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"), 32, id_bytes=2
    )
    assigned_df = assign_sequences(
        with_conflicting_columns(pieces_df, "offset", "rank", "row", "lot"), 32
    )
    assert assigned_df.select("rank", "row", "lot").distinct().collect() == [
        ("mine",) * 3
    ]

    sequences = assemble_sequences(assigned_df).collect()
    actual_pieces = Counter()
    for sequence in sequences:
        assert (
            len(sequence.ids)
            == 2 * sum(piece.length for piece in sequence.pieces)
            <= 64
        )
        for piece in sequence.pieces:
            ids = bytes(
                sequence.ids[2 * piece.offset : 2 * (piece.offset + piece.length)]
            )
            actual_pieces[piece.doc_id, piece.piece, ids] += 1
    assert actual_pieces == Counter(
        (doc_id, start // 64, ids[start : start + 64])
        for doc_id, ids in rows
        for start in range(0, len(ids or b""), 64)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
