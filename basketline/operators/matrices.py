"""NumPy routines that ``two_way`` runs on the executors.

Each solver takes one group's summed cross products as rows (a, b, shared, ...) and returns one row per slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

_ENTITIES_PER_BLOCK = 2048


def block_products(
    batches: Iterable[pa.RecordBatch], products: Mapping[str, tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    """Compute cross products of the entity-by-slot matrices, one block of entities at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ENTITIES_PER_BLOCK):
            block = batch.slice(start, _ENTITIES_PER_BLOCK)
            cells = pa.RecordBatch.from_struct_array(
                block["cells"].flatten()
            ).to_pandas()
            cells["entity"] = np.repeat(
                np.arange(block.num_rows), block["cells"].value_lengths()
            )
            for group_id, group_cells in cells.groupby(
                block["group"].to_numpy()[cells["entity"]]
            ):
                yield _compute_group_cross_products(group_id, group_cells, products)


def _compute_group_cross_products(
    group_id: int, cells: pd.DataFrame, products: Mapping[str, tuple[str, str]]
) -> pa.RecordBatch:
    entities, row_indices = np.unique(cells["entity"], return_inverse=True)
    slots, column_indices = np.unique(cells["slot"], return_inverse=True)

    def to_dense(values: pd.Series | float) -> np.ndarray:
        matrix = np.zeros((len(entities), len(slots)))
        matrix[row_indices, column_indices] = values
        return matrix

    shared_counts = to_dense(1.0).T @ to_dense(1.0)
    a, b = np.nonzero(shared_counts)
    totals = {
        name: (to_dense(cells[left]).T @ to_dense(cells[right]))[a, b]
        for name, (left, right) in products.items()
    }
    keys = {"group": np.full(len(a), group_id), "a": slots[a], "b": slots[b]}
    return pa.record_batch(
        {**keys, "shared": shared_counts[a, b].astype("int64"), **totals}
    )


def geks_levels(products: pd.DataFrame) -> pd.DataFrame:
    """Compute GEKS levels as the geometric mean of Fisher indices chained from the first slot via each bridge slot."""
    slots, log_fisher = _compute_log_fisher_matrix(products)
    log_chained = log_fisher[0][:, None] + log_fisher
    levels = np.exp(log_chained.mean(axis=0)).filled(np.nan)
    return pd.DataFrame(
        {"slot": slots, "bridge_count": log_chained.count(axis=0), "level": levels}
    ).dropna()


def spliced_geks_levels(products: pd.DataFrame, window: int) -> pd.DataFrame:
    """Compute rolling GEKS levels with a geometric mean splice over the last ``window`` calendar months."""
    slots, log_fisher = _compute_log_fisher_matrix(products)
    log_levels = np.zeros(len(slots))
    splice_counts = np.zeros(len(slots), dtype="int64")
    months = slots.astype("datetime64[D]").astype("datetime64[M]").astype("int64")
    for end in range(1, len(slots)):
        start = np.searchsorted(months, months[end] + 1 - window)
        window_log_fisher = log_fisher[start : end + 1, start : end + 1]
        spliced_log_levels = log_levels[start:end] + (
            window_log_fisher[:-1] + window_log_fisher[:, -1]
        ).mean(axis=1)
        splice_counts[end] = spliced_log_levels.count()
        log_levels[end] = (
            spliced_log_levels.mean() if splice_counts[end] else log_levels[end - 1]
        )
    return pd.DataFrame(
        {"slot": slots, "splice_months": splice_counts, "level": np.exp(log_levels)}
    )


def geary_khamis_levels(products: pd.DataFrame) -> pd.DataFrame:
    """Compute Geary-Khamis levels for slots connected to the first by solving a linear system for their reciprocals."""
    slots, (shared_counts, flows) = _to_square_matrices(products, "shared", "flow")
    is_connected = _label_connected_components(shared_counts) == 0
    laplacian = _laplacian(flows[np.ix_(is_connected, is_connected)])
    deflators = np.concatenate(
        [[1.0], np.linalg.solve(laplacian[1:, 1:], -laplacian[1:, 0])]
    )
    return pd.DataFrame(
        {
            "slot": slots[is_connected],
            "members": shared_counts.diagonal()[is_connected],
            "level": 1 / deflators,
        }
    )


def least_squares_effects(
    products: pd.DataFrame, outcomes: Sequence[str]
) -> pd.DataFrame:
    """Solve the normal equations for the slot effects, fixing the first slot of each connected component at 0."""
    slots, (shared_counts, overlap, *residuals) = _to_square_matrices(
        products, "shared", "overlap", *outcomes
    )
    base_indices = _label_connected_components(shared_counts)
    is_free = base_indices != np.arange(len(slots))
    rhs = np.column_stack([matrix.sum(axis=1) for matrix in residuals])
    effects = np.zeros_like(rhs)
    effects[is_free] = np.linalg.solve(
        _laplacian(overlap)[np.ix_(is_free, is_free)], rhs[is_free]
    )
    slot_metadata = {
        "slot": slots,
        "members": shared_counts.diagonal(),
        "base_slot": slots[base_indices],
        "joins_first": base_indices == 0,
    }
    return pd.DataFrame(slot_metadata | dict(zip(outcomes, effects.T)))


def _compute_log_fisher_matrix(
    products: pd.DataFrame,
) -> tuple[np.ndarray, np.ma.MaskedArray]:
    """Compute the log Fisher ratio from each slot (row) to every other (column), masked where they share no entities."""
    slots, (shared_counts, cost, revenue) = _to_square_matrices(
        products, "shared", "cost", "revenue"
    )
    has_overlap = shared_counts > 0
    log_paasche = np.log(
        np.where(has_overlap, revenue.T, 1.0) / np.where(has_overlap, cost, 1.0)
    )
    return slots, np.ma.array((log_paasche - log_paasche.T) / 2, mask=~has_overlap)


def _to_square_matrices(
    products: pd.DataFrame, *column_names: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    slots = np.unique(products["a"])
    indices = np.searchsorted(slots, products["a"]), np.searchsorted(
        slots, products["b"]
    )
    matrices = [
        np.zeros((len(slots), len(slots)), dtype=products[name].dtype)
        for name in column_names
    ]
    for matrix, name in zip(matrices, column_names):
        matrix[indices] = products[name]
    return slots, matrices


def _laplacian(weights: np.ndarray) -> np.ndarray:
    off_diagonal = weights - np.diag(weights.diagonal())
    return np.diag(off_diagonal.sum(axis=0)) - off_diagonal


def _label_connected_components(shared_counts: np.ndarray) -> np.ndarray:
    """Label each slot with the lowest slot index reachable through shared entities."""
    labels = np.arange(len(shared_counts))
    while True:
        min_labels = np.where(shared_counts > 0, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
