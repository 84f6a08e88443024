"""Weighted least squares with two-way fixed effects, for any number of slots and entities.

``cells`` has one row per ``entity`` and ``slot``, with a ``weight`` and the mean of each outcome. Demeaning by
entity eliminates the entity effects. The slot effects are then solved with the preconditioned
conjugate-gradient method, which needs at most about one pass over the cells per slot, and far fewer when the slots
are well connected through shared entities. Only a few aggregates per pass are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from basketline.functions.columns import sum_columns
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint

_SLOT_KEY = ["outcome", "slot"]
_ENTITY_KEY = ["outcome", "entity"]
# Convergence threshold for the root mean square residual of the normal equations.
_CONVERGENCE_TOLERANCE = 1e-12


def fit_additive_model(cells: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Return ``fitted_<outcome>`` for each cell. Fitted values are unique even when the effects aren't."""
    values = checkpoint(
        cells.unpivot(["entity", "slot", "weight"], list(outcomes), "outcome", "value")
    )
    with_effects = lookup_join(values, _solve_slot_effects(values), _SLOT_KEY)
    residual = col("value") - col("effect")
    fitted = _with_entity_mean(with_effects, residual).withColumn(
        "fitted", col("effect") + col("entity_mean")
    )
    fitted_cols = [
        F.max(when(col("outcome") == name, col("fitted"))).alias(f"fitted_{name}")
        for name in outcomes
    ]
    return fitted.groupBy("entity", "slot").agg(*fitted_cols)


def _solve_slot_effects(values: DataFrame) -> DataFrame:
    """Solve the slot effects for all outcomes in the same passes. Converged outcomes use a step size of 0."""
    effect, residual, direction, matvec = map(
        col, ("effect", "error", "direction", "image")
    )
    state = checkpoint(
        _compute_slot_deviations(values, "error").withColumns(
            {"effect": lit(0.0), "direction": residual}
        )
    )
    mse = _collect_weighted_means(state, residual**2)
    while unconverged := [
        name for name in mse if mse[name] > _CONVERGENCE_TOLERANCE**2
    ]:
        cell_directions = lookup_join(
            values.drop("value"),
            state.select(*_SLOT_KEY, direction.alias("value")),
            _SLOT_KEY,
        )
        state = checkpoint(
            state.drop("weight", "image").join(
                _compute_slot_deviations(cell_directions, "image"), _SLOT_KEY
            )
        )
        curvature = _collect_weighted_means(state, direction * matvec)
        # Non-positive curvature means the remaining residual is only rounding error.
        step_sizes = {
            name: mse[name] / curvature[name]
            for name in unconverged
            if curvature[name] > 0
        }
        alpha = _lookup_by_outcome(step_sizes)
        state = state.withColumns(
            {"effect": effect + alpha * direction, "error": residual - alpha * matvec}
        )
        prev_mse, new_mse = mse, _collect_weighted_means(state, residual**2)
        mse = {name: new_mse[name] for name in step_sizes}
        beta = _lookup_by_outcome(
            {name: mse[name] / prev_mse[name] for name in step_sizes}
        )
        state = state.withColumn("direction", residual + beta * direction)
    return state.select(*_SLOT_KEY, "effect")


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("weight") * value) / F.sum("weight")


def _with_entity_mean(cells: DataFrame, value: Column) -> DataFrame:
    """Add ``entity_mean`` using a join rather than a window, since one entity may have a cell in every slot."""
    return cells.join(
        cells.groupBy(*_ENTITY_KEY).agg(_weighted_mean(value).alias("entity_mean")),
        _ENTITY_KEY,
    )


def _compute_slot_deviations(values: DataFrame, output_col: str) -> DataFrame:
    """Compute each slot's total weight and weighted mean deviation from the entity means."""
    deviation = _weighted_mean(col("value") - col("entity_mean"))
    return (
        _with_entity_mean(values, col("value"))
        .groupBy(*_SLOT_KEY)
        .agg(*sum_columns("weight"), deviation.alias(output_col))
    )


def _collect_weighted_means(state: DataFrame, value: Column) -> dict[str, float]:
    return dict(state.groupBy("outcome").agg(_weighted_mean(value)).collect())


def _lookup_by_outcome(values_by_outcome: Mapping[str, float]) -> Column:
    cases = (
        when(col("outcome") == name, value) for name, value in values_by_outcome.items()
    )
    return coalesce(*cases, lit(0.0))
