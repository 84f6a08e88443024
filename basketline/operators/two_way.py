"""Linear systems over a sparse two-way table, such as SKUs by months or brands by categories.

``cells`` has one row per ``group``, ``entity`` and ``slot``. Entity cardinality can be very high, because
the systems depend only on slot-by-slot cross products. Each task computes partial sums for its
entities by matrix multiplication, and Spark aggregates them. Each group's system is small enough
to solve directly as long as slot cardinality is low, as it always is for months.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from basketline.functions.columns import sum_columns
from basketline.operators import matrices
from basketline.sources.tasks import map_batches


def compute_cross_products(
    cells: DataFrame, products: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Sum ``left[a] * right[b]`` per group and slot pair (a, b) over the ``shared`` entities present in both."""
    value_cols = sorted({name for pair in products.values() for name in pair})
    schema = "group long, a long, b long, shared long, " + ", ".join(
        f"{name} double" for name in products
    )
    return (
        cells.groupBy("group", "entity")
        .agg(collect_list(struct("slot", *value_cols)).alias("cells"))
        .sortWithinPartitions("group")
        .drop("entity")
        .transform(
            map_batches,
            partial(matrices.block_products, products=dict(products)),
            schema,
        )
        .groupBy("group", "a", "b")
        .agg(*sum_columns("shared", *products))
    )


def solve(
    cross_products: DataFrame,
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: str,
) -> DataFrame:
    """Apply a ``matrices`` solver to each group's cross products.

    ``result_schema`` is the DDL for the output columns other than ``group`` and ``slot``.
    """

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return solver(pdf).assign(group=pdf["group"].iloc[0])

    return cross_products.groupBy("group").applyInPandas(
        solve_group, f"group long, slot long, {result_schema}"
    )


def entity_mean(value: Column) -> Column:
    """Return the mean of ``value`` within each group and entity, weighted by ``weight``."""
    entity_window = Window.partitionBy("group", "entity")
    return F.sum(col("weight") * value).over(entity_window) / F.sum("weight").over(
        entity_window
    )


def fit_slot_effects(cells: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Fit slot effects for each outcome by weighted least squares with entity fixed effects.

    Demeaning by entity removes the fixed effects from the equations. The output also includes each
    slot's entity count (``members``) and the reference for its effect (``base_slot``), which is the
    first slot connected to it through shared entities. ``joins_first`` is true if that reference is
    the group's first slot.
    """
    weight = col("weight")
    weight_share = weight / F.sum(weight).over(Window.partitionBy("group", "entity"))
    demeaned = cells.withColumns(
        {"share": weight_share} | {name: _weighted_deviation(name) for name in outcomes}
    )
    products = {"overlap": ("weight", "share")} | {
        name: (name, "share") for name in outcomes
    }
    result_schema = "members long, base_slot long, joins_first boolean, " + ", ".join(
        f"{name} double" for name in outcomes
    )
    solver = partial(matrices.least_squares_effects, outcomes=list(outcomes))
    return solve(compute_cross_products(demeaned, products), solver, result_schema)


def _weighted_deviation(value_col: str) -> Column:
    return col("weight") * (col(value_col) - entity_mean(col(value_col)))
