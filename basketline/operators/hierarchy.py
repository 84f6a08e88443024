"""Price indices for every node of a category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketline.functions.columns import sum_columns
from basketline.functions.formulas import COMPONENTS, pooled_fisher
from basketline.operators.daily_index import sum_by_category, drop_undefined
from basketline.sources.scratch import checkpoint


def find_ancestors(tree_df: DataFrame) -> DataFrame:
    """Return the distinct (``category_id``, ``ancestor``) pairs, including self-pairs, even if there are cycles.

    Builds the transitive closure by path doubling, so depth d takes about log2(d) iterations.
    """
    self_edges_df = tree_df.select(
        "category_id", col("category_id").alias("ancestor"), lit(0).alias("hops")
    )
    parent_edges_df = tree_df.select(
        "category_id", col("parent_id").alias("ancestor"), lit(1).alias("hops")
    )
    closure_df = checkpoint(
        self_edges_df.unionByName(
            parent_edges_df.join(
                self_edges_df.select("ancestor"), "ancestor", "left_semi"
            )
        )
    )
    max_hops = 1
    while not (frontier_df := closure_df.filter(col("hops") == max_hops)).isEmpty():
        extensions_df = closure_df.withColumnRenamed("category_id", "via").withColumn(
            "hops", col("hops") + max_hops
        )
        new_paths_df = (
            frontier_df.select("category_id", col("ancestor").alias("via"))
            .join(extensions_df, "via")
            .drop("via")
        )
        closure_df = checkpoint(
            closure_df.unionByName(new_paths_df)
            .groupBy("category_id", "ancestor")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return closure_df.drop("hops")


def compute_hierarchy_fisher(matched_df: DataFrame, tree_df: DataFrame) -> DataFrame:
    """Compute the daily Fisher index over each node's subtree, rolling up category sums rather than individual pairs."""
    node_indices_df = (
        sum_by_category(matched_df, "pair_count", *COMPONENTS)
        .join(find_ancestors(tree_df), "category_id")
        .groupBy("date", col("ancestor").alias("category_id"))
        .agg(*sum_columns("pair_count"), pooled_fisher().alias("index_value"))
    )
    return drop_undefined(node_indices_df)
