"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode, when

from basketline.limits import ROWS_PER_TASK, get_limit
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import map_batches

EDGE_SCHEMA = "node array<long>, root array<long>"

_EDGES_PER_CHUNK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` is a two-column edge list. Nodes are integer arrays, to support composite keys, and must all have
    the same length.

    Each iteration splits the edges into partitions of bounded size, contracts each partition locally, and applies
    the large-star and small-star steps of Kiveris et al. (2014). The number of iterations is logarithmic in the
    component size. Edges of high-degree nodes are only aggregated or joined, never collected into a single task.
    """
    edges = checkpoint(edges_df.toDF("node", "root").filter("node != root"))
    edges_per_partition = min(_EDGES_PER_CHUNK, get_limit(edges, ROWS_PER_TASK))
    while (num_partitions := math.ceil(edges.count() / edges_per_partition)) > 1:
        edges = checkpoint(
            map_batches(
                edges.repartition(num_partitions, "node", "root"),
                _contract_local_edges,
                EDGE_SCHEMA,
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    # Once the edges fit in one partition, a single local contraction produces the star forest.
    return checkpoint(
        map_batches(edges.repartition(1), _contract_local_edges, EDGE_SCHEMA)
    )


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(nodes, roots)``, linking each non-root node directly to the smallest node in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), axis=0, return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(ids))
    return ids[is_leaf], ids[roots[is_leaf]]


def to_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Convert two matrices with one node per row to a record batch matching ``EDGE_SCHEMA``."""
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * nodes.shape[1]
    return pa.record_batch(
        [
            pa.ListArray.from_arrays(offsets, matrix.ravel())
            for matrix in (nodes, roots)
        ],
        ["node", "root"],
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        [col.flatten().to_numpy().reshape(len(col), -1) for col in batch.columns]
        for batch in filter(len, batches)
    ]
    if edge_arrays:
        yield to_edge_batch(*build_star_forest(*map(np.concatenate, zip(*edge_arrays))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each non-root node's only edge is the one to its root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.max("is_leaf") == 1) & (count("*") > 1)).alias("more"))
        .filter("more")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = checkpoint(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = checkpoint(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    relinked_node = when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_neighbours, ["node"]).select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )
