"""Pairwise comparison of MinHash bucket members in tiles of bounded size.

An assignment (an element of ``seats``) maps a member to a ``tile``. Within a tile, members flagged ``probe`` are
compared with members flagged ``probed``, unless both are already in the same ``group``. Candidate pairs are screened
using sketches first, so texts are fetched only for the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketline.llm.batches import to_bytes_and_offsets
from basketline.llm.components import EDGE_SCHEMA, to_edge_batch
from basketline.llm.minhash import SimilarityConfig
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import map_batches

# Composite key: rows with different texts can share a doc_id.
MEMBER = ["doc_id", "text_hash"]

_LOT_MEMBERS = 256
_LOT_SHINGLES = 500_000
_SEAT = [*MEMBER, "probe", "probed", "group"]
_SCREENED = "members array<struct<doc_id: long, text_hash: long>>, one array<int>, other array<int>"


def as_node() -> Column:
    """Return the row's member key as a node id in the similarity graph."""
    return array(*MEMBER)


def bucket_members(signatures: DataFrame) -> DataFrame:
    """Return a row per member of each multi-member bucket, with its first member and chunk count (``lots``)."""
    entries = signatures.select(*MEMBER, "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        *[min_by(name, "doc_id").alias(f"first_{name}") for name in MEMBER],
        _required_chunk_count(count("*"), F.sum("n_shingles")).alias("lots"),
        count("*").alias("members"),
    )
    return lookup_join(
        entries, checkpoint(buckets.filter("members > 1").drop("members")), ["bucket"]
    )


def build_representative_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each bucket's first member with the rest, deduplicating pairs across buckets."""
    representative_cols = [f"first_{name}" for name in MEMBER]
    tile = F.min(xxhash64("bucket", _assign_chunk(col("lots"))))
    pairs = (
        members.filter(as_node() != array(*representative_cols))
        .groupBy(*representative_cols, *MEMBER)
        .agg(tile.alias("tile"))
    )
    probe = struct(
        *[col(f"first_{name}").alias(name) for name in MEMBER], lit(True).alias("probe")
    )
    assignments = pairs.select(
        "tile", inline(array(probe, struct(*MEMBER, lit(False).alias("probe"))))
    )
    return assignments.distinct().withColumns(
        {"probed": ~col("probe"), "group": col("probe").cast("long")}
    )


def build_cross_group_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare the members outside a bucket's largest group with each other and with that group.

    These minority members are hashed into the first chunks and the largest group into the rest. Each tile pairs a
    minority chunk with itself or a later chunk.
    """
    grouped = lookup_join(
        members.withColumn("node", as_node()), roots, ["node"], "left"
    )
    grouped = grouped.withColumn("group", xxhash64(coalesce("root", "node")))
    candidates = lookup_join(
        grouped, checkpoint(_find_multi_group_buckets(grouped)), ["bucket"]
    )

    is_minority = col("group") != col("largest")
    minority_chunks = col("stray_lots")
    largest_group_chunks = col("group_lots")
    chunk = when(is_minority, _assign_chunk(minority_chunks)).otherwise(
        minority_chunks + _assign_chunk(largest_group_chunks)
    )
    other_chunk = explode(
        sequence(
            lit(0),
            minority_chunks + when(is_minority, largest_group_chunks).otherwise(0) - 1,
        )
    )
    assignments = candidates.select(
        "*", chunk.alias("lot"), other_chunk.alias("met")
    ).select(
        xxhash64("bucket", least("lot", "met"), greatest("lot", "met")).alias("tile"),
        *MEMBER,
        (col("lot") <= col("met")).alias("probe"),
        (col("lot") >= col("met")).alias("probed"),
        "group",
    )
    # Deduplicate tiles, since small groups produce identical ones in many bands.
    distinct_tiles = (
        _group_by_tile(assignments, _SEAT)
        .groupBy("seats")
        .agg(F.min("tile").alias("tile"))
    )
    return distinct_tiles.select("tile", inline("seats"))


def screen_candidate_pairs(
    assignments: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's pairs that pass the Bayesian test and their ``members``, omitting tiles with none."""

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if candidates := [
                result
                for tile in batch["seats"]
                if (result := _screen_tile_pairs(tile.values, similarity))
            ]:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*candidates)],
                    ["members", "one", "other"],
                )

    with_sketches = assignments.join(
        signatures.select(*MEMBER, "n_shingles", "sketch").hint("merge"), MEMBER
    )
    tiles = _group_by_tile(
        repartition_for_fanout(with_sketches, "tile"), [*_SEAT, "n_shingles", "sketch"]
    )
    return (
        map_batches(tiles, screen_batches, _SCREENED)
        .distinct()
        .withColumn("tile", xxhash64("members", "one", "other"))
    )


def verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the pairs from ``screen_candidate_pairs`` against their full shingle sets.

    Returns enough edges to connect all matching pairs, rather than one edge per match.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["seats"], batch["one"], batch["other"])
            edges = [
                edge
                for row in rows
                for edge in _verify_tile_pairs(
                    *(cell.values for cell in row), similarity
                )
            ]
            if edges:
                yield to_edge_batch(*map(np.array, zip(*edges)))

    tile_members = tiles.select("tile", inline("members"))
    member_texts = lookup_join(
        texts, tile_members.select(*MEMBER), MEMBER, "left_semi"
    ).dropDuplicates(MEMBER)
    with_texts = _group_by_tile(
        repartition_for_fanout(
            tile_members.join(member_texts.hint("merge"), MEMBER), "tile"
        ),
        [*MEMBER, "text"],
    )
    return map_batches(
        with_texts.join(tiles.drop("members").hint("merge"), "tile"),
        verify_batches,
        EDGE_SCHEMA,
    )


def _required_chunk_count(members: Column, shingles: Column) -> Column:
    return ceil(
        greatest(members / _LOT_MEMBERS, least(members, shingles / _LOT_SHINGLES))
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64(*MEMBER), n_chunks)


def _find_multi_group_buckets(grouped: DataFrame) -> DataFrame:
    """Return buckets that span multiple groups, with the ``largest`` group and chunk counts for it and the rest."""
    sizes = count("*").alias("members"), F.sum("n_shingles").alias("shingles")
    largest = F.max(struct("members", "shingles", "group"))
    minority_sizes = [F.sum(name) - largest[name] for name in ("members", "shingles")]
    return (
        grouped.groupBy("bucket", "group")
        .agg(*sizes)
        .groupBy("bucket")
        .agg(
            largest["group"].alias("largest"),
            _required_chunk_count(*minority_sizes).alias("stray_lots"),
            _required_chunk_count(largest["members"], largest["shingles"]).alias(
                "group_lots"
            ),
        )
        .filter("stray_lots > 0")
    )


def _group_by_tile(assignments: DataFrame, columns: list[str]) -> DataFrame:
    """Collect each tile's assignments into a ``seats`` array sorted by member key."""
    return assignments.groupBy("tile").agg(
        sort_array(collect_list(struct(*columns))).alias("seats")
    )


def _screen_tile_pairs(
    assignments: pa.StructArray, similarity: SimilarityConfig
) -> tuple[list[dict], np.ndarray, np.ndarray] | None:
    def get_column(name: str) -> np.ndarray:
        return assignments.field(name).to_numpy(zero_copy_only=False)

    pair_mask = np.outer(get_column("probe"), get_column("probed"))
    group = get_column("group")
    left, right = np.nonzero(
        np.triu(pair_mask | pair_mask.T) & (group[:, None] != group)
    )
    sketches, _ = to_bytes_and_offsets(assignments.field("sketch"))
    candidates = similarity.plausible(
        sketches.reshape(len(assignments), -1), get_column("n_shingles"), left, right
    )
    if not len(candidates):
        return None
    member_indices, inverse = np.unique(
        np.concatenate([left[candidates], right[candidates]]), return_inverse=True
    )
    members = pa.StructArray.from_arrays(
        [assignments.field(name) for name in MEMBER], MEMBER
    ).take(member_indices)
    return members.to_pylist(), *inverse.astype(np.int32).reshape(2, -1)


def _verify_tile_pairs(
    assignments: pa.StructArray,
    left: pa.Array,
    right: pa.Array,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield an edge for each verified pair, skipping pairs already connected by earlier edges in the tile."""
    nodes = np.column_stack([assignments.field(name).to_numpy() for name in MEMBER])
    shingle_sets = similarity.shingle_sets(assignments.field("text"))
    groups = np.arange(len(nodes))
    for a, b in zip(left.to_numpy(), right.to_numpy()):
        if groups[a] != groups[b] and similarity.confirmed(
            shingle_sets[a], shingle_sets[b]
        ):
            groups[groups == groups[b]] = groups[a]
            yield nodes[a], nodes[b]
