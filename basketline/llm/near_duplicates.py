"""Near-duplicate detection using MinHash LSH, a sequential Bayesian test, and exact verification of remaining pairs.

A group only needs enough edges to be connected, so a bucket's pairs are never fully enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's first member. This connects most of each group.
3. In buckets that still span several groups, members outside the largest group are compared with all members
   of other groups. This covers every candidate pair that could merge two groups.

Comparisons run in bounded-size ``tiles``, so large buckets are distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from basketline.llm import tiles
from basketline.llm.batches import iter_text_blocks, use_system_allocator
from basketline.llm.components import connected_components
from basketline.llm.expressions import fill_null_id, restore_null_id, text_or_empty
from basketline.llm.minhash import SimilarityConfig
from basketline.llm.tiles import MEMBER, as_node
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint, stage
from basketline.sources.tasks import map_batches

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_hash binary, bands array<long>, sketch binary"
# Shingling uses about 20 times as much memory as the input text.
_SIGNATURE_BLOCK_BYTES = 1024 * 1024


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    ``kept`` is true when ``doc_id`` is the group's smallest id. Null texts and texts without words match nothing.
    Duplicate rows are all returned, and rows with the same id but different texts are compared separately. Null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    component_id = col("root")[0]
    return _find_components(docs, config).select(
        restore_null_id().alias("doc_id"),
        "n_shingles",
        restore_null_id(component_id).alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per group from ``find_duplicate_groups``, choosing the smallest id."""
    member_counts = _find_components(docs, config).groupBy(*MEMBER, "root").count()
    is_representative = as_node() == col("root")
    duplicates = checkpoint(
        member_counts.filter(~is_representative | (col("count") > 1)).select(
            *MEMBER, is_representative.alias("stays")
        )
    )
    flagged_docs = lookup_join(
        docs.select(*_member_columns(), struct("*").alias("row")),
        duplicates,
        MEMBER,
        "left",
    )
    unique_docs = flagged_docs.filter(col("stays").isNull())
    return unique_docs.unionByName(
        flagged_docs.filter("stays").dropDuplicates(MEMBER)
    ).select("row.*")


def _member_columns() -> list[Column]:
    return [
        fill_null_id().alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _find_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(*_member_columns(), text_or_empty().alias("text"))
    signatures = stage(_compute_signatures(texts, config))
    distinct_sets = stage(_deduplicate_shingle_sets(signatures))
    members = checkpoint(tiles.bucket_members(distinct_sets))

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        return tiles.verify_candidate_pairs(
            checkpoint(
                tiles.screen_candidate_pairs(tile_assignments, distinct_sets, config)
            ),
            texts,
            config,
        )

    components = connected_components(
        find_edges(tiles.build_representative_tiles(members))
    )
    components = connected_components(
        components.union(find_edges(tiles.build_cross_group_tiles(members, components)))
    )
    duplicated_sets = distinct_sets.filter("copies > 1").select(
        "set_hash", as_node().alias("node")
    )
    joined = lookup_join(
        signatures.select(*MEMBER, "n_shingles", "set_hash"),
        duplicated_sets,
        ["set_hash"],
        "left",
    )
    nodes = joined.withColumn("node", coalesce("node", as_node()))
    return lookup_join(nodes, components, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        use_system_allocator()
        # Empty sets are filtered out before bucketing, so a placeholder signature is safe.
        placeholder = np.zeros(1, np.uint64)
        for block in iter_text_blocks(batches, _SIGNATURE_BLOCK_BYTES):
            shingle_sets = config.shingle_sets(block["text"])
            bands, sketches = config.signatures(
                [
                    shingles if len(shingles) else placeholder
                    for shingles in shingle_sets
                ]
            )
            columns = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_hash": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "bands": pa.array(list(bands), pa.list_(pa.int64())),
                "sketch": pa.array(map(bytes, sketches), pa.binary()),
            }
            yield pa.record_batch({name: block[name] for name in MEMBER} | columns)

    return map_batches(texts, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return the row with the smallest id for each non-empty shingle set, with the set's row count in ``copies``."""
    representative = F.min(struct(*MEMBER, "n_shingles", "bands", "sketch"))
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(representative.alias("first"), count("*").alias("copies"))
    )
    return distinct_sets.select("set_hash", "first.*", "copies")
