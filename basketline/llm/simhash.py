"""SimHash fingerprints and exact search for all pairs within a given Hamming distance.

Based on Charikar (2002) and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType

from basketline.llm.expressions import let, split_words
from basketline.llm.ranges import constant_array
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.sources.scratch import checkpoint

BITS = 64

_HALF = BITS // 2
# Mask for bits 0 and 32, so a single 64-bit sum counts the votes for two bit positions.
_TWO_COUNTERS = (1 << _HALF) | 1
_TILE = 512


def fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), max_weight: int = 3
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of the full text for each distinct value of ``keys``.

    Terms are lowercased words. Each term votes for the bits set in its hash and against the rest. Votes are weighted
    by term frequency, capped at ``max_weight`` so that stop words don't make all texts in a language look similar.
    Ties resolve to 0, so a text that is null or has no words gets fingerprint 0.
    Rows with equal keys, including null keys, are aggregated together; duplicating a row has no effect. Other columns
    are ignored, and empty input returns no rows.
    """

    def cap_term_frequency(hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda term_hash, i: ~term_hash.eqNullSafe(get(hashes, i - max_weight)),
        )

    term_hashes = sort_array(
        transform(split_words(lower("text")), lambda word: xxhash64(word))
    )
    votes = docs.select(
        *keys, explode_outer(let(term_hashes, cap_term_frequency)).alias("fingerprint")
    )
    term_hash = col("fingerprint")
    counters = array(
        *[
            F.sum(shiftrightunsigned(term_hash, bit).bitwiseAND(_TWO_COUNTERS))
            for bit in range(_HALF)
        ]
    )
    vote_counts = struct(counters.alias("counters"), count(term_hash).alias("votes"))
    aggregated = votes.groupBy(*keys).agg(vote_counts.alias("fingerprint"))
    return aggregated.withColumn("fingerprint", _majority_bits(col("fingerprint")))


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return pairs of distinct fingerprints within ``radius`` bits: ``fingerprint``, a larger ``other``, ``distance``.

    Several documents can share a fingerprint; join back to ``fingerprints_df`` to find them.
    """
    neighbours = _find_neighbours(
        _count_by_fingerprint(fingerprints_df), radius, blocks
    )
    pairs = neighbours.select("fingerprint", explode("near.fingerprint").alias("other"))
    distance = hamming_distance(col("fingerprint"), col("other"))
    return pairs.filter(col("fingerprint") < col("other")).withColumn(
        "distance", distance
    )


def count_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a fingerprint within ``radius`` bits (0 for null fingerprints)."""
    counts = _count_by_fingerprint(fingerprints_df)
    n_near = aggregate("near.members", lit(0).cast("long"), lambda acc, x: acc + x)
    near_matches = _find_neighbours(counts, radius, blocks).select(
        "fingerprint", n_near.alias("n_near")
    )
    exact_matches = counts.filter("members > 1").select(
        "fingerprint", (col("members") - 1).alias("n_near")
    )
    totals = checkpoint(
        near_matches.unionByName(exact_matches)
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
    )
    rows = fingerprints_df.drop("n_near").select(
        "fingerprint", struct("*").alias("row")
    )
    return (
        lookup_join(rows, totals, ["fingerprint"], "left")
        .fillna({"n_near": 0})
        .select("row.*", "n_near")
    )


def _majority_bits(counts: Column) -> Column:
    def majority_bit_pair(counter: Column, bit: Column) -> Column:
        low = counter.bitwiseAND((1 << _HALF) - 1)
        high = shiftrightunsigned(counter, _HALF)
        majority = (2 * low > counts["votes"]).cast("long") + shiftleft(
            (2 * high > counts["votes"]).cast("long"), _HALF
        )
        return call_function("shiftleft", majority, bit)

    bits = aggregate(
        transform(counts["counters"], majority_bit_pair),
        lit(0).cast("long"),
        lambda a, b: a.bitwiseOR(b),
    )
    return coalesce(bits, lit(0))


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    return checkpoint(
        df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(count("*").alias("members"))
    )


def _build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed bitmask for each combination of ``blocks - radius`` blocks.

    Fingerprints within the radius differ in at most ``radius`` blocks, so they match under at least one mask.
    Grouping by the masked bits is equivalent to sorting a table with those blocks permuted to the front.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"the radius must be below the number of blocks, which is at most {BITS}"
        )
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    masks = [sum(subset) for subset in combinations(block_masks, blocks - radius)]
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _find_neighbours(
    fingerprint_counts: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return each ``fingerprint`` with its neighbours in ``near``, possibly spread over several rows.

    Each neighbour is emitted once, for the first matching mask. To handle skew, large buckets are split into tiles
    of bounded size, and each pair of tiles is compared in a separate task.
    """
    masks = constant_array(_build_table_masks(radius, blocks), LongType())
    bucket_keys = ["mask", "prefix"]
    prefix = col("fingerprint").bitwiseAND(col("mask"))
    entries = fingerprint_counts.withColumn("mask", explode(masks)).withColumn(
        "prefix", prefix
    )
    bucket_sizes = entries.groupBy(*bucket_keys).count().filter("count > 1")
    tile_counts = checkpoint(
        bucket_sizes.select(*bucket_keys, ceil(col("count") / _TILE).alias("tiles"))
    )
    tiles = checkpoint(
        lookup_join(entries, tile_counts, bucket_keys)
        .groupBy(
            *bucket_keys,
            "tiles",
            pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"),
        )
        .agg(collect_list(struct("fingerprint", "members")).alias("entries"))
    )
    other_tile = explode(sequence(lit(0), col("tiles") - 1))
    probes = col("entries.fingerprint").alias("probes")
    probe_tiles = tiles.select(
        *bucket_keys, col("tile").alias("row"), other_tile.alias("column"), probes
    )
    candidate_tiles = tiles.select(
        *bucket_keys, other_tile.alias("row"), col("tile").alias("column"), "entries"
    )
    join_keys = [*bucket_keys, "row", "column"]

    def is_new_neighbour(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_mask = get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return bit_count(diff_bits).between(1, radius) & (first_mask == col("mask"))

    tile_pairs = repartition_for_fanout(probe_tiles, *join_keys).join(
        repartition_for_fanout(candidate_tiles, *join_keys), join_keys
    )
    candidates = tile_pairs.select(
        "mask", "entries", explode("probes").alias("fingerprint")
    )
    return candidates.select(
        "fingerprint", F.filter("entries", is_new_neighbour).alias("near")
    )
