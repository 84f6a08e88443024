"""Link relaunched products to their discontinued predecessors, for feeds that don't provide the mapping.

This is record linkage with blocking. Products that share certain attributes form a block, and each new product is
compared with the products in its blocks that were last seen before it appeared. Candidate pairs are scored on a
log-odds scale and matched one to one, highest score first.

The score decays with the gap in days, so strong matches are close in time. These are resolved first, and only
unmatched products get a longer lookback. Products with identical comparison columns are compared as one group (``lot``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from basketline.functions.prices import is_valid_price
from basketline.limits import ROWS_PER_TASK, get_limit
from basketline.operators.joins import repartition_for_fanout
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import map_batches

# Blocking columns -> maximum ``_match_score``, at a one-day gap, of a pair that relies on the rule. Only pairs with the same
# brand and list price exceed 10: the rest lack the list price's 5 points, differ in brand, or have no brand and so no words.
_BLOCKING_RULES = {
    ("list_price",): 10.0,
    ("brand", "list_price"): 15.0,
    ("brand", "pack_grams", "category_id"): 10.0,
    ("brand", "words"): 10.0,
}
# Matches that reach these scores are resolved before searching for weaker ones. This does not affect the results.
_EARLY_PASS_THRESHOLDS = (13.0, 9.0)
_GROUPS_PER_TILE = 256
_COMPARISON_COLUMNS = (
    "brand",
    "pack_grams",
    "list_price",
    "category_id",
    "words",
    "date",
    "price",
)
_SIDES = ("new", "old")
# A candidate pair: its score, both group ids and the number of unmatched products in each group.
_PAIR_COLUMNS = ("evidence", "new_lot", "old_lot", "new_left", "old_left")


def get_selling_spans(facts: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` fact (date, price and category) for each ``product_id``."""
    fact = struct("date", col("price").cast("double").alias("price"), "category_id")
    return facts.groupBy(col("sku_id").alias("product_id")).agg(
        F.min(fact).alias("first"), F.max(fact).alias("last")
    )


def suggest_predecessors(
    catalog: DataFrame, facts: DataFrame, min_score: float = 5.0
) -> DataFrame:
    """Return each catalogue product's ``first_seen``, ``last_seen`` and likely predecessor, ``suggested_id``.

    A predecessor must be last seen before its successor is first seen, and is suggested at most once. The catalogue's
    own ``replaces_id`` is ignored. The lookback extends as far as a match could still reach ``min_score``.
    """
    products = checkpoint(
        catalog.select("product_id", *_matching_attributes()).join(
            get_selling_spans(facts), "product_id", "left"
        )
    )
    new, old = (
        checkpoint(_assign_product_groups(_get_boundary_snapshot(products, boundary)))
        for boundary in ("first", "last")
    )
    unmatched, matches = [
        _summarise_product_groups(new, "new"),
        _summarise_product_groups(old, "old"),
    ], []
    for threshold in [
        *(threshold for threshold in _EARLY_PASS_THRESHOLDS if threshold > min_score),
        min_score,
    ]:
        if matches:
            unmatched = [
                checkpoint(_remove_matched(groups, matches[-1], side))
                for groups, side in zip(unmatched, _SIDES)
            ]
        matches.append(
            checkpoint(_match_one_to_one(_find_candidate_pairs(*unmatched, threshold)))
        )
    links = _pair_products_by_rank(reduce(DataFrame.union, matches), new, old)
    spans = products.select(
        "product_id",
        col("first.date").alias("first_seen"),
        col("last.date").alias("last_seen"),
    )
    return spans.join(links, "product_id", "left")


def _matching_attributes() -> list[Column]:
    """Build the matching columns. Missing brands default to the title's first word; missing sizes are parsed from the title."""
    title = lower(coalesce("name", lit("")))
    words = regexp_extract_all(title, lit(r"\p{L}{2,}"), 0)
    title_grams = regexp_extract(title, r"(?<!\d)(\d++) ?g\b", 1).try_cast("int")
    return [
        coalesce(nullif(lower(trim("brand")), lit("")), get(words, 0)).alias("brand"),
        coalesce(when(col("pack_grams") > 0, col("pack_grams")), title_grams).alias(
            "pack_grams"
        ),
        when(is_valid_price("start_price"), col("start_price")).alias("list_price"),
        col("category_id"),
        sort_array(array_distinct(words)).alias("words"),
    ]


def _get_boundary_snapshot(products: DataFrame, boundary: str) -> DataFrame:
    """Return each product as of its first or last day, dropping products without facts."""
    fact = col(boundary)
    snapshot_cols = {
        "date": fact["date"],
        "price": fact["price"],
        "category_id": coalesce("category_id", fact["category_id"]),
    }
    return (
        products.filter(fact.isNotNull())
        .withColumns(snapshot_cols)
        .drop("first", "last")
    )


def _assign_product_groups(products: DataFrame) -> DataFrame:
    """Group products by their comparison columns. ``lot`` is the group's largest id, which has the highest ``rank``."""
    group_window = Window.partitionBy(*_COMPARISON_COLUMNS)
    group_id = F.max("product_id").over(group_window)
    rank = row_number().over(group_window.orderBy("product_id"))
    return products.distinct().withColumns({"lot": group_id, "rank": rank})


def _summarise_product_groups(products: DataFrame, side: str) -> DataFrame:
    groups = products.filter("product_id = lot").select(
        "lot", "rank", struct(*_COMPARISON_COLUMNS)
    )
    return groups.toDF(f"{side}_lot", f"{side}_left", side)


def _find_candidate_pairs(
    new: DataFrame, old: DataFrame, min_score: float
) -> DataFrame:
    """Return group pairs that share a block and score at least ``min_score``. Skewed cells are salted into tiles."""
    new, old = _assign_blocking_cells(new, "new", min_score), _assign_blocking_cells(
        old, "old", min_score
    )
    num_tiles = ceil(F.count("*") / _GROUPS_PER_TILE)
    tile_counts = [
        groups.groupBy("cell").agg(num_tiles.alias(f"{side}_tiles"))
        for groups, side in zip((new, old), _SIDES)
    ]
    cells = checkpoint(tile_counts[0].join(tile_counts[1], "cell"))
    join_keys = ["cell", "new_tile", "old_tile"]

    def assign_tiles(groups: DataFrame, side: str, other_side: str) -> DataFrame:
        tile = pmod(xxhash64(f"{side}_lot"), col(f"{side}_tiles")).alias(f"{side}_tile")
        other_tiles = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
            f"{other_side}_tile"
        )
        return repartition_for_fanout(
            groups.join(cells, "cell").select(*groups.columns, tile, other_tiles),
            *join_keys,
        )

    pairs = assign_tiles(new, "new", "old").join(
        assign_tiles(old, "old", "new").hint("merge"), join_keys
    )
    score = when(
        col("old.date") < col("new.date"), _match_score(col("new"), col("old"))
    )
    return (
        pairs.withColumn("evidence", score)
        .filter(col("evidence") >= min_score)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _assign_blocking_cells(groups: DataFrame, side: str, min_score: float) -> DataFrame:
    """Split blocks into time buckets sized to the longest gap that can reach ``min_score``. New groups probe at most two."""
    day, cells = unix_date(col(side)["date"]), []
    for blocking_cols, max_score in _BLOCKING_RULES.items():
        # Capping the exponent is safe because no two dates are e^23 days apart.
        max_gap = lit(
            math.ceil(math.exp(min(max_score - min_score + 1e-6, 23))) or 1
        ).cast("long")
        block_key = _block_key(col(side), blocking_cols)
        for endpoint in [day - 1, day - max_gap] if side == "new" else [day]:
            cells.append(
                when(
                    block_key.isNotNull(),
                    xxhash64(block_key, floor(endpoint / max_gap)),
                )
            )
    return groups.withColumn(
        "cell", explode(array_distinct(array_compact(array(*cells))))
    )


def _block_key(product: Column, blocking_cols: tuple[str, ...]) -> Column:
    """Hash the blocking columns, or return null if any of them is null."""
    is_complete = reduce(and_, [product[name].isNotNull() for name in blocking_cols])
    return when(
        is_complete,
        xxhash64(
            lit(" ".join(blocking_cols)), *[product[name] for name in blocking_cols]
        ),
    )


def _match_score(new: Column, old: Column) -> Column:
    """Score a pair; attributes missing on either side add 0. The ``_BLOCKING_RULES`` bounds derive from these weights."""

    def score_attribute(
        name: str, match_weight: float, mismatch_weight: float
    ) -> Column:
        return (
            when(new[name] == old[name], match_weight)
            .when(new[name] != old[name], mismatch_weight)
            .otherwise(0.0)
        )

    title_words = new["words"], old["words"]
    jaccard_similarity = try_divide(
        size(array_intersect(*title_words)), size(array_union(*title_words))
    )
    log_price_diff = F.abs(log(new["price"]) - log(old["price"]))
    return F.round(
        score_attribute("brand", 1.0, -6.0)
        + score_attribute("pack_grams", 1.0, -1.5)
        + score_attribute("category_id", 1.0, -2.0)
        + score_attribute("list_price", 5.0, -3.0)
        + 4 * coalesce(jaccard_similarity, lit(0.0)) ** 2
        + (3 - log(datediff(new["date"], old["date"])))
        - 2 * least(log_price_diff, lit(0.5)),
        6,
    )


def _match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Match pairs greedily. Each accepted pair links as many products as both groups still have unmatched.

    Mutual best matches are accepted in parallel while each round eliminates enough candidates. Competing pairs
    must be resolved sequentially, so the remainder is streamed through a single task in descending score order.
    """
    matches, prev_count = pairs.limit(0), math.inf
    while (
        get_limit(pairs, ROWS_PER_TASK)
        < (count := (pairs := checkpoint(pairs)).count())
        <= 0.75 * prev_count
    ):
        best_pair = F.max(struct(*_PAIR_COLUMNS)).alias("pair")
        best_for_new, best_for_old = (
            pairs.groupBy(f"{side}_lot").agg(best_pair).select("pair.*")
            for side in _SIDES
        )
        mutual_best = checkpoint(best_for_new.intersect(best_for_old))
        matches = matches.union(mutual_best)
        prev_count = count
        for side in _SIDES:
            pairs = _remove_matched(pairs, mutual_best, side)
    sorted_pairs = pairs.repartition(1).sortWithinPartitions(*map(desc, _PAIR_COLUMNS))
    return matches.union(map_batches(sorted_pairs, _greedy_match_batches, pairs.schema))


def _greedy_match_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    remaining_new, remaining_old = {}, {}
    for batch in batches:
        matches = []
        for score, new_group, old_group, new_count, old_count in zip(
            *batch.to_pydict().values()
        ):
            new_count = remaining_new.get(new_group, new_count)
            old_count = remaining_old.get(old_group, old_count)
            if link_count := min(new_count, old_count):
                matches.append((score, new_group, old_group, new_count, old_count))
                remaining_new[new_group], remaining_old[old_group] = (
                    new_count - link_count,
                    old_count - link_count,
                )
        if matches:
            yield pa.record_batch(list(zip(*matches)), schema=batch.schema)


def _remove_matched(df: DataFrame, matches: DataFrame, side: str) -> DataFrame:
    """Subtract matched products from one side's remaining counts and drop rows of fully matched groups."""
    group_col = f"{side}_lot"
    remaining_col = f"{side}_left"
    match_counts = matches.groupBy(group_col).agg(
        F.sum(least("new_left", "old_left")).cast("int").alias("used")
    )
    updated = df.join(match_counts, group_col, "left").withColumn(
        remaining_col, col(remaining_col) - coalesce("used", lit(0))
    )
    return updated.filter(col(remaining_col) > 0).select(*df.columns)


def _pair_products_by_rank(
    matches: DataFrame, new: DataFrame, old: DataFrame
) -> DataFrame:
    """Expand group matches into product links, pairing the remaining products in descending rank order."""
    exploded = matches.withColumn(
        "step", explode(sequence(lit(0), least("new_left", "old_left") - 1))
    )
    links = exploded.withColumns(
        {f"{side}_rank": col(f"{side}_left") - col("step") for side in _SIDES}
    )
    for products, side, id_col in zip(
        (new, old), _SIDES, ("product_id", "suggested_id")
    ):
        join_keys = [f"{side}_lot", f"{side}_rank"]
        links = links.join(
            products.select("lot", "rank", "product_id").toDF(*join_keys, id_col),
            join_keys,
        )
    return links.select("product_id", "suggested_id")
