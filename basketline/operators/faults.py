"""Seeded fault injection, for testing that cleaning protects the index.

Every quote gets a sampling key (``ticket``): a hash of the seed, its values and its index among
identical rows. The k lowest keys of a month form an exact uniform sample without replacement that is
independent of row order and partitioning, and is reproducible across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    nullif,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from basketline.functions.columns import null_safe_hash, deterministic_uniform
from basketline.functions.dates import anniversary, parse_quote_date, year_month
from basketline.functions.formulas import COMPONENTS, fisher
from basketline.functions.prices import is_valid_price
from basketline.operators import cleaning
from basketline.operators.daily_index import level_sums
from basketline.operators.grouping import transform_by_key, aggregate_by_key
from basketline.operators.joins import repartition_for_fanout
from basketline.operators.matching import get_comparable_span, compute_year_ago_totals
from basketline.operators.ranking import get_values_at_positions
from basketline.schemas import ITEM_KEY, LEVEL_KEY, LOT
from basketline.sources.scratch import checkpoint, stage

_COPIES_PER_CHUNK = 100_000
_UNDATED_MONTH = 0


def corrupt_prices(quotes: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Corrupt max(1, floor(n * rate)) of each month's n prices, setting half to 0 and the rest to -1.

    Adds ``ym``, ``original_price`` and ``corrupted``. Undated quotes are sampled as a separate month.
    """
    sample_size = greatest(floor(_monthly_sample_size(rate)), lit(1))
    flagged_df = _flag_monthly_samples(
        quotes,
        seed,
        "corrupt",
        {"zeroed": floor(sample_size / 2), "corrupted": sample_size},
    )
    new_price = (
        when(col("zeroed"), 0.0).when(col("corrupted"), -1.0).otherwise(col("price"))
    )
    return flagged_df.withColumns(
        {"original_price": col("price"), "price": new_price}
    ).drop("zeroed")


def duplicate_quotes(
    quotes: DataFrame, rate: float = 0.005, seed: int = 42
) -> DataFrame:
    """Duplicate n * rate of each month's n quotes, rounded half to even. Adds ``ym`` and ``is_copy``."""
    flagged_df = _flag_monthly_samples(
        quotes, seed, "copy", {"drawn": bround(_monthly_sample_size(rate))}
    )
    return flagged_df.withColumn("is_copy", _explode_copy_flag(col("drawn"))).drop(
        "drawn"
    )


def compute_index_sensitivity(
    quotes: DataFrame, rates: Sequence[float] = (0.01, 0.05, 0.2), seed: int = 42
) -> DataFrame:
    """Measure the daily index shift when ``fault_rate`` of the prices are corrupted and half as many duplicated.

    All rates and the clean baseline are cleaned and indexed in a single query plan. A quote sampled at
    one rate is also sampled at every higher rate, so differences reflect the rate rather than sampling noise.
    The quotes needed for a year-ago comparison are co-located before being replicated for each rate.
    """
    rate = col("fault_rate")
    corrupt_draw, copy_draw = (
        deterministic_uniform("ticket", lit(fault)) for fault in ("corrupt", "copy")
    )
    valid_df = cleaning.filter_valid_quotes(quotes).select(
        "product_id", "category_id", "date", "price", "sales"
    )
    keyed_df = _with_sampling_keys(valid_df, seed, "sensitivity")
    span = get_comparable_span(keyed_df)

    def compute_totals_per_rate(df: DataFrame) -> DataFrame:
        faulty_df = (
            df.withColumn("fault_rate", explode(lit(sorted({0.0, *map(float, rates)}))))
            .withColumn(
                "price", when(corrupt_draw < rate, -1.0).otherwise(col("price"))
            )
            .withColumn("is_copy", _explode_copy_flag(copy_draw < rate / 2))
        )
        summary_df = cleaning.summarise_quotes(
            faulty_df.filter(is_valid_price("price")), within=["fault_rate"]
        )
        return compute_year_ago_totals(
            cleaning.finalise_facts(summary_df, "fault_rate"),
            (*ITEM_KEY, "fault_rate"),
            span,
        )

    matched_df = transform_by_key(
        keyed_df.withColumn(LOT, anniversary("date")),
        ["product_id", LOT],
        compute_totals_per_rate,
    )
    levels_df = level_sums(matched_df, "pair_count", *COMPONENTS, within=["fault_rate"])
    return _compare_with_baseline(levels_df.withColumn("index_value", fisher()), rates)


def _compare_with_baseline(levels_df: DataFrame, rates: Sequence[float]) -> DataFrame:
    results_by_rate = map_from_entries(
        collect_list(struct("fault_rate", struct("index_value", "pair_count")))
    )
    baseline, faulty = (
        try_element_at("runs", rate) for rate in (lit(0.0), col("fault_rate"))
    )
    shift = faulty["index_value"] - baseline["index_value"]
    remaining_pairs = coalesce(F.sum(faulty["pair_count"]), lit(0))
    return (
        levels_df.groupBy(*LEVEL_KEY)
        .agg(results_by_rate.alias("runs"))
        .filter(baseline["index_value"].isNotNull())
        .withColumn("fault_rate", explode(lit(sorted({*map(float, rates)}))))
        .groupBy("fault_rate", "dimension")
        .agg(
            count("*").alias("baseline_points"),
            count_if(shift.isNull()).alias("lost_points"),
            (1 - remaining_pairs / F.sum(baseline["pair_count"])).alias(
                "lost_pair_share"
            ),
            F.round(avg(shift), 6).alias("mean_shift"),
            F.round(avg(F.abs(shift)), 6).alias("mean_abs_shift"),
            F.round(F.max(F.abs(shift)), 6).alias("max_abs_shift"),
        )
    )


def _explode_copy_flag(is_sampled: Column) -> Column:
    return explode(when(is_sampled, lit([False, True])).otherwise(lit([False])))


def _monthly_sample_size(rate: float) -> Column:
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    return col("quotes_total") * lit(Decimal(str(rate)))


def _flag_monthly_samples(
    quotes: DataFrame, seed: int, salt: str, sample_sizes: Mapping[str, Column]
) -> DataFrame:
    """Add ``ym`` and, for each named sample size n, a flag marking the month's n lowest sampling keys."""
    month = coalesce(year_month(parse_quote_date("change_date")), lit(_UNDATED_MONTH))
    keyed_df = _with_sampling_keys(quotes.withColumn("ym", month), seed, salt)
    weighted_df = keyed_df.withColumn("quotes", lit(1))
    leading_byte = shiftright("ticket", 56)
    boundary_df = get_values_at_positions(
        weighted_df,
        ["ym"],
        "ticket",
        ["quotes"],
        list(sample_sizes.values()),
        leading_byte,
    )
    cutoff_aggs = [
        F.max(when(col("quotes_before") < n, col("ticket"))).alias(flag)
        for flag, n in sample_sizes.items()
    ]
    cutoffs_df = checkpoint(boundary_df.groupBy("ym").agg(*cutoff_aggs))
    return (
        keyed_df.join(
            broadcast(cutoffs_df), "ym"
        )  # Safe to broadcast: one row per calendar month
        .withColumns(
            {
                flag: coalesce(col("ticket") <= col(flag), lit(False))
                for flag in sample_sizes
            }
        )
        .withColumn("ym", nullif("ym", lit(_UNDATED_MONTH)))
        .drop("ticket")
    )


def _with_sampling_keys(df: DataFrame, seed: int, salt: str) -> DataFrame:
    """Add a sampling key, numbering duplicates so each gets its own. Large groups explode in chunks across tasks."""
    copies = col("copies")
    digest = null_safe_hash(lit(seed), lit(salt), *df.columns)
    counts_df = stage(
        aggregate_by_key(df, df.columns, count("*").alias("copies"))
    ).withColumn("digest", digest)
    chunk_size = lit(_COPIES_PER_CHUNK)
    extra_chunks_df = counts_df.filter(copies > chunk_size).withColumn(
        "first", explode(sequence(chunk_size, copies - 1, chunk_size))
    )
    return (
        counts_df.withColumn("first", lit(0))
        .unionByName(repartition_for_fanout(extra_chunks_df, "digest", "first"))
        .withColumn(
            "copy_no",
            explode(sequence("first", least(col("first") + chunk_size, copies) - 1)),
        )
        .select(
            *df.columns,
            shiftrightunsigned(xxhash64("digest", "copy_no"), 1).alias("ticket"),
        )
    )
