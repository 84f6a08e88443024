"""Skew-resistant join and fan-out helpers that keep tasks balanced for any input size or key distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from basketline.limits import BROADCAST_BYTES, ROWS_PER_TASK, get_limit
from basketline.sources.scratch import checkpoint

_HOT_KEY_BYTES = 24
_SMALL_BYTES = 1024 * 1024
_SAMPLED_PER_SALT = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join without letting skewed keys in ``df`` overload a task.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled with the hot keys
    salted. Estimating its size evaluates the lookup, so checkpoint it first if it is expensive to compute.
    """
    if _size_in_bytes(lookup_df) <= get_limit(df, BROADCAST_BYTES):
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, list(on), how)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out, where input size alone would yield too few tasks."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def _size_in_bytes(df: DataFrame) -> int:
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * (array_size(name) + 2)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_sizes + array_sizes),
        lit(8 * (len(df.columns) + 1)),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count; other keys aren't replicated.

    Key frequencies are estimated from a sample, which affects only partitioning, never the join result.
    """
    key_hash = xxhash64(*on)
    rows_per_salt = get_limit(df, ROWS_PER_TASK)
    samples_per_salt = min(rows_per_salt, _SAMPLED_PER_SALT)
    hot_keys_df = checkpoint(
        df.sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(ceil(count("*") / samples_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    # If there are too many hot keys to broadcast, increase the rows per salt so that the remaining ones fit.
    max_hot_keys = max(get_limit(df, BROADCAST_BYTES), _SMALL_BYTES) // _HOT_KEY_BYTES
    num_hot_keys, total_salts = hot_keys_df.agg(count("*"), F.sum("_salts")).first()
    if num_hot_keys > max_hot_keys:
        hot_keys_df = hot_keys_df.withColumn(
            "_salts", ceil(col("_salts") * max_hot_keys / total_salts)
        ).filter(col("_salts") > 1)
    num_salts = coalesce("_salts", lit(1))
    # Salts must be deterministic across task retries, so exclude floating-point columns from the hash:
    # sums may differ in the last bit. The partition ID spreads exact duplicates across salts.
    hash_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
    row_salt = pmod(xxhash64(*hash_columns, spark_partition_id()), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left_df, right_df = (
        side_df.withColumn("_key", key_hash)
        .join(broadcast(hot_keys_df), "_key", "left")
        .select(*side_df.columns, salt.alias("_salt"))
        for side_df, salt in ((df, row_salt), (lookup_df, exploded_salts))
    )
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")
