"""Size thresholds at which operators switch strategy. Each is a session config, and none affects results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lookup tables above this size are shuffled instead of broadcast.
BROADCAST_BYTES = "spark.basketline.broadcastBytes"
# A join key or value range with more rows than this is split across multiple tasks.
ROWS_PER_TASK = "spark.basketline.rowsPerTask"
# Target number of groups per task in a large aggregation.
GROUPS_PER_TASK = "spark.basketline.groupsPerTask"

_DEFAULTS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    ROWS_PER_TASK: 2_000_000,
    GROUPS_PER_TASK: 500_000,
}


def get_limit(df: DataFrame, config_key: str) -> int:
    """Return the limit configured in the Spark session of ``df``, or its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))
