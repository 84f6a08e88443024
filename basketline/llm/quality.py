"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from basketline.functions.columns import evaluate_once
from basketline.llm.decision_lists import (
    Rule,
    get_rule_features,
    first_matching_rule,
    learn_rules,
)
from basketline.llm.expressions import let
from basketline.llm.text_statistics import COUNTS, FEATURES, text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
VERDICT_COLUMNS = (*COUNTS, "base_failed", "kept", "rule")

# A rule covering a smaller fraction of the examples is more likely to fit label noise than a real quality problem.
_MIN_COVERAGE_FRACTION = 0.002


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn document rejection rules from ``labels`` (``doc_id``; ``quality``, 0 for bad and 1 for good).

    Samples at most ``max_examples`` labelled documents by id hash, then trains on those that pass the fixed rules.
    Other label values and labels without a matching document are ignored. A document with conflicting labels
    counts as good, and duplicates count once. Returns no rules unless both classes are present.
    """
    sampled_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select(
            "doc_id",
            "bad",
            evaluate_once(text_statistics(col("text"))).alias("statistics"),
        )
        .groupBy("doc_id", "bad")
        .agg(F.max("statistics").alias("statistics"))
        .filter(~_fails_fixed_rules(col("statistics")))
        .select("doc_id", "bad", "statistics.*")
        .collect()
    )
    rows.sort()
    features = {
        name: np.array([row[name] for row in rows], dtype=float) for name in FEATURES
    }
    is_bad = np.array([row.bad for row in rows], dtype=bool)
    return learn_rules(
        features, is_bad, min_cover=max(2, round(_MIN_COVERAGE_FRACTION * len(rows)))
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``kept`` and the first matching learned ``rule``, if any.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, and texts with over half
    their words in repeated windows. A document is kept if it passes these checks and matches no learned rule. Each
    row is evaluated independently on its full text, regardless of id or duplicates. Existing columns with the
    output names are overwritten, and empty input returns no rows.
    """
    evaluated_df = docs.withColumn("kept", evaluate_once(_verdict(rules)))
    return evaluated_df.withColumns(
        {name: col("kept")[name] for name in VERDICT_COLUMNS}
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return docs.filter(_verdict(rules)["kept"])


def _verdict(rules: Sequence[Rule]) -> Column:
    def apply_rules(statistics: Column) -> Column:
        base_failed = _fails_fixed_rules(statistics)
        matched_rule = first_matching_rule(rules, statistics)
        counts = [statistics[name].alias(name) for name in COUNTS]
        passed = ~base_failed & matched_rule.isNull()
        return struct(
            *counts,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            matched_rule.alias("rule"),
        )

    return let(text_statistics(col("text"), get_rule_features(rules)), apply_rules)


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
