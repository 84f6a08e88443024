from __future__ import annotations

import random

import numpy as np

from basketline.llm.decision_lists import Condition, Rule, learn_rules
from basketline.llm.quality import evaluate_quality, keep_good, learn_quality_rules
from basketline.llm.text_statistics import COUNTS
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "ab", "#|", "\n", "\n\n"]
    random_rows = [
        (None, " ".join(rng.choices(fragments, k=length))) for length in range(120)
    ]
    rows = [*make_edge_case_rows(), *random_rows, random_rows[-1]]
    results = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows), "kept", "n_words", "statistics"
        ),
        [],
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[name] for name in COUNTS) == brute_force.compute_text_counts(
            row.text
        )
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            != row.kept
        )
        assert row.statistics == "mine"


def test_learns_disjunction_of_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = dict(zip("abcde", rng.random((5, 6000))))
        return features, ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
            features["c"] > 0.9
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    rules = learn_rules(
        train_features, train_labels ^ (rng.random(6000) < 0.03), min_cover=12
    )
    assert len(rules) <= 4
    assert (
        np.any([rule.covers(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            dict(zip("abc", rng.random((3, 3000)))), rng.random(3000) < 0.2, min_cover=6
        )
        == []
    )


def test_learned_rules_reject_held_out_low_quality_text_and_keep_clean_text(spark):
    # Generate low-quality documents by corrupting clean text.
    transforms = [str.upper, lambda text: text.replace(" ", " ### "), *[str] * 4]
    docs_df = documents(
        spark,
        [
            (doc_id, transforms[doc_id % 6](generate_prose(doc_id, 80 + doc_id % 90)))
            for doc_id in range(480)
        ],
    )
    labels = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(300)]
    edge_case_labels = [labels[0], (None, 0), (301, None), (302, 7), (10**9, 0)]
    rules = learn_quality_rules(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
        max_examples=240,
    )

    accepted_rows = keep_good(
        with_conflicting_columns(docs_df, "kept"), rules
    ).collect()
    assert len(rules) == 2
    assert sorted((row.doc_id, row.kept) for row in accepted_rows) == [
        (n, "mine") for n in range(480) if n % 6 > 1
    ]


def test_reports_first_matching_rule(spark):
    long_uppercase_rule = Rule(
        (Condition("word_count", True, 100), Condition("capital_share", True, 0.5))
    )
    uppercase_rule = Rule((Condition("capital_share", True, 0.5),))
    docs_df = documents(
        spark,
        enumerate(
            [
                generate_prose(1, 200).upper(),
                generate_prose(1, 80).upper(),
                generate_prose(1, 200),
            ]
        ),
    )
    assert sorted(
        evaluate_quality(docs_df, [long_uppercase_rule, uppercase_rule])
        .select("doc_id", "kept", "rule")
        .collect()
    ) == [
        (0, False, "word_count > 100 AND capital_share > 0.5"),
        (1, False, "capital_share > 0.5"),
        (2, True, None),
    ]


def test_learns_no_rules_without_both_label_classes(spark):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id, 90)) for doc_id in range(6)]
    )
    for labels in ([], [(doc_id, 0) for doc_id in range(6)]):
        assert (
            learn_quality_rules(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
            == []
        )
