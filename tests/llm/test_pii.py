"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic or published test values."""

from __future__ import annotations

import random

from basketline.llm.pii import CORE_RECOGNIZERS, find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

CARD = "4111 1111 1111 1111"
CORE_KINDS = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
FRAGMENTS = [
    *"ab.@-+_ ()0195\né🙂",
    *["ann@example.org", "10.0.0.255", "1.2.3.256", "007.0.00.1"],
    *[CARD, "4111111111111112", "+1 (555) 555-0100", " order "],
]


def detect_spans(spark, texts):
    spans_by_doc_id = dict(
        find_pii(documents(spark, enumerate(texts))).select("doc_id", "spans").collect()
    )
    return [spans_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(600)]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", *random_texts]
    actual = [
        [span[:3] for span in spans if span.kind in CORE_KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [brute_force.core_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == CORE_KINDS


def test_detects_extended_pii_kinds_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": ["iban"],
        "pay GB82WEST12345698765432.": ["iban"],
        "to BE68 5390 0754 7034 ASAP": ["iban"],
        "pay GB83WEST12345698765432.": [],
        "her SSN is 219-09-9999": ["ssn"],
        "part 219-09-9999": [],
        "her SSN is 666-09-9999": [],
        "call (555) 555-0123 today": ["local_phone"],
        "room (555) 555-0123 today": [],
        "call about invoice 555-555-0123": [],
        'token = "0123456789abcdef0123456789abcdef"': ["secret"],
        "api_key=0123456789abcdef0123456789abcdef": ["secret"],
        "commit 0123456789abcdef0123456789abcdef": [],
        f"{CARD} and +1 (555) 555-0100": ["card", "phone"],
        f"{CARD} 12 2030": ["adjoining_card"],
        "+1 (555) 555-0100 4111111111111111": ["adjoining_phone", "adjoining_card"],
        "the key is incomprehensibilitiesness": [],
    }
    assert (
        dict(
            zip(
                cases,
                (
                    [span.kind for span in spans]
                    for spans in detect_spans(spark, list(cases))
                ),
            )
        )
        == cases
    )


def test_context_words_adjust_score_without_dropping_core_spans(spark):
    texts = [
        f"Credit card {CARD}",
        f"just {CARD}",
        f"card{' ' * 60}{CARD}",
        f"serial {CARD}",
    ]
    boosted, baseline, out_of_window, penalized = (
        span.score for (span,) in detect_spans(spark, texts)
    )
    assert boosted > baseline == out_of_window > penalized


def test_context_window_extends_past_other_matches(spark):
    # These numbers and tokens are synthetic test values.
    cases = {
        "SSN 123-45-6789, 234-56-7890": "SSN [SSN], [SSN]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "call 555-555-0123 or 555-555-0124": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        f"token {'a1' * 12}, {'b2' * 12}": "token [SECRET], [SECRET]",
        f"é SSN 123-45-6789{'🙂' * 25}234-56-7890": f"é SSN [SSN]{'🙂' * 25}[SSN]",
        f"é SSN 123-45-6789{'🙂' * 26}234-56-7890": f"é SSN [SSN]{'🙂' * 26}234-56-7890",
    }
    assert list(map(len, detect_spans(spark, list(cases)))) == [2, 2, 2, 2, 2, 1]
    assert sorted(redact_pii(documents(spark, enumerate(cases))).collect()) == list(
        enumerate(cases.values())
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = ["1" * 300_000, "a" * 300_000 + " @", "1 " * 100_000, "+1" + " " * 200_000]
    texts += ["a@" + "b." * 100_000 + "c", "é a@b.cd " * 20_000]
    *long_run_spans, long_domain_spans, repeated_email_spans = detect_spans(
        spark, texts
    )
    assert long_run_spans == [[]] * 4
    assert [span[:3] for span in long_domain_spans] == [("email", 0, len(texts[4]))]
    assert [span.start for span in repeated_email_spans] == list(
        range(2, len(texts[5]), 9)
    )


def test_redaction_replaces_only_pii_spans(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing here 1.2.3", "nothing here 1.2.3"),
        (
            f"\ufeff🙂 ann@example.org,\ufeff{CARD}\n10.0.0.1",
            "\ufeff🙂 [EMAIL],\ufeff[CARD]\n[IP]",
        ),
        ("é root@10.0.0.1.example.org é", "é [EMAIL] é"),
        ("é root@10.0.0.1.example.org é", "é [EMAIL] é"),
        ("é a@b.cd " * 20_000, "é [EMAIL] " * 20_000),
    ]
    docs_df = documents(spark, [(None, text) for text, _ in cases])
    docs_df = with_conflicting_columns(docs_df, "spans").selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (None, after, "mine", -1 if after == before else len(after))
        for before, after in cases
    ]
    assert sorted(map(tuple, redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )
