"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust scores.

All logic uses native row-level expressions, so there is no shuffle. The patterns never backtrack over a run of
characters and offsets come from prefix sums, so runtime stays near linear even with very many or very long matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from basketline.functions.columns import evaluate_once
from basketline.llm import validators
from basketline.llm.expressions import let, prefix_scan, text_or_empty

MIN_SCORE = 0.5

_SPAN_FIELDS = ("kind", "start", "end", "score")
_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2
# Words that suggest a number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "isbn",
    "sku",
    "order",
    "invoice",
    "serial",
    "checksum",
    "commit",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Matches that pass ``validator`` start at ``score``; ``context`` words boost it.

    ``markers`` is the body of a regex character class, and every valid match must contain one of its characters.
    Matches from a ``fallback`` recognizer are kept only if no other span covers them.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    markers: str = "0-9"
    fallback: bool = False


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
# Country codes by IBAN length. Other countries are matched by character grouping only.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
_IBAN_PATTERNS = [
    *(
        rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]

# These four base scores are high enough that the context penalty never drops a valid match below ``MIN_SCORE``.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "kontakt", "courriel", "correo"),
        markers="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("ip", "address", "host", "server", "client", "login"),
        validators.is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, _CARD_WORDS, validators.is_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _PHONE_WORDS,
        validators.is_phone_number,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(_IBAN_PATTERNS)})(?![A-Za-z0-9])",
        0.85,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        validators.is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        validators.is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        0.3,
        _PHONE_WORDS,
        validators.is_phone_number,
    ),
    Recognizer(
        "secret",
        r"[\w/+-]{20,}+={0,2}",
        0.25,
        (
            "token",
            "secret",
            "password",
            "passwd",
            "key",
            "apikey",
            "bearer",
            "credential",
        ),
        validators.mixes_letters_and_digits,
    ),
    # The core patterns greedily consume an adjacent number, such as an expiry date, and then fail validation.
    Recognizer(
        "adjoining_card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        0.6,
        _CARD_WORDS,
        validators.is_card_number,
        fallback=True,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        0.6,
        _PHONE_WORDS,
        validators.is_phone_number,
        fallback=True,
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``kind``, ``start``, ``end`` and ``score`` structs, sorted by start and then recognizer order.

    Offsets are zero-based code points, and ``end`` is exclusive. Each recognizer finds its leftmost non-overlapping
    matches; a match that fails validation is dropped without retrying its substrings. Different kinds may overlap.
    """
    text = text_or_empty(text)

    def find_all_spans(utf32: Column) -> Column:
        return concat(
            *[
                _find_validated_spans(text, utf32, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            ]
        )

    candidates = let(encode(text, "UTF-32"), find_all_spans)
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    ]
    sorted_spans = _drop_contained_spans(
        sort_array(F.filter(candidates, lambda span: span["score"] >= min_score)),
        fallback_kinds,
    )
    # Cheap prefilter: skip all recognizer patterns when the text has no marker character.
    has_marker = text.rlike(
        f"[{''.join(sorted({recognizer.markers for recognizer in recognizers}))}]"
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(*[span[name].alias(name) for name in _SPAN_FIELDS]),
    )
    return when(has_marker, spans).otherwise(array())


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``pii_spans`` of each row's text. Null or empty text has no spans.

    Every row is preserved and scanned in full, regardless of id, length or duplicates. An existing ``spans``
    column is overwritten, and empty input returns no rows.
    """
    return docs.withColumn(
        "spans", evaluate_once(pii_spans(col("text"), recognizers, min_score))
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, and update ``n_chars`` if present.

    Overlapping spans share the first span's placeholder. All rows are preserved, including duplicates. Rows without
    PII are unchanged, including those with null text.
    """
    text = col("text")
    masked = let(
        pii_spans(text, recognizers, min_score),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
    )
    text_versions_df = docs.withColumn(
        "text", evaluate_once(struct(masked.alias("new"), text.alias("old")))
    )
    updates = {"text": coalesce(text["new"], text["old"])}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            F.length(text["new"]).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return text_versions_df.withColumns(updates)


def _find_validated_spans(
    text: Column, utf32: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return one recognizer's validated, scored spans. Offsets into ``utf32`` come from splitting on the pattern."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = get(matches, i)
            start = end - F.length(match)
            score = _score(recognizer, _extract_context(utf32, start, end))
            fields = {
                "start": start,
                "rank": rank,
                "end": end,
                "kind": recognizer.kind,
                "score": score,
            }
            return when(
                is_valid(match),
                struct(*[lit(value).alias(name) for name, value in fields.items()]),
            )

        end_deltas = transform(
            matches, lambda match, i: F.length(get(gaps, i)) + F.length(match)
        )
        return array_compact(
            transform(prefix_scan(end_deltas, lambda a, b: a + b), build_span)
        )

    def is_valid(match: Column) -> Column:
        return recognizer.validator(match) if recognizer.validator else lit(True)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _drop_contained_spans(sorted_spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of the given ``kinds`` that are contained in an earlier span."""

    def filter_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda s, i: (i == 0)
            | ~s["kind"].isin(*kinds)
            | (s["end"] > get(max_ends, i - 1)),
        )

    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: filter_spans(spans, max_ends),
        ),
    )


def _extract_context(utf32: Column, start: Column, end: Column) -> Column:
    """Return the text on both sides of a span, including any other matches."""
    before = _slice_utf32(utf32, greatest(start - _CONTEXT_CHARS, lit(0)), start)
    return concat_ws(
        " ",
        _decode_utf32(before),
        _decode_utf32(_slice_utf32(utf32, end, end + _CONTEXT_CHARS)),
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    def adjust_score(context_text: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
            return context_text.rlike(pattern).cast("int") if words else lit(0)

        score = (
            recognizer.score
            + _CONTEXT_BOOST * contains_any(recognizer.context)
            - _CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(least(score, lit(1.0)), 4)

    return let(context, adjust_score)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing in fixed-width UTF-32 to avoid scanning the text for each offset."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = encode(
                concat(lit("["), upper(span["kind"]), lit("]")), "UTF-32"
            )
            return when(
                span["start"] >= previous_end,
                _decode_utf32(
                    concat(
                        _slice_utf32(utf32, previous_end, span["start"]), placeholder
                    )
                ),
            )

        suffix = _decode_utf32(
            _slice_utf32(utf32, element_at(max_ends, -1), F.length(text))
        )
        return concat_ws("", transform(spans, build_segment), suffix)

    running_max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    return substring(utf32, 4 * start + 1, 4 * (end - start))


def _decode_utf32(utf32: Column) -> Column:
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
    return decode(
        concat(lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), utf32), "UTF-32"
    )
