"""Text quality counts and ratios, implemented as native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketline.llm.expressions import WORD_PATTERN, let, text_or_empty, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"[.!?][\x20\x09\x0D]*+(?:\n|\z)"
_WINDOW_WORDS = 3


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


# Each feature is a function of the text column and its counts struct.
FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "symbols_per_word": lambda text, counts: _ratio(
        counts["n_symbols"], counts["n_words"]
    ),
    "repeated_word_share": lambda text, counts: _ratio(
        counts["n_repeat_words"], counts["n_words"]
    ),
    "duplicate_line_share": lambda text, counts: _ratio(
        counts["n_dup_lines"], counts["n_lines"]
    ),
    "mean_word_length": lambda text, counts: _ratio(
        counts["word_chars"], counts["n_words"]
    ),
    "words_per_line": lambda text, counts: _ratio(counts["n_words"], counts["n_lines"]),
    "word_count": lambda text, counts: counts["n_words"].cast("double"),
    "capital_share": lambda text, counts: _ratio(
        regexp_count(text, lit(r"\p{Lu}")), counts["word_chars"]
    ),
    "digit_share": lambda text, counts: _ratio(
        regexp_count(text, lit("[0-9]")), counts["word_chars"]
    ),
    "finished_line_share": lambda text, counts: _ratio(
        regexp_count(text, lit(_SENTENCE_END)), counts["n_lines"]
    ),
}


def text_statistics(text: Column, features: Iterable[str] = FEATURES) -> Column:
    """Return a struct of ``COUNTS`` and the requested ``FEATURES`` for the full text, all 0 if it is null or empty.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: occurrences of ``# * $ % & | < >``.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated three-word window (trigram), including its first occurrence.
    """
    text = text_or_empty(text)
    return let(
        _compute_counts(text),
        lambda counts: struct(
            *[counts[name].cast("long").alias(name) for name in COUNTS],
            *[FEATURES[name](text, counts).alias(name) for name in features],
        ),
    )


def _compute_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).alias("n_symbols"),
            size(lines).alias("n_lines"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
            _count_words_in_repeated_windows(words).alias("n_repeat_words"),
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, comparing windows by 64-bit hash.

    The sort by position is skipped for texts with no repeats, which is the common case.
    """
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *[get(words, start + offset) for offset in range(_WINDOW_WORDS)]
        ),
    )

    def count_repeated_words(windows: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            let(let(sorted_windows, _repeated_window_starts), _count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > _WINDOW_WORDS, let(hashes, count_repeated_words)
    ).otherwise(0)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["hash"] == get(sorted_windows, i - 1)["hash"]) | (
            window["hash"] == get(sorted_windows, i + 1)["hash"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the next start to avoid double counting."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)
