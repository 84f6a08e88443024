"""Naive reference implementations of the operators, used to compute expected results in tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import Rows, split_lowercase_words, words

END_TOKEN = " "


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def core_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = split_lowercase_words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def duplicate_groups(rows: Rows) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return components(list(shingle_sets), edges)


class SuffixTree:
    """Reference language model that stores next-token counts for every context in a dictionary."""

    def __init__(
        self, texts, max_depth=4, min_count=20, min_divergence=0.05, discount=0.85
    ):
        self.max_depth = max_depth
        self.discount = discount
        self.after: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for contexts, token in self._positions(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.total = defaultdict(
            int,
            {
                context: next_counts.total()
                for context, next_counts in self.after.items()
            },
        )
        frequent_contexts = [
            context
            for context in self.after
            if context and self.total[context] >= min_count
        ]
        informative_contexts = [
            context
            for context in frequent_contexts
            if self._divergence(context) >= min_divergence
        ]
        self.retained = {
            context[start:]
            for context in informative_contexts
            for start in range(len(context))
        }

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        unigram_counts = self.after[()]
        positions = list(self._positions(text))
        base_score = score = 0.0
        for contexts, token in positions:
            probability = (unigram_counts[token] + 1) / (
                self.total[()] + len(unigram_counts) + 1
            )
            base_score += math.log10(probability)
            for context in filter(self.retained.__contains__, contexts):
                next_counts = self.after[context]
                backoff_mass = self.discount * len(next_counts) * probability
                probability = (
                    max(next_counts[token] - self.discount, 0) + backoff_mass
                ) / self.total[context]
            score += math.log10(probability)
        return (
            len(positions),
            sum(token in unigram_counts for _, token in positions),
            base_score,
            score,
        )

    def _divergence(self, context: tuple) -> float:
        next_counts = self.after[context]
        total = self.total[context]
        suffix = context[1:]
        expected_counts = {
            token: total * self.after[suffix][token] / self.total[suffix]
            for token in next_counts
        }
        divergence = (
            sum(
                n * math.log(n / expected_counts[token])
                for token, n in next_counts.items()
            )
            / total
        )
        return divergence - (len(next_counts) - 1) * math.log(total) / (2 * total)

    def _positions(self, text: str | None):
        tokens = [
            *[END_TOKEN] * self.max_depth,
            *split_lowercase_words(text),
            END_TOKEN,
        ]
        for index in range(self.max_depth, len(tokens)):
            yield [
                tuple(tokens[index - depth : index])
                for depth in range(self.max_depth + 1)
            ], tokens[index]
