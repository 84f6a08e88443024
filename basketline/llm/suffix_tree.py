"""The contexts of a probabilistic suffix tree, and the arithmetic that tasks do with them.

Node 0 is the root, the empty context. A node's parent is its context without the earliest token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketline.llm.batches import (
    chain,
    factorize_hashes,
    argsort_hashes,
    indices_within_groups,
    find_run_starts,
    hash_words,
)

ROOT = 0
# The token after a text's last word. It also fills the contexts before a text's first word.
END = 1

_NODE_BITS = 32
# Paths are followed for so many tokens at a time, which keeps the arrays in between small.
_CHUNK_SIZE = 1 << 15


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text followed by ``END``, and the number of tokens in each text."""
    words, counts = hash_words(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def token_before(
    tokens: np.ndarray, positions: np.ndarray, distance: int, nearer: np.ndarray | None
) -> np.ndarray:
    """The token so far before each position. ``nearer`` is the one after it; no context reaches into another text."""
    earlier = tokens.take(positions - distance, mode="wrap")
    return earlier if nearer is None else np.where(nearer == END, nearer, earlier)


def find_frequent_contexts(
    tokens: np.ndarray, max_depth: int, least: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per depth, the contexts that occur ``least`` times or more: depth, hashes, their parents' hashes, counts."""
    positions = np.arange(len(tokens))
    parents = np.zeros_like(tokens)
    earliest = None
    for depth in range(1, max_depth + 1):
        earliest = token_before(tokens, positions, depth, earliest)
        contexts = chain(parents, earliest)
        order = argsort_hashes(contexts)
        starts = find_run_starts(contexts[order])
        counts = np.diff(starts, append=len(order))
        examples = order[starts[counts >= least]]
        yield depth, contexts[examples], parents[examples], counts[counts >= least]
        # A longer context can't be more common than its suffix.
        extended = order[np.repeat(counts >= least, counts)]
        positions = positions[extended]
        parents = contexts[extended]
        earliest = earliest[extended]


@dataclass(frozen=True)
class ContextTree:
    """Contexts that are closed under taking suffixes. Node ``n`` has the hash ``hashes[n]``; these rise."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def longest_suffixes(self, tokens: np.ndarray) -> np.ndarray:
        """For each token, the deepest node that the tokens before it lead to."""
        nodes = np.zeros(len(tokens), np.uint32)
        positions = np.arange(len(tokens))
        contexts = np.zeros_like(tokens)
        earliest = None
        for depth in range(1, self.depths.max() + 1):
            earliest = token_before(tokens, positions, depth, earliest)
            contexts = chain(contexts, earliest)
            found = (
                pc.index_in(contexts, pa.array(self.hashes)).fill_null(ROOT).to_numpy()
            )
            known = found != ROOT
            positions = positions[known]
            contexts = contexts[known]
            earliest = earliest[known]
            nodes[positions] = found[known]
        return nodes

    def paths_beyond(
        self,
        tokens: np.ndarray,
        nodes: np.ndarray,
        max_depth: int,
        wanted: Callable[[np.ndarray], np.ndarray] | None,
    ) -> np.ndarray:
        """Row ``n`` has the contexts that are ``n + 1`` tokens longer than ``nodes``; 0 from the first unwanted one."""
        paths = np.zeros((max(1, max_depth), len(tokens)), np.uint64)
        last_end = _previous_end_positions(tokens)
        extensible = np.flatnonzero((self.depths < max_depth).take(nodes))
        for start in range(0, len(extensible), _CHUNK_SIZE):
            positions = extensible[start : start + _CHUNK_SIZE]
            contexts = self.hashes.take(nodes[positions])
            depths = self.depths.take(nodes[positions]) + 1
            for path in paths[:max_depth]:
                contexts = chain(
                    contexts,
                    tokens[np.maximum(positions - depths, last_end[positions])],
                )
                if wanted:
                    going = np.flatnonzero(wanted(contexts))
                    positions = positions[going]
                    contexts = contexts[going]
                    depths = depths[going]
                path[positions] = contexts
                going = np.flatnonzero(depths < max_depth)
                positions = positions[going]
                contexts = contexts[going]
                depths = depths[going] + 1
        return paths

    def steps_of(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Where the tokens lie that lead so many steps beyond each position's node, one path after another."""
        nearest = np.repeat(positions - self.depths.take(nodes) - 1, lengths)
        return np.maximum(
            nearest - indices_within_groups(lengths),
            np.repeat(_previous_end_positions(tokens).take(positions), lengths),
        )

    def paths_along(
        self, nodes: np.ndarray, lengths: np.ndarray, steps: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """``paths_beyond`` again, from the tokens that ``steps_of`` points to."""
        paths = np.zeros((max_depth, len(nodes)), np.uint64)
        rows = np.arange(len(nodes))
        contexts = self.hashes.take(nodes)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        for step in range(lengths.max()):
            going = np.flatnonzero(lengths[rows] > step)
            rows = rows[going]
            paths[step, rows] = contexts = chain(
                contexts[going], steps[starts[rows] + step]
            )
        return paths

    def ends_of(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """The deepest node on each path of contexts."""
        nodes = np.zeros(len(paths[0]), np.uint32)
        rows = np.arange(len(paths[0]))
        for contexts in paths:
            rows = rows[argsort_hashes(contexts[rows])]
            at = np.minimum(
                np.searchsorted(self.hashes, contexts[rows]), len(self.hashes) - 1
            )
            known = (self.hashes[at] == contexts[rows]) & (at != ROOT)
            rows = rows[known]
            nodes[rows] = at[known]
        return nodes

    def states_keeping(self, passed: np.ndarray) -> np.ndarray:
        """Each node's longest suffix in the tree that keeps the ``passed`` nodes and their suffixes."""
        kept = passed.copy()
        states = np.arange(len(passed), dtype=np.uint32)
        levels = [
            np.flatnonzero(self.depths == depth)
            for depth in range(1, self.depths.max() + 1)
        ]
        for level in reversed(levels):
            kept[self.parents[level[kept[level]]]] = True
        for level in levels:
            states[level] = np.where(kept[level], level, states[self.parents[level]])
        return states


@dataclass(frozen=True)
class Vocabulary:
    """Short codes for frequent tokens, the smallest for the most frequent. All other tokens have the code 0."""

    by_code: np.ndarray
    rising: np.ndarray
    codes: np.ndarray

    @classmethod
    def ranked(cls, tokens: np.ndarray, counts: np.ndarray) -> Vocabulary:
        listed = tokens[np.lexsort((tokens, -counts))]
        order = np.argsort(listed)
        return cls(
            np.insert(listed, 0, 0), listed[order], (order + 1).astype(np.uint32)
        )

    def codes_of(self, tokens: np.ndarray) -> np.ndarray:
        distinct, places = factorize_hashes(tokens)
        return (
            _lookup_or_default(self.rising, self.codes, distinct, 0)
            .astype(np.uint32)
            .take(places)
        )

    def decoded(self, codes: np.ndarray, unlisted: np.ndarray) -> np.ndarray:
        """The tokens again. ``unlisted`` has those with the code 0, in their order."""
        tokens = self.by_code.take(codes)
        tokens[codes == 0] = unlisted
        return tokens


@dataclass(frozen=True)
class Transitions:
    """How often tokens followed nodes. A key joins a token's place among the rising ``tokens`` with a node."""

    tokens: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(
        cls, tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> Transitions:
        distinct, places = factorize_hashes(tokens)
        keys = places << _NODE_BITS | nodes
        # Rows come as a few sorted runs, which a stable sort merges.
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        return cls(
            distinct,
            keys[order[starts]],
            np.add.reduceat(counts[order], starts, dtype=np.int64),
        )

    @classmethod
    def counted(cls, tokens: np.ndarray, nodes: np.ndarray) -> Transitions:
        """From one row per occurrence."""
        distinct, places = factorize_hashes(tokens)
        return cls(
            distinct, *np.unique(places << _NODE_BITS | nodes, return_counts=True)
        )

    @classmethod
    def from_runs(
        cls, tokens: np.ndarray, runs: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> Transitions:
        """From rows that are already distinct and in order, each token standing for a run of them."""
        return cls(
            tokens,
            np.repeat(np.arange(len(tokens)), runs) << _NODE_BITS | nodes,
            counts.astype(np.int64),
        )

    @property
    def places(self) -> np.ndarray:
        return self.keys >> _NODE_BITS

    @property
    def nodes(self) -> np.ndarray:
        return self.keys.astype(np.uint32)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.tokens[self.places], self.nodes, self.counts

    def with_suffixes(self, tree: ContextTree) -> Transitions:
        """From counts at the deepest nodes only, the counts at every node."""
        levels = [self.rows()]
        while (deeper := levels[-1][1] != ROOT).any():
            tokens, nodes, counts = (column[deeper] for column in levels[-1])
            levels.append((tokens, tree.parents[nodes], counts))
        return Transitions.summed(*map(np.concatenate, zip(*levels)))

    def places_of(self, tokens: np.ndarray) -> np.ndarray:
        """-1 for a token that was never seen."""
        return _lookup_or_default(self.tokens, np.arange(len(self.tokens)), tokens, -1)

    def counts_of(self, places: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return _lookup_or_default(
            self.keys, self.counts, places << _NODE_BITS | nodes, 0
        )


@dataclass(frozen=True)
class Branches:
    """Whole subtrees of a larger tree, under a stand-in root. ``anchors`` has the node that each hangs from there."""

    tree: ContextTree
    anchors: np.ndarray
    seen: Transitions

    @classmethod
    def grown(
        cls,
        tokens: np.ndarray,
        anchors: np.ndarray,
        paths: Sequence[np.ndarray],
        least: int,
    ) -> Branches:
        """The contexts that occur ``least`` times or more, from the path of each of their occurrences."""
        root = np.zeros(1, np.uint64)
        rows = np.arange(len(tokens))
        levels = [(root, root, np.zeros(1, np.int64), np.zeros(1, np.uint32))]
        above = np.zeros_like(tokens)
        visitors, visits = [], []
        for depth, contexts in enumerate(paths, 1):
            rows = rows[contexts[rows] != 0]
            rows = rows[argsort_hashes(contexts[rows])]
            starts = find_run_starts(contexts[rows])
            counts = np.diff(starts, append=len(rows))
            examples = rows[starts[counts >= least]]
            rows = rows[np.repeat(counts >= least, counts)]
            levels.append(
                (
                    contexts[examples],
                    above[examples],
                    np.full(len(examples), depth),
                    anchors[examples],
                )
            )
            visitors.append(rows)
            visits.append(counts[counts >= least])
            above = contexts
        hashes, parents, depths, anchors = map(np.concatenate, zip(*levels))
        order = np.argsort(hashes)
        parent_nodes = np.searchsorted(hashes[order], parents[order]).astype(np.uint32)
        places = np.zeros(len(tokens), np.int64)
        distinct, places[visitors[0]] = factorize_hashes(tokens[visitors[0]])
        nodes = np.repeat(np.argsort(order)[1:], np.concatenate(visits))
        keys, counts = np.unique(
            places[np.concatenate(visitors)] << _NODE_BITS | nodes, return_counts=True
        )
        tree = ContextTree(hashes[order], parent_nodes, depths[order])
        return cls(tree, anchors[order], Transitions(distinct, keys, counts))

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> Branches:
        hashes, parents, depths, anchors, *runs = arrays
        return cls(
            ContextTree(hashes, parents, depths.astype(np.int64)),
            anchors,
            Transitions.from_runs(*runs),
        )

    def arrays(self) -> list[np.ndarray]:
        tree, seen = self.tree, self.seen
        runs = np.bincount(seen.places).astype(np.uint32)
        return [
            tree.hashes,
            tree.parents,
            tree.depths,
            self.anchors,
            seen.tokens,
            runs,
            seen.nodes,
            seen.counts,
        ]

    def from_first_nodes(self) -> np.ndarray:
        """Which transitions are those of a node that hangs directly from the larger tree."""
        return (self.tree.parents == ROOT)[self.seen.nodes]

    def at_anchors(self) -> Transitions:
        """How many of each anchor's branches have seen each token."""
        seen, first = self.seen, self.from_first_nodes()
        keys = seen.places[first] << _NODE_BITS | self.anchors[seen.nodes[first]]
        return Transitions(seen.tokens, *np.unique(keys, return_counts=True))

    def kept_with(self, passed: np.ndarray) -> np.ndarray:
        """Which nodes have ``passed`` or are the suffix of one that has."""
        return self.tree.states_keeping(passed) == np.arange(len(passed))

    def per_node(self, terms: np.ndarray | None = None) -> np.ndarray:
        """The sum of ``terms`` over each node's transitions, or else their number."""
        return np.bincount(self.seen.nodes, terms, len(self.anchors)).astype(float)

    def keeping(self, passed: np.ndarray) -> Branches:
        """Only the ``passed`` nodes and their suffixes. The stand-in root keeps no counts."""
        tree = self.tree
        seen = self.seen
        kept = self.kept_with(passed)
        numbers = (np.cumsum(kept) - 1).astype(np.uint32)
        rows = kept[seen.nodes] & (seen.nodes != ROOT)
        places, runs = np.unique(seen.places[rows], return_counts=True)
        return Branches(
            ContextTree(
                tree.hashes[kept], numbers[tree.parents[kept]], tree.depths[kept]
            ),
            self.anchors[kept],
            Transitions.from_runs(
                seen.tokens[places], runs, numbers[seen.nodes[rows]], seen.counts[rows]
            ),
        )


def _previous_end_positions(tokens: np.ndarray) -> np.ndarray:
    """For each token, where the text before its own ends; -1 in the first text."""
    return (
        np.maximum.accumulate(
            np.where(np.roll(tokens, 1) == END, np.arange(len(tokens)), 0)
        )
        - 1
    )


def _lookup_or_default(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)
