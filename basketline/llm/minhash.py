"""Shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012) on 8-bit signatures (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from basketline.llm.batches import (
    chain,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    slice_by_size,
    hash_words,
)

_BATCH_SIZE = 32
_COLLISION_PROBABILITY = 1 / 256
_GRID_SIZE = 2000
_SHINGLES_IN_CACHE = 60_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least
    ``percent``. A pair is a candidate if any of ``bands`` LSH bands of ``band_rows`` hashes matches; by default the
    false negative rate at the threshold is 1 in 190,000. Candidates are then compared on up to ``sketch_hashes`` more
    hashes, and pruned once the posterior probability of meeting the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    sketch_hashes: int = 256
    miss_probability: float = 1e-6

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A too-short text has one, or none if wordless."""
        word_hashes, word_counts = hash_words(texts)
        ngram_hashes = [mix64(word_hashes)]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(chain(ngram_hashes[-1][:-1], word_hashes[length:]))
        shingle_sets = []
        for start, count in zip(
            sizes_to_offsets(word_counts).tolist(), word_counts.tolist()
        ):
            length = min(max(count, 1), self.shingle_words)
            shingles = np.sort(
                ngram_hashes[length - 1][start : start + count - length + 1]
            )
            shingle_sets.append(shingles[find_run_starts(shingles)])
        return shingle_sets

    def signatures(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of LSH band keys and a row of sketch bytes for each set. Sets must be non-empty.

        Bands and sketches use different hash functions, so a band collision does not bias the sketch comparison.
        """
        num_band_hashes = self.bands * self.band_rows
        minhashes = _compute_minhashes(
            shingle_sets, num_band_hashes + self.sketch_hashes
        ).astype(np.uint64)
        band_keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            band_keys = chain(
                band_keys, minhashes[:, row : num_band_hashes : self.band_rows]
            )
        return band_keys.view(np.int64), mix64(minhashes[:, num_band_hashes:]).astype(
            np.uint8
        )

    def plausible(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of pairs that pass the size and sketch filters. ``left`` and ``right`` are row indices."""
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        candidates = np.flatnonzero(100 * smaller >= self.percent * larger)
        matches = np.zeros(len(candidates), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = np.ascontiguousarray(
                sketches[:, batch_index * _BATCH_SIZE : (batch_index + 1) * _BATCH_SIZE]
            )
            matches += np.einsum(
                "ij->i",
                (batch[left[candidates]] == batch[right[candidates]]).view(np.uint8),
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def confirmed(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        combined = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative matches needed to keep a pair after each batch, assuming a uniform prior on similarity."""
        similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        min_matches = []
        for num_compared in range(_BATCH_SIZE, self.sketch_hashes + 1, _BATCH_SIZE):
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[
                :, min(self.percent * _GRID_SIZE // 100, _GRID_SIZE - 1) :
            ].sum(axis=1) / posterior.sum(axis=1)
            min_matches.append(int(np.argmax(tail_prob >= self.miss_probability)))
        return min_matches


def _compute_minhashes(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return each set's MinHash values. Shingle hashes are well mixed, so odd multipliers suffice as permutations."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], dtype=np.int64)
    minhashes = np.empty((num_hashes, len(shingle_sets)), np.uint32)
    for chunk in slice_by_size(sizes, _SHINGLES_IN_CACHE):
        values = np.concatenate(shingle_sets[chunk]).astype(np.uint32) | 1
        starts = sizes_to_offsets(sizes[chunk])[:-1]
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row[chunk]
            )
    return np.ascontiguousarray(minhashes.T)
