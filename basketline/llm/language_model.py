"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The number of contexts is unbounded, so the tree is stored in two parts. The split does not affect results.

The trunk holds the contexts that precede a minimum fraction of all tokens, so it is small enough to broadcast. Its
transition counts are sharded by next token, which avoids skew from frequent contexts. All other contexts form branches,
each attached to a trunk node (its anchor). Branches are infrequent, so each one fits, with its counts, in a single
shard of a second table. A branch also stores the trunk probabilities of its observed tokens. A document's score is
therefore the sum of two independent terms: the trunk score of all its tokens, and a branch adjustment for some of them.

A text is tokenized into ASCII-lowercased words plus one end token. Tokens are compared by their 64-bit hashes.
The larger the corpus, the more tokens follow a branch context. Hashes don't compress, so these tokens and their
contexts are shuffled as compact vocabulary codes, and the hashes are reconstructed after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from basketline.llm.batches import (
    argsort_hashes,
    sizes_to_offsets,
    iter_rows,
    find_run_starts,
    iter_text_blocks,
    use_system_allocator,
)
from basketline.llm.expressions import fill_null_id, restore_null_id, text_or_empty
from basketline.llm.planes import PlaneCodec
from basketline.llm.ranges import get_shuffle_partitions
from basketline.llm.sieve import BloomFilter, build_sieve, hash_range_index
from basketline.llm.suffix_tree import (
    ROOT,
    Branches,
    ContextTree,
    Transitions,
    Vocabulary,
    find_frequent_contexts,
    tokenize_texts,
)
from basketline.operators.joins import lookup_join
from basketline.session import setting
from basketline.sources.scratch import ScratchFolder, checkpoint, stage
from basketline.sources.tasks import map_batches

_TRUNK_SHARE = 2e-5
_TOKENS_PER_SHARD = 2_000_000
_FEWEST_SHARDS = 32
_ROWS_BEFORE_MERGING = 1_000_000
_SIEVE_BITS_PER_CONTEXT = 32
_CODED_TOKENS = 1 << 18
# A document gets one partial sum per shard it touches. Above this many shards, the sums are larger than the text.
_SHARDS_PER_PASS = 100
# Capped because each pass reshuffles the model.
_MOST_PASSES = 4
_PACKETS = "shard int, tokens long, packet binary"
_SUMS = "doc_id long, n_tokens long, n_known long, base_score double, score double"
# Packets are large and already compressed. By default Parquet would buffer 100 of them and copy each several times.
_PACKET_FILES = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting, interpolated with the suffix's distribution. The root uses add-one smoothing.

    ``totals`` and ``distinct`` hold the total and distinct next-token counts for each node.
    """

    tree: ContextTree
    totals: np.ndarray
    distinct: np.ndarray
    discount: float

    def at_root(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.totals[ROOT] + self.distinct[ROOT] + 1)

    def after(
        self,
        transitions: Transitions,
        token_indices: np.ndarray,
        states: np.ndarray,
        root_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each token's smoothed probability in its state, given its root (unigram) probability."""
        context_probs, backoff_weights = self.weights(
            transitions, token_indices, states
        )
        return context_probs + backoff_weights * root_probs

    def weights(
        self, transitions: Transitions, token_indices: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability mass from non-root nodes and its backoff weight for the root."""
        context_probs = np.zeros(len(states))
        backoff_weights = np.ones(len(states))
        rows, nodes = np.arange(len(states)), states
        while (non_root := nodes != ROOT).any():
            rows, nodes = rows[non_root], nodes[non_root]
            discounted = np.maximum(
                transitions.counts_of(token_indices[rows], nodes) - self.discount, 0
            )
            context_probs[rows] += (
                backoff_weights[rows] * discounted / self.totals[nodes]
            )
            backoff_weights[rows] *= (
                self.discount * self.distinct[nodes] / self.totals[nodes]
            )
            nodes = self.tree.parents[nodes]
        return context_probs, backoff_weights


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree model. ``states`` maps each trunk node to its longest retained suffix.

    ``counts`` and ``branches`` have at most one packet per shard. ``sieve`` is a Bloom filter of the branch contexts.
    """

    smoothing: Smoothing
    states: np.ndarray
    counts: DataFrame
    branches: DataFrame
    sieve: BloomFilter
    vocabulary: Vocabulary
    max_depth: int
    shards: int

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.totals[ROOT])


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 20,
    min_divergence: float = 0.05,
    discount: float = 0.85,
) -> SuffixTreeModel:
    """Fit a model on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times, regardless of
    corpus size. It is retained if the Kullback-Leibler divergence of its next-token distribution from its suffix's
    is at least ``min_divergence`` nats. To correct for sampling noise, the Schwarz (BIC) penalty for the context's
    parameters is subtracted first. A model fitted on empty input gives every token probability 1.
    """
    texts = docs.select(text_or_empty().alias("text"))
    trunk, train_tokens = _build_trunk(texts, max_depth, _TRUNK_SHARE)
    shards = max(_FEWEST_SHARDS, math.ceil(train_tokens / _TOKENS_PER_SHARD))
    with _eager_shuffle_cleanup(docs), ScratchFolder(docs.sparkSession) as scratch:
        blocks = scratch.keep(
            _assign_context_nodes(texts, trunk), "blocks", **_PACKET_FILES
        )
        with _limit_packet_batch_size(docs):
            counts = stage(_count_transitions(blocks, trunk, shards), **_PACKET_FILES)
            totals, distinct, log_ratios = _aggregate_node_stats(counts, trunk)
            smoothing = Smoothing(trunk, totals, distinct, discount)
            vocabulary = _vocabulary(counts, shards)

            smoothing_bc = docs.sparkSession.sparkContext.broadcast(smoothing)
            candidates = _grow_branches(
                blocks, smoothing_bc, vocabulary, max_depth, min_count, shards
            )
            staged_candidates = scratch.keep(candidates, "grown", **_PACKET_FILES)
            scratch.clear("blocks")
            branches_with_stats = _colocate_with_counts(
                _lookup_anchor_stats(staged_candidates, counts, smoothing_bc, shards),
                staged_candidates,
                shards,
            )
            branches = stage(
                _prune_branches(branches_with_stats, smoothing_bc, min_divergence),
                **_PACKET_FILES,
            )
            anchors, num_contexts = _collect_anchors(branches)
            bloom_filter = build_sieve(
                branches,
                _iter_branch_contexts,
                1,
                _SIEVE_BITS_PER_CONTEXT * num_contexts,
            )

    divergence = _divergence(totals, distinct, log_ratios, totals[trunk.parents])
    is_retained = (totals >= min_count) & (divergence >= min_divergence)
    is_retained[anchors] = True
    states = trunk.states_keeping(is_retained)
    return SuffixTreeModel(
        smoothing, states, counts, branches, bloom_filter, vocabulary, max_depth, shards
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each ``doc_id``.

    ``score`` predicts each token from the longest retained suffix of its context; ``base_score`` uses only the
    root. A null or empty text is just the end token. Rows with the same id, including null, are summed.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    Large models score in several passes, so only one pass's shuffle files are on disk at a time.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.smoothing, model.states, model.sieve, model.vocabulary)
    )
    shards, max_depth = model.shards, model.max_depth

    def iter_token_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block, tokens, lengths in _tokenize_blocks(batches):
            yield tokens, model_bc.value[0].tree.longest_suffixes(tokens), np.repeat(
                block["doc_id"].to_numpy(), lengths
            )

    def pack_trunk_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _, states, *_ = model_bc.value
        for tokens, nodes, doc_ids in iter_token_contexts(batches):
            order = argsort_hashes(tokens)
            yield _pack_by_shard(
                tokens[order], states[nodes[order]], doc_ids[order], shards
            )

    def pack_branch_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        smoothing, _, bloom_filter, vocabulary = model_bc.value
        for tokens, nodes, doc_ids in iter_token_contexts(batches):
            yield _pack_paths(
                tokens,
                nodes,
                smoothing.tree,
                bloom_filter,
                vocabulary,
                max_depth,
                shards,
                doc_ids,
            )

    def score_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smoothing, *_, vocabulary = model_bc.value
        for _, packets in _group_by_shard(batches):
            yield from _compute_branch_gains(packets, smoothing, vocabulary, max_depth)

    def score_trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smoothing, *_ = model_bc.value
        for _, packets in _group_by_shard(batches):
            transitions = _empty_transitions()
            for row, arrays in packets:
                if row["is_counts"]:
                    transitions = Transitions.from_runs(*arrays)
                else:
                    yield _score_packet(smoothing, transitions, arrays)

    def score_texts(pass_texts: DataFrame) -> DataFrame:
        branch_packets = _colocate_with_counts(
            map_batches(pass_texts, pack_branch_requests, _PACKETS),
            model.branches,
            shards,
        )
        shard_gains = map_batches(
            branch_packets, score_branches, "doc_id long, score double"
        )
        gains = stage(shard_gains.groupBy("doc_id").agg(F.sum("score").alias("score")))
        trunk_requests = map_batches(pass_texts, pack_trunk_requests, _PACKETS)
        trunk_scores = map_batches(
            _colocate_with_replicated_counts(
                trunk_requests, model.counts, shards, model.train_tokens
            ),
            score_trunk,
            _SUMS,
        )
        by_document = trunk_scores.unionByName(gains, allowMissingColumns=True).groupBy(
            restore_null_id().alias("doc_id")
        )
        return by_document.agg(
            *[F.sum(name).alias(name) for name in trunk_scores.columns[1:]]
        )

    texts = docs.select(fill_null_id().alias("doc_id"), text_or_empty().alias("text"))
    num_passes = min(math.ceil(shards / _SHARDS_PER_PASS), _MOST_PASSES)
    with _eager_shuffle_cleanup(docs):
        if num_passes == 1:
            return score_texts(texts)
        pass_id = pmod(xxhash64("doc_id"), lit(num_passes))
        return reduce(
            DataFrame.union,
            [stage(score_texts(texts.filter(pass_id == i))) for i in range(num_passes)],
        )


def _eager_shuffle_cleanup(rows: DataFrame) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files once a result is materialized, instead of waiting for garbage collection."""
    return setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    )


@contextmanager
def _limit_packet_batch_size(rows: DataFrame) -> Iterator[None]:
    """Shrink Parquet and Arrow batches to stream packets to Python. A default batch would hold a task's whole input."""
    with (
        setting(rows.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", "1"),
        setting(rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "1m"),
    ):
        yield


def _colocate_with_counts(
    packets: DataFrame, table: DataFrame, shards: int
) -> DataFrame:
    """Co-partition ``packets`` and ``table`` by shard, sorting the ``table`` row first within each shard."""
    combined = table.withColumn("is_counts", lit(True)).union(
        packets.withColumn("is_counts", lit(False))
    )
    return combined.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", desc("is_counts")
    )


def _colocate_with_replicated_counts(
    packets: DataFrame, table: DataFrame, num_shards: int, train_tokens: int
) -> DataFrame:
    """Co-partition each packet with a replica of its shard's counts, sorting the counts first.

    To handle skew, shards with very frequent tokens are replicated and packets are salted by source partition id.
    A retried task therefore sends the same tokens to the same replica, regardless of row order.
    """
    num_partitions = max(num_shards, get_shuffle_partitions(packets))
    num_replicas = F.round(col("tokens") / max(1, train_tokens / num_partitions)).cast(
        "int"
    )
    shards = table.withColumn("copies", greatest(num_replicas, lit(1)))
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    salt = spark_partition_id() % coalesce("copies", lit(1))
    counts = shards.select(
        "shard", all_salts.alias("copy"), lit(True).alias("is_counts"), "packet"
    )
    joined = lookup_join(
        packets,
        shards.filter("copies > 1").select("shard", "copies"),
        ["shard"],
        "left",
    )
    combined = counts.union(joined.select("shard", salt, lit(False), "packet"))
    return combined.repartition(num_partitions, "shard", "copy").sortWithinPartitions(
        "shard", desc("is_counts")
    )


def _build_trunk(
    texts: DataFrame, max_depth: int, share: float
) -> tuple[ContextTree, int]:
    """Return a tree containing every context with relative frequency of at least ``share``, and the token count.

    Each block emits the contexts with a local frequency of at least ``share / 2``. A context's omitted counts total
    less than ``share / 2`` of the corpus, so a true candidate's emitted counts reach ``share / 2``. At most ``2 / share``
    contexts per depth qualify, which bounds the data collected to the driver. Exact counts are computed later.
    """

    def count_frequent_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _tokenize_blocks(batches):
            root = (
                0,
                np.zeros(1, np.uint64),
                np.zeros(1, np.uint64),
                np.array([len(tokens)]),
            )
            frequent = find_frequent_contexts(
                tokens, max_depth, share / 2 * len(tokens)
            )
            for depth, contexts, parents, counts in [root, *frequent]:
                columns = [
                    contexts.view(np.int64),
                    parents.view(np.int64),
                    np.full(len(counts), depth),
                    counts,
                ]
                yield pa.record_batch(columns, ["context", "parent", "depth", "count"])

    block_counts = map_batches(
        texts,
        count_frequent_contexts,
        "context long, parent long, depth long, count long",
    )
    context_counts = checkpoint(
        block_counts.groupBy("context", "parent", "depth").agg(
            F.sum("count").alias("count")
        )
    )
    train_tokens = (
        context_counts.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
    )
    candidates = context_counts.filter(
        (col("depth") > 0) & (col("count") >= share / 2 * train_tokens)
    ).toArrow()
    hashes, parents, depths = (
        np.append(0, candidates[name].to_numpy())
        for name in ("context", "parent", "depth")
    )
    order = np.argsort(hashes.view(np.uint64))
    hashes, parents = hashes.view(np.uint64)[order], parents.view(np.uint64)[order]
    parent_nodes = (
        pc.index_in(parents, pa.array(hashes))
        .fill_null(ROOT)
        .to_numpy()
        .astype(np.uint32)
    )
    return ContextTree(hashes, parent_nodes, depths[order]), train_tokens


def _assign_context_nodes(texts: DataFrame, tree: ContextTree) -> DataFrame:
    """Return one packet per text block with its tokens and their deepest context nodes, for reuse in later passes."""
    tree_bc = texts.sparkSession.sparkContext.broadcast(tree)

    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _tokenize_blocks(batches):
            yield _build_packet(
                0,
                len(tokens),
                *_dictionary_encode(tokens),
                tree_bc.value.longest_suffixes(tokens),
            )

    return map_batches(texts, assign_nodes, _PACKETS)


def _iter_tokens_and_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (dictionary.take(indices), nodes)
        for _, (dictionary, indices, nodes) in _unpack_packets(batches)
    )


def _count_transitions(blocks: DataFrame, tree: ContextTree, shards: int) -> DataFrame:
    """Count transitions into one packet per shard. Blocks pre-aggregate to shuffle one row per token and context."""
    tree_bc = blocks.sparkSession.sparkContext.broadcast(tree)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, nodes in _iter_tokens_and_nodes(batches):
            yield _pack_by_shard(*Transitions.counted(tokens, nodes).rows(), shards)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in _group_by_shard(batches):
            partial_counts, buffered_rows = [], 0
            for _, (tokens, run_lengths, nodes, counts) in packets:
                partial_counts.append(
                    (np.repeat(tokens, run_lengths), nodes, counts.astype(np.int64))
                )
                buffered_rows += len(nodes)
                if buffered_rows > _ROWS_BEFORE_MERGING:
                    partial_counts = [_merge_transitions(partial_counts).rows()]
                    buffered_rows = 0
            transitions = _merge_transitions(partial_counts)
            packet = _pack_by_shard(
                *transitions.with_suffixes(tree_bc.value).rows(), shards
            )
            yield packet.set_column(1, "tokens", pa.array([transitions.counts.sum()]))

    block_counts = map_batches(blocks, count_per_block, _PACKETS)
    return map_batches(
        block_counts.repartitionById(shards, "shard").sortWithinPartitions("shard"),
        merge_counts,
        _PACKETS,
    )


def _aggregate_node_stats(counts: DataFrame, tree: ContextTree) -> np.ndarray:
    """Return each node's total count, distinct token count, and sum of count * ln(count / parent count) over tokens."""
    parents_bc = counts.sparkSession.sparkContext.broadcast(tree.parents)
    stat_names = ["total", "distinct", "log_ratio"]

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, arrays in _unpack_packets(batches):
            transitions = Transitions.from_runs(*arrays)
            log_ratio = transitions.counts * np.log(
                transitions.counts
                / transitions.counts_of(
                    transitions.places, parents_bc.value[transitions.nodes]
                )
            )
            nodes, node_indices = np.unique(transitions.nodes, return_inverse=True)
            columns = [
                np.bincount(node_indices, term)
                for term in (transitions.counts, np.ones(len(node_indices)), log_ratio)
            ]
            yield pa.record_batch(
                [nodes.astype(np.int64), *columns], ["node", *stat_names]
            )

    shard_stats = map_batches(
        counts,
        compute_shard_stats,
        "node long, total double, distinct double, log_ratio double",
    )
    aggregated = (
        shard_stats.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in stat_names])
        .toArrow()
    )
    node_stats = np.zeros((len(stat_names), len(tree.hashes)))
    node_stats[:, aggregated["node"].to_numpy()] = [
        aggregated[name].to_numpy() for name in stat_names
    ]
    return node_stats


def _vocabulary(counts: DataFrame, shards: int) -> Vocabulary:
    """Build a bounded-size vocabulary from the most frequent tokens in each shard."""
    top_k = math.ceil(_CODED_TOKENS / shards)

    def select_top_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (tokens, _, nodes, transition_counts) in _unpack_packets(batches):
            totals = transition_counts[nodes == ROOT].astype(np.int64)
            top_indices = np.argsort(-totals)[:top_k]
            yield pa.record_batch(
                {
                    "token": tokens[top_indices].view(np.int64),
                    "count": totals[top_indices],
                }
            )

    top_tokens = map_batches(
        counts, select_top_tokens, "token long, count long"
    ).toArrow()
    return Vocabulary.ranked(
        top_tokens["token"].to_numpy().view(np.uint64), top_tokens["count"].to_numpy()
    )


def _divergence(
    totals: np.ndarray,
    distinct: np.ndarray,
    log_ratios: np.ndarray,
    parent_totals: np.ndarray,
) -> np.ndarray:
    """Return each node's KL divergence from its parent, minus the BIC penalty for sampling noise."""
    occurrences = np.maximum(totals, 1)
    divergence = log_ratios / occurrences - np.log(
        occurrences / np.maximum(parent_totals, 1)
    )
    return divergence - (distinct - 1) * np.log(occurrences) / (2 * occurrences)


def _grow_branches(
    blocks: DataFrame,
    shared: Broadcast,
    vocabulary: Vocabulary,
    max_depth: int,
    min_count: int,
    shards: int,
) -> DataFrame:
    """Return non-trunk contexts occurring at least ``min_count`` times, with their counts, as one packet per shard."""

    def iter_candidate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for tokens, nodes in _iter_tokens_and_nodes(batches):
            paths = shared.value.tree.paths_beyond(tokens, nodes, max_depth, None)
            yield from (path[path != 0] for path in paths)

    train_tokens = int(shared.value.totals[ROOT])
    bloom_filter_bc = blocks.sparkSession.sparkContext.broadcast(
        build_sieve(blocks, iter_candidate_contexts, min_count, train_tokens)
    )
    vocabulary_bc = blocks.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, nodes in _iter_tokens_and_nodes(batches):
            yield _pack_paths(
                tokens,
                nodes,
                shared.value.tree,
                bloom_filter_bc.value,
                vocabulary_bc.value,
                max_depth,
                shards,
            )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, packets in _group_by_shard(batches):
            columns = (
                _unpack_paths(arrays, shared.value.tree, vocabulary_bc.value, max_depth)
                for _, arrays in packets
            )
            tokens, anchors, *paths = map(np.concatenate, zip(*columns))
            yield _pack_branches(
                shard, Branches.grown(tokens, anchors, paths, min_count)
            )

    path_packets = map_batches(blocks, pack_occurrences, _PACKETS)
    return map_batches(
        path_packets.repartitionById(shards, "shard").sortWithinPartitions("shard"),
        grow,
        _PACKETS,
    )


def _lookup_anchor_stats(
    branches: DataFrame, counts: DataFrame, shared: Broadcast, shards: int
) -> DataFrame:
    """Look up each branch token's count and probability at its anchor. Lookups are deduplicated per shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, arrays in _unpack_packets(batches):
            tokens, anchors, _ = Branches.from_arrays(arrays).at_anchors().rows()
            yield _pack_by_shard(
                tokens, anchors, np.full(len(anchors), row["shard"], np.uint32), shards
            )

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, packets in _group_by_shard(batches):
            for row, arrays in packets:
                if row["is_counts"]:
                    transitions = Transitions.from_runs(*arrays)
                    continue
                tokens, run_lengths, anchors, source_shards = arrays
                token_indices = np.repeat(transitions.places_of(tokens), run_lengths)
                probs = shared.value.after(
                    transitions,
                    token_indices,
                    anchors,
                    shared.value.at_root(transitions.counts_of(token_indices, ROOT)),
                )
                columns = (
                    np.array([shard]),
                    transitions.counts_of(token_indices, anchors),
                    probs.view(np.uint64),
                )
                yield _build_packet(source_shards[0], len(token_indices), *columns)

    requests_with_counts = _colocate_with_replicated_counts(
        map_batches(branches, build_requests, _PACKETS),
        counts,
        shards,
        int(shared.value.totals[ROOT]),
    )
    return map_batches(requests_with_counts, build_responses, _PACKETS)


def _prune_branches(
    branches_with_stats: DataFrame, shared: Broadcast, min_divergence: float
) -> DataFrame:
    """Keep the branch contexts that diverge from their parents, along with their suffixes and trunk probabilities."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, packets in _group_by_shard(batches):
            branches = Branches.from_arrays(next(packets)[1])
            # Shards are token ranges, so sorting by responding shard matches the token order of the transitions.
            responses = sorted(
                (arrays for _, arrays in packets), key=lambda arrays: arrays[0][0]
            )
            if not responses:
                continue
            _, trunk_counts, trunk_probs = map(np.concatenate, zip(*responses))
            transitions = branches.seen
            parents = branches.tree.parents
            first_level = branches.from_first_nodes()
            requests = branches.at_anchors()
            indexed_requests = replace(requests, counts=np.arange(len(requests.keys)))
            response_indices = indexed_requests.counts_of(
                transitions.places[first_level],
                branches.anchors[transitions.nodes[first_level]],
            )
            parent_counts = transitions.counts_of(
                transitions.places, parents[transitions.nodes]
            )
            parent_counts[first_level] = trunk_counts[response_indices]
            totals = branches.per_node(transitions.counts)
            log_ratios = branches.per_node(
                transitions.counts * np.log(transitions.counts / parent_counts)
            )
            parent_totals = np.where(
                parents == ROOT, shared.value.totals[branches.anchors], totals[parents]
            )
            is_retained = (
                _divergence(totals, branches.per_node(), log_ratios, parent_totals)
                >= min_divergence
            )
            is_referenced = np.zeros(len(trunk_probs), bool)
            is_referenced[
                response_indices[
                    branches.kept_with(is_retained)[transitions.nodes[first_level]]
                ]
            ] = True
            yield _pack_branches(
                shard, branches.keeping(is_retained), trunk_probs[is_referenced]
            )

    return map_batches(branches_with_stats, prune, _PACKETS)


def _collect_anchors(branches: DataFrame) -> tuple[np.ndarray, int]:
    """Return the trunk nodes that anchor a branch, and the total number of branch contexts."""

    def count_contexts_per_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (*arrays, _) in _unpack_packets(batches):
            nodes, context_counts = np.unique(
                Branches.from_arrays(arrays).anchors, return_counts=True
            )
            yield pa.record_batch(
                {"node": nodes.astype(np.int64), "contexts": context_counts}
            )

    partial_counts = map_batches(
        branches, count_contexts_per_anchor, "node long, contexts long"
    )
    anchor_counts = (
        partial_counts.groupBy("node")
        .agg(F.sum("contexts").alias("contexts"))
        .toArrow()
    )
    return anchor_counts["node"].to_numpy(), int(
        anchor_counts["contexts"].to_numpy().sum()
    )


def _iter_branch_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        Branches.from_arrays(arrays).tree.hashes[1:]
        for _, (*arrays, _) in _unpack_packets(batches)
    )


def _compute_branch_gains(
    packets: Iterator[tuple[dict, list[np.ndarray]]],
    trunk: Smoothing,
    vocabulary: Vocabulary,
    max_depth: int,
) -> Iterator[pa.RecordBatch]:
    """Yield per-document adjustments to the trunk's log10 probabilities from one shard's branches."""
    branches = None
    for row, arrays in packets:
        if row["is_counts"]:
            branches = Branches.from_arrays(arrays[:-1])
            tree, transitions = branches.tree, branches.seen
            smoothing = Smoothing(
                tree,
                branches.per_node(transitions.counts),
                branches.per_node(),
                trunk.discount,
            )
            trunk_probs = replace(branches.at_anchors(), counts=arrays[-1].view(float))
        elif branches:
            *arrays, doc_ids, run_lengths = arrays
            tokens, _, *paths = _unpack_paths(arrays, trunk.tree, vocabulary, max_depth)
            # Sort by token so that lookups access the tables sequentially.
            order = argsort_hashes(tokens)
            token_indices = transitions.places_of(tokens[order])
            nodes = tree.ends_of(paths)[order]
            context_probs, ratios = smoothing.weights(transitions, token_indices, nodes)
            known = np.flatnonzero(context_probs)
            ratios[known] += context_probs[known] / trunk_probs.counts_of(
                token_indices[known], branches.anchors[nodes[known]]
            )
            doc_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)[order]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.view(np.int64),
                    "score": np.bincount(doc_indices, np.log10(ratios)),
                }
            )


def _score_packet(
    smoothing: Smoothing, transitions: Transitions, packet: list[np.ndarray]
) -> pa.RecordBatch:
    """Return partial token counts and scores per document for one packet."""
    tokens, run_lengths, states, doc_ids = packet
    token_indices = transitions.places_of(tokens)
    counts = np.repeat(transitions.counts_of(token_indices, ROOT), run_lengths)
    root_probs = smoothing.at_root(counts)
    state_probs = smoothing.after(
        transitions, np.repeat(token_indices, run_lengths), states, root_probs
    )
    unique_doc_ids, doc_indices = np.unique(doc_ids.view(np.int64), return_inverse=True)
    terms = counts > 0, np.log10(root_probs), np.log10(state_probs)
    num_known, base_score, score = (np.bincount(doc_indices, term) for term in terms)
    columns = [
        unique_doc_ids,
        np.bincount(doc_indices),
        num_known.astype(np.int64),
        base_score,
        score,
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )


def _pack_by_shard(
    tokens: np.ndarray, nodes: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Compress token-sorted rows into one packet per shard, using a few bytes per row versus dozens for Spark rows."""
    codec = PlaneCodec()
    shard_ids = hash_range_index(tokens, shards).astype(np.int32)
    bounds = np.append(find_run_starts(shard_ids), len(tokens))
    packets = []
    for start, stop in pairwise(bounds):
        run_starts = start + find_run_starts(tokens[start:stop])
        run_lengths = np.diff(run_starts, append=stop).astype(np.uint32)
        packets.append(
            codec.pack(
                tokens[run_starts], run_lengths, nodes[start:stop], values[start:stop]
            )
        )
    columns = {
        "shard": shard_ids[bounds[:-1]],
        "tokens": np.diff(bounds),
        "packet": pa.array(packets, pa.binary()),
    }
    return pa.record_batch(columns)


def _pack_paths(
    tokens: np.ndarray,
    nodes: np.ndarray,
    trunk: ContextTree,
    bloom_filter: BloomFilter,
    vocabulary: Vocabulary,
    max_depth: int,
    shards: int,
    doc_ids: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack the tokens whose context path extends beyond the trunk into one packet per branch shard.

    A path is encoded as its anchor plus the tokens that extend it. Any ``doc_ids`` are appended, run-length encoded.
    """
    rows, shard_ids, lengths = _assign_path_shards(
        trunk.paths_beyond(tokens, nodes, max_depth, bloom_filter.passes), shards
    )
    codec = PlaneCodec()
    codes = vocabulary.codes_of(tokens)
    anchors = nodes.take(rows)
    steps = trunk.steps_of(tokens, rows, anchors, lengths)
    offsets = sizes_to_offsets(lengths)
    bounds = np.append(find_run_starts(shard_ids), len(rows))
    packets = []
    for start, stop in pairwise(bounds):
        positions = np.concatenate(
            [rows[start:stop], steps[offsets[start] : offsets[stop]]]
        )
        shard_codes = codes.take(positions)
        arrays = [
            anchors[start:stop],
            lengths[start:stop],
            shard_codes,
            tokens[positions[shard_codes == 0]],
        ]
        if doc_ids is not None:
            shard_doc_ids = doc_ids.take(rows[start:stop])
            run_starts = find_run_starts(shard_doc_ids)
            arrays += [
                shard_doc_ids[run_starts],
                np.diff(run_starts, append=len(shard_doc_ids)).astype(np.uint32),
            ]
        packets.append(codec.pack(*arrays))
    columns = {
        "shard": shard_ids[bounds[:-1]],
        "tokens": np.diff(bounds),
        "packet": pa.array(packets, pa.binary()),
    }
    return pa.record_batch(columns)


def _assign_path_shards(
    paths: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, shard and length of each non-empty path, sorted by shard and then position."""
    rows = np.flatnonzero(paths[0])
    shard_ids = hash_range_index(paths[0].take(rows), shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    rows = rows[order]
    lengths = (paths != 0).sum(axis=0, dtype=np.min_scalar_type(len(paths)))
    return rows, shard_ids[order].astype(np.int32), lengths.take(rows)


def _unpack_paths(
    arrays: list[np.ndarray], trunk: ContextTree, vocabulary: Vocabulary, max_depth: int
) -> list[np.ndarray]:
    """Decode a packet from ``_pack_paths`` into its tokens, anchors and path matrix rows."""
    anchors, lengths, codes, oov_tokens = arrays
    tokens, steps = np.split(vocabulary.decoded(codes, oov_tokens), [len(anchors)])
    return [
        tokens.copy(),
        anchors,
        *trunk.paths_along(anchors, lengths, steps, max_depth),
    ]


def _pack_branches(
    shard: int, branches: Branches, *extra_arrays: np.ndarray
) -> pa.RecordBatch:
    return _build_packet(
        shard, branches.seen.counts.sum(), *branches.arrays(), *extra_arrays
    )


def _build_packet(shard: int, tokens: int, *arrays: np.ndarray) -> pa.RecordBatch:
    packet = PlaneCodec().pack(*arrays)
    return pa.record_batch(
        {
            "shard": np.array([shard], np.int32),
            "tokens": [int(tokens)],
            "packet": [packet],
        }
    )


def _dictionary_encode(*columns: np.ndarray) -> list[np.ndarray]:
    """Encode each column as a dictionary and indices, so each distinct hash is serialized only once."""
    encoded = (pc.dictionary_encode(column) for column in columns)
    return [
        part.to_numpy()
        for column in encoded
        for part in (column.dictionary, column.indices)
    ]


def _unpack_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Yield each row with the arrays decoded from its packet."""
    use_system_allocator()
    codec = PlaneCodec()
    return ((row, codec.unpack(row["packet"])) for row in iter_rows(batches))


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each text block with its tokens and the token count per text."""
    use_system_allocator()
    return (
        (block, *tokenize_texts(block["text"])) for block in iter_text_blocks(batches)
    )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[dict, list[np.ndarray]]]]]:
    return groupby(_unpack_packets(batches), key=lambda packet: packet[0]["shard"])


def _merge_transitions(
    partial_counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Transitions:
    return Transitions.summed(*map(np.concatenate, zip(*partial_counts)))


def _empty_transitions() -> Transitions:
    return Transitions(
        np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    )
