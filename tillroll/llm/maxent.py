"""Executor-side numerical routines for a hashed maximum-entropy language model.

Words are predicted with a hierarchical softmax (Goodman, 2001). The top-level tree selects either
a frequent word or a class of words grouped by suffix, and each class has its own tree over all of
its words. Each context feature adds one hashed row of weights to the logits of every softmax on
the path (Mikolov et al., 2011). With all weights at zero, the model reduces to the smoothed
unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tillroll.llm.texts import find_word_spans

BRANCHING_FACTOR = 32
CLASS_BRANCHING_FACTOR = 8
NUM_SUFFIX_BUCKETS = 256
# The token lags used by each feature: a bigram, a trigram and a skip bigram.
FEATURE_LAGS = ((1,), (1, 2), (2,))
HISTORY_LENGTH = max(map(max, FEATURE_LAGS))

_END_TOKEN = 0
_HISTORY_PADDING = 0
_BATCH_BITS = 12
_BATCH_SIZE = 2**_BATCH_BITS
# The number of weights that stay in the CPU cache between operations.
_CACHED_WEIGHTS = 2**16
_CACHE_LINE_BYTES = 128


class Events(NamedTuple):
    """Each token's target leaf in a tree and its history row from :func:`build_histories`.

    Each extra column of ``histories`` is treated as a separate feature.
    """

    leaves: np.ndarray
    histories: np.ndarray


class Tree(NamedTuple):
    """A hierarchical softmax tree, in which each child is a leaf or another softmax node.

    ``priors`` has one row of unigram probabilities per softmax. ``of_leaf`` and ``of_softmax``
    map each node to the flat index of its incoming edge in ``priors``, or -1 for the root.
    """

    of_leaf: np.ndarray
    of_softmax: np.ndarray
    priors: np.ndarray

    @classmethod
    def over(cls, masses: np.ndarray, width: int) -> "Tree":
        """Build a ``width``-ary Huffman tree, giving frequent leaves the shortest paths."""
        num_softmaxes = -((1 - len(masses)) // (width - 1))
        num_leaves = num_softmaxes * (width - 1) + 1
        masses = np.r_[masses, np.zeros(num_leaves - len(masses))]
        nodes = np.arange(num_leaves)
        edges = np.full(num_leaves + num_softmaxes, -1)
        priors = np.empty((num_softmaxes, width), np.float32)
        num_built = 0
        while num_built < num_softmaxes:
            order = np.argsort(masses, kind="stable")
            masses, nodes = masses[order], nodes[order]
            # All nodes whose mass is at most that of the smallest new parent can be merged at once.
            num_merged = (
                np.searchsorted(masses, masses[:width].sum(), "right") // width * width
            )
            child_masses = masses[:num_merged].reshape(-1, width)
            parent_ids = num_built + np.arange(len(child_masses))
            parent_masses = child_masses.sum(axis=1)
            edges[nodes[:num_merged]] = num_built * width + np.arange(num_merged)
            priors[parent_ids] = child_masses / parent_masses[:, None]
            masses = np.r_[masses[num_merged:], parent_masses]
            nodes = np.r_[nodes[num_merged:], num_leaves + parent_ids]
            num_built += len(parent_ids)
        return cls(edges[:num_leaves], edges[num_leaves:], priors)


class OutcomeTree(NamedTuple):
    """The top-level tree. Its leaves are the ``frequent`` words, then the classes of all others."""

    frequent: pd.Series
    splits: np.ndarray
    tree: Tree

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        """Return the leaf index of each token."""
        leaves = self.frequent.index.get_indexer(tokens)
        rare_indices = np.flatnonzero(leaves < 0)
        leaves[rare_indices] = len(self.frequent) + assign_token_classes(
            tokens[rare_indices], self.splits
        )
        return leaves

    def events(self, tokens: np.ndarray, counts: np.ndarray) -> Events:
        """Build events, adding the previous leaf as a feature to help after an unseen word."""
        leaves = self.leaves(tokens)
        previous_leaf = build_histories(leaves.view(np.uint64), counts)[:, :1]
        return Events(
            leaves, np.hstack([build_histories(tokens, counts), previous_leaf])
        )


class Weights(NamedTuple):
    """The hashed weight table and the update count of each row."""

    rows: np.ndarray
    visits: np.ndarray

    @classmethod
    def zero(cls, num_rows: int, width: int) -> "Weights":
        """Create zero-initialized weights for softmaxes with ``width`` outputs."""
        # Aligning rows to cache lines reduces memory reads.
        buffer = np.zeros(num_rows * width + _CACHE_LINE_BYTES, np.float32)
        start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
        return cls(
            buffer[start : start + num_rows * width].reshape(num_rows, width),
            np.zeros(num_rows),
        )

    def copy(self) -> "Weights":
        """Return a writable copy for further training."""
        copied = self.zero(*self.rows.shape)
        copied.rows[:], copied.visits[:] = self
        return copied


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes with an end token per text, and per-text token counts.

    The lowest byte of a hash depends only on the word's suffix.
    """
    words = find_word_spans(pc.ascii_lower(texts))
    last_positions = words.starts + words.lengths - 1
    suffixes = (
        words.data[np.maximum(last_positions - 1, words.starts)].astype(np.uint64) << 8
    )
    hashes = (
        words.hashes() << 8
        | (suffixes | words.data[last_positions]) * GOLDEN_RATIO_64 >> 56
    )
    return (
        np.insert(hashes, lengths_to_offsets(words.counts)[1:], _END_TOKEN),
        words.counts + 1,
    )


def assign_token_classes(
    tokens: np.ndarray, classes_per_suffix: np.ndarray
) -> np.ndarray:
    """Return the class id of each token, given the number of classes in each suffix bucket."""
    hashes = tokens.view(np.int64)
    suffix_buckets = hashes & (NUM_SUFFIX_BUCKETS - 1)
    return (
        lengths_to_offsets(classes_per_suffix)[suffix_buckets]
        + (hashes >> 8) % classes_per_suffix[suffix_buckets]
    )


def build_histories(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return 32-bit hashes of the full words preceding each token in its text, nearest first."""
    hashes = (mix64(tokens) >> 32).astype(np.uint32)
    histories = np.empty((len(tokens), HISTORY_LENGTH), np.uint32)
    starts = lengths_to_offsets(counts)[:-1]
    for lag in range(1, HISTORY_LENGTH + 1):
        histories[lag:, lag - 1] = hashes[:-lag]
        histories[concat_ranges(starts, np.minimum(counts, lag)), lag - 1] = (
            _HISTORY_PADDING
        )
    return histories


def log10_probabilities(events: Events, tree: Tree, table: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each leaf given its history, using a weight table."""
    return log10_probabilities_from_factors(events, tree, np.exp(table))


def log10_probabilities_from_factors(
    events: Events, tree: Tree, factors: np.ndarray
) -> np.ndarray:
    """Return log10 probabilities from ``exp(weights)``, which can be precomputed once per model."""
    log_probs = np.zeros(len(events.leaves))
    for event_indices, features, nodes, targets in _iter_softmaxes(
        events, tree, factors, 4 * _BATCH_SIZE
    ):
        probs = np.empty(len(event_indices), np.float32)
        for chunk in _cache_sized_slices(len(event_indices), factors):
            scores = tree.priors.take(nodes[chunk], axis=0)
            for rows in features:
                scores *= factors.take(rows[chunk], axis=0)
            probs[chunk] = scores.take(
                _flat_indices(scores, targets[chunk])
            ) / np.einsum("ij->i", scores)
        log_probs[event_indices] += np.log10(probs)
    return log_probs


def run_gradient_ascent(
    events: Events, tree: Tree, weights: Weights, learning_rate: float
) -> None:
    """Run one pass of mini-batch gradient ascent on the log likelihood, updating weights in place.

    A row's step size decays with its update count and with its frequency in the current batch.
    """
    width = weights.rows.shape[1]
    # Sorting a batch by row is only worth the cost for wide rows.
    group_by_row = width > CLASS_BRANCHING_FACTOR
    num_scatter_rows = _BATCH_SIZE if group_by_row else len(weights.rows)
    pair_indices = np.arange(num_scatter_rows * width // 2).reshape(
        num_scatter_rows, -1
    )

    def compute_step_sizes(
        previous_counts: np.ndarray, batch_counts: np.ndarray
    ) -> np.ndarray:
        return 1 / (
            1 / learning_rate + previous_counts * (1 / width) + batch_counts
        ).astype(np.float32)

    for _, features, nodes, targets in _iter_softmaxes(
        events, tree, weights.rows, _BATCH_SIZE
    ):
        errors = _negated_probabilities(weights.rows, features, tree.priors, nodes)
        errors.reshape(-1)[_flat_indices(errors, targets)] += 1
        for rows in features:
            if group_by_row:
                rows, batch_counts, gradients = _sum_by_row(rows, errors, pair_indices)
                previous_counts = weights.visits.take(rows)
                weights.visits[rows] = previous_counts + batch_counts
                _add_to_rows(
                    weights.rows,
                    rows,
                    gradients,
                    compute_step_sizes(previous_counts, batch_counts),
                )
            else:
                previous_counts = weights.visits.take(rows)
                np.add.at(weights.visits, rows, 1.0)
                batch_counts = weights.visits.take(rows) - previous_counts
                updates = np.einsum(
                    "ij,i->ij",
                    errors,
                    compute_step_sizes(previous_counts, batch_counts),
                )
                _scatter_add(weights.rows, pair_indices.take(rows, axis=0), updates)


def _scatter_add(
    table: np.ndarray, pair_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add in place, viewing float pairs as complex to halve the cost of ``np.add.at``."""
    table_pairs, update_pairs = (
        array.view(np.complex64).reshape(-1) for array in (table, updates)
    )
    np.add.at(table_pairs, pair_indices.reshape(-1), update_pairs)


def _sum_by_row(
    rows: np.ndarray, errors: np.ndarray, pair_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sorted distinct row indices, with the count and summed errors of each."""
    keys = rows << _BATCH_BITS | np.arange(len(rows))
    keys = np.sort(keys.astype(np.uint32) if keys.max() < 2**32 else keys)
    rows = keys >> _BATCH_BITS
    event_indices = (keys & (_BATCH_SIZE - 1)).astype(np.intp)
    starts, counts = find_runs(rows)
    sums = errors.take(event_indices.take(starts), axis=0)
    if len(starts) < len(rows):
        duplicate_indices = np.flatnonzero(rows[1:] == rows[:-1])
        scatter_indices = pair_indices.take(
            duplicate_indices - np.arange(len(duplicate_indices)), axis=0
        )
        _scatter_add(
            sums,
            scatter_indices,
            errors.take(event_indices[1:].take(duplicate_indices), axis=0),
        )
    return rows.take(starts).astype(np.intp), counts, sums


def _add_to_rows(
    table: np.ndarray, rows: np.ndarray, gradients: np.ndarray, step_sizes: np.ndarray
) -> None:
    """Apply gradient updates to distinct rows, reading and writing each full row only once."""
    row_view = table.view(f"V{table.strides[0]}")
    for chunk in _cache_sized_slices(len(rows), table):
        updated = np.einsum("ij,i->ij", gradients[chunk], step_sizes[chunk])
        updated += table.take(rows[chunk], axis=0)
        row_view.put(rows[chunk], updated.view(row_view.dtype))


def _iter_softmaxes(
    events: Events, tree: Tree, table: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Yield event indices, weight rows, nodes and targets per batch and level, leaf to root."""
    width = table.shape[1]
    multipliers = mix64(np.arange(len(tree.priors), dtype=np.uint64)) | 1
    extra_lags = [
        (column + 1,) for column in range(HISTORY_LENGTH, events.histories.shape[1])
    ]

    for start in range(0, len(events.leaves), batch_size):
        batch = slice(start, start + batch_size)
        contexts = [
            _hash_context(events.histories[batch], lags)
            for lags in (*FEATURE_LAGS, *extra_lags)
        ]
        edges = tree.of_leaf.take(events.leaves[batch])
        event_indices = start + np.arange(len(edges))
        while len(active := np.flatnonzero(edges >= 0)):
            if len(active) < len(edges):
                edges, event_indices, *contexts = (
                    a.take(active) for a in (edges, event_indices, *contexts)
                )
            nodes = edges // width
            multiplier = multipliers.take(nodes)
            features = [
                _hash_to_row(context * multiplier, len(table)) for context in contexts
            ]
            yield event_indices, features, nodes, edges - nodes * width
            edges = tree.of_softmax.take(nodes)


def _hash_to_row(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    """Map the upper bits of each hash to a row index in ``[0, num_rows)``, in place."""
    if num_rows.bit_count() == 1:
        hashes >>= 65 - num_rows.bit_length()
    else:
        hashes >>= 32
        hashes *= num_rows
        hashes >>= 32
    return hashes.view(np.int64)


def _negated_probabilities(
    table: np.ndarray, features: list[np.ndarray], priors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the negated softmax probabilities for each event."""
    negated = np.empty((len(nodes), table.shape[1]), np.float32)
    for chunk in _cache_sized_slices(len(nodes), table):
        scores = table.take(features[0][chunk], axis=0)
        for rows in features[1:]:
            scores += table.take(rows[chunk], axis=0)
        np.exp(scores, out=scores)
        scores *= priors.take(nodes[chunk], axis=0)
        np.einsum(
            "ij,i->ij", scores, -1 / np.einsum("ij->i", scores), out=negated[chunk]
        )
    return negated


def _cache_sized_slices(count: int, table: np.ndarray) -> Iterator[slice]:
    step = _CACHED_WEIGHTS // table.shape[1]
    return (slice(start, start + step) for start in range(0, count, step))


def _flat_indices(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    return np.arange(0, matrix.size, matrix.shape[1]) + column_indices


def _hash_context(histories: np.ndarray, lags: tuple[int, ...]) -> np.ndarray:
    """Return one context hash per token, combining the given lags and the words at those lags."""
    context = np.zeros(len(histories), np.uint64)
    for lag in lags:
        context = mix64(context + (lag << 32) + histories[:, lag - 1])
    return context
