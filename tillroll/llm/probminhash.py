"""Weighted word shingles, ProbMinHash sketches and the exact probability Jaccard index.

For weights x and y the index is the sum, over the shared shingles i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). If no shingle repeats, it
reduces to the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    find_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    hash_to_uniform,
)
from tillroll.llm.texts import find_word_spans

_HASH_BITS = 48
_HASH_MASK = 2**_HASH_BITS - 1


class Shingles(NamedTuple):
    """The distinct shingles of up to 65,536 texts, each weighted by its count in its text."""

    # Sorted. The high bits hold the text index and the low bits hold the shingle hash.
    keys: np.ndarray
    weights: np.ndarray
    # Per text: start offset, number of distinct shingles and total weight.
    starts: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def extract_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Extract shingles of ``shingle_size`` words. Shorter texts yield one and blank texts none."""
    if len(texts) > 2 ** (64 - _HASH_BITS):
        raise ValueError("Too many texts for one block of shingles")
    words = find_word_spans(texts)
    # Zero-pad each text so that no shingle crosses a text boundary.
    offsets = lengths_to_offsets(words.counts + shingle_size)
    hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    combined = hashes[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift - shingle_size]
    totals = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingle_hashes = mix64(combined[concat_ranges(offsets[:-1], totals)]) & _HASH_MASK
    keys = np.sort(
        lengths_to_run_ids(totals).view(np.uint64) << _HASH_BITS | shingle_hashes
    )
    unique_idx, weights = find_runs(keys)
    boundaries = np.searchsorted(unique_idx, lengths_to_offsets(totals))
    return Shingles(
        keys[unique_idx], weights, boundaries[:-1], np.diff(boundaries), totals
    )


def compute_probminhash(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute ProbMinHash sketches (Ertl, 2020), with one row of registers per text.

    Two texts collide in a register with probability equal to their probability Jaccard index.
    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Every
    arrival is assigned to a random register, which keeps the earliest-arriving shingle. A process
    stops once it passes the maximum arrival time stored in its text's registers.
    """
    min_times = np.full((len(shingles.counts), num_registers), np.inf)
    sketches = np.zeros(min_times.shape, np.uint64)
    seeds = mix64(shingles.keys & _HASH_MASK)
    rates = shingles.weights
    text_idx = lengths_to_run_ids(shingles.counts)
    last_times = np.zeros(len(seeds))
    num_draws = 0
    while len(seeds):
        counters = np.arange(num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64)
        draws = mix64(seeds + counters[:, None] * GOLDEN_RATIO_64)
        times = -np.log(hash_to_uniform(draws)) / rates
        times[0] += last_times
        if len(counters) > 1:
            np.cumsum(times, axis=0, out=times)
        register_idx = text_idx * num_registers + (
            (draws.view(np.int64) & 0xFFFF) * num_registers >> 16
        )
        np.minimum.at(
            min_times.reshape(-1), register_idx.reshape(-1), times.reshape(-1)
        )
        min_idx = np.flatnonzero(min_times.take(register_idx) == times)
        sketches.put(register_idx.take(min_idx), seeds[min_idx % len(seeds)])
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        seeds = seeds[active]
        rates = rates[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        num_draws = num_draws + len(counters)
    return sketches


def probability_jaccard(
    shingles: Shingles, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact probability Jaccard index for each pair of texts, given by position."""
    pair_idx = lengths_to_run_ids(shingles.counts[right_idx])
    right_pos = concat_ranges(shingles.starts[right_idx], shingles.counts[right_idx])
    lookup_keys = (
        left_idx.view(np.uint64)[pair_idx] << _HASH_BITS
        | shingles.keys[right_pos] & _HASH_MASK
    )
    left_pos = find_sorted(shingles.keys, lookup_keys)
    shared = np.flatnonzero(left_pos >= 0)
    pair_idx = pair_idx[shared]
    x = shingles.weights[left_pos[shared]]
    y = shingles.weights[right_pos[shared]]

    # When sorted by x / y, the maximum is the y term up to a given shingle and the x term after it.
    order = np.lexsort([x / y, pair_idx])
    x, y = x[order], y[order]
    boundaries = np.searchsorted(pair_idx, np.arange(len(right_idx) + 1))
    x_sums = lengths_to_offsets(x)
    y_sums = lengths_to_offsets(y)
    x_suffix = shingles.totals[left_idx][pair_idx] - (
        x_sums[1:] - x_sums[boundaries[:-1]][pair_idx]
    )
    y_prefix = shingles.totals[right_idx][pair_idx] - (
        y_sums[boundaries[1:]][pair_idx] - y_sums[1:]
    )
    return np.bincount(pair_idx, 1 / (x_suffix / x + y_prefix / y), len(right_idx))


def shared_weight(shingles: Shingles) -> np.ndarray:
    """Return the fraction of each text's shingle weight that is shared with any other text.

    This is an upper bound on its probability Jaccard index with any of them.
    """
    _, inverse, doc_freqs = np.unique(
        shingles.keys & _HASH_MASK, return_inverse=True, return_counts=True
    )
    shared_sums = lengths_to_offsets(shingles.weights * (doc_freqs[inverse] > 1))
    return np.diff(shared_sums[lengths_to_offsets(shingles.counts)]) / np.maximum(
        shingles.totals, 1
    )
