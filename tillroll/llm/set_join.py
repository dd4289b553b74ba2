"""Executor-side candidate filters for an exact Jaccard similarity join over word sets.

When all sets are sorted in the same order, rarest word first, two similar sets must share a word in
their short prefixes. The positions of that word and the set sizes bound the overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), as does a bitmap of each set
(Sandes et al., 2020). None of these filters produces false negatives.
"""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.arrays import (
    binary_array,
    bytes_of,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tillroll.llm.texts import find_word_spans

Numbers = TypeVar("Numbers", np.ndarray, Column)

# A posting is one word of a line's prefix. ``rest`` counts that word and those after it in the set.
POSTING_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("line_no", np.int32),
        ("word", np.int32),
        ("size", np.int32),
        ("rest", np.int32),
        ("low_bits", np.int64),
        ("high_bits", np.int64),
    ]
)

_RARITY_BITS = 48
_MAX_PAIRS_PER_BATCH = 2**18


class Threshold(NamedTuple):
    """A minimum Jaccard similarity, stored as a fraction so comparisons use integer arithmetic."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("A threshold must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def is_reached(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Return whether two sets with this overlap and sum of sizes meet the threshold."""
        return overlap * (self.shared + self.total) >= size_sum * self.shared

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set for each set size."""
        return -(-sizes * self.shared // self.total)

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each set size and overlap."""
        return overlaps * (self.shared + self.total) // self.shared - sizes


def compute_line_signatures(
    lines: pa.RecordBatch, frequent_words: pd.Index, threshold: Threshold
) -> dict:
    """Return each line's location and the size, digest, bitmap and prefix of its word set.

    Lines without words are skipped. ``frequent_words`` is sorted by descending count. All other
    words rank as rarer and are ordered by hash.
    """
    words = find_word_spans(lines["line"])
    hashes = words.hashes()
    ranks = frequent_words.get_indexer(hashes)
    hash_ranks = (hashes >> (65 - _RARITY_BITS)).view(np.int64)
    rarity = np.where(ranks < 0, hash_ranks, 2**_RARITY_BITS - 1 - ranks)
    keys = lengths_to_run_ids(words.counts) << _RARITY_BITS | rarity
    order = np.argsort(keys)
    order = order[find_runs(keys[order])[0]]
    hashes = mix64(hashes[order]).view(np.int64)
    line_indices = keys[order] >> _RARITY_BITS
    starts, sizes = find_runs(line_indices)

    bits = 1 << (hashes >> 32 & 63)
    high_bits = np.bitwise_xor.reduceat(bits * (hashes < 0), starts)
    prefix_sizes = sizes - threshold.smallest_partner(sizes) + 1
    prefixes = hashes[concat_ranges(starts, prefix_sizes)].astype(np.int32)
    return {
        **{
            name: lines[name].take(line_indices[starts])
            for name in ("doc_id", "line_no")
        },
        "size": sizes.astype(np.int32),
        "digest": np.add.reduceat(hashes, starts),
        "low_bits": np.bitwise_xor.reduceat(bits, starts) ^ high_bits,
        "high_bits": high_bits,
        "prefix": binary_array(prefixes, prefix_sizes),
    }


def prefix_words(signatures: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened prefix words and the prefix length of each set."""
    data, offsets = bytes_of(signatures["prefix"])
    return data.view(np.int32).astype(np.int64), np.diff(offsets) // 4


def postings_of(signatures: pa.RecordBatch) -> np.ndarray:
    """Build one posting per prefix word of each set."""
    words, counts = prefix_words(signatures)
    set_records = np.empty(len(signatures), POSTING_DTYPE)
    for name in ("doc_id", "line_no", "size", "low_bits", "high_bits"):
        set_records[name] = signatures[name].to_numpy()
    postings = set_records.repeat(counts)
    postings["word"] = words
    postings["rest"] = postings["size"] - concat_ranges(0, counts)
    return postings


def find_candidate_matches(
    postings: np.ndarray, threshold: Threshold, max_candidates: int, is_complete: bool
) -> pa.Table:
    """Return the postings that may belong to a similar pair, each with its closest earlier line.

    ``has_more`` flags postings that have, or may have, other earlier candidates: multiple pairs
    passed the filters, the word has more than ``max_candidates`` to probe, or the input holds only
    partial posting lists (``is_complete`` is false).
    """
    keys = postings["word"].astype(np.int64) << 32 | postings["size"]
    order = np.argsort(keys)
    postings, keys = postings.take(order), keys[order]
    doc, line_no, word, size, rest, low_bits, high_bits = (
        postings[name].astype(np.int64) for name in POSTING_DTYPE.names
    )

    # Each posting probes sets no larger than its own. The length and positional filters bound the
    # size range, and only the start of the smaller set's prefix needs to be indexed.
    is_indexed = threshold.is_reached(rest, 2 * size)
    indexed = np.flatnonzero(is_indexed)
    min_size = threshold.smallest_partner(size)
    max_size = threshold.largest_partner(size, rest)
    starts = np.searchsorted(keys[indexed], word << 32 | min_size)
    ends = np.searchsorted(
        keys[indexed], word << 32 | np.minimum(max_size, size), "right"
    )
    ends = np.minimum(ends, lengths_to_offsets(is_indexed)[:-1])
    probe_counts = np.clip(ends - starts, 0, max_candidates)
    is_truncated = np.isin(word, word[ends - starts > max_candidates]) | (
        not is_complete
    )

    candidate_counts = np.zeros(len(postings), np.int64)
    closest = np.full(len(postings), np.iinfo(np.int64).max)
    is_selected = is_truncated.copy()
    for batch in slice_by_weight(probe_counts, _MAX_PAIRS_PER_BATCH):
        a = batch.start + lengths_to_run_ids(probe_counts[batch])
        b = indexed[
            concat_ranges(ends[batch] - probe_counts[batch], probe_counts[batch])
        ]
        hamming = _bit_count(low_bits[a] ^ low_bits[b]) + _bit_count(
            high_bits[a] ^ high_bits[b]
        )
        size_sum = size[a] + size[b]
        passed = threshold.is_reached(
            np.minimum(rest[b], (size_sum - hamming) >> 1), size_sum
        )
        a = a[passed]
        b = b[passed]
        hamming = hamming[passed].astype(np.int64)
        a_is_later = np.where(
            doc[a] == doc[b], line_no[a] > line_no[b], doc[a] > doc[b]
        )
        later = np.where(a_is_later, a, b)
        earlier = np.where(a_is_later, b, a)
        is_selected[a] = is_selected[b] = True
        np.add.at(candidate_counts, later, 1)
        np.minimum.at(closest, later, hamming << 32 | earlier)

    selected = np.flatnonzero(is_selected)
    is_unmatched = candidate_counts[selected] == 0
    match_indices = np.where(is_unmatched, 0, closest[selected] & 0xFFFFFFFF)
    return pa.table(
        {
            **{name: postings[name][selected] for name in POSTING_DTYPE.names},
            "match_doc_id": pa.array(
                postings["doc_id"][match_indices], mask=is_unmatched
            ),
            "match_line_no": pa.array(
                postings["line_no"][match_indices], mask=is_unmatched
            ),
            "has_more": is_truncated[selected] | (candidate_counts[selected] > 1),
        }
    )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
