"""Suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase groups suffixes by their longest Lyndon prefix. It starts with one group per first
byte and processes the groups in descending order. Each suffix of the current group points to its
previous smaller suffix, whose prefix it extends, and those suffixes move to new groups just above
their old ones. The second phase processes the groups in ascending order and sorts each one by the
suffix after the shared prefix, which is in a lower group and is already ranked. No renaming or
recursion is needed.

A single group is too small to vectorize efficiently, so many independent string collections are
batched: each step processes the current group of every collection.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
)


class _Step(NamedTuple):
    """The suffixes of the groups finalized in one step, ordered by group."""

    members: np.ndarray
    # The suffix array slots that the members will fill.
    slots: np.ndarray
    # Primary sort key: the group's first slot plus the number of immediate repeats of the prefix.
    tiers: np.ndarray
    # The suffix after those repeats, whose rank is the secondary sort key.
    sequels: np.ndarray


def suffix_arrays(
    data: np.ndarray, lengths: np.ndarray, string_counts: np.ndarray
) -> np.ndarray:
    """Return the positions in ``data``, sorted by suffix within each collection.

    ``data`` holds concatenated strings of the given ``lengths``, and ``string_counts`` is the
    number of strings per collection. Suffixes stop at the end of their string. Equal suffixes keep
    the order of their strings.
    """
    # Add a sentinel after each string and one before the first.
    is_byte = np.ones(len(data) + len(lengths) + 1, bool)
    is_byte[lengths_to_offsets(lengths + 1)] = False
    positions = np.flatnonzero(is_byte)
    offsets = lengths_to_offsets(lengths)[lengths_to_offsets(string_counts)]

    groups = _Groups(
        lengths_to_run_ids(np.diff(offsets)) << 8 | data, positions, len(is_byte)
    )
    steps = _group_by_lyndon_prefix(groups, offsets)

    num_sentinels = len(lengths) + 1
    rank = np.empty(len(is_byte), np.int64)
    rank[~is_byte] = np.arange(num_sentinels)
    for step in reversed(steps):
        order = np.argsort(step.tiers * len(rank) + rank[step.sequels])
        rank[step.members[order]] = num_sentinels + step.slots
    suffixes = np.empty(len(data), np.int64)
    suffixes[rank[positions] - num_sentinels] = np.arange(len(data))
    return suffixes


class _Groups:
    """Suffix groups. Each owns a range of suffix array slots and uses its first slot as its id.

    A group's member list in ``rosters`` is never updated. Suffixes that have since moved are
    detected through ``group_of``, which avoids rearranging the lists.
    """

    def __init__(self, keys: np.ndarray, positions: np.ndarray, total: int):
        sorted_keys = np.sort(keys << 32 | positions)
        self.group_of = np.full(total, -1)
        self.size, self.roster_start, self.roster_size, self.ending_at = np.zeros(
            (4, len(keys) + 1), np.int64
        )
        self.rosters = np.empty(2 * len(keys), np.int64)
        self.enrolled = 0
        starts, sizes = find_runs(sorted_keys >> 32)
        self._found(starts, sorted_keys & 0xFFFFFFFF, starts, sizes)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes of the given groups in text order, and the group id of each."""
        sizes = self.roster_size[group_ids]
        suffixes = self.rosters[concat_ranges(self.roster_start[group_ids], sizes)]
        current_groups = self.group_of[suffixes]
        valid_indices = (current_groups == group_ids.repeat(sizes)).nonzero()[0]
        return suffixes[valid_indices], current_groups[valid_indices]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending run length."""
        old_groups = self.group_of[suffixes]
        order = (old_groups << 32 | run_lengths).argsort(kind="stable")
        suffixes = suffixes[order]
        old_groups = old_groups[order]
        run_lengths = run_lengths[order]
        starts, moved_counts = find_runs(old_groups)
        source_groups = old_groups[starts]
        self.size[source_groups] = remaining = self.size[source_groups] - moved_counts
        nonempty_groups = source_groups[remaining > 0]
        self.ending_at[nonempty_groups + self.size[nonempty_groups]] = nonempty_groups
        slots = concat_ranges(source_groups + remaining, moved_counts)
        starts, sizes = find_runs(old_groups, run_lengths)
        self._found(slots[starts], suffixes, starts, sizes)

    def _found(
        self,
        group_ids: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group_of[suffixes] = group_ids.repeat(sizes)
        self.size[group_ids] = self.roster_size[group_ids] = sizes
        self.roster_start[group_ids] = self.enrolled + starts
        self.ending_at[group_ids + sizes] = group_ids
        self.rosters[self.enrolled : self.enrolled + len(suffixes)] = suffixes
        self.enrolled += len(suffixes)


def _group_by_lyndon_prefix(groups: _Groups, offsets: np.ndarray) -> list[_Step]:
    """Finalize the groups of each collection in descending order.

    The suffixes of unprocessed groups form a doubly linked list in text order, so the previous
    smaller suffix of a run of members is the run's predecessor in that list.
    """
    indices = np.arange(len(groups.group_of))
    prev_links, next_links = indices - 1, indices + 1
    lower_bounds = offsets[:-1]
    cursors = offsets[1:]
    steps = []
    while len(active := (cursors > lower_bounds).nonzero()[0]):
        lower_bounds = lower_bounds[active]
        cursors = groups.ending_at[cursors[active]]
        members, group_ids = groups.members(cursors)

        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = next_links[members[:-1]] != members[1:]
        run_offsets = is_boundary.nonzero()[0]
        run_starts = run_offsets[:-1]
        run_ends = run_offsets[1:] - 1
        run_lengths = run_ends - run_starts + 1
        predecessors = prev_links[members[run_starts]]
        successors = next_links[members[run_ends]]
        next_links[predecessors], prev_links[successors] = successors, predecessors

        sort_keys = group_ids + run_ends.repeat(run_lengths) - indices[: len(members)]
        steps.append(
            _Step(
                members,
                concat_ranges(cursors, groups.size[cursors]),
                sort_keys,
                successors.repeat(run_lengths),
            )
        )
        non_sentinels = (groups.group_of[predecessors] >= 0).nonzero()[0]
        groups.promote(predecessors[non_sentinels], run_lengths[non_sentinels])
    return steps
