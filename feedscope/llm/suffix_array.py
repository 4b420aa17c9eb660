"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes with the same Lyndon prefix form a group, which occupies a contiguous range of slots in the suffix array and
is identified by its first slot. Initially, each prefix is one byte. Phase 1 processes the groups in descending order.
Each member is appended to the prefix of its previous smaller suffix, which then moves to a new group at the upper
end of its old one. Phase 2 processes the groups in ascending order. Members differ only after their common prefix,
which is followed by a smaller suffix that is already sorted, so each group's order can be induced directly.

To vectorize with NumPy, each step processes a batch of the highest mutually independent groups, and uses sorting
where the original algorithm uses counting. Each suffix is still processed once per phase.
"""

from __future__ import annotations

import numpy as np

from feedscope.llm.arrays import lengths_to_offsets, run_offsets, stable_argsort
from feedscope.llm.texts import Texts


def suffix_array(texts: Texts) -> np.ndarray:
    """Return the positions in `texts.data` sorted by suffix, where each suffix stops at the end of its own text.

    Ties between equal suffixes of different texts are broken by text order.
    """
    # Append a terminator that sorts before all bytes to each text. Terminators start in final order, by position.
    symbols = np.insert(texts.data.astype(np.int16) + 1, texts.offsets[1:], 0)
    n_terminators = len(texts.offsets) - 1
    groups = _SuffixGroups(symbols)
    steps = []
    end = len(symbols)
    batch_size = 1
    while end > n_terminators:
        start = groups.independent_from(max(end - batch_size, n_terminators), end)
        steps.append(
            (start, end, *groups.append_to_previous(start, end, n_terminators))
        )
        end, batch_size = start, (batch_size + 3 * (end - start)) // 2 + 64

    order, slot = groups.order, groups.slot
    for start, end, run_rank, successors in reversed(steps):
        members = _sort_by_composite_key(
            run_rank, slot[successors], order[start:end], len(symbols)
        )[1]
        order[start:end], slot[members] = members, np.arange(start, end)
    return (np.cumsum(symbols > 0) - 1)[order[n_terminators:]]


class _SuffixGroups:
    """Tracks the suffix in each slot (`order`), each suffix's `slot` and `group`, and each group's end slot (`ends`).

    Unprocessed suffixes form a doubly linked list in text order. When a suffix is processed, `before` points to its
    previous smaller suffix or to a neighbour in the same group, and its Lyndon prefix ends at `after`.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        positions = np.arange(len(symbols))
        group_offsets = lengths_to_offsets(np.bincount(symbols))
        self.order = stable_argsort(symbols)
        self.group = group_offsets[symbols]
        self.slot = np.empty_like(positions)
        self.ends = np.empty_like(positions)
        self.slot[self.order], self.ends[self.group] = (
            positions,
            group_offsets[symbols + 1],
        )
        self.before = np.roll(positions, 1)
        self.after = positions + 1

    def independent_from(self, target_start: int, end: int) -> int:
        """Return the start slot of the next batch.

        The batch covers the highest group, plus as many groups above `target_start` as possible without members of
        different groups being adjacent in the linked list.
        """
        lowest_group = self.group[self.order[target_start]]
        if (start := self.ends[lowest_group]) == end:
            return int(lowest_group)
        members = self.order[start:end]
        member_groups = self.group[members]
        parent_groups = self.group[self.before[members]]
        highest_dependent = np.where(
            member_groups == parent_groups, -1, np.minimum(member_groups, parent_groups)
        ).max()
        return int(
            self.ends[highest_dependent] if highest_dependent >= start else start
        )

    def append_to_previous(
        self, start: int, end: int, n_terminators: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the suffixes in slots [start, end), leave them in text order, and return their two phase 2 sort keys.

        Adjacent suffixes in the same group repeat its prefix and are appended as one run. Within a group, suffixes
        with fewer remaining repeats sort first, and ties are broken by the suffix that follows the run.
        """
        members = self.order[start:end]
        members.sort()
        run_rank = self.group[members]
        parents = self.before[members]
        successors = self.after[members]
        parent_groups = self.group[parents]
        run_starts = slice(None)
        if np.count_nonzero(is_repeat := parent_groups == run_rank):
            run_starts = np.flatnonzero(~is_repeat)
            last_of_run = (
                np.append(run_starts[1:], len(members))[np.cumsum(~is_repeat) - 1] - 1
            )
            run_rank = run_rank + last_of_run - np.arange(len(members))
            successors = successors[last_of_run]
        parents = parents[run_starts]
        parent_groups = parent_groups[run_starts]
        self.after[parents], self.before[successors[run_starts]] = (
            successors[run_starts],
            parents,
        )

        keys, parents = _sort_by_composite_key(
            parent_groups, run_rank[run_starts], parents, len(self.order)
        )
        n_terminator_parents = np.count_nonzero(parent_groups < n_terminators)
        self._regroup(
            parents[n_terminator_parents:], run_offsets(keys[n_terminator_parents:])
        )
        return run_rank, successors

    def _regroup(self, parents: np.ndarray, new_offsets: np.ndarray) -> None:
        """Move sorted suffixes to the upper end of their groups, creating a new group per run in `new_offsets`."""
        old_groups = self.group[parents]
        old_offsets = run_offsets(old_groups)
        old_starts = old_offsets[:-1]
        targets = (
            self.ends[old_groups]
            - old_offsets[1:].repeat(old_offsets[1:] - old_starts)
            + np.arange(len(old_groups))
        )
        self.ends[old_groups[old_starts]] = targets[old_starts]

        sources = self.slot[parents]
        self.order[sources] = -1
        target_suffixes = self.order[targets]
        free_slots = sources[sources < self.ends[old_groups]]
        displaced = target_suffixes[target_suffixes >= 0]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[parents] = parents, targets

        new_groups = targets[new_offsets[:-1]]
        sizes = new_offsets[1:] - new_offsets[:-1]
        self.group[parents], self.ends[new_groups] = (
            new_groups.repeat(sizes),
            new_groups + sizes,
        )


def _sort_by_composite_key(
    major: np.ndarray, minor: np.ndarray, values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (`major`, `minor`) and return the composite keys and values. All array elements must be below `limit`."""
    n_bits = limit.bit_length()
    keys = major << n_bits | minor
    if 3 * n_bits > 63:
        order = keys.argsort()
        return keys[order], values[order]
    # When a key and its value fit in one integer, sorting them packed is several times faster than argsort.
    packed = keys << n_bits | values
    packed.sort()
    return packed >> n_bits, packed & ((1 << n_bits) - 1)
