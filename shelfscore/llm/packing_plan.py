"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). The running time
depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from shelfscore.llm.configurations import solve_configuration_lp

# Unassigned pieces as [length, count] pairs, in descending order of length.
PieceQueue = deque[list[int]]


class SequenceLayout(NamedTuple):
    """An ordered tuple of piece `lengths` shared by `count` sequences."""

    lengths: tuple[int, ...]
    count: int


class PlacementRun(NamedTuple):
    """`count` pieces of equal length, starting at `first_rank`, assigned to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[SequenceLayout]:
    """Return layouts that contain exactly `histogram[length]` pieces of each length.

    Pieces longer than `small_share * capacity` are split into `groups` groups of equal count and
    rounded up to the maximum length in their group. The few resulting sizes are packed
    near-optimally and then replaced by the actual lengths. The remaining pieces are packed with
    best-fit decreasing.
    """
    length_counts = sorted(
        ([n, count] for n, count in histogram.items() if count), reverse=True
    )
    layouts = [
        SequenceLayout((n,), count) for n, count in length_counts if n == capacity
    ]
    partial = [item for item in length_counts if item[0] < capacity]
    small = [item for item in partial if item[0] <= small_share * capacity]
    queues = round_up_sizes(
        [item for item in partial if item[0] > small_share * capacity], groups
    )
    for slot_sizes, count in _solve_integer_configurations(queues, capacity):
        layouts += _fill_slots([queues[size] for size in slot_sizes], count)
    unassigned = [item for queue in queues.values() for item in queue]
    return best_fit_decreasing(layouts, unassigned + small, capacity)


def round_up_sizes(
    length_counts: list[list[int]], groups: int
) -> dict[int, PieceQueue]:
    """Split pieces into groups of equal count, keyed by the maximum length in each group.

    `length_counts` must be sorted by descending length. Groups with the same key are merged.
    """
    pending = deque([length, count] for length, count in length_counts)
    group_size = -(-sum(count for _, count in pending) // groups)
    queues: dict[int, PieceQueue] = {}
    while pending:
        queue = queues.setdefault(pending[0][0], deque())
        for length, count in _dequeue(pending, group_size):
            if queue and queue[-1][0] == length:
                queue[-1][1] += count
            else:
                queue.append([length, count])
    return queues


def best_fit_decreasing(
    layouts: list[SequenceLayout], pieces: list[list[int]], capacity: int
) -> list[SequenceLayout]:
    """Add each piece, longest first, to the fullest sequence it fits in, or else to a new one."""
    layouts_by_space: dict[int, list[SequenceLayout]] = {}
    free_spaces: list[int] = []

    def push_layout(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            free_space = capacity - sum(lengths)
            if free_space not in layouts_by_space:
                insort(free_spaces, free_space)
            layouts_by_space.setdefault(free_space, []).append(
                SequenceLayout(lengths, count)
            )

    def pop_layout(index: int) -> SequenceLayout:
        layout = layouts_by_space[free_spaces[index]].pop()
        if not layouts_by_space[free_spaces[index]]:
            del layouts_by_space[free_spaces.pop(index)]
        return layout

    for layout in layouts:
        push_layout(*layout)
    for length, remaining in sorted(pieces, reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            lengths, count = (
                pop_layout(index)
                if index < len(free_spaces)
                else SequenceLayout((), remaining)
            )
            # Once a sequence receives a piece, it remains the best fit until no more of that length fit.
            per_sequence = min((capacity - sum(lengths)) // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            push_layout(lengths + (length,) * per_sequence, n_filled)
            push_layout(lengths, count - n_filled)
            remaining -= per_sequence * n_filled
    return [
        layout for free_space in free_spaces for layout in layouts_by_space[free_space]
    ]


def iter_placement_runs(layouts: list[SequenceLayout]) -> Iterator[PlacementRun]:
    """Yield runs that map a piece's length and rank within that length to a sequence and offset."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for lengths, count in layouts:
        offset = 0
        for length in lengths:
            yield PlacementRun(
                length, next_rank.get(length, 0), count, sequence_id, offset
            )
            next_rank[length] = next_rank.get(length, 0) + count
            offset += length
        sequence_id += count


def _solve_integer_configurations(
    queues: dict[int, PieceQueue], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return each configuration's sizes and integer sequence count."""
    if not queues:
        return []
    sizes = np.array(list(queues))
    demand = np.array([sum(count for _, count in queue) for queue in queues.values()])
    configurations, lp_counts = solve_configuration_lp(sizes, demand, capacity)
    counts = np.floor(lp_counts + 1e-6).astype(np.int64)
    residual_demand = (demand - counts @ configurations).clip(0)
    for row in np.argsort(counts - lp_counts, kind="stable"):
        if (
            lp_counts[row] - counts[row] >= 0.5
            and (configurations[row] <= residual_demand).all()
        ):
            counts[row] += 1
            residual_demand -= configurations[row]
    return [
        (np.repeat(sizes, row).tolist(), int(n))
        for row, n in zip(configurations, counts)
        if n
    ]


def _fill_slots(slot_queues: list[PieceQueue], count: int) -> list[SequenceLayout]:
    """Fill `count` sequences with one piece from each queue, skipping queues that are exhausted."""
    layouts = [SequenceLayout((), count)]
    for queue in slot_queues:
        extended = []
        for lengths, n_sequences in layouts:
            dequeued = list(_dequeue(queue, n_sequences))
            extended += [
                SequenceLayout((*lengths, length), n) for length, n in dequeued
            ]
            extended.append(
                SequenceLayout(lengths, n_sequences - sum(n for _, n in dequeued))
            )
        layouts = [layout for layout in extended if layout.count]
    return layouts


def _dequeue(queue: PieceQueue, limit: int) -> Iterator[tuple[int, int]]:
    while limit and queue:
        count = min(limit, queue[0][1])
        yield queue[0][0], count
        limit -= count
        queue[0][1] -= count
        if not queue[0][1]:
            queue.popleft()
