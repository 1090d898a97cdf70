"""Shortest-pack-first histogram packing (Krell et al., 2021).

Packs with identical contents are stored as one pattern with a count, so the plan's size depends on
the pack capacity rather than the number of chunks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple


class PackPattern(NamedTuple):
    """A layout shared by `packs` packs. `contents` holds (length, copies) pairs, longest first."""

    contents: tuple[tuple[int, int], ...]
    packs: int


class PlacementRun(NamedTuple):
    """A placement of equal-length chunks: `copies` chunks at `offset` in each of `packs` packs."""

    length: int
    first_rank: int
    first_pack: int
    packs: int
    copies: int
    offset: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackPattern]:
    """Assign chunks, longest first, to the shortest pack, opening a new pack if they do not fit.

    `histogram` maps lengths from 1 to `capacity` to their chunk counts.
    """
    heap: list[tuple[int, int, PackPattern]] = []
    insertion_counter = count()

    def push_pattern(
        pack_length: int, contents: tuple, length: int, copies: int, n_packs: int
    ) -> None:
        new_length = pack_length + length * copies
        if contents and contents[-1][0] == length:
            contents, copies = contents[:-1], copies + contents[-1][1]
        heapq.heappush(
            heap,
            (
                new_length,
                next(insertion_counter),
                PackPattern((*contents, (length, copies)), n_packs),
            ),
        )

    for length, n_chunks in sorted(histogram.items(), reverse=True):
        while n_chunks and heap and heap[0][0] + length <= capacity:
            pack_length, insertion_order, (contents, n_packs) = heapq.heappop(heap)
            if n_packs > n_chunks:
                heapq.heappush(
                    heap,
                    (
                        pack_length,
                        insertion_order,
                        PackPattern(contents, n_packs - n_chunks),
                    ),
                )
            push_pattern(pack_length, contents, length, 1, min(n_packs, n_chunks))
            n_chunks -= min(n_packs, n_chunks)
        # A new pack stays the shortest until it cannot fit another chunk of this length.
        n_full_packs, remainder = divmod(n_chunks, capacity // length)
        if n_full_packs:
            push_pattern(0, (), length, capacity // length, n_full_packs)
        if remainder:
            push_pattern(0, (), length, remainder, 1)
    return sorted((pattern for _, _, pattern in heap), reverse=True)


def iter_placement_runs(patterns: list[PackPattern]) -> Iterator[PlacementRun]:
    """Yield placement runs, assigning pack IDs and per-length chunk ranks in pattern order."""
    next_rank_by_length: dict[int, int] = {}
    first_pack = 0
    for contents, n_packs in patterns:
        offset = 0
        for length, copies in contents:
            first_rank = next_rank_by_length.get(length, 0)
            yield PlacementRun(length, first_rank, first_pack, n_packs, copies, offset)
            next_rank_by_length[length] = first_rank + n_packs * copies
            offset += length * copies
        first_pack += n_packs
