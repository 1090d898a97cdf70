"""Byte-pair merging driven by a bucket queue over merge ranks.

Scanning a pre-token for its best pair before every merge is quadratic in its length. Instead,
candidate merges are bucketed by rank and a hierarchical bitmap finds the lowest non-empty bucket
in three steps, so the cost per byte is the same for a 1 MB pre-token as for a single word.
"""

from __future__ import annotations

from collections.abc import Mapping


class RankQueue:
    """Min-priority queue of positions, ordered by rank and then by position.

    A three-level bitmap tracks occupancy: leaf bits mark non-empty buckets, branch bits nonzero
    leaf words, and root bits nonzero branch words. Words are 64 bits; the root grows as needed.
    """

    __slots__ = ("_branches", "_buckets", "_leaves", "_root", "_unsorted")

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._unsorted: set[int] = set()
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Add `position` to the bucket for `rank`."""
        if rank in self._buckets:
            bucket = self._buckets[rank]
            if position > bucket[-1]:
                self._unsorted.add(rank)
            bucket.append(position)
            return
        self._buckets[rank] = [position]
        leaf = rank >> 6
        if not self._leaves[leaf]:
            self._branches[leaf >> 6] |= 1 << (leaf & 63)
            self._root |= 1 << (leaf >> 6)
        self._leaves[leaf] |= 1 << (rank & 63)

    def pop(self) -> tuple[int, int] | None:
        """Remove and return the smallest (rank, position), or None if the queue is empty."""
        root = self._root
        if not root:
            return None
        # `word & -word` isolates the lowest set bit.
        branch = (root & -root).bit_length() - 1
        branch_word = self._branches[branch]
        leaf = branch * 64 + (branch_word & -branch_word).bit_length() - 1
        leaf_word = self._leaves[leaf]
        rank = leaf * 64 + (leaf_word & -leaf_word).bit_length() - 1
        bucket = self._buckets[rank]
        if len(bucket) > 1:
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                bucket.sort(reverse=True)
            return rank, bucket.pop()
        del self._buckets[rank]
        self._leaves[leaf] = leaf_word = leaf_word & (leaf_word - 1)
        if not leaf_word:
            self._branches[branch] = branch_word = branch_word & (branch_word - 1)
            if not branch_word:
                self._root = root & (root - 1)
        return rank, bucket[0]


def merge_pairs(
    pretoken: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Apply BPE merges in rank order, leftmost first on ties, and return the token ids (ranks).

    A pre-token already in the vocabulary is not split. `queue` is empty on entry and on return.
    """
    get_rank, push = ranks.get, queue.push
    if (token_id := get_rank(pretoken)) is not None:
        return [token_id]
    # Tokens form a doubly linked list of start positions. `pending_ranks` holds the current merge
    # rank for each position; queue entries that do not match it are stale.
    size = len(pretoken)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pending_ranks = [get_rank(pretoken[start : start + 2]) for start in range(size - 1)]
    for start, rank in enumerate(pending_ranks):
        if rank is not None:
            push(rank, start)
    pending_ranks.append(None)
    for rank, start in iter(queue.pop, None):
        if pending_ranks[start] != rank:
            continue
        right_start = next_pos[start]
        next_pos[start] = end = next_pos[right_start]
        prev_pos[end] = start
        pending_ranks[start] = pending_ranks[right_start] = None
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
        ):
            pending_ranks[start] = rank
            push(rank, start)
        if start:
            prev_start = prev_pos[start]
            pending_ranks[prev_start] = rank = get_rank(pretoken[prev_start:end])
            if rank is not None:
                push(rank, prev_start)
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[pretoken[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids
