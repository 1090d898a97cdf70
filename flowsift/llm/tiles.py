"""Verification of near-duplicate candidates on full shingle sets, in tiles of bounded size.

Documents are assigned to the left side, right side or both sides of a tile, and every left-right
pair is compared. Each tile emits only a spanning forest of the resulting edges, so its output is
never larger than its input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.llm import ragged
from flowsift.llm.documents import prepare_text_tasks, slice_batches
from flowsift.llm.shingles import shingle_sets
from flowsift.llm.units import split_lowercase_words

LEFT, RIGHT, BOTH = 1, 2, 3
_MATRIX_CELLS = 2**22


def confirmed_links(
    seats: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return edges (`one`, `other`) between the labels of documents at least `percent` similar.

    `seats` holds the tile assignments: `tile`, `side`, `doc_id` and `label`. Documents sharing a
    label are already in the same connected component. `texts` has `doc_id` and `text`.
    """
    prepare_text_tasks(seats.sparkSession)
    candidates = seats.join(texts, "doc_id").select("tile", "side", "label", "text")
    sorted_df = candidates.repartition("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        partial(_verify_candidates, width, percent), "one bigint, other bigint"
    )


def _verify_candidates(
    width: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        sets = shingle_sets(split_lowercase_words(batch["text"]), width)
        sides, labels = batch["side"].to_numpy(), batch["label"].to_numpy()
        edges = []
        for start, end in pairwise([*_tile_starts(batch), len(batch)]):
            left, right = (
                start + np.flatnonzero(sides[start:end] & s) for s in (LEFT, RIGHT)
            )
            if len(left) and len(right):
                i, j = _find_similar_pairs(
                    [sets[row] for row in left], [sets[row] for row in right], percent
                )
                edges.append(_spanning_forest(labels[left[i]], labels[right[j]]))
        if edges:
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["one", "other"])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    pending = []
    for batch in slice_batches(batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _tile_starts(seats: pa.RecordBatch) -> list[int]:
    tiles = seats["tile"].to_numpy()
    return [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist()]


def _find_similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray], percent: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of set pairs whose Jaccard similarity is at least `percent`."""
    intersection = _intersection_sizes(left, right)
    union = (
        np.add.outer([len(items) for items in left], [len(items) for items in right])
        - intersection
    )
    return np.nonzero(100 * intersection >= percent * union)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes as a blockwise incidence matrix product over common shingles."""
    sets = [*left, *right]
    rows = ragged.parent_indices(
        ragged.lengths_to_offsets([len(items) for items in sets])
    )
    shingle_codes, unique_shingles = pd.factorize(np.concatenate(sets))
    seen = np.zeros((2, len(unique_shingles)), bool)
    seen[(rows >= len(left)).astype(int), shingle_codes] = True
    is_common = seen.all(axis=0)
    columns = np.where(is_common, np.cumsum(is_common) - 1, -1)[shingle_codes]
    n_common = int(is_common.sum())
    block_size = max(1, _MATRIX_CELLS // len(sets))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_common, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros((len(sets), min(block_size, n_common - start)), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root id to its component's minimum id."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, len(src))
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        edges = roots[edges]
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]
