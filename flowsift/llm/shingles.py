"""Word shingling: shingle hashes, collision-free shingle ids and fast similarity sketches.

A text's shingles are its distinct sequences of `width` consecutive words. A shorter text has a
single shingle containing all its words, and a text with no words has no shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from flowsift.llm import ragged
from flowsift.llm.units import Units, hashes

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(44)
_VALUE_MASK = (np.uint64(1) << _VALUE_BITS) - np.uint64(1)


def shingle_hashes(words: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes (stable across tasks) and the offsets."""
    word_hashes = np.append(hashes(words.vocabulary), np.uint64(0))
    combined = np.uint64(0)
    for codes in _iter_shingle_columns(words, width):
        combined = combined * ragged.GOLDEN_GAMMA + word_hashes[codes]
    sets = _deduplicate_shingles(combined, words, width)
    return np.concatenate(sets), ragged.lengths_to_offsets(
        [len(items) for items in sets]
    )


def shingle_sets(words: Units, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids.

    Ids are not comparable across calls.
    """
    shingle_ids = np.int64(0)
    for codes in _iter_shingle_columns(words, width):
        shingle_ids = pd.factorize(shingle_ids * (len(words.vocabulary) + 1) + codes)[0]
    return _deduplicate_shingles(shingle_ids, words, width)


def fast_sketches(
    items: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute a sketch of `size` minima per set of hashes (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every item to a bin and a value. A bin keeps the minimum from the first round
    that hits it. After `size` rounds, round `size + j` assigns all items to bin `j`, so every bin
    is filled. Two sketches match in a bin with probability equal to the Jaccard similarity, and the
    match rate has the same concentration bounds as with independent hash functions. A set is
    skipped once its sketch is full, so the cost is O(items + size log size), not O(items * size).
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY)
    lengths = np.diff(offsets)
    active = np.flatnonzero(lengths)
    row_starts = ragged.parent_indices(offsets) * size
    round_keys = ragged.mix64(
        np.arange(1, 2 * size + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    for round_idx, key in enumerate(round_keys):
        if not len(active):
            break
        hashed = ragged.mix64(items ^ key)
        bins = round_idx - size
        if round_idx < size:
            bins = (
                (hashed >> _VALUE_BITS) * np.uint64(size) >> (64 - _VALUE_BITS)
            ).view(np.int64)
        values = (hashed & _VALUE_MASK) | (np.uint64(round_idx) << _VALUE_BITS)
        np.minimum.at(sketches.reshape(-1), row_starts + bins, values)
        unfilled = sketches[active].max(axis=1) == _EMPTY
        if not unfilled.all():
            item_mask = np.repeat(unfilled, lengths[active])
            items = items[item_mask]
            row_starts = row_starts[item_mask]
            active = active[unfilled]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a signed 64-bit key, with a different seed per band."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * ragged.GOLDEN_GAMMA
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = ragged.mix64(keys + values)
    return keys.view(np.int64)


def _count_shingles(words: Units, width: int) -> np.ndarray:
    return np.maximum(words.lengths - width + 1, words.lengths > 0)


def _iter_shingle_columns(words: Units, width: int) -> Iterator[np.ndarray]:
    """Yield word codes per shingle position, padding short texts with an out-of-vocabulary code."""
    pad_positions = np.repeat(words.offsets[1:], width)
    padded = np.insert(words.codes, pad_positions, len(words.vocabulary))
    text_starts = words.offsets[:-1] + width * np.arange(len(words.lengths))
    starts = ragged.concat_ranges(text_starts, _count_shingles(words, width))
    return (padded[offset:][starts] for offset in range(width))


def _deduplicate_shingles(
    shingles: np.ndarray, words: Units, width: int
) -> list[np.ndarray]:
    boundaries = ragged.lengths_to_offsets(_count_shingles(words, width))[1:-1]
    return [pd.unique(items) for items in np.split(shingles, boundaries)]
