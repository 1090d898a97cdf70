"""Character n-gram extraction and an interpolated Kneser-Ney model backed by sorted hash arrays.

Texts are lowercased, and each run of characters other than letters and marks becomes one space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view

from flowsift.llm import ragged

# Alphabet size of the uniform distribution that the lowest order backs off to.
ALPHABET = 2**17
_SPACE = ord(" ")
_WINDOW = 2**21


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams, each stored as a row of code points.

    The n-grams of text `i` are `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def ngrams(texts: pa.Array, order: int) -> Iterator[NGrams]:
    """Yield the n-gram ending at each character of the texts, in chunks of bounded size."""
    code_points, offsets = _normalize_code_points(texts)
    padded = np.insert(code_points, np.repeat(offsets[:-1], order - 1), _SPACE)
    for chunk_start in range(0, len(code_points), _WINDOW):
        bounds = np.clip(offsets, chunk_start, chunk_start + _WINDOW)
        starts = ragged.concat_ranges(
            bounds[:-1] + (order - 1) * np.arange(len(texts)), np.diff(bounds)
        )
        windows = sliding_window_view(padded, order)[starts[0] : starts[-1] + 1]
        starts -= starts[0]
        codes, keys = pd.factorize(_hash(windows)[starts], size_hint=2**16)
        distinct_starts = np.empty(len(keys), np.int64)
        distinct_starts[codes] = starts
        yield NGrams(windows[distinct_starts], codes, bounds - chunk_start)


@dataclass(frozen=True)
class _HashArray:
    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    orders: tuple[tuple[_HashArray, _HashArray], ...]

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Fit a model to the distinct highest-order n-grams. Empty input gives a uniform model."""
        grams = grams[counts > 0]
        counts = counts[counts > 0]
        orders = []
        while grams.size:
            keys = _hash(grams)
            contexts, context_indices = np.unique(
                _hash(grams[:, :-1]), return_inverse=True
            )
            n1, n2 = (counts == 1).sum(), (counts == 2).sum()
            discount = np.clip(n1 / (n1 + 2 * n2), 0.1, 0.9) if n1 else 0.75
            context_totals = np.bincount(context_indices, counts)
            discounted_probs = (counts - discount) / context_totals[context_indices]
            backoff_weights = discount * np.bincount(context_indices) / context_totals
            sort_indices = np.argsort(keys)
            prob_table = _HashArray(keys[sort_indices], discounted_probs[sort_indices])
            orders.append((prob_table, _HashArray(contexts, backoff_weights)))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first, counts = np.unique(
                _hash(grams[:, 1:]), return_index=True, return_counts=True
            )
            grams = grams[first, 1:]
        return cls(tuple(reversed(orders)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, -log2 P(last character | context), of each n-gram."""
        probability = np.full(len(grams), 1 / ALPHABET)
        for n, (discounted_probs, backoff_weights) in enumerate(self.orders, 1):
            probability *= backoff_weights.get(_hash(grams[:, -n:-1]), 1.0)
            probability += discounted_probs.get(_hash(grams[:, -n:]), 0.0)
        return -np.log2(probability)


def _hash(grams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys += column
        keys *= ragged.GOLDEN_GAMMA
    return keys


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points, with one space after each word, and per-text offsets."""
    padded = [f"{text} " for text in texts.to_pylist()]
    folded = _build_case_fold_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    is_space = folded == _SPACE
    is_redundant = is_space & np.roll(is_space, 1)
    offsets = ragged.lengths_to_offsets([len(text) for text in padded])
    return folded[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    letters = "".join(regex.findall(r"[\p{L}\p{M}]+", characters))
    table = np.full(len(code_points), _SPACE, np.uint32)
    table[[ord(letter) for letter in letters]] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return table
