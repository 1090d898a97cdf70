"""Split texts into dictionary-encoded units, such as words or pre-tokens."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowsift.llm import ragged


@dataclass(frozen=True)
class Units:
    """Dictionary-encoded texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Units:
        """Build from one list of strings per text, dropping empty strings."""
        flat = lists.flatten().cast(pa.binary())
        offsets = ragged.lengths_to_offsets(lists.value_lengths().to_numpy())
        non_empty = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(non_empty).dictionary_encode()
        offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def ended(self) -> Units:
        """Return a copy with an empty unit appended to each text as an end-of-text marker."""
        vocabulary = pa.concat_arrays([self.vocabulary, pa.array([b""])])
        codes = np.insert(self.codes, self.offsets[1:], len(self.vocabulary))
        return Units(vocabulary, codes, self.offsets + np.arange(len(self.offsets)))


Splitter = Callable[[pa.Array], Units]


def words(texts: pa.Array) -> Units:
    """Split texts into words on ASCII whitespace."""
    return Units.of(pc.ascii_split_whitespace(texts))


def split_lowercase_words(texts: pa.Array) -> Units:
    """Split texts into words, lowercasing ASCII letters only."""
    return words(pc.ascii_lower(texts))


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values)
    )


def find_indices(values: pa.Array, lookup: pa.Array) -> np.ndarray:
    """Return each value's index in the larger `lookup` array, or -1 if it is missing.

    Neither array may contain duplicates.
    """
    matches = pc.index_in(lookup, value_set=values).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(values), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


class TokenCache:
    """Encodes units as token ids, caching the results to avoid re-encoding repeated units.

    `encode` maps units to their ids as little-endian 32-bit integers. When the cache exceeds
    `max_bytes`, all entries except those of the current batch are evicted.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._units = self._ids = pa.array([], pa.binary())

    def token_ids(self, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offset into it."""
        data, offsets = ragged.flatten_bytes(
            self._look_up(units.vocabulary).take(units.codes)
        )
        return data.view("<i4"), offsets[units.offsets] // 4

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        indices = find_indices(vocabulary, self._units)
        misses = vocabulary.filter(indices < 0)
        indices[indices < 0] = len(self._units) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._units = pa.concat_arrays([self._units, misses])
        ids = self._ids.take(indices)
        if self._units.nbytes + self._ids.nbytes > self._max_bytes:
            self._units, self._ids = vocabulary, ids
        return ids
