"""Aligned allocation and chunked iteration for cache-efficient element-wise array operations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.typing import DTypeLike

# Chunk size, in bytes per array, for chained element-wise operations.
_CACHED_BYTES = 2**17
_LINE_BYTES = 64


def aligned_empty(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so no SIMD store spans two lines."""
    nbytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(nbytes + _LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, offset=-buffer.ctypes.data % _LINE_BYTES)


def iter_row_chunks(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield views of matching row chunks from arrays of equal length.

    If the first array is a matrix, any vector after it is tiled across the chunk's rows, which is
    faster than broadcasting it.
    """
    first = arrays[0]
    chunk_rows = max(min(_CACHED_BYTES // max(first[:1].nbytes, 1), len(first)), 1)
    tiled = {
        i: array[None].repeat(chunk_rows, axis=0)
        for i, array in enumerate(arrays)
        if array.ndim < first.ndim
    }
    for start in range(0, len(first), chunk_rows):
        yield [
            (
                tiled[i][: len(first) - start]
                if i in tiled
                else array[start : start + chunk_rows]
            )
            for i, array in enumerate(arrays)
        ]
