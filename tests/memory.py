"""Test helper for measuring the memory usage of array operations."""

import tracemalloc


def measure_peak_memory(func):
    """Call `func` and return its peak memory usage in bytes, excluding prior allocations."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
