"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand`, they are stable across task retries, row order and partitioning.
Different seeds produce independent values.
"""

from __future__ import annotations

from flowsift.functions.literals import double, string


def random_long(seed: str, *keys: str) -> str:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return f"xxhash64({string(seed)}, {', '.join(keys)})"


def random_index(size: str, seed: str, *keys: str) -> str:
    """Return a uniform integer in [0, size)."""
    return f"pmod({random_long(seed, *keys)}, {size})"


def random_fraction(seed: str, *keys: str) -> str:
    """Return a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_long(seed, *keys)}, 11) / {double(2**53)})"
