"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal


def double(value: float) -> str:
    """Format a finite number as a full-precision double literal."""
    return f"({float(value)!r}D)"


def decimal(value: float | Decimal) -> str:
    """Format a fraction such as 0.997 as a decimal literal so that multiplication is exact."""
    return f"{Decimal(str(value)):f}BD"


def string(value: str | None) -> str:
    """Return an escaped string literal, or a string-typed NULL for None."""
    if value is None:
        return "CAST(NULL AS STRING)"
    # Escape "$" because Spark applies ${...} variable substitution even inside literals.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array(exprs: Iterable[str]) -> str:
    """Build an array expression from SQL fragments."""
    return f"array({', '.join(exprs)})"


def doubles(values: Iterable[float]) -> str:
    """Build an array of double literals."""
    return array(map(double, values))


def strings(values: Iterable[str | None]) -> str:
    """Build an array of string literals."""
    return array(map(string, values))
