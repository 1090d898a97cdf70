"""SQL expressions for numeric parsing, cleaning and arithmetic."""

from __future__ import annotations

from flowsift.config import CleaningSettings
from flowsift.functions.literals import double

# Possessive quantifiers prevent backtracking, so matching is linear in the field length.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NON_FINITE = r"(?i:infinity|inf|nan)"
_LIMB_BITS = 18


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return f"abs({value}) < double('inf')"


def clip_value(value: str, low: str, high: str) -> str:
    """Clip a value. Fill nulls and NaNs first, as `least` skips nulls and ranks NaN highest."""
    return f"greatest({low}, least({high}, {value}))"


def clean_value(value: str, settings: CleaningSettings = CleaningSettings()) -> str:
    """Fill null, NaN and infinities, then clip. Adding zero normalises -0.0 to 0.0."""
    filled = f"if({is_finite(value)}, {value} + 0D, {double(settings.fill_value)})"
    return clip_value(filled, double(settings.clip_min), double(settings.clip_max))


def parse_decimal(field: str) -> str:
    """Parse a decimal string as a double, or return null if it is malformed.

    A plain cast would also accept '1d', hex floats and tabs, which are invalid in a capture file.
    """
    return f"if({_matches(field, _DECIMAL)}, try_cast({field} AS DOUBLE), NULL)"


def is_numeric_text(field: str) -> str:
    """Check whether a string field represents a decimal number, infinity or NaN."""
    return _matches(field, f"(?:{_DECIMAL}|{_NON_FINITE})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 when the denominator is 0."""
    return f"if(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def deterministic_mean(value: str) -> str:
    """Compute the mean of values in [0, 1] with a bit-identical result for any row order.

    Floating-point sums depend on partitioning, so the values are summed as 54-bit fixed-point
    numbers, split into three limbs to support 2^45 rows without overflow.
    """
    fixed_point = f"bigint(rint(({value}) * {double(2 ** (3 * _LIMB_BITS))}))"
    mask = 2**_LIMB_BITS - 1
    limbs = [
        f"shiftright({fixed_point}, {2 * _LIMB_BITS})",
        f"shiftright({fixed_point}, {_LIMB_BITS}) & {mask}",
        f"{fixed_point} & {mask}",
    ]
    sums = [
        f"sum({limb}) / {double(2 ** (_LIMB_BITS * i))}"
        for i, limb in enumerate(limbs, 1)
    ]
    return f"({' + '.join(sums)}) / count(*)"


def _matches(field: str, unsigned_pattern: str) -> str:
    return rf"({field} RLIKE r'\A *+[+-]?+{unsigned_pattern} *+\z')"
