"""SQL expressions for flow labels. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Iterable

from flowsift.catalog import BENIGN_LABELS, INVALID_LABELS
from flowsift.functions.literals import string

# The binary label of a flow whose route is 'benign' or 'attack'.
IS_ATTACK = "route = 'attack' AS is_attack"


def repair_label(label: str) -> str:
    """Restore the dash that became U+FFFD when a Windows-1252 label was decoded as UTF-8."""
    return f"replace({label}, '\ufffd', '-')"


def is_benign(label: str) -> str:
    """Check whether the label marks benign traffic. Evaluates to null for a null label."""
    return _is_in(label, BENIGN_LABELS)


def is_valid(label: str) -> str:
    """Check that the label is neither null nor a placeholder. Never evaluates to null."""
    return f"({label} IS NOT NULL AND NOT {_is_in(label, INVALID_LABELS)})"


def route(label: str) -> str:
    """Map a label to its route: 'benign', 'attack' or 'invalid'."""
    return (
        f"CASE WHEN {is_benign(label)} THEN 'benign' "
        f"WHEN {is_valid(label)} THEN 'attack' ELSE 'invalid' END"
    )


def _is_in(label: str, texts: Iterable[str]) -> str:
    return f"({label} IN ({', '.join(map(string, texts))}))"
