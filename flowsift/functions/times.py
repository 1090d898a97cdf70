"""UTC timestamp truncation that is independent of the session time zone."""

from __future__ import annotations

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS

# Event time of a live flow. Falls back to `sent_at` if the sensor recorded no start time.
FLOW_TIME = "coalesce(started_at, sent_at)"


def utc_hour_start(ts: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return _period_start(ts, _HOUR_MICROS)


def utc_day_start(ts: str) -> str:
    """Truncate a timestamp to the start of its UTC day."""
    return _period_start(ts, _DAY_MICROS)


def utc_date(ts: str) -> str:
    """Convert a timestamp to its UTC date."""
    return (
        f"date_from_unix_date(int(unix_micros({utc_day_start(ts)}) div {_DAY_MICROS}))"
    )


def _period_start(ts: str, period_micros: int) -> str:
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {period_micros}))"
