"""Format timestamps as UTC strings, regardless of the session time zone."""

from __future__ import annotations


def _format_utc_datetime(timestamp: str) -> str:
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def format_utc_instant(timestamp: str) -> str:
    """Format ``timestamp`` as ISO 8601, truncated to seconds, e.g. '2026-01-31T18:05:09Z'."""
    return f"concat(replace({_format_utc_datetime(timestamp)}, ' ', 'T'), 'Z')"


def format_utc_month(timestamp: str) -> str:
    """Format ``timestamp`` as its UTC year and month, e.g. '2026-01'."""
    return f"left({_format_utc_datetime(timestamp)}, 7)"
