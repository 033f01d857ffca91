"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds from start to end, without rounding."""
    return f"double(CAST({end} - {start} AS decimal(20,6)))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
