"""Date arithmetic and formatting for timestamps without a time zone.

``date_format`` and ``date_trunc`` convert through the session time zone and shift timestamps that
fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""


def month_start(timestamp: str) -> str:
    """Return the first day of the month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def month_index(date: str) -> str:
    """Return a sequential month index for computing differences in calendar months."""
    return f"(year({date}) * 12 + month({date}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def days_between(start: str, end: str) -> str:
    """Count calendar days from ``start`` to ``end``; 23:00 to 01:00 the next day counts as one."""
    return f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))"


def exact_seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(20,6))"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, rounded down."""
    return f"CAST(floor({exact_seconds_between(start, end)}) AS BIGINT)"


def month_label(year: str, month: str) -> str:
    """Format a year and month as a label such as ``2024-03``."""
    return f"concat({year}, '-', lpad({month}, 2, '0'))"


def minute_label(timestamp: str) -> str:
    """Format a timestamp like ``2024-03-09 14:05``; seconds are truncated, never rounded."""
    return f"substring_index(CAST({timestamp} AS STRING), ':', 2)"


def weekday_name(day_of_week: str) -> str:
    """Return the English name of a weekday numbered from Sunday (0) to Saturday (6)."""
    names = (
        "'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'"
    )
    return f"get(array({names}), {day_of_week})"
