"""Row predicates: month ranges and clock-time windows.

Times are HHMM integers (950 is 09:50). The night runs from 21:00 to 06:00 and
so wraps midnight; both ends are included. A null time is never inside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The night window of the reports: from 21:00 to 06:00, both ends included.
NIGHT_START = 2100
NIGHT_END = 600
# The summer months of the night reports, both included.
SUMMER_FIRST = 6
SUMMER_LAST = 9


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def in_range(value: Column | str, low: int, high: int) -> Column:
    """``low <= value <= high``.

    Short integer ranges (such as months) become one ``IN`` list, so the value
    is computed once per row rather than once per bound.
    """
    if high - low < 16:
        return _col(value).isin(list(range(low, high + 1)))
    return _col(value).between(low, high)


def in_clock_window(time: Column | str, start: int = NIGHT_START, end: int = NIGHT_END) -> Column:
    """True when an HHMM time lies in ``[start, end]``; the window wraps midnight when start > end."""
    t = _col(time)
    if start > end:
        return (t >= start) | (t <= end)
    return t.between(start, end)


def at_or_after(time: Column | str, bound: int) -> Column:
    """One-sided filter ``time >= bound``."""
    return _col(time) >= bound


def at_or_before(time: Column | str, bound: int) -> Column:
    """One-sided filter ``time <= bound``."""
    return _col(time) <= bound
