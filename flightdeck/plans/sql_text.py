"""SQL fragments for the DuckDB statements that restate the reports.

They mirror :mod:`flightdeck.functions.parsing`: a number is all ASCII digits
within 32 bits; the lenient reading allows white space around an optional sign.
"""


def digits_int(column: str) -> str:
    """The integer of an all-digit value within 32 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS INTEGER) END)"


def plain_int(column: str) -> str:
    """ASCII digits with at most a minus sign before them, within 32 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({column}, '-?[0-9]+') THEN TRY_CAST({column} AS INTEGER) END)"


def delay(column: str) -> str:
    """An arrival delay: the all-digit value, else 0."""
    return f"coalesce({digits_int(column)}, 0)"


def hhmm_or_default(column: str) -> str:
    """A clock time: the all-digit value, else 1200."""
    return f"coalesce({digits_int(column)}, 1200)"


def lenient_int(column: str) -> str:
    """An optionally signed integer with white space around it, else NULL."""
    return (
        f"TRY_CAST(regexp_extract({column}, '^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)[ \\t\\n\\r\\f\\v]*$', 1)"
        " AS INTEGER)"
    )


def clock(column: str) -> str:
    """Minutes since midnight of an HHMM time of digits, else NULL; 2400 is 1440."""
    hhmm = digits_int(column)
    return f"(CASE WHEN {hhmm} % 100 < 60 AND {hhmm} <= 2400 THEN {hhmm} // 100 * 60 + {hhmm} % 100 END)"


def flight_date() -> str:
    """The flight's date in days since the start of 1970, else NULL."""
    parts = " || '-' || ".join(f"CAST({digits_int(column)} AS VARCHAR)" for column in ("Year", "Month", "DayofMonth"))
    return f"CAST(TRY_CAST({parts} AS DATE) - DATE '1970-01-01' AS BIGINT)"


def night(time_sql: str) -> str:
    """The night window from 21:00 to 06:00, both ends included."""
    return f"({time_sql} >= 2100 OR {time_sql} <= 600)"


MONTH = "CAST(Month AS INTEGER)"
CARRIER = "coalesce(UniqueCarrier, '')"
SUMMER = f"{MONTH} BETWEEN 6 AND 9"
