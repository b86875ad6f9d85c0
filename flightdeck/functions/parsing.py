"""Reading the raw text fields of flight records.

Every field of a delivered flight record is text. Two readings are in use:

* The delay report and the first night report trust a value only when it is
  made of ASCII digits (``007`` is 7). Signs, spaces, dots, ``NA`` and
  non-ASCII digits are not numbers; a value beyond 32 bits is not either.
* The second night report reads numbers the lenient way: surrounding white
  space is ignored and a sign is allowed, so ``-15`` and `` 930`` are numbers.

The digit test removes every ASCII digit and checks that nothing is left,
which is cheaper per row than a regular expression. The patterns that remain
use ``\\A`` and ``\\z`` rather than ``^`` and ``$``: Java's ``$`` also matches
before a final newline, which would accept ``"12\\n"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII digits; a value made only of these (at least one) is a number.
ASCII_DIGITS = "0123456789"
# An optional sign and ASCII digits, nothing else.
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"
# Lenient integers: ASCII white space (Java's \s) around an optionally signed number.
LENIENT_INT_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"
# The stand-in time given to values that are not times; noon lies outside the night.
DEFAULT_HHMM = 1200


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _all_ascii_digits(v: Column) -> Column:
    # Removing every ASCII digit leaves nothing; cheaper per row than a regex.
    return (F.length(v) > 0) & (F.translate(v, ASCII_DIGITS, "") == "")


def is_ascii_digits(value: Column | str) -> Column:
    """True when the text has at least one character and all are ASCII digits.

    Null and empty text give false, never null.
    """
    return F.coalesce(_all_ascii_digits(_col(value)), F.lit(False))


def digits_to_int(value: Column | str) -> Column:
    """The integer of an all-digit text within 32-bit range, else null."""
    v = _col(value)
    return F.when(_all_ascii_digits(v), v.try_cast("int"))


def parse_delay(value: Column | str) -> Column:
    """Arrival delay in minutes; early, missing and malformed values count as 0."""
    return F.coalesce(digits_to_int(value), F.lit(0))


def parse_hhmm_or_default(value: Column | str, default: int = DEFAULT_HHMM) -> Column:
    """An HHMM clock time as an integer, or ``default`` for anything not all digits.

    No clock check is made: ``2400`` and ``9999`` stay as they are.
    """
    return F.coalesce(digits_to_int(value), F.lit(default))


def parse_int_lenient(value: Column | str) -> Column:
    """Optionally signed integer with surrounding white space ignored, else null.

    ``' 15'`` is 15, ``'+12'`` is 12, ``'-0'`` is 0; ``'12.0'``, ``'NA'`` and
    values beyond 32 bits are null.
    """
    # regexp_extract gives '' when nothing matches, and try_cast('') is null.
    return F.regexp_extract(_col(value), LENIENT_INT_PATTERN, 1).try_cast("int")


def parse_plain_int(value: Column | str) -> Column:
    """An integer of ASCII digits with at most a minus sign before them, within 32 bits, else null."""
    v = _col(value)
    return F.when(F.translate(v, ASCII_DIGITS, "").isin("", "-"), v.try_cast("int"))


def parse_int_strict(value: Column | str, what: str = "value") -> Column:
    """An optionally signed decimal integer; any other non-null text fails the job.

    Leading zeros are allowed (``'06'`` is 6). Null stays null. The failure is
    raised by the task that meets the value, so a bad month stops the job
    instead of being silently dropped or miscounted.
    """
    v = _col(value)
    parsed = F.when(v.rlike(SIGNED_DIGITS_PATTERN), v.try_cast("int"))
    failure = F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), v, F.lit("'")))
    return F.when(v.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(parsed, failure))


def parse_whole_number(value: Column | str, what: str = "value") -> Column:
    """A non-negative whole number as a 64-bit integer; anything else fails the job."""
    v = _col(value)
    parsed = F.when(_all_ascii_digits(v), v.try_cast("bigint"))
    failure = F.raise_error(F.concat(F.lit(f"{what} is not a whole number: '"), v, F.lit("'")))
    return F.coalesce(parsed, failure)


def strip_line_end(line: Column | str) -> Column:
    """The line without one final carriage return (files written with CRLF ends)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every separator; quotes mean nothing and empty fields are kept.

    A line with k separators gives k + 1 fields; an empty line gives one empty field.
    """
    return F.split(_col(line), sep, -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, or null when the line is shorter."""
    return F.get(_col(fields), index)
