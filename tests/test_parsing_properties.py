"""The parsing expressions agree with a plain-Python statement of the same rules.

Strings are drawn from digits, signs, ASCII white space, dots, letters and
non-ASCII digits, so every branch of every rule is met.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flightdeck.functions import (
    digits_to_int,
    is_ascii_digits,
    parse_delay,
    parse_hhmm_or_default,
    parse_int_lenient,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ALPHABET = "0123456789" * 3 + "+- \t\n\r\x0b\f.:NAna" + "٣５"  # an Arabic-Indic and a full-width digit


def py_digits(s):
    return s is not None and len(s) > 0 and all(c in "0123456789" for c in s)


def py_digits_int(s):
    return int(s) if py_digits(s) and int(s) <= INT_MAX else None


def py_lenient(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\x0b\f]*([+-]?[0-9]+)[ \t\n\r\x0b\f]*", s, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if INT_MIN <= value <= INT_MAX else None


values = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=300)


@settings(max_examples=15, deadline=None)
@given(values)
def test_parsers_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        is_ascii_digits("v").alias("d"),
        digits_to_int("v").alias("i"),
        parse_delay("v").alias("delay"),
        parse_hhmm_or_default("v").alias("hhmm"),
        parse_int_lenient("v").alias("lenient"),
    ).collect()
    for r in rows:
        expected_int = py_digits_int(r.v)
        assert r.d == py_digits(r.v), r
        assert r.i == expected_int, r
        assert r.delay == (expected_int if expected_int is not None else 0), r
        assert r.hhmm == (expected_int if expected_int is not None else 1200), r
        assert r.lenient == py_lenient(r.v), r
