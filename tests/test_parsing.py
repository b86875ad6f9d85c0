"""Reading raw field values: digits, delays, clock times, strict and lenient integers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from flightdeck.functions import (
    field,
    is_ascii_digits,
    parse_delay,
    parse_hhmm_or_default,
    parse_int_lenient,
    parse_int_strict,
    parse_whole_number,
    split_fields,
    strip_line_end,
)
from flightdeck.functions.predicates import at_or_after, at_or_before, in_clock_window

# Made-up raw values covering every rule; value: (digits, delay, hhmm, lenient).
CASES = {
    "5": (True, 5, 5, 5),
    "0005": (True, 5, 5, 5),
    "007": (True, 7, 7, 7),
    "0": (True, 0, 0, 0),
    "2400": (True, 2400, 2400, 2400),
    "-5": (False, 0, 1200, -5),
    "-0": (False, 0, 1200, 0),
    "+5": (False, 0, 1200, 5),
    " 5": (False, 0, 1200, 5),
    "3 ": (False, 0, 1200, 3),
    "\t7\n": (False, 0, 1200, 7),
    "12\n": (False, 0, 1200, 12),
    "NA": (False, 0, 1200, None),
    "NA ": (False, 0, 1200, None),
    "n/a": (False, 0, 1200, None),
    "5.7": (False, 0, 1200, None),
    "12.0": (False, 0, 1200, None),
    "24:10": (False, 0, 1200, None),
    "٥": (False, 0, 1200, None),  # an Arabic-Indic digit five
    "": (False, 0, 1200, None),
    "99999999999": (True, 0, 1200, None),
    "2147483647": (True, 2147483647, 2147483647, 2147483647),
    "2147483648": (True, 0, 1200, None),
    "-2147483648": (False, 0, 1200, -2147483648),
    None: (False, 0, 1200, None),
}


def test_value_readings(spark):
    df = spark.createDataFrame([(v,) for v in CASES], "v string")
    got = df.select(
        "v",
        is_ascii_digits("v"),
        parse_delay("v"),
        parse_hhmm_or_default("v"),
        parse_int_lenient("v"),
    ).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == CASES


def test_strict_integers_pass_and_null_stays_null(spark):
    df = spark.createDataFrame([("06",), ("12",), ("+6",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_int_strict("v")).collect()] == [6, 12, 6, None]


@pytest.mark.parametrize("bad", ["June", "", "6.0", "99999999999"])
def test_strict_integer_fails_the_job(spark, bad):
    df = spark.createDataFrame([("6",), (bad,)], "v string")
    with pytest.raises(PySparkException, match="Month is not an integer"):
        df.select(parse_int_strict("v", "Month")).collect()


def test_whole_numbers(spark):
    df = spark.createDataFrame([("0",), ("123456789012",)], "v string")
    assert [r[0] for r in df.select(parse_whole_number("v")).collect()] == [0, 123456789012]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("-1",)], "v string").select(parse_whole_number("v")).collect()


def test_split_keeps_every_field(spark):
    df = spark.createDataFrame([("a,,b,\r",), ("",), ("x",), ('"q,r"',)], "line string")
    got = df.select(split_fields(strip_line_end("line")).alias("f")).collect()
    assert [r.f for r in got] == [["a", "", "b", ""], [""], ["x"], ['"q', 'r"']]
    assert df.select(field(split_fields("line"), 5)).collect()[0][0] is None


def test_clock_windows(spark):
    times = [None, 0, 5, 600, 601, 1200, 2059, 2100, 2400, 9999, -15]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    night = {r.t for r in df.where(in_clock_window("t", 2100, 600)).collect()}
    assert night == {0, 5, 600, 2100, 2400, 9999, -15}
    day = {r.t for r in df.where(in_clock_window("t", 601, 2059)).collect()}
    assert day == {601, 1200, 2059}
    assert {r.t for r in df.where(at_or_after("t", 2100)).collect()} == {2100, 2400, 9999}
    assert {r.t for r in df.where(at_or_before("t", 600)).collect()} == {0, 5, 600, -15}


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "v string").select(
        parse_delay("v"), parse_int_lenient("v"), parse_int_strict("v")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
