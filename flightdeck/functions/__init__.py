"""Column expressions shared by every report.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from flightdeck.functions.formatting import (
    airport_tuple_text,
    carrier_delay_pair,
    delay_report_line,
    key_value_line,
)
from flightdeck.functions.parsing import (
    digits_to_int,
    field,
    is_ascii_digits,
    parse_delay,
    parse_hhmm_or_default,
    parse_int_lenient,
    parse_int_strict,
    parse_plain_int,
    parse_whole_number,
    split_fields,
    strip_line_end,
)
from flightdeck.functions.predicates import (
    at_or_after,
    at_or_before,
    in_clock_window,
    in_range,
)

__all__ = [
    "airport_tuple_text",
    "at_or_after",
    "at_or_before",
    "carrier_delay_pair",
    "delay_report_line",
    "digits_to_int",
    "field",
    "in_clock_window",
    "in_range",
    "is_ascii_digits",
    "key_value_line",
    "parse_delay",
    "parse_hhmm_or_default",
    "parse_int_lenient",
    "parse_int_strict",
    "parse_plain_int",
    "parse_whole_number",
    "split_fields",
    "strip_line_end",
]
