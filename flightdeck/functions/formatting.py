"""Text forms of report rows, as written to output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def carrier_delay_pair(carrier: Column | str, delay: Column | str) -> Column:
    """``carrier,delay``, e.g. ``XY,120``: the value of a delay extract or subtotal line."""
    return F.concat(_col(carrier), F.lit(","), _col(delay).cast("string"))


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``."""
    return F.concat(_col(key).cast("string"), F.lit("\t"), _col(value).cast("string"))


def delay_report_line(month: Column | str, carrier: Column | str, total: Column | str) -> Column:
    """``month<TAB>carrier - total min.``, e.g. ``7\\tXY - 1234 min.``."""
    return F.format_string("%d\t%s - %d min.", _col(month), _col(carrier), _col(total))


def airport_tuple_text(code: Column | str, movements: Column | str, airport: Column | str) -> Column:
    """``(code,(movements,airport))`` with no quoting; a null name prints as ``null``."""
    return F.format_string("(%s,(%d,%s))", _col(code), _col(movements), _col(airport))
