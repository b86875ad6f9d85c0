"""Moments of take-off and landing, from a flight's date, local clock times and minutes under way.

A moment is a number of minutes since the start of 1970, on the clock of the airport concerned. Clock times
are HHMM; ``2400`` ends the day. Nothing here needs the time zones of the airports: an arrival is the
moment with the right clock time that lies nearest to the departure plus the minutes under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.parsing import digits_to_int
from flightdeck.sources.delivered import FLIGHT_COLUMNS

DAY = 1440


def clock_minutes(value: Column | str) -> Column:
    """Minutes since midnight of an HHMM time of ASCII digits, else null; 2400 is 1440."""
    hhmm = digits_to_int(value)
    return F.when((hhmm <= 2400) & (hhmm % 100 < 60), hhmm - F.floor(hhmm / 100) * 40)


def flight_day(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """The flight's date, or null where the three columns don't name one in ASCII digits."""
    parts = ((year, 4), (month, 2), (day, 2))
    return F.try_to_date(F.concat(*(F.lpad(digits_to_int(column).cast("string"), width, "0") for column, width in parts)), "yyyyMMdd")


def moment(minutes: Column) -> Column:
    """The moment so many minutes after the start of the flight's date."""
    return F.unix_date(flight_day()) * DAY + minutes


def arrival_minutes(left: Column, under_way: str, clock: str) -> Column:
    """When a flight that left ``left`` minutes after the start of its date arrives, on the same scale.

    That is the moment with clock time ``clock`` nearest to ``under_way`` minutes later; of two equally near, the earlier.
    """
    expected = left + digits_to_int(under_way)
    half = DAY // 2
    return expected + F.pmod(clock_minutes(clock) - expected + half, F.lit(DAY)) - half


def timestamp(moment: Column | str) -> Column:
    """A moment as a timestamp without time zone."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(mins=moment)


def record_marks() -> list[Column]:
    """``_record_1`` and ``_record_2``: two 64-bit hashes that stand for a record's fields, all but the file that brought it."""
    fields = [*FLIGHT_COLUMNS, *(F.col(name).isNull() for name in FLIGHT_COLUMNS)]
    return [F.xxhash64(F.lit(seed), *fields).alias(f"_record_{seed}") for seed in (1, 2)]


def each_flight_once(flights: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of each distinct flight: records equal in everything but the file that brought them are one flight.

    Two 64-bit hashes of all fields stand for the record, so that its other fields never leave the
    task that read them. Repeats are dropped in each task before rows move.
    """
    return flights.select(*columns, *record_marks()).distinct().drop("_record_1", "_record_2")
