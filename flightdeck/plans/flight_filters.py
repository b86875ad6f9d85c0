"""Row-level views of the flight records: typed records, filters, movements.

Filters return the records unchanged with all their columns. The month is
computed from text, so Spark cannot push it into the Parquet scan; the
column selection still reaches the scan where a view needs fewer columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.functions.predicates import (
    NIGHT_END,
    NIGHT_START,
    SUMMER_FIRST,
    SUMMER_LAST,
    at_or_after,
    at_or_before,
    in_clock_window,
)
from flightdeck.operators import movements as M
from flightdeck.plans.sql_text import MONTH, digits_int, hhmm_or_default, lenient_int, night
from flightdeck.sources.tables import read_table


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def filter_time_bound_rows(
    flights: DataFrame, column: str = "DepTime", bound: int = NIGHT_START, side: str = "after"
) -> DataFrame:
    """Records whose all-digit time in ``column`` is at or after (or before) ``bound``.

    One of the four one-sided night filters: departure or arrival, ``>= 2100``
    or ``<= 600``. A time that is not all digits never passes.
    """
    time = M.strict_time(column)
    keep = at_or_after(time, bound) if side == "after" else at_or_before(time, bound)
    return flights.where(keep)


def filter_night_window_rows(
    flights: DataFrame, column: str = "DepTime", start: int = NIGHT_START, end: int = NIGHT_END
) -> DataFrame:
    """Records whose time, read leniently, lies in the window ``[start, end]`` (wrapping midnight)."""
    return flights.where(in_clock_window(M.lenient_time(column), start, end))


def typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as ``(month, departure, arrival, origin, destination)``."""
    flights = _flights(spark, tables_dir).select("Month", "DepTime", "ArrTime", "Origin", "Dest")
    return M.typed_flights(flights)


def filter_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of June to September, any year, unchanged."""
    return M.month_range(_flights(spark, tables_dir), SUMMER_FIRST, SUMMER_LAST)


def filter_time_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose departure is at or after 21:00."""
    return filter_time_bound_rows(_flights(spark, tables_dir), "DepTime", NIGHT_START, "after")


def filter_night_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose departure falls between 21:00 and 06:00."""
    return filter_night_window_rows(_flights(spark, tables_dir), "DepTime", NIGHT_START, NIGHT_END)


def union_night_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records departing at or after 21:00, plus those departing at or before 06:00."""
    return M.union_night_halves(_flights(spark, tables_dir), "DepTime")


def union_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summer night take-off at its origin and landing at its destination: ``(kind, code)``."""
    flights = _flights(spark, tables_dir).select("Month", "DepTime", "ArrTime", "Origin", "Dest")
    return M.union_movements(flights)


def project_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's take-off and landing: ``(month, kind, code, hhmm)``."""
    flights = _flights(spark, tables_dir).select("Month", "DepTime", "ArrTime", "Origin", "Dest")
    return M.project_movements(flights, M.strict_time)


TYPED_FLIGHTS_SQL = f"""
SELECT {MONTH} AS month, {hhmm_or_default('DepTime')} AS departure,
       {hhmm_or_default('ArrTime')} AS arrival, Origin AS origin, Dest AS destination
FROM flight_records"""
SUMMER_RECORDS_SQL = f"SELECT * FROM flight_records WHERE {MONTH} BETWEEN 6 AND 9"
LATE_DEPARTURE_RECORDS_SQL = f"SELECT * FROM flight_records WHERE {digits_int('DepTime')} >= 2100"
NIGHT_DEPARTURE_RECORDS_SQL = f"""
SELECT * FROM flight_records
WHERE {lenient_int('DepTime')} >= 2100 OR {lenient_int('DepTime')} <= 600"""
NIGHT_HALVES_RECORDS_SQL = f"""
SELECT * FROM flight_records WHERE {digits_int('DepTime')} >= 2100
UNION ALL
SELECT * FROM flight_records WHERE {digits_int('DepTime')} <= 600"""
SUMMER_NIGHT_MOVEMENTS_SQL = f"""
SELECT 'departure' AS kind, Origin AS code FROM flight_records
WHERE {MONTH} BETWEEN 6 AND 9 AND {night(digits_int('DepTime'))} AND Origin IS NOT NULL
UNION ALL
SELECT 'arrival' AS kind, Dest AS code FROM flight_records
WHERE {MONTH} BETWEEN 6 AND 9 AND {night(digits_int('ArrTime'))} AND Dest IS NOT NULL"""
MOVEMENTS_SQL = f"""
SELECT {MONTH} AS month, 'departure' AS kind, Origin AS code, {digits_int('DepTime')} AS hhmm FROM flight_records
UNION ALL
SELECT {MONTH} AS month, 'arrival' AS kind, Dest AS code, {digits_int('ArrTime')} AS hhmm FROM flight_records"""
