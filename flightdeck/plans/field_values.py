"""How raw field values are read: one row per distinct raw value with its reading.

These tables document the cleaning rules on the real data: every distinct
value (null included, as one row) with the number, flag or time it becomes.
Distinct values are found with a partial de-duplication in every task, so
the shuffle carries each value at most once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import parsing as P
from flightdeck.plans.sql_text import delay, hhmm_or_default, lenient_int
from flightdeck.sources.tables import read_table

TIME_AND_DELAY = ("DepTime", "ArrTime", "ArrDelay")
TIMES = ("DepTime", "ArrTime")


def distinct_values(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct raw values pooled over ``columns`` of the flight records: ``(value)``."""
    flights = read_table(spark, tables_dir, "flight_records").select(*columns)
    pooled = flights.select(F.explode(F.array(*columns)).alias("value"))
    return pooled.distinct()


def is_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw time or delay value is made of ASCII digits only."""
    values = distinct_values(spark, tables_dir, TIME_AND_DELAY)
    return values.select("value", P.is_ascii_digits("value").alias("digits"))


def parse_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw arrival delay as whole minutes; early, missing and malformed give 0."""
    values = distinct_values(spark, tables_dir, ("ArrDelay",))
    return values.select("value", P.parse_delay("value").alias("delay"))


def parse_hhmm_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw clock time as an HHMM integer, 1200 for anything not all digits."""
    values = distinct_values(spark, tables_dir, TIMES)
    return values.select("value", P.parse_hhmm_or_default("value").alias("hhmm"))


def parse_int_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw month as an integer; the job fails on any value that is not one."""
    values = distinct_values(spark, tables_dir, ("Month",))
    return values.select("value", P.parse_int_strict("value", "Month").alias("month"))


def parse_int_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw time or delay value as a lenient integer, null where it cannot be read."""
    values = distinct_values(spark, tables_dir, TIME_AND_DELAY)
    return values.select("value", P.parse_int_lenient("value").alias("number"))


def _pooled_sql(columns: tuple[str, ...]) -> str:
    return " UNION ".join(f"SELECT DISTINCT {c} AS value FROM flight_records" for c in columns)


DIGIT_FLAGS_SQL = f"""
SELECT value, coalesce(regexp_full_match(value, '[0-9]+'), false) AS digits
FROM ({_pooled_sql(TIME_AND_DELAY)})"""
DELAY_MINUTES_SQL = f"SELECT value, {delay('value')} AS delay FROM ({_pooled_sql(('ArrDelay',))})"
HHMM_TIMES_SQL = f"SELECT value, {hhmm_or_default('value')} AS hhmm FROM ({_pooled_sql(TIMES)})"
MONTH_NUMBERS_SQL = f"SELECT value, CAST(value AS INTEGER) AS month FROM ({_pooled_sql(('Month',))})"
LENIENT_NUMBERS_SQL = f"SELECT value, {lenient_int('value')} AS number FROM ({_pooled_sql(TIME_AND_DELAY)})"

