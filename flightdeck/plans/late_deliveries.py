"""Delay totals and file checks for deliveries that repeat flights, span years or come late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_int_strict
from flightdeck.operators import delays as D
from flightdeck.operators.flight_times import each_flight_once
from flightdeck.operators.ranking import top_n_per_group
from flightdeck.plans.sql_text import CARRIER, MONTH, delay
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table


def dedup_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per month and carrier, each flight once however often it was delivered.

    Rows equal in every column but ``source_file`` are one flight. Repeats are
    dropped in each task before the shuffle, by hashes of the rows, so that no task holds whole rows.
    """
    flights = each_flight_once(read_table(spark, tables_dir, "flight_records"), "Month", "UniqueCarrier", "ArrDelay")
    return D.total_delays(D.flight_delays(flights))


def carrier_delay_by_year_month(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` carriers with the largest arrival delay in each calendar year and month."""
    flights = read_table(spark, tables_dir, "flight_records").select(
        parse_int_strict("Year", "Year").alias("year"),
        D.month_number("Month").alias("month"),
        F.coalesce("UniqueCarrier", F.lit("")).alias("carrier"),
        D.parse_delay("ArrDelay").alias("delay"),
    )
    totals = flights.groupBy("year", "month", "carrier").agg(F.sum("delay").cast("bigint").alias("total_delay"))
    return top_n_per_group(totals, ["year", "month"], D.delay_order(), n).select(
        "year", "month", "carrier", "total_delay", "pos"
    )


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and flight month, the rows older than the month the file is named for.

    File names begin ``ontime_YYYYMM_``; a name, year or month that cannot be read fails the job.
    """
    named = F.regexp_extract("source_file", r"^ontime_([0-9]{4}(?:0[1-9]|1[0-2]))_", 1)
    rows = read_table(spark, tables_dir, "flight_records").select(
        "source_file",
        parse_int_strict("Year", "Year").alias("year"),
        D.month_number("Month").alias("month"),
        parse_int_strict(named, "month of the file name").alias("named"),
    )
    late = F.floor(F.col("named") / 100) * 12 + F.col("named") % 100 - F.col("year") * 12 - F.col("month")
    return (
        rows.withColumn("months_late", late.cast("int")).where("months_late > 0")
        .groupBy("source_file", "year", "month", "months_late").agg(F.count("*").alias("late_rows"))
    )


DEDUP_DELAY_TOTALS_SQL = f"""
SELECT {MONTH} AS month, {CARRIER} AS carrier, CAST(sum({delay('ArrDelay')}) AS BIGINT) AS total_delay
FROM (SELECT DISTINCT {', '.join(FLIGHT_COLUMNS)} FROM flight_records) GROUP BY 1, 2"""

CARRIER_DELAY_BY_YEAR_MONTH_SQL = f"""
SELECT year, month, carrier, total_delay, pos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY total_delay DESC, carrier) AS INTEGER) AS pos
  FROM (SELECT CAST(Year AS INTEGER) AS year, {MONTH} AS month, {CARRIER} AS carrier,
               CAST(sum({delay('ArrDelay')}) AS BIGINT) AS total_delay FROM flight_records GROUP BY 1, 2, 3))
WHERE pos <= 3"""

LATE_DELIVERIES_SQL = f"""
SELECT source_file, year, month, months_late, count(*) AS late_rows FROM (
  SELECT source_file, CAST(Year AS INTEGER) AS year, {MONTH} AS month,
         CAST(substr(source_file, 8, 4) AS INTEGER) * 12 + CAST(substr(source_file, 12, 2) AS INTEGER)
           - CAST(Year AS INTEGER) * 12 - {MONTH} AS months_late
  FROM flight_records) WHERE months_late > 0 GROUP BY ALL"""
