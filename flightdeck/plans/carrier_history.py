"""Carriers by calendar month: how punctual they were, and how late deliveries changed their ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_delay, parse_int_strict
from flightdeck.operators.delays import month_number
from flightdeck.operators.flight_times import record_marks
from flightdeck.operators.ranking import rank_within_groups
from flightdeck.plans.sql_text import CARRIER, MONTH, delay
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table

#: Report column and the flight column whose minutes it adds up.
CAUSES = {
    "carrier_minutes": "CarrierDelay",
    "weather_minutes": "WeatherDelay",
    "nas_minutes": "NASDelay",
    "security_minutes": "SecurityDelay",
    "late_aircraft_minutes": "LateAircraftDelay",
}
_MONTH_KEY = ("year", "month", "carrier")


def _month_and_carrier():
    return (
        parse_int_strict("Year", "Year").alias("year"),
        month_number("Month").alias("month"),
        F.coalesce("UniqueCarrier", F.lit("")).alias("carrier"),
    )


def carrier_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, month and carrier: flights by outcome, and delay minutes of those that arrived.

    Every row counts as a flight. A cancelled flight is not also diverted. The mean delay is
    per arrived flight, so that large and small carriers compare fairly; null when none arrived.
    """
    cancelled = F.coalesce(F.col("Cancelled") == "1", F.lit(False))
    diverted = ~cancelled & F.coalesce(F.col("Diverted") == "1", F.lit(False))
    minutes = {"total_delay": "ArrDelay", **CAUSES}
    flights = read_table(spark, tables_dir, "flight_records").select(
        *_month_and_carrier(), cancelled.alias("cancelled"), diverted.alias("diverted"), (~cancelled & ~diverted).alias("arrived"),
        *(parse_delay(column).alias(name) for name, column in minutes.items()),
    )
    totals = flights.groupBy(*_MONTH_KEY).agg(
        F.count("*").alias("flights"),
        *(F.count_if(outcome).alias(outcome) for outcome in ("cancelled", "diverted", "arrived")),
        *(F.sum(F.when(F.col("arrived"), F.col(name)).otherwise(0)).alias(name) for name in minutes),
    )
    mean = F.when(F.col("arrived") > 0, F.col("total_delay") / F.col("arrived")).alias("mean_delay")
    return totals.select(*_MONTH_KEY, "flights", "cancelled", "diverted", "arrived", "total_delay", mean, *CAUSES)


def carrier_delay_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month's carrier ranking by delay, as first delivered and with all later files.

    Rows equal in every column but ``source_file`` are one flight, delivered in the earliest
    month that one of its files (``ontime_YYYYMM_...``) is named for. The first ranking knows the flights
    delivered in their own month or before; a carrier without any has no place in it. Hashes stand for the rows, so
    that no task holds whole rows.
    """
    named = F.regexp_extract("source_file", r"^ontime_([0-9]{6})_", 1)
    flights = (
        read_table(spark, tables_dir, "flight_records")
        .select(
            *_month_and_carrier(), parse_delay("ArrDelay").alias("delay"),
            parse_int_strict(named, "month of the file name").alias("delivered"), *record_marks(),
        )
        .groupBy(*_MONTH_KEY, "delay", "_record_1", "_record_2").agg(F.min("delivered").alias("delivered"))
    )
    in_time = F.col("delivered") <= F.col("year") * 100 + F.col("month")
    totals = flights.groupBy(*_MONTH_KEY).agg(
        F.sum(F.when(in_time, F.col("delay"))).alias("first_delay"), F.sum("delay").alias("final_delay")
    )
    ranked = totals
    for name in ("final", "first"):
        ranked = rank_within_groups(ranked, ["year", "month"], [F.desc_nulls_last(f"{name}_delay"), "carrier"], f"{name}_pos")
    first_pos = F.when(F.col("first_delay").isNotNull(), F.col("first_pos")).alias("first_pos")
    return ranked.select(*_MONTH_KEY, "first_delay", "final_delay", first_pos, "final_pos")


_ARRIVED = "Cancelled IS DISTINCT FROM '1' AND Diverted IS DISTINCT FROM '1'"


def _minutes(column: str) -> str:
    return f"CAST(sum(CASE WHEN {_ARRIVED} THEN {delay(column)} ELSE 0 END) AS BIGINT)"


CARRIER_PUNCTUALITY_SQL = f"""
SELECT CAST(Year AS INTEGER) AS year, {MONTH} AS month, {CARRIER} AS carrier, count(*) AS flights,
       count(*) FILTER (Cancelled = '1') AS cancelled,
       count(*) FILTER (Cancelled IS DISTINCT FROM '1' AND Diverted = '1') AS diverted,
       count(*) FILTER ({_ARRIVED}) AS arrived, {_minutes('ArrDelay')} AS total_delay,
       CASE WHEN count(*) FILTER ({_ARRIVED}) > 0
            THEN CAST({_minutes('ArrDelay')} AS DOUBLE) / count(*) FILTER ({_ARRIVED}) END AS mean_delay,
       {', '.join(f'{_minutes(column)} AS {name}' for name, column in CAUSES.items())}
FROM flight_records GROUP BY 1, 2, 3"""

CARRIER_DELAY_REVISIONS_SQL = f"""
WITH flights AS (
  SELECT {', '.join(FLIGHT_COLUMNS)}, min(CAST(substr(source_file, 8, 6) AS INTEGER)) AS delivered
  FROM flight_records GROUP BY ALL),
totals AS (
  SELECT CAST(Year AS INTEGER) AS year, {MONTH} AS month, {CARRIER} AS carrier,
         CAST(sum({delay('ArrDelay')}) FILTER (delivered <= CAST(Year AS INTEGER) * 100 + {MONTH}) AS BIGINT) AS first_delay,
         CAST(sum({delay('ArrDelay')}) AS BIGINT) AS final_delay
  FROM flights GROUP BY 1, 2, 3)
SELECT year, month, carrier, first_delay, final_delay,
       CASE WHEN first_delay IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY year, month ORDER BY first_delay DESC NULLS LAST, carrier) AS INTEGER) END AS first_pos,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY final_delay DESC, carrier) AS INTEGER) AS final_pos
FROM totals"""
