"""Delay figures that build on summaries: percentiles merged from files' sketches, and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_delay, parse_int_strict
from flightdeck.operators.delays import month_number
from flightdeck.plans.sql_text import CARRIER, MONTH, delay
from flightdeck.sources.tables import read_table
from flightdeck.storage import fresh_path

#: Size of the delay sketches: a rank is off by about 0.1 per cent of the flights, a tenth of what the report allows.
SKETCH_SIZE = 4096
LEVELS = ("year", "month", "carrier", "origin")


def write_delay_sketches(flights: DataFrame, path: str) -> None:
    """Write one summary of arrival delays per delivered file, month and carrier; cancelled and diverted flights don't count."""
    arrived = (F.coalesce("Cancelled", F.lit("")) != "1") & (F.coalesce("Diverted", F.lit("")) != "1")
    flights.where(arrived).select(
        "source_file", month_number("Month").alias("month"), F.coalesce("UniqueCarrier", F.lit("")).alias("carrier"),
        parse_delay("ArrDelay").cast("bigint").alias("delay"),
    ).groupBy("source_file", "month", "carrier").agg(
        F.count("*").alias("arrived"), F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("delays")
    ).write.parquet(path)


def merged_percentiles(sketches: DataFrame) -> DataFrame:
    """Median and 95th-percentile delay per month and carrier, from any number of summaries merged in any order."""
    merged = sketches.groupBy("month", "carrier").agg(
        F.sum("arrived").alias("arrived"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays")
    )
    return merged.select(
        "month", "carrier", "arrived",
        *(F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).alias(name) for share, name in ((0.5, "median_delay"), (0.95, "p95_delay"))),
    )


def delay_percentiles_from_files(spark: SparkSession, tables_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Write the files' summaries, then compute the percentiles from them alone, so that old files needn't be read again."""
    path = sketches_path or fresh_path(spark, "delay-sketches")
    write_delay_sketches(read_table(spark, tables_dir, "flight_records"), path)
    return merged_percentiles(spark.read.parquet(path))


def delay_totals_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and total delay for every combination of year, month, carrier and origin, with all subtotals.

    A null means all values; a missing carrier is ''. Flights are added up at the finest level first, so that
    only those sums are copied for the 16 levels.
    """
    flights = read_table(spark, tables_dir, "flight_records").select(
        parse_int_strict("Year", "Year").alias("year"), month_number("Month").alias("month"),
        F.coalesce("UniqueCarrier", F.lit("")).alias("carrier"), F.col("Origin").alias("origin"), parse_delay("ArrDelay").alias("delay"),
    )
    finest = flights.groupBy(*LEVELS).agg(F.count("*").alias("flights"), F.sum("delay").alias("total_delay"))
    return finest.cube(*LEVELS).agg(F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay"))


DELAY_TOTALS_ALL_LEVELS_SQL = f"""
SELECT year, month, carrier, origin, count(*) AS flights, CAST(sum(delay) AS BIGINT) AS total_delay
FROM (SELECT CAST(Year AS INTEGER) AS year, {MONTH} AS month, {CARRIER} AS carrier, Origin AS origin, {delay('ArrDelay')} AS delay
      FROM flight_records) GROUP BY CUBE (year, month, carrier, origin)"""

# How many delays lie below and up to each value that occurs, to check percentiles against.
DELAY_RANKS_SQL = f"""
SELECT month, carrier, delay, sum(count(*)) OVER below - count(*) AS below, sum(count(*)) OVER below AS up_to,
       sum(count(*)) OVER (PARTITION BY month, carrier) AS arrived
FROM (SELECT {MONTH} AS month, {CARRIER} AS carrier, {delay('ArrDelay')} AS delay FROM flight_records
      WHERE Cancelled IS DISTINCT FROM '1' AND Diverted IS DISTINCT FROM '1')
GROUP BY month, carrier, delay WINDOW below AS (PARTITION BY month, carrier ORDER BY delay)"""
