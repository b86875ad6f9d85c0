"""Arrival-delay totals per month and carrier, from flights or from subtotals.

A flight's delay is its ``ArrDelay`` when that is a plain number of minutes;
early arrivals, ``NA`` and malformed values add 0 but the row still makes its
carrier a candidate. Totals are sums, so Spark pre-aggregates in every task
before the shuffle: a carrier holding a third of all rows costs one partial
row per task, not a hot partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.formatting import carrier_delay_pair
from flightdeck.functions.parsing import field, parse_delay, parse_int_strict, parse_whole_number
from flightdeck.operators.ranking import rank_within_groups, top_n_per_group
from flightdeck.sources.delivered import data_lines

# Field positions of a delivered flight line, counted from 0.
MONTH_FIELD = 1
CARRIER_FIELD = 8
ARR_DELAY_FIELD = 14


def delay_order():
    """Ranking order of the delay report: largest total first, then carrier code."""
    return (F.desc("total_delay"), F.asc("carrier"))


def month_number(month_text: str = "Month"):
    """The month of a raw record as an integer; a non-integer month fails the job."""
    return parse_int_strict(month_text, "Month")


def flight_delays(flights: DataFrame) -> DataFrame:
    """``(month, carrier, delay)`` per flight record.

    The carrier is kept exactly as stored; a null carrier is the carrier ``''``.
    Years are not read, so the same month of every year is merged.
    """
    return flights.select(
        month_number("Month").alias("month"),
        F.coalesce(F.col("UniqueCarrier"), F.lit("")).alias("carrier"),
        parse_delay("ArrDelay").alias("delay"),
    )


def _month_field(fields):
    """The month of a split line; a line without one fails the job like any month that is no integer."""
    return parse_int_strict(F.coalesce(field(fields, MONTH_FIELD), F.lit("")), "month field")


def line_delays(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, month, carrier, delay)`` per data line of a lines table.

    The map-only form of the delay report: first lines of files and empty lines
    are dropped, nothing is aggregated. A missing delay field counts as 0.
    """
    fields = F.col("fields")
    return data_lines(lines).select(
        "file_name",
        "byte_offset",
        _month_field(fields).alias("month"),
        F.coalesce(field(fields, CARRIER_FIELD), F.lit("")).alias("carrier"),
        parse_delay(field(fields, ARR_DELAY_FIELD)).alias("delay"),
    )


def fields_delays(split_lines: DataFrame) -> DataFrame:
    """``(month, carrier, delay)`` from already split data lines (column ``fields``)."""
    fields = F.col("fields")
    return split_lines.select(
        _month_field(fields).alias("month"),
        F.coalesce(field(fields, CARRIER_FIELD), F.lit("")).alias("carrier"),
        parse_delay(field(fields, ARR_DELAY_FIELD)).alias("delay"),
    )


def extract_text(delays: DataFrame) -> DataFrame:
    """The written form of a delay extract row: ``month<TAB>carrier,delay``."""
    return delays.select(
        F.concat(
            F.col("month").cast("string"), F.lit("\t"), carrier_delay_pair("carrier", "delay")
        ).alias("value")
    )


def total_delays(delays: DataFrame, value: str = "delay") -> DataFrame:
    """``(month, carrier, total_delay)``: the sum of ``value`` per month and carrier."""
    return delays.groupBy("month", "carrier").agg(
        F.sum(value).cast("bigint").alias("total_delay")
    )


def subtotals_from_records(subtotals: DataFrame) -> DataFrame:
    """``(month, carrier, total)`` from ``carrier_total`` text of the form ``CARRIER,MINUTES``.

    The text is split at its first comma; the carrier is kept exactly. Text without a comma fails the job.
    """
    text = F.col("carrier_total")
    after_comma = F.when(F.instr(text, ",") > 0, text.substr(F.instr(text, ",") + 1, F.length(text))).otherwise("")
    return subtotals.select(
        F.col("month").cast("int").alias("month"),
        F.substring_index(text, ",", 1).alias("carrier"),
        parse_whole_number(after_comma, "subtotal").alias("total"),
    )


def merge_partial_delays(*parts: DataFrame) -> DataFrame:
    """One total per (month, carrier) over any number of subtotal tables.

    Each part has ``(month, carrier, total)``. Nothing is cut to a top 3
    before merging, so merging any split of the parts gives the same rows.
    """
    rows = reduce(lambda a, b: a.unionByName(b), (p.select("month", "carrier", "total") for p in parts))
    return total_delays(rows, value="total")


def subtotals_per_file(flights: DataFrame) -> DataFrame:
    """Delay subtotals per delivered file, month and carrier, with ``carrier,subtotal`` text."""
    rows = flights.select(
        "source_file",
        month_number("Month").alias("month"),
        F.coalesce(F.col("UniqueCarrier"), F.lit("")).alias("carrier"),
        parse_delay("ArrDelay").alias("delay"),
    )
    return (
        rows.groupBy("source_file", "month", "carrier")
        .agg(F.sum("delay").cast("bigint").alias("subtotal"))
        .withColumn("carrier_total", carrier_delay_pair("carrier", "subtotal"))
    )


def rank_carriers(totals: DataFrame) -> DataFrame:
    """Add ``pos``: carriers of each month by total delay, largest first, ties by carrier."""
    return rank_within_groups(totals, ["month"], delay_order())


def top_carriers(totals: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` carriers of each month by total delay; ties never add rows."""
    return top_n_per_group(totals, ["month"], delay_order(), n).select(
        "month", "carrier", "total_delay", "pos"
    )
