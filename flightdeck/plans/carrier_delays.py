"""The monthly carrier delay report and the steps behind it.

The question: which carriers accumulated the most arrival delay in each
month? Delays are summed per (month, carrier) with map-side partial sums,
then ranked inside each month. Only the three columns used are read from
the flight table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import delays as D
from flightdeck.plans.sql_text import CARRIER, MONTH, delay
from flightdeck.sources.tables import read_table

FLIGHT_DELAY_COLUMNS = ("Month", "UniqueCarrier", "ArrDelay")


def _flight_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = read_table(spark, tables_dir, "flight_records").select(*FLIGHT_DELAY_COLUMNS)
    return D.flight_delays(flights)


def _subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.subtotals_from_records(read_table(spark, tables_dir, "delay_subtotals"))


def sum_delay_by_month_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total non-negative arrival delay of every carrier in every month."""
    return D.total_delays(_flight_delays(spark, tables_dir))


def rank_carriers_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every carrier of each month with its total delay and its position, largest first."""
    return D.rank_carriers(sum_delay_by_month_carrier(spark, tables_dir)).select(
        "month", "carrier", "total_delay", "pos"
    )


def top_n_per_group(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` carriers of each month by total delay; a tie never adds a row."""
    return D.top_carriers(sum_delay_by_month_carrier(spark, tables_dir), n)


def top_delayed_carriers(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per month, the three carriers with the largest accumulated arrival delay."""
    return D.top_carriers(sum_delay_by_month_carrier(spark, tables_dir), n)


def merge_partial_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per (month, carrier) from the subtotals of earlier partial runs."""
    return D.merge_partial_delays(_subtotals(spark, tables_dir))


def top_carriers_from_subtotals(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The monthly top 3 after merging the subtotals of earlier partial runs."""
    return D.top_carriers(merge_partial_delays(spark, tables_dir), n)


def top_carriers_flights_and_subtotals(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The monthly top 3 over new flight records merged with earlier subtotals."""
    flights = _flight_delays(spark, tables_dir).withColumnRenamed("delay", "total")
    return D.top_carriers(D.merge_partial_delays(flights, _subtotals(spark, tables_dir)), n)


def delay_subtotals_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay subtotals per delivered file, month and carrier, as later merges consume them."""
    flights = read_table(spark, tables_dir, "flight_records").select(
        "source_file", *FLIGHT_DELAY_COLUMNS
    )
    return D.subtotals_per_file(flights)


_FLIGHT_TOTALS = f"""
SELECT {MONTH} AS month, {CARRIER} AS carrier,
       CAST(sum({delay('ArrDelay')}) AS BIGINT) AS total_delay
FROM flight_records GROUP BY 1, 2"""

_SUBTOTAL_ROWS = """
SELECT month, split_part(carrier_total, ',', 1) AS carrier,
       CAST(substr(carrier_total, strpos(carrier_total, ',') + 1) AS BIGINT) AS total
FROM delay_subtotals"""


def _ranked(totals_sql: str, n: int | None) -> str:
    keep = f"WHERE pos <= {n}" if n is not None else ""
    return f"""
SELECT month, carrier, total_delay, pos FROM (
  SELECT month, carrier, total_delay,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total_delay DESC, carrier) AS INTEGER) AS pos
  FROM ({totals_sql})) {keep}"""


SUM_DELAY_BY_MONTH_CARRIER_SQL = _FLIGHT_TOTALS
RANK_CARRIERS_IN_MONTH_SQL = _ranked(_FLIGHT_TOTALS, None)
TOP_5_CARRIERS_PER_MONTH_SQL = _ranked(_FLIGHT_TOTALS, 5)
TOP_DELAYED_CARRIERS_SQL = _ranked(_FLIGHT_TOTALS, 3)
MERGED_SUBTOTALS_SQL = f"""
SELECT month, carrier, CAST(sum(total) AS BIGINT) AS total_delay
FROM ({_SUBTOTAL_ROWS}) GROUP BY 1, 2"""
TOP_CARRIERS_FROM_SUBTOTALS_SQL = _ranked(MERGED_SUBTOTALS_SQL, 3)
TOP_CARRIERS_FLIGHTS_AND_SUBTOTALS_SQL = _ranked(
    f"""
SELECT month, carrier, CAST(sum(total) AS BIGINT) AS total_delay FROM (
  SELECT {MONTH} AS month, {CARRIER} AS carrier, {delay('ArrDelay')} AS total FROM flight_records
  UNION ALL {_SUBTOTAL_ROWS}) GROUP BY 1, 2""",
    3,
)
DELAY_SUBTOTALS_PER_FILE_SQL = f"""
SELECT source_file, month, carrier, subtotal, carrier || ',' || CAST(subtotal AS VARCHAR) AS carrier_total
FROM (SELECT source_file, {MONTH} AS month, {CARRIER} AS carrier,
             CAST(sum({delay('ArrDelay')}) AS BIGINT) AS subtotal
      FROM flight_records GROUP BY 1, 2, 3)"""
