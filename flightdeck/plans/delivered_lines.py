"""Views of delivered flight files kept as a lines table.

The ``flight_lines`` table holds one row per physical line of the delivered
files: ``(file_name, byte_offset, line)``, the first line of each file at
offset 0. The views below split lines, drop first lines, name the fields and
clean the delay fields, each as one narrow pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import delays as D
from flightdeck.plans.sql_text import delay
from flightdeck.sources import delivered as S
from flightdeck.sources.airports import airport_names
from flightdeck.sources.sinks import write_key_value_text
from flightdeck.sources.tables import read_table
from flightdeck.storage import fresh_path, written


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines")


def scan_delimited_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line split at every comma, with its file and byte offset."""
    return S.split_delimited_lines(_lines(spark, tables_dir))


def skip_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered lines except the first line of each file."""
    return S.skip_file_headers(_lines(spark, tables_dir))


def scan_flights_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines as all-text named flight columns, one row per data line."""
    return S.flights_from_lines(_lines(spark, tables_dir))


def scan_airports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport list keeping the code and the display name of every row."""
    return airport_names(read_table(spark, tables_dir, "airport_records"))


def delay_extract(lines: DataFrame) -> DataFrame:
    """The map-only delay extract of a lines table: ``(file_name, byte_offset, month, carrier, delay)``."""
    return D.line_delays(lines)


def write_delay_extract(extract: DataFrame, path: str) -> None:
    """Write the extract as ``month<TAB>carrier,delay`` lines into a new folder."""
    D.extract_text(extract).write.mode("errorifexists").text(path)


def flight_delay_extract(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One cleaned ``(month, carrier, delay)`` row per delivered data line, not aggregated.

    The text form is written to ``output_path`` (a new folder under the shared
    folder when not given); the returned rows keep each line's file and offset.
    Both come from one pass over the lines.
    """
    extract = written(delay_extract(_lines(spark, tables_dir)), "delay-extract-rows")
    write_delay_extract(extract, output_path or fresh_path(spark, "delay-extract"))
    return extract


def sink_key_value_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write subtotals as ``month<TAB>carrier_total`` lines to a new folder and read them back."""
    path = output_path or fresh_path(spark, "key-value")
    subtotals = read_table(spark, tables_dir, "delay_subtotals")
    write_key_value_text(subtotals, "month", "carrier_total", path)
    return spark.read.text(path).withColumnRenamed("value", "line")



_LINE_TEXT = "regexp_replace(line, '\\r$', '')"
DATA_LINE_FIELDS_SQL = f"""
SELECT file_name, byte_offset, string_split({_LINE_TEXT}, ',') AS f
FROM flight_lines WHERE byte_offset <> 0 AND {_LINE_TEXT} <> ''"""

SPLIT_LINES_SQL = f"SELECT file_name, byte_offset, string_split({_LINE_TEXT}, ',') AS fields FROM flight_lines"
LINES_AFTER_FIRST_SQL = "SELECT file_name, byte_offset, line FROM flight_lines WHERE byte_offset <> 0"
FLIGHT_COLUMNS_FROM_LINES_SQL = (
    "SELECT file_name, "
    + ", ".join(f"nullif(f[{i + 1}], '') AS {name}" for i, name in enumerate(S.FLIGHT_COLUMNS))
    + f" FROM ({DATA_LINE_FIELDS_SQL})"
)
AIRPORT_NAMES_SQL = "SELECT iata, airport FROM airport_records"
LINE_DELAYS_SQL = f"""
SELECT file_name, byte_offset, CAST(f[2] AS INTEGER) AS month, coalesce(f[9], '') AS carrier,
       {delay('f[15]')} AS delay
FROM ({DATA_LINE_FIELDS_SQL})"""
KEY_VALUE_LINES_SQL = "SELECT CAST(month AS VARCHAR) || chr(9) || carrier_total AS line FROM delay_subtotals"
