"""Parquet tables kept in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources.delivered import FLIGHT_COLUMNS

# Schemas of the tables the reports read. Declaring them spares Spark a job
# reading file footers to find the schema every time a table is opened.
TABLE_SCHEMAS = {
    "flight_records": ", ".join(f"{c} string" for c in (*FLIGHT_COLUMNS, "source_file")),
    "flight_lines": "file_name string, byte_offset bigint, line string",
    "airport_records": "iata string, airport string, city string, state string, country string, "
    "lat string, long string",
    "delay_subtotals": "batch_id bigint, month int, carrier_total string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps filters and column selection at the scan, so callers select
    only the columns they use and Spark reads only those.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
