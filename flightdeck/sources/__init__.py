"""Sources and sinks: Parquet tables, delivered text and CSV files, and outputs."""

from flightdeck.sources.delivered import (
    FLIGHT_COLUMNS,
    data_lines,
    flights_from_lines,
    read_delivered_lines,
    read_flights_csv,
    skip_file_headers,
    split_delimited_lines,
)
from flightdeck.sources.tables import read_table

__all__ = [
    "FLIGHT_COLUMNS",
    "data_lines",
    "flights_from_lines",
    "read_delivered_lines",
    "read_flights_csv",
    "read_table",
    "skip_file_headers",
    "split_delimited_lines",
]
