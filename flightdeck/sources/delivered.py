"""Delivered flight files: comma-separated text with a header line per file.

Two forms are handled:

* a *lines table* with one row per physical line, ``(file_name, byte_offset,
  line)``, where the first line of each file has offset 0; and
* the raw files themselves, read as text. The first line of every file is dropped,
  even if it is blank, and later blank lines are skipped.

Fields are split at every comma; quotes mean nothing in these files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.parsing import field, split_fields, strip_line_end

# The 29 header names of a delivered flight file, in file order.
FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

FLIGHTS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FLIGHT_COLUMNS])


def split_delimited_lines(lines: DataFrame) -> DataFrame:
    """Every line split at every comma: ``(file_name, byte_offset, fields)``.

    Header and blank lines are kept; a final carriage return is not part of the line.
    """
    return lines.select(
        "file_name", "byte_offset", split_fields(strip_line_end("line")).alias("fields")
    )


def skip_file_headers(lines: DataFrame) -> DataFrame:
    """All lines except the first of each file (offset 0), header or not."""
    return lines.where(F.col("byte_offset") != 0)


def data_lines(lines: DataFrame) -> DataFrame:
    """Split data lines: the first line of each file and empty lines dropped.

    A line is empty when nothing is left once a final carriage return is removed.
    Returns ``(file_name, byte_offset, fields)``.
    """
    text = strip_line_end("line")
    return (
        skip_file_headers(lines)
        .where(text != "")
        .select("file_name", "byte_offset", split_fields(text).alias("fields"))
    )


def flights_from_lines(lines: DataFrame, columns: tuple[str, ...] = FLIGHT_COLUMNS) -> DataFrame:
    """Named all-text flight columns from a lines table, one row per data line.

    Values stay exactly as written; an empty or missing field (short line) is null.
    """
    fields = F.col("fields")
    return data_lines(lines).select(
        "file_name",
        *[F.nullif(field(fields, i), F.lit("")).alias(name) for i, name in enumerate(columns)],
    )


def drop_first_lines(files: DataFrame, with_file_name: bool = True) -> DataFrame:
    """Split data lines of text files: all but each file's first line and empty lines.

    ``files`` comes from Spark's text source, batch or streaming. A task reads each part of a file from its
    start, so a file's first line is the first row of the part that begins at offset 0. Returns ``(file_name, fields)``, or ``(fields)``.
    """

    def later_lines(batches):
        before = None
        for batch in batches:
            if batch.num_rows:
                file = batch["file"].to_numpy()
                first = np.append(before != file[0], file[1:] != file[:-1]) & (batch["start"].to_numpy() == 0)
                before = file[-1]
                yield batch.filter(pa.array(~first)).drop_columns(["file", "start"])

    name = [F.col("_metadata.file_path").alias("file_name")] if with_file_name else []
    marked = files.select(
        *name, F.col("value").alias("line"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    lines = marked.mapInArrow(later_lines, "file_name string, line string" if with_file_name else "line string")
    text = strip_line_end("line")
    return lines.where(text != "").select(*lines.columns[:-1], split_fields(text).alias("fields"))


def read_delivered_lines(spark: SparkSession, path: str, with_file_name: bool = True) -> DataFrame:
    """Data lines of delivered text files as ``(file_name, fields)``, or ``(fields)``.

    The first line of each file is dropped, whatever it holds, and empty lines are skipped. Folders are read recursively
    (deliveries are usually filed by month). Lines are split at every comma, so
    the fields are exactly as written. Files are split across tasks as usual.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return drop_first_lines(files, with_file_name)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered flight CSV files with a header line each, as all-text columns.

    Adds ``file_name``. Empty or missing fields are null; blank lines are skipped.
    Quotes mean nothing and stay part of a value. An explicit schema avoids a pass
    over the data to find the columns.
    """
    flights = (
        spark.read.format("csv")
        .schema(FLIGHTS_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", "")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return flights.select(F.col("_metadata.file_path").alias("file_name"), *FLIGHT_COLUMNS)
