"""Streaming sources: folders into which delivered data keeps arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql import types as T

from flightdeck.sources.delivered import FLIGHTS_SCHEMA, drop_first_lines

# A delivered file kept as lines: one row per physical line, first line at offset 0.
LINES_SCHEMA = "file_name string, byte_offset bigint, line string"
FLIGHT_RECORDS_SCHEMA = T.StructType([*FLIGHTS_SCHEMA.fields, T.StructField("source_file", T.StringType())])


#: Spark skips new files that are this much older than the newest one it has seen. Files copied with their original
#: times may be years old, so the default leaves none out.
FILE_AGE = "36500d"


def _reader(spark: SparkSession, files_per_batch: int | None, file_age: str) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", file_age)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def stream_line_batches(spark: SparkSession, path: str, files_per_batch: int | None = None, file_age: str = FILE_AGE) -> DataFrame:
    """Parquet files of ``(file_name, byte_offset, line)`` rows as they land in ``path``.

    Each landed file is one delivered file, whole. ``files_per_batch`` bounds
    the files taken into one micro-batch.
    """
    return _reader(spark, files_per_batch, file_age).schema(LINES_SCHEMA).parquet(path)


def stream_flight_records(spark: SparkSession, path: str, files_per_batch: int | None = None, file_age: str = FILE_AGE) -> DataFrame:
    """Parquet flight records (all text, plus ``source_file``) as they land in ``path``."""
    return _reader(spark, files_per_batch, file_age).schema(FLIGHT_RECORDS_SCHEMA).parquet(path)


def stream_delivered_text(spark: SparkSession, path: str, files_per_batch: int | None = None, file_age: str = FILE_AGE) -> DataFrame:
    """Raw delivered text files as they land: ``(file_name, fields)`` per data line.

    The first line of each file is dropped and empty lines are skipped, as in
    :func:`flightdeck.sources.delivered.read_delivered_lines`.
    """
    reader = _reader(spark, files_per_batch, file_age)
    return drop_first_lines(reader.option("lineSep", "\n").option("recursiveFileLookup", True).text(path))
