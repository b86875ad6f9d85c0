"""Load delivered lines into one typed flight table, stored by year and month, at once or delivery by delivery.

Deliveries overlap, so a line that arrives again, in the same file or another, is
still one flight. Lines that cannot be flights are set aside unchanged, for someone to look at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.parsing import field, parse_plain_int, split_fields, strip_line_end
from flightdeck.plans.delivered_lines import _LINE_TEXT
from flightdeck.plans.sql_text import plain_int
from flightdeck.sources.delivered import FLIGHT_COLUMNS, skip_file_headers
from flightdeck.sources.tables import read_table
from flightdeck.storage import fresh_path, written

#: Columns kept as text; all others are whole numbers.
TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
FLIGHT_TABLE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType() if name in TEXT_COLUMNS else T.IntegerType()) for name in FLIGHT_COLUMNS]
)


def _usable(text: Column) -> Column:
    """Whether a line has all fields, and a year and a month to file it under."""
    fields = split_fields(text)
    year, month = (parse_plain_int(field(fields, place)) for place in (0, 1))
    return (F.size(fields) == len(FLIGHT_COLUMNS)) & year.isNotNull() & month.isNotNull()


def flights_of_lines(lines: DataFrame) -> DataFrame:
    """One typed row per distinct usable data line of a lines table.

    Numbers that are not plain integers are null, and so is empty text. Repeats are
    dropped in each task before the shuffle.
    """
    text = strip_line_end("line")
    distinct = skip_file_headers(lines).where((text != "") & _usable(text)).select(text.alias("text")).distinct()
    return distinct.select(split_fields("text").alias("fields")).select(*_typed())


def _typed() -> list[Column]:
    """The typed flight columns of split lines (``fields``)."""
    fields = F.col("fields")
    return [
        (F.nullif(field(fields, place), F.lit("")) if name in TEXT_COLUMNS else parse_plain_int(field(fields, place))).alias(name)
        for place, name in enumerate(FLIGHT_COLUMNS)
    ]


def unusable_lines(lines: DataFrame) -> DataFrame:
    """The data lines that ``flights_of_lines`` leaves out, unchanged: ``(file_name, line)``; empty ones are skipped."""
    text = strip_line_end("line")
    return skip_file_headers(lines).where((text != "") & ~_usable(text)).select("file_name", "line")


def load_flight_deliveries(
    spark: SparkSession, tables_dir: str, flights_path: str | None = None, unusable_path: str | None = None
) -> DataFrame:
    """Write the flight table, divided by year and month, and the unusable lines; returns the flights.

    Both paths must be new; without them new folders under the shared folder are used.
    A busy month is written by several tasks, and small months share one.
    """
    lines = read_table(spark, tables_dir, "flight_lines")
    flights_path = flights_path or fresh_path(spark, "flight-table")
    unusable_lines(lines).write.parquet(unusable_path or fresh_path(spark, "unusable-lines"))
    flights_of_lines(lines).hint("rebalance", "Year", "Month").write.partitionBy("Year", "Month").parquet(flights_path)
    return spark.read.schema(FLIGHT_TABLE_SCHEMA).parquet(flights_path).select(*FLIGHT_COLUMNS)


_MONTH = ("Year", "Month")
#: Two hashes of a line's text, kept with every stored flight to know the line again.
_LINE = ("line_1", "line_2")


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that later loads add to; empty before the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_flights(spark: SparkSession, store_path: str) -> DataFrame:
    """The flights that :func:`add_deliveries` has stored so far."""
    schema = T.StructType([*FLIGHT_TABLE_SCHEMA.fields, *(T.StructField(name, T.LongType()) for name in _LINE)])
    return _stored(spark, f"{store_path}/flights", schema)


def add_deliveries(lines: DataFrame, store_path: str) -> DataFrame:
    """Add the files of a lines table to the flight table under ``store_path``; files loaded before are skipped.

    A delivery is the folder that holds a file. Every distinct line is a flight, stored once, by the first delivery that has it.
    Flights are appended to their months, and no other month's files are touched. Unusable lines go to ``unusable``, unchanged,
    with their file name. Files are recorded last: a load that breaks off can be run again, and stores no flight twice.

    Returns, for every new delivery and month with a usable line: ``delivery, year, month``, the flights ``added``, and
    those ``stored`` for that month afterwards, as if deliveries were loaded one after another in ascending order.
    """
    spark = lines.sparkSession
    recorded = _stored(spark, f"{store_path}/files", "file_name string")
    files = written(lines.select("file_name").distinct().join(recorded, "file_name", "left_anti"), "new-files")
    new_lines = lines.join(files, "file_name", "left_semi")
    text = strip_line_end("line")
    fields = split_fields(text)
    usable = skip_file_headers(new_lines).where((text != "") & _usable(text)).select(
        F.element_at(F.split("file_name", "/"), -2).alias("delivery"),
        *(parse_plain_int(field(fields, place)).alias(name) for place, name in enumerate(_MONTH)), text.alias("text"),
    )
    brought = written(usable.groupBy("delivery", *_MONTH).agg(F.lit(0).alias("added")), "months-brought")
    months = [tuple(row) for row in brought.select(*_MONTH).distinct().collect()]  # as many as the calendar has
    wanted = F.struct(*_MONTH).isin([F.struct(*map(F.lit, month)) for month in months]) if months else F.lit(False)
    known = stored_flights(spark, store_path).where(wanted)
    before = known.groupBy(*_MONTH).agg(F.count("*").alias("before"))
    marked = usable.groupBy("text", *_MONTH).agg(F.min("delivery").alias("delivery")).select(
        "delivery", split_fields("text").alias("fields"), *_MONTH, *(F.xxhash64(F.lit(seed), "text").alias(name) for seed, name in enumerate(_LINE))
    )
    added = written(marked.join(known.select(*_MONTH, *_LINE), [*_MONTH, *_LINE], "left_anti").select("delivery", *_typed(), *_LINE), "new-flights")
    in_turn = Window.partitionBy(*_MONTH).orderBy("delivery")
    counts = brought.unionByName(added.groupBy("delivery", *_MONTH).agg(F.count("*").alias("added"))).groupBy("delivery", *_MONTH).agg(F.sum("added").alias("added"))
    report = written(
        counts.join(before, [*_MONTH], "left").select(
            "delivery", F.col("Year").alias("year"), F.col("Month").alias("month"), "added",
            (F.coalesce("before", F.lit(0)) + F.sum("added").over(in_turn)).alias("stored"),
        ), "load-report",
    )
    unusable_lines(new_lines).write.mode("append").parquet(f"{store_path}/unusable")
    added.drop("delivery").hint("rebalance", *_MONTH).write.mode("append").partitionBy(*_MONTH).parquet(f"{store_path}/flights")
    files.write.mode("append").parquet(f"{store_path}/files")
    return report


def incremental_flight_load(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Add all deliveries of ``flight_lines`` to the stored flight table, a new one by default, and report what each added."""
    return add_deliveries(read_table(spark, tables_dir, "flight_lines"), store_path or fresh_path(spark, "flight-store"))


_USABLE_TEXTS = f"""
SELECT DISTINCT string_split(file_name, '/')[-2] AS delivery, text, {plain_int('f[1]')} AS year, {plain_int('f[2]')} AS month
FROM (SELECT file_name, {_LINE_TEXT} AS text, string_split({_LINE_TEXT}, ',') AS f FROM flight_lines WHERE byte_offset <> 0)
WHERE len(f) = {len(FLIGHT_COLUMNS)} AND year IS NOT NULL AND month IS NOT NULL"""
DELIVERY_LOADS_SQL = f"""
WITH texts AS (SELECT *, delivery = min(delivery) OVER (PARTITION BY text) AS first FROM ({_USABLE_TEXTS}))
SELECT delivery, year, month, count(*) FILTER (first) AS added,
       CAST(sum(count(*) FILTER (first)) OVER (PARTITION BY year, month ORDER BY delivery) AS BIGINT) AS stored
FROM texts GROUP BY delivery, year, month"""

FLIGHT_TABLE_SQL = f"""
SELECT {', '.join(
    (f"nullif(f[{place}], '')" if name in TEXT_COLUMNS else plain_int(f'f[{place}]')) + f' AS {name}'
    for place, name in enumerate(FLIGHT_COLUMNS, 1))}
FROM (SELECT string_split(text, ',') AS f
      FROM (SELECT DISTINCT {_LINE_TEXT} AS text FROM flight_lines WHERE byte_offset <> 0) WHERE text <> '')
WHERE len(f) = {len(FLIGHT_COLUMNS)} AND {plain_int('f[1]')} IS NOT NULL AND {plain_int('f[2]')} IS NOT NULL"""
