"""Flights over time: corrected versions of one flight, and periods in which a flight number kept its timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.parsing import digits_to_int, parse_int_strict
from flightdeck.operators.flight_times import flight_day
from flightdeck.plans.sql_text import digits_int, flight_date
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table
from flightdeck.storage import fresh_path

_DATE = ("Year", "Month", "DayofMonth")
_SERVICE = ("UniqueCarrier", "FlightNum", "Origin", "Dest")
#: What the records of a flight have in common. The flight number comes first, as it alone decides most comparisons when records are sorted.
_FLIGHT = ("FlightNum", "UniqueCarrier", "Origin", "Dest", *(f"_{name}" for name in _DATE))
#: Flights are counted in so many groups; one with more records than this is crowded.
GROUPS = 1 << 16
CROWDED = 100_000


def newest_versions(flights: DataFrame) -> DataFrame:
    """The newest version of every flight, how many versions there are, and the columns in which they differ.

    Records equal in all columns but ``source_file`` are one version, as old as the first file that brought
    it; so an old version that comes again never replaces a newer one. Of versions from the same file the greatest is taken as newest.
    The records of a flight move once, into one task, where they are compared as they pass. Flights are first counted in
    groups; those of a group too crowded for one task are compared within each task before they move.
    """
    keyed = flights.select("*", *(parse_int_strict(name, name).alias(f"_{name}") for name in _DATE))
    group = F.pmod(F.xxhash64(*_FLIGHT), F.lit(GROUPS))
    crowded = [row[0] for row in keyed.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).collect()]
    if not crowded:
        return _versions_in_order(keyed.repartition(*_FLIGHT))
    return _versions_in_order(keyed.where(~group.isin(crowded)).repartition(*_FLIGHT)).union(_compared_versions(keyed.where(group.isin(crowded))))


def _versions_in_order(keyed: DataFrame) -> DataFrame:
    """Compare each record with the one before it, in order of their fields. Most flights have a single record and nothing to compare."""
    order = (*FLIGHT_COLUMNS, F.asc_nulls_last("source_file"))
    flight = Window.partitionBy(*_FLIGHT)
    record = F.struct(*FLIGHT_COLUMNS)
    # Sorted here, the rows don't carry their fields a second time, as the record to look back at, while they are sorted.
    ordered = keyed.sortWithinPartitions(*_FLIGHT, *order).select(
        "*", F.lag(record).over(flight.orderBy(*order)).alias("before"), F.row_number().over(flight.orderBy(*order)).alias("place")
    )
    versions = ordered.where(~F.col("before").eqNullSafe(record))
    differs = [F.bool_or(F.col("before").isNotNull() & ~F.col(name).eqNullSafe(F.col(f"before.{name}"))).over(flight) for name in FLIGHT_COLUMNS]
    return versions.select(
        *FLIGHT_COLUMNS, F.count("*").over(flight).alias("versions"),
        F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in zip(FLIGHT_COLUMNS, differs)))).alias("changed"),
        (F.col("place") == F.max(F.struct("source_file", "place")).over(flight)["place"]).alias("newest"),
    ).where("newest").drop("newest")


def _compared_versions(keyed: DataFrame) -> DataFrame:
    """Compare the least and greatest value of every field, which each task can find before records move."""
    # The flight comes first, so that rows in order of their fields are in order of flights too.
    fields = [*_FLIGHT, *(name for name in FLIGHT_COLUMNS if name not in _FLIGHT)]
    versions = keyed.groupBy(*fields).agg(F.min("source_file").alias("first_file"))
    newest = F.max(F.struct("first_file", *FLIGHT_COLUMNS)).alias("newest")
    differs = [
        F.when((F.min(name) != F.max(name)) | ((F.count(name) > 0) & (F.count(name) < F.count("*"))), F.lit(name)) for name in FLIGHT_COLUMNS
    ]
    return versions.groupBy(*_FLIGHT).agg(newest, F.count("*").alias("versions"), F.array_compact(F.array(*differs)).alias("changed")).select(
        *(F.col(f"newest.{name}").alias(name) for name in FLIGHT_COLUMNS), "versions", "changed"
    )


def current_flights(spark: SparkSession, tables_dir: str, unmatched_path: str | None = None) -> DataFrame:
    """Every flight as last corrected. Records without a carrier or flight number can't be matched; they are written elsewhere, unchanged."""
    flights = read_table(spark, tables_dir, "flight_records")
    known = F.col("UniqueCarrier").isNotNull() & F.col("FlightNum").isNotNull()
    flights.where(~known).write.parquet(unmatched_path or fresh_path(spark, "unmatched-flights"))
    return newest_versions(flights.where(known))


def schedule_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each flight number kept the same timetable on a route.

    Days without a flight don't end a period; other times do, and a change back begins a new one. Cancelled and diverted flights count
    too. Repeated rows are dropped in each task, so a service has few rows for each day. They are put in order once, and a
    period is read from its first and last row as they pass.
    """
    flights = read_table(spark, tables_dir, "flight_records").select(
        *_SERVICE, flight_day().alias("day"), digits_to_int("CRSDepTime").alias("dep_time"), digits_to_int("CRSArrTime").alias("arr_time")
    ).dropna().distinct()
    in_order = Window.partitionBy(*_SERVICE).orderBy("day", "dep_time", "arr_time")
    times = F.struct("dep_time", "arr_time")
    marked = flights.select(
        "*", F.row_number().over(in_order).alias("place"),
        F.coalesce(times != F.lag(times).over(in_order), F.lit(True)).alias("begins"),
        F.coalesce(times != F.lead(times).over(in_order), F.lit(True)).alias("ends"),
    ).where("begins or ends")
    last = F.when(F.col("ends"), F.struct("day", "place")).otherwise(F.lead(F.struct("day", "place")).over(in_order))
    return marked.withColumn("last", last).where("begins").select(
        F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        F.col("day").alias("first_day"), F.col("last.day").alias("last_day"), "dep_time", "arr_time",
        (F.col("last.place") - F.col("place") + 1).cast("bigint").alias("days"),
    )


_DIFFERS = "\n".join(
    f"CASE WHEN min({c}) OVER f IS DISTINCT FROM max({c}) OVER f OR count({c}) OVER f NOT IN (0, count(*) OVER f) THEN '{c}' END,"
    for c in FLIGHT_COLUMNS
)
CURRENT_FLIGHTS_SQL = f"""
SELECT {', '.join(FLIGHT_COLUMNS)}, versions, changed FROM (
  SELECT *, count(*) OVER f AS versions, list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS changed,
         row_number() OVER (f ORDER BY first_file DESC, {', '.join(f'{c} DESC NULLS LAST' for c in FLIGHT_COLUMNS)}) AS age
  FROM (SELECT {', '.join(FLIGHT_COLUMNS)}, min(source_file) AS first_file FROM flight_records
        WHERE UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL GROUP BY ALL)
  WINDOW f AS (PARTITION BY {', '.join(f'CAST({c} AS INTEGER)' for c in _DATE)}, {', '.join(_SERVICE)}))
WHERE age = 1"""

SCHEDULE_PERIODS_SQL = f"""
WITH flights AS (
  SELECT DISTINCT {', '.join(_SERVICE)}, DATE '1970-01-01' + CAST({flight_date()} AS INTEGER) AS day,
         {digits_int('CRSDepTime')} AS dep_time, {digits_int('CRSArrTime')} AS arr_time
  FROM flight_records WHERE UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL),
known AS (SELECT * FROM flights WHERE day IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(_SERVICE)} ORDER BY day, dep_time, arr_time)
         - row_number() OVER (PARTITION BY {', '.join(_SERVICE)}, dep_time, arr_time ORDER BY day) AS run FROM known)
SELECT UniqueCarrier AS carrier, FlightNum AS flight_num, Origin AS origin, Dest AS dest, min(day) AS first_day, max(day) AS last_day,
       dep_time, arr_time, count(DISTINCT day) AS days
FROM numbered GROUP BY {', '.join(_SERVICE)}, dep_time, arr_time, run"""
