"""Reports on aircraft: what they do between flights, how many stand at an airport, and how many a carrier flies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_int_strict, parse_plain_int
from flightdeck.operators.flight_times import DAY, timestamp
from flightdeck.operators.rotations import NO_AIRCRAFT, flown, with_next_flight
from flightdeck.plans.sql_text import CARRIER, MONTH, clock, plain_int, digits_int, flight_date
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table
from flightdeck.storage import fresh_path

#: Size of the distinct-count summaries, as a power of two: counts are within 1 per cent two times in three, and
#: 5 per cent lie six times further out.
FLEET_SKETCH = 14


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing, the same aircraft's next departure if it is from that airport, and the delays of both flights."""
    once = flown(
        read_table(spark, tables_dir, "flight_records"), F.col("Origin").alias("origin"), F.col("ArrDelay").alias("arr_delay"),
        F.col("DepDelay").alias("dep_delay"), F.col("LateAircraftDelay").alias("late_aircraft"),
    )
    flights = with_next_flight(once, "took_off", "origin", "dep_delay", "late_aircraft")
    ground = F.col("next.took_off") - F.col("landed")
    return flights.where((F.col("next.origin") == F.col("dest")) & (ground >= 0)).select(
        "tail_num", F.col("dest").alias("airport"), timestamp("landed").alias("landed"), timestamp("next.took_off").alias("took_off"),
        ground.alias("ground_minutes"), parse_plain_int("arr_delay").alias("arrival_delay"),
        parse_plain_int("next.dep_delay").alias("departure_delay"), parse_plain_int("next.late_aircraft").alias("late_aircraft_minutes"),
    )


def most_at_once(stays: DataFrame) -> DataFrame:
    """The largest number of overlapping stays at each airport and day: ``(airport, day, aircraft)``.

    ``stays`` has ``airport`` and the minutes ``begins`` and ``ends`` (excluded). Arrivals add one and departures take one away. Changes are
    summed by minute first, so a busy airport costs a row per minute at most. Running sums are
    taken within each day, and what stands at the start of a day is added from the days' totals.
    """
    change = stays.where("ends > begins").select(
        "airport", F.inline(F.array(
            F.struct(F.col("begins").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("minute"), F.lit(-1).alias("change"))
        ))
    )
    minutes = change.groupBy("airport", "minute").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("minute") / DAY))
    running = F.sum("change").over(Window.partitionBy("airport", "day").orderBy("minute"))
    days = minutes.withColumn("running", running).groupBy("airport", "day").agg(
        F.max("running").alias("most"), F.sum("change").alias("net"), (F.min("minute") % DAY > 0).alias("quiet_start")
    )
    by_day = Window.partitionBy("airport").orderBy("day")
    before = F.coalesce(F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = days.withColumn("before", before).withColumn("until", F.coalesce(F.lead("day").over(by_day), F.col("day") + 1))
    # Days without any change keep what the day before ended with.
    peak = F.col("before") + F.when(F.col("quiet_start"), F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    every_day = placed.select(
        "airport", F.explode(F.sequence("day", F.col("until") - 1)).alias("on"), "day", peak.alias("peak"), (F.col("before") + F.col("net")).alias("after")
    )
    return every_day.select(
        "airport", F.date_from_unix_date(F.col("on").cast("int")).alias("day"),
        F.when(F.col("on") == F.col("day"), F.col("peak")).otherwise(F.col("after")).alias("aircraft"),
    ).where("aircraft > 0")


def aircraft_on_ground_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most aircraft standing at each airport at the same time, per day.

    An aircraft stands from its landing until its next flight leaves, wherever from; without one, until the day ends.
    """
    flights = with_next_flight(flown(read_table(spark, tables_dir, "flight_records")), "took_off").where("landed is not null")
    end_of_day = (F.floor(F.col("landed") / DAY) + 1) * DAY
    return most_at_once(flights.select(
        F.col("dest").alias("airport"), F.col("landed").alias("begins"), F.coalesce("next.took_off", end_of_day).alias("ends")
    ))


def write_fleet_summaries(flights: DataFrame, path: str) -> None:
    """Write one summary of the aircraft flown per carrier and month, which can be merged with others."""
    flew = (F.coalesce("Cancelled", F.lit("")) != "1") & F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*NO_AIRCRAFT)
    flights.where(flew).select(
        F.coalesce("UniqueCarrier", F.lit("")).alias("carrier"),
        (parse_int_strict("Year", "Year") * 100 + parse_int_strict("Month", "Month")).alias("month"), "TailNum",
    ).groupBy("carrier", "month").agg(F.hll_sketch_agg("TailNum", FLEET_SKETCH).alias("aircraft")).write.parquet(path)


def fleet_sizes(summaries: DataFrame) -> DataFrame:
    """Different aircraft per carrier in every period between two of its months, from monthly summaries.

    A month may have several summaries, from files loaded at different times. Each period adds a month to the one that ends before it.
    """
    months = summaries.groupBy("carrier", "month").agg(F.hll_union_agg("aircraft").alias("aircraft"))
    starts = months.select("carrier", F.col("month").alias("first_month"))
    merged = F.hll_union_agg("aircraft").over(Window.partitionBy("carrier", "first_month").orderBy("month"))
    return months.join(starts, "carrier").where("first_month <= month").select(
        "carrier", "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).alias("aircraft")
    )


def fleet_size_by_period(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Write the monthly summaries, then count the aircraft of every period from them alone."""
    path = summaries_path or fresh_path(spark, "fleet-summaries")
    write_fleet_summaries(read_table(spark, tables_dir, "flight_records"), path)
    return fleet_sizes(spark.read.parquet(path))


_TOOK_OFF = f"{flight_date()} * 1440 + {clock('CRSDepTime')} + {plain_int('DepDelay')}"
_EXPECTED = f"({_TOOK_OFF} + {digits_int('ActualElapsedTime')})"
_LATER = f"((({clock('ArrTime')} - {_EXPECTED}) % 1440 + 1440) % 1440)"
FLOWN_SQL = f"""
SELECT *, lead(took_off) OVER aircraft AS next_took_off, lead(Origin) OVER aircraft AS next_origin,
       lead(DepDelay) OVER aircraft AS next_dep_delay, lead(LateAircraftDelay) OVER aircraft AS next_late_aircraft
FROM (SELECT *, {_TOOK_OFF} AS took_off, {_EXPECTED} + {_LATER} - CASE WHEN {_LATER} >= 720 THEN 1440 ELSE 0 END AS landed
      FROM (SELECT DISTINCT {', '.join(FLIGHT_COLUMNS)} FROM flight_records WHERE TailNum NOT IN ('', 'NA', '0'))
      WHERE took_off IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY TailNum, took_off) = 1)
WINDOW aircraft AS (PARTITION BY TailNum ORDER BY took_off)"""

AIRCRAFT_ROTATIONS_SQL = f"""
SELECT TailNum AS tail_num, Dest AS airport, TIMESTAMP '1970-01-01' + to_minutes(landed) AS landed,
       TIMESTAMP '1970-01-01' + to_minutes(next_took_off) AS took_off, next_took_off - landed AS ground_minutes,
       {plain_int('ArrDelay')} AS arrival_delay, {plain_int('next_dep_delay')} AS departure_delay,
       {plain_int('next_late_aircraft')} AS late_aircraft_minutes
FROM ({FLOWN_SQL}) WHERE next_origin = Dest AND next_took_off >= landed"""

# Every arrival is compared with all stays at its airport on that day; the peak of a day is at its start or at an arrival.
GROUND_PEAKS_SQL = f"""
WITH stays AS (
  SELECT Dest AS airport, landed AS begins, coalesce(next_took_off, (landed // 1440 + 1) * 1440) AS ends
  FROM ({FLOWN_SQL}) WHERE landed IS NOT NULL AND coalesce(next_took_off, landed + 1) > landed),
moments AS (
  SELECT DISTINCT airport, begins AS moment FROM stays
  UNION SELECT airport, unnest(range(begins // 1440 + 1, (ends - 1) // 1440 + 1)) * 1440 FROM stays)
SELECT airport, DATE '1970-01-01' + CAST(moment // 1440 AS INTEGER) AS day, max(standing) AS aircraft
FROM (SELECT m.airport, moment, count(*) AS standing
      FROM moments AS m JOIN stays AS s ON m.airport = s.airport AND begins <= moment AND moment < ends GROUP BY ALL)
GROUP BY ALL"""

EXACT_FLEET_SIZES_SQL = f"""
WITH flown AS (
  SELECT DISTINCT {CARRIER} AS carrier, CAST(Year AS INTEGER) * 100 + {MONTH} AS month, TailNum FROM flight_records
  WHERE Cancelled IS DISTINCT FROM '1' AND TailNum NOT IN ('', 'NA', '0')),
months AS (SELECT DISTINCT carrier, month FROM flown)
SELECT f.carrier, f.month AS first_month, l.month AS last_month, count(DISTINCT TailNum) AS aircraft
FROM months AS f JOIN months AS l ON f.carrier = l.carrier AND f.month <= l.month
JOIN flown ON flown.carrier = f.carrier AND flown.month BETWEEN f.month AND l.month GROUP BY ALL"""
