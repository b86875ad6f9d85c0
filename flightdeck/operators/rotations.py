"""Each aircraft's flights in the order of their take-offs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_plain_int
from flightdeck.operators.flight_times import arrival_minutes, clock_minutes, each_flight_once, moment
from flightdeck.storage import written

#: Values of ``TailNum`` that name no aircraft.
NO_AIRCRAFT = ("", "NA", "0")
#: An aircraft with more flights than this is crowded: no task has to put them all in order.
CROWDED = 100_000
#: Minutes of flying of a crowded aircraft that one task puts in order at a time.
PERIOD = 30 * 1440


def flown(flights: DataFrame, *columns: Column) -> DataFrame:
    """Take-offs and landings of known aircraft, each flight once.

    Returns ``tail_num``, ``took_off`` and ``landed`` (moments; ``landed`` is null if unknown), ``dest``, and ``columns`` of the
    flights; every column moves with each flight, so ask only for those in use. Flights without a known take-off are left out. The
    flights are written once and read from there, since they are counted before they are put in order.
    """
    known = flights.where(F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*NO_AIRCRAFT))
    took_off = clock_minutes("CRSDepTime") + parse_plain_int("DepDelay")
    return written(each_flight_once(
        known, F.col("TailNum").alias("tail_num"), moment(took_off).alias("took_off"),
        moment(arrival_minutes(took_off, "ActualElapsedTime", "ArrTime")).alias("landed"), F.col("Dest").alias("dest"), *columns,
    ), "flown").where("took_off is not null")


def with_next_flight(flights: DataFrame, *columns: str) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the same aircraft's next flight, or null.

    ``flights`` has ``tail_num`` and ``took_off``. Flights of one aircraft that take off in the same minute are left out, as it can't have
    flown them all. The flights of an aircraft move once, into one task, which puts them in order; those of crowded aircraft are
    put in order by period.
    """
    crowded = [row.tail_num for row in flights.groupBy("tail_num").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).collect()]
    if not crowded:
        return _next_by_aircraft(flights, columns)
    is_crowded = F.col("tail_num").isin(crowded)
    return _next_by_aircraft(flights.where(~is_crowded), columns).union(_next_by_period(flights.where(is_crowded), columns))


def _next_by_aircraft(flights: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    in_order = Window.partitionBy("tail_num").orderBy("took_off")
    at_once = [F.col("took_off").eqNullSafe(beside("took_off").over(in_order)) for beside in (F.lag, F.lead)]
    alone = flights.withColumn("_at_once", at_once[0] | at_once[1]).where("not _at_once").drop("_at_once")
    return alone.withColumn("next", F.lead(F.struct(*columns)).over(in_order))


def _next_by_period(flights: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Put flights in order by aircraft and period, so that no aircraft has to fit in one task.

    Flights that take off at once are found within each task before rows move, so a period has one row a minute at most. The first
    flight of a period is also shown to the last period before it that has any, where it follows the last flight.
    """
    others = [name for name in flights.columns if name not in ("tail_num", "took_off")]
    alone = flights.groupBy("tail_num", "took_off").agg(F.count("*").alias("at_once"), F.min(F.struct(*others)).alias("flight")).where("at_once = 1")
    rows = alone.select("tail_num", "took_off", "flight.*").select(
        "tail_num", F.floor(F.col("took_off") / PERIOD).alias("_period"), F.struct(*flights.columns).alias("_row")
    )
    firsts = rows.groupBy("tail_num", "_period").agg(F.min_by("_row", "_row.took_off").alias("_row"))
    shown = firsts.select(
        "tail_num", F.lag("_period").over(Window.partitionBy("tail_num").orderBy("_period")).alias("_period"), "_row", F.lit(True).alias("_shown")
    ).where("_period is not null")
    following = F.lead(F.struct(*(F.col(f"_row.{name}").alias(name) for name in columns))).over(
        Window.partitionBy("tail_num", "_period").orderBy("_row.took_off")
    )
    both = rows.withColumn("_shown", F.lit(False)).unionByName(shown)
    return both.withColumn("next", following).where("not _shown").select("_row.*", "next")
