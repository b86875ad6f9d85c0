"""Onward connections that the timetable offers, and how many of them were missed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.parsing import parse_delay
from flightdeck.operators.flight_times import arrival_minutes, clock_minutes, each_flight_once, moment
from flightdeck.plans.sql_text import clock, delay, digits_int, flight_date
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: Minutes between arrival and departure that make a connection.
LEAST_MINUTES = 45
MOST_MINUTES = 180


#: Arrivals of one airport that are counted together, about.
ARRIVALS = 500_000
#: Steps of counting that a task takes at once, which bounds its arrays.
STEPS = 300_000
#: The delay of a flight that never went; far longer than any other, as delays are within 32 bits.
_NEVER = 1 << 33


def _in_parts(steps: np.ndarray) -> list[np.ndarray]:
    """The positions of ``steps`` in consecutive parts of about ``STEPS`` each."""
    return np.split(np.arange(len(steps)), np.flatnonzero(np.diff(np.cumsum(steps) // STEPS)) + 1) if len(steps) else []


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``firsts[i]`` on, for every i in turn."""
    return np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


def _connections_at_airport(flights: pa.Table, least: int, most: int) -> pa.Table:
    """``(origin, via, dest, connections, missed)`` of the arrivals and departures of one airport.

    Where few flights meet, each arrival is compared with the departures it can connect to. In a crowded minute, that would take
    steps as the square of the flights. There, departures are compared with the minute instead: its arrivals stand in order
    of delay, so those that still catch a departure are the first few. Marks where they begin and end, in a table of arrivals by
    destination, add up to every arrival's connections. So a departure takes ``most - least + 1`` steps at most, and an arrival one per destination.
    """
    arriving = flights["arriving"].to_numpy()
    places = flights["place"].combine_chunks().dictionary_encode("encode")
    place, at, delay = places.indices.to_numpy(), flights["at"].to_numpy(), flights["delay"].fill_null(_NEVER).to_numpy()

    rows = np.flatnonzero(~arriving)
    rows = rows[np.argsort(at[rows])]
    leaves, held = at[rows], np.where(delay[rows] == _NEVER, -_NEVER, delay[rows])
    dests, dest = np.unique(place[rows], return_inverse=True)

    rows = np.flatnonzero(arriving)
    rows = rows[np.lexsort((delay[rows], at[rows]))]
    arrives, late = at[rows], delay[rows]
    origins, origin = np.unique(place[rows], return_inverse=True)
    minutes, begins, arrivals = np.unique(arrives, return_index=True, return_counts=True)
    first = np.searchsorted(leaves, minutes + least)
    departures = np.searchsorted(leaves, minutes + most, "right") - first

    width = len(dests)
    connections, missed = np.zeros((2, len(origins), width), np.int64)
    by_table = arrivals * width + departures
    crowded = arrivals * departures > 2 * by_table

    calm = np.repeat(np.flatnonzero(~crowded), arrivals[~crowded])
    calm_arrivals = _ranges(begins[~crowded], arrivals[~crowded])
    for part in _in_parts(departures[calm]):
        minute = calm[part]
        arrival, departure = np.repeat(calm_arrivals[part], departures[minute]), _ranges(first[minute], departures[minute])
        pair = origin[arrival] * width + dest[departure]
        broken = leaves[departure] - arrives[arrival] - least + held[departure] < late[arrival]
        for total, pairs in ((connections, pair), (missed, pair[broken])):
            total += np.bincount(pairs, minlength=total.size).reshape(total.shape)

    for part in _in_parts(by_table[crowded]):
        part = np.flatnonzero(crowded)[part]
        minute, departure = np.repeat(np.arange(len(part)), departures[part]), _ranges(first[part], departures[part])
        arrival = _ranges(begins[part], arrivals[part])
        ends = np.cumsum(arrivals[part])
        spare = leaves[departure] - minutes[part][minute] - least + held[departure]
        # Minute and delay as one number, in order.
        in_order = np.repeat(np.arange(len(part)), arrivals[part]) * 4 * _NEVER + late[arrival]
        caught = np.searchsorted(in_order, minute * 4 * _NEVER + spare, "right")

        def marks(row: np.ndarray) -> np.ndarray:
            return np.bincount(row * width + dest[departure], minlength=(len(arrival) + 1) * width).reshape(-1, width)[:-1]

        by_origin = np.argsort(origin[arrival], kind="stable")
        present, starts = np.unique(origin[arrival][by_origin], return_index=True)
        for total, begin in ((connections, (ends - arrivals[part])[minute]), (missed, caught)):
            total[present] += np.add.reduceat(np.cumsum(marks(begin) - marks(ends[minute]), axis=0)[by_origin], starts)

    row, column = np.nonzero(connections)
    names = places.dictionary
    return pa.table({
        "origin": names.take(pa.array(origins[row])), "via": pa.repeat(flights["via"][0], len(row)), "dest": names.take(pa.array(dests[column])),
        "connections": connections[row, column], "missed": missed[row, column],
    })


def count_connections(flights: DataFrame, least: int = LEAST_MINUTES, most: int = MOST_MINUTES) -> DataFrame:
    """Connections per pair of routes: ``(origin, via, dest, connections, missed)``.

    ``flights`` has ``origin``, ``dest``, the minutes ``leaves`` and ``arrives`` by timetable, ``arr_delay``, ``dep_delay``, and
    whether it was ``cancelled`` or ``diverted``; delays are within 32 bits. The flights of an airport meet in one task, or in several
    periods if it has more than ``ARRIVALS``. A departure goes to each period with arrivals that it can wait for, two at most.
    """
    lost = F.col("cancelled") | F.col("diverted")
    arrivals = flights.select(
        F.col("dest").alias("via"), F.col("origin").alias("place"), F.col("arrives").alias("at"),
        F.when(~lost, F.col("arr_delay")).alias("delay"), F.lit(True).alias("arriving"),
    )
    departures = flights.select(
        F.col("origin").alias("via"), F.col("dest").alias("place"), F.col("leaves").alias("at"),
        F.when(~F.col("cancelled"), F.col("dep_delay")).alias("delay"), F.lit(False).alias("arriving"),
    )
    # The few flights long before or after all others don't make the periods longer.
    usual = F.percentile_approx("at", [0.01, 0.99])
    periods = arrivals.groupBy("via").agg(
        F.greatest(F.ceil((usual[1] - usual[0] + 1) / F.ceil(F.count("*") / ARRIVALS)), F.lit(most - least + 1)).alias("length"),
        (F.count("*") > ARRIVALS).alias("divided"),
    ).select("via", F.when(F.col("divided"), F.col("length")).alias("length"))

    def period(minutes: Column) -> Column:
        return F.coalesce(F.floor(minutes / F.col("length")), F.lit(0))

    sides = [
        side.join(F.broadcast(periods), "via").withColumn("period", F.explode(F.array_distinct(F.array(*(period(F.col("at") - wait) for wait in waits)))))
        for side, waits in ((arrivals, [0]), (departures, [most, least]))
    ]
    counted = sides[0].unionByName(sides[1]).drop("length").groupBy("via", "period").applyInArrow(
        lambda airport: _connections_at_airport(airport, least, most),
        "origin string, via string, dest string, connections bigint, missed bigint",
    )
    return counted.groupBy("origin", "via", "dest").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections of 45 to 180 minutes at every airport, per pair of routes, and how many broke.

    A connection is missed if one of its flights was cancelled, the first was diverted, or delays left less than 45 minutes.
    """
    leaves = clock_minutes("CRSDepTime")
    # Written once, as arrivals and departures both come from here.
    flights = written(each_flight_once(
        read_table(spark, tables_dir, "flight_records"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        moment(leaves).alias("leaves"), moment(arrival_minutes(leaves, "CRSElapsedTime", "CRSArrTime")).alias("arrives"),
        "ArrDelay", "DepDelay", "Cancelled", "Diverted",
    ), "timetable")
    return count_connections(flights.where("arrives is not null").select(
        "origin", "dest", "leaves", "arrives",
        parse_delay("ArrDelay").cast("bigint").alias("arr_delay"), parse_delay("DepDelay").cast("bigint").alias("dep_delay"),
        *(F.coalesce(F.col(name) == "1", F.lit(False)).alias(name.lower()) for name in ("Cancelled", "Diverted")),
    ))


_LEAVES = f"({flight_date()} * 1440 + {clock('CRSDepTime')})"
_EXPECTED = f"({_LEAVES} + {digits_int('CRSElapsedTime')})"
_LATER = f"((({clock('CRSArrTime')} - {_EXPECTED}) % 1440 + 1440) % 1440)"
MISSED_CONNECTIONS_SQL = f"""
WITH flights AS (
  SELECT Origin, Dest, {_LEAVES} AS leaves, {_EXPECTED} + {_LATER} - CASE WHEN {_LATER} >= 720 THEN 1440 ELSE 0 END AS arrives,
         CAST({delay('ArrDelay')} AS BIGINT) AS arr_delay, CAST({delay('DepDelay')} AS BIGINT) AS dep_delay,
         Cancelled = '1' AS cancelled, Diverted = '1' AS diverted
  FROM (SELECT DISTINCT {', '.join(FLIGHT_COLUMNS)} FROM flight_records) WHERE arrives IS NOT NULL)
SELECT a.Origin AS origin, a.Dest AS via, b.Dest AS dest, count(*) AS connections,
       count(*) FILTER (a.cancelled OR b.cancelled OR a.diverted OR b.leaves - a.arrives - a.arr_delay + b.dep_delay < 45) AS missed
FROM flights AS a JOIN flights AS b ON a.Dest = b.Origin AND b.leaves BETWEEN a.arrives + 45 AND a.arrives + 180
GROUP BY ALL"""
