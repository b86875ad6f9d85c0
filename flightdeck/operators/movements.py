"""Take-offs and landings: typed flights, movements, night counts, name lookups.

A flight gives up to two movements: a take-off at its origin at the departure
time and a landing at its destination at the arrival time. Both use the
flight's month. A summer night movement is one whose time lies in the night
window (21:00 to 06:00) in a flight of June to September, any year.

Each count is one scan of the flights: the two movements are produced with
``inline`` over a two-element array instead of a union of two scans, and the
counts are sums, pre-aggregated in every task before the shuffle on the code.
A hub airport with a third of all rows therefore adds one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.parsing import digits_to_int, parse_hhmm_or_default, parse_int_lenient
from flightdeck.functions.predicates import (
    NIGHT_END,
    NIGHT_START,
    SUMMER_FIRST,
    SUMMER_LAST,
    in_clock_window,
    in_range,
)
from flightdeck.operators.delays import month_number

TimeReader = Callable[[Column | str], Column]

DEPARTURE = "departure"
ARRIVAL = "arrival"

# The two ways of reading a time: digits only (the first night report) or leniently (the second).
strict_time: TimeReader = digits_to_int
lenient_time: TimeReader = parse_int_lenient


def typed_flights(flights: DataFrame) -> DataFrame:
    """``(month, departure, arrival, origin, destination)`` per flight record.

    Times that are not all digits become the stand-in 1200 (noon, never night).
    """
    return flights.select(
        month_number("Month").alias("month"),
        parse_hhmm_or_default("DepTime").alias("departure"),
        parse_hhmm_or_default("ArrTime").alias("arrival"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("destination"),
    )


def month_range(flights: DataFrame, first: int = SUMMER_FIRST, last: int = SUMMER_LAST) -> DataFrame:
    """Flight records whose month lies in ``[first, last]``, any year, unchanged."""
    return flights.where(in_range(month_number("Month"), first, last))


def project_movements(flights: DataFrame, read_time: TimeReader = strict_time) -> DataFrame:
    """Two rows per flight: ``(month, kind, code, hhmm)`` for its take-off and its landing."""
    return flights.select(
        month_number("Month").alias("month"),
        F.inline(
            F.array(
                F.struct(
                    F.lit(DEPARTURE).alias("kind"),
                    F.col("Origin").alias("code"),
                    read_time("DepTime").alias("hhmm"),
                ),
                F.struct(
                    F.lit(ARRIVAL).alias("kind"),
                    F.col("Dest").alias("code"),
                    read_time("ArrTime").alias("hhmm"),
                ),
            )
        ),
    )


def night_movements(
    flights: DataFrame,
    read_time: TimeReader = strict_time,
    start: int = NIGHT_START,
    end: int = NIGHT_END,
    first: int = SUMMER_FIRST,
    last: int = SUMMER_LAST,
) -> DataFrame:
    """``(kind, code)`` of every summer night movement with a known code."""
    moves = project_movements(month_range(flights, first, last), read_time)
    return moves.where(in_clock_window("hhmm", start, end) & F.col("code").isNotNull()).select(
        "kind", "code"
    )


def union_night_halves(
    flights: DataFrame,
    column: str = "DepTime",
    read_time: TimeReader = strict_time,
    start: int = NIGHT_START,
    end: int = NIGHT_END,
) -> DataFrame:
    """Records at or after ``start`` plus records at or before ``end``, as a bag union.

    For a window that wraps midnight the halves are disjoint, so this equals
    the one-pass window filter; it is kept for callers composing one-sided
    filters. One read of the input gives a record once for each half it falls in.
    """
    time = read_time(column)
    halves = F.array_compact(F.array(F.when(time >= start, F.lit(1)), F.when(time <= end, F.lit(1))))
    return flights.select("*", F.explode(halves).alias("half")).drop("half")


def union_movements(flights: DataFrame, read_time: TimeReader = strict_time) -> DataFrame:
    """Summer night departures ``(kind, code)`` at origins plus arrivals at destinations.

    A bag union: a flight can give one row of each kind, and repeats count.
    Built from one scan with :func:`night_movements`.
    """
    return night_movements(flights, read_time)


def count_movements(movements: DataFrame) -> DataFrame:
    """``(code, movements)``: the number of movements per code."""
    return movements.groupBy("code").agg(F.count(F.lit(1)).alias("movements"))


def count_night_movements(flights: DataFrame, read_time: TimeReader = strict_time) -> DataFrame:
    """Summer night take-offs plus landings per code, listed or not."""
    return count_movements(night_movements(flights, read_time))


def _count_night_kind(flights: DataFrame, kind: str, read_time: TimeReader, name: str) -> DataFrame:
    code, time = ("Origin", "DepTime") if kind == DEPARTURE else ("Dest", "ArrTime")
    summer = month_range(flights)
    return (
        summer.where(in_clock_window(read_time(time)) & F.col(code).isNotNull())
        .groupBy(F.col(code).alias("code"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_night_departures(flights: DataFrame, read_time: TimeReader = lenient_time) -> DataFrame:
    """``(code, departures)``: summer night take-offs per origin."""
    return _count_night_kind(flights, DEPARTURE, read_time, "departures")


def count_night_arrivals(flights: DataFrame, read_time: TimeReader = lenient_time) -> DataFrame:
    """``(code, arrivals)``: summer night landings per destination."""
    return _count_night_kind(flights, ARRIVAL, read_time, "arrivals")


def join_departures_arrivals(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Inner join of departure and arrival counts on the code, with their sum.

    Codes with only one kind of movement are dropped.
    """
    return departures.join(arrivals, "code", "inner").select(
        "code",
        "departures",
        "arrivals",
        (F.col("departures") + F.col("arrivals")).alias("movements"),
    )


def departures_and_arrivals(flights: DataFrame, read_time: TimeReader = lenient_time) -> DataFrame:
    """Per code, summer night departures and arrivals in one scan and one shuffle.

    Gives the rows of :func:`join_departures_arrivals` over
    :func:`count_night_departures` and :func:`count_night_arrivals`: only codes
    with both kinds of movement are kept. Returns
    ``(code, departures, arrivals, movements)``.
    """
    moves = night_movements(flights, read_time)
    kind = F.col("kind")
    counts = moves.groupBy("code").agg(
        F.count_if(kind == DEPARTURE).alias("departures"),
        F.count_if(kind == ARRIVAL).alias("arrivals"),
    )
    return counts.where((F.col("departures") > 0) & (F.col("arrivals") > 0)).select(
        "code",
        "departures",
        "arrivals",
        (F.col("departures") + F.col("arrivals")).alias("movements"),
    )


def with_airport_names(counts: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Attach airport names to rows keyed by ``code``.

    ``names`` is the airport list; Spark broadcasts it when it is small.
    Every airport row with ``iata == code`` gives a row, so a code listed
    twice gives two rows. ``how='inner'`` drops unlisted codes; ``how='left'``
    keeps them with a null name.
    """
    names = names.select("iata", "airport")
    joined = counts.join(names, counts["code"] == names["iata"], how)
    return joined.select(
        "code", "airport", *[c for c in counts.columns if c != "code"]
    )
