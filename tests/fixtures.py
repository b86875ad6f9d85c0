"""Small hand-made inputs with hand-worked results.

All rows are made up for the tests. They put values on the bounds of every
rule: night bounds 2100 and 600 and their neighbours, negative, signed,
padded and missing delays, ties at the top-3 cut, airports with only one kind
of movement, a code missing from the airport list, months outside summer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources.delivered import FLIGHT_COLUMNS

# Month, DepTime, ArrTime, UniqueCarrier, ArrDelay, Origin, Dest
EDGE_FLIGHTS = [
    ("6", "2100", "600", "AA", "10", "AAA", "BBB"),   # both bounds are night: two movements
    ("6", "2059", "601", "AA", "-30", "AAA", "BBB"),  # just outside; a negative delay adds 0
    ("6", "NA", "NA", "BB", "NA", "AAA", "BBB"),      # no movement; the carrier still ranks
    ("6", "2400", "5", "CC", "10", "BBB", "AAA"),     # 2400 is night; ties with AA
    ("6", "1200", "1400", "DD", "0", "AAA", "BBB"),   # ties with BB at the cut and loses
    ("9", "2300", "NA", "AA", "NA", "DEP", "AAA"),    # departure-only airport
    ("8", "1900", "2130", "BB", "007", "AAA", "ARR"), # arrival-only airport; leading zeros
    ("7", "2200", "2330", "AA", "7", "UNK", "UNK"),   # airport missing from the list
    ("5", "2200", "2300", "AA", "4", "AAA", "BBB"),   # before summer
    ("10", "2200", "2300", "BB", "+5", "AAA", "BBB"), # after summer; a signed delay adds 0
]

EDGE_AIRPORTS = [
    ("AAA", "Alpha, Intl"),
    ("BBB", "Bravo"),
    ("DEP", "Outbound"),
    ("ARR", "Inbound"),
    ("ZZZ", "Unused"),
]

EXPECTED_TOP3 = [
    (5, "AA", 4, 1), (6, "AA", 10, 1), (6, "CC", 10, 2), (6, "BB", 0, 3),
    (7, "AA", 7, 1), (8, "BB", 7, 1), (9, "AA", 0, 1), (10, "BB", 0, 1),
]
EXPECTED_UNION_FORM = [
    ("AAA", "Alpha, Intl", 2), ("BBB", "Bravo", 2), ("ARR", "Inbound", 1), ("DEP", "Outbound", 1),
]
EXPECTED_JOIN_FORM = [("AAA", "Alpha, Intl", 2), ("BBB", "Bravo", 2), ("UNK", None, 2)]

EDGE_COLUMNS = ("Month", "DepTime", "ArrTime", "UniqueCarrier", "ArrDelay", "Origin", "Dest")


def edge_flights(spark: SparkSession, rows=EDGE_FLIGHTS) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EDGE_COLUMNS))


def edge_airports(spark: SparkSession, rows=EDGE_AIRPORTS) -> DataFrame:
    return spark.createDataFrame(rows, "iata string, airport string")


def flight_line(month: str, carrier: str, delay: str, origin="AAA", dest="BBB", dep="1000", arr="1100") -> str:
    """A delivered text line with the given fields and made-up others."""
    values = dict(zip(FLIGHT_COLUMNS, ["0"] * len(FLIGHT_COLUMNS)))
    values.update(Year="2007", Month=month, UniqueCarrier=carrier, ArrDelay=delay,
                  Origin=origin, Dest=dest, DepTime=dep, ArrTime=arr)
    return ",".join(values[c] for c in FLIGHT_COLUMNS)


HEADER = ",".join(FLIGHT_COLUMNS)
