"""The flight table, punctuality and ranking revisions, on made-up rows and on the tables."""

from __future__ import annotations

import pytest

from flightdeck.plans import carrier_history, flight_table
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from flightdeck.storage import fresh_path
from tests.conftest import canonical, duck

QUERIES = {
    "punctuality": (carrier_history.carrier_punctuality_report, carrier_history.CARRIER_PUNCTUALITY_SQL),
    "revisions": (carrier_history.carrier_delay_revisions, carrier_history.CARRIER_DELAY_REVISIONS_SQL),
    "flight_table": (flight_table.load_flight_deliveries, flight_table.FLIGHT_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, which):
    query, sql = QUERIES[name]
    tables_dir = f"{data_root}/{which}"
    assert canonical(query(spark, tables_dir).collect()) == canonical(duck(tables_dir).execute(sql).fetchall())


def flight(**values) -> tuple:
    """A made-up flight that arrived ten minutes late."""
    usual = dict.fromkeys(FLIGHT_COLUMNS, "0") | {"Year": "2007", "Month": "6", "UniqueCarrier": "AA", "ArrDelay": "10"}
    return tuple((usual | {"source_file": "ontime_200706_a.csv"} | values).values())


def test_a_late_file_changes_the_final_ranking_only(spark, tmp_path):
    late = {"source_file": "ontime_200708_a.csv"}
    rows = [
        flight(),
        flight(**late),  # the first flight again
        flight(UniqueCarrier="BB", ArrDelay="4"),
        flight(UniqueCarrier="BB", ArrDelay="90", **late),
        flight(UniqueCarrier="CC", ArrDelay="1", **late),
    ]
    schema = ", ".join(f"{name} string" for name in (*FLIGHT_COLUMNS, "source_file"))
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/flight_records.parquet")
    got = carrier_history.carrier_delay_revisions(spark, str(tmp_path)).collect()
    assert canonical(got) == canonical(
        [(2007, 6, "AA", 10, 10, 1, 2), (2007, 6, "BB", 4, 94, 2, 1), (2007, 6, "CC", None, 1, None, 3)]
    )


def test_unusable_lines_are_kept_unchanged_and_repeats_load_once(spark, tmp_path):
    good = ",".join(flight(TailNum="", DepTime="+45")[:-1])
    lines = ["any first line", good, f"{good}\r", "", "\r", "2007,6,1\r", good.replace("2007", "NA", 1), f"{good},30th field"]
    rows = [(name, place, line) for name in ("a.csv", "b.csv") for place, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string").write.parquet(f"{tmp_path}/flight_lines.parquet")
    flights, unusable = fresh_path(spark, "flights"), fresh_path(spark, "unusable")
    loaded = flight_table.load_flight_deliveries(spark, str(tmp_path), flights, unusable).collect()
    assert [(r.Year, r.Month, r.DepTime, r.TailNum, r.ArrDelay) for r in loaded] == [(2007, 6, None, None, 10)]
    kept = spark.read.parquet(unusable).collect()
    assert canonical(kept) == canonical([(name, line) for name in ("a.csv", "b.csv") for line in lines[5:]])
    assert spark.read.parquet(f"{flights}/Year=2007/Month=6").count() == 1
