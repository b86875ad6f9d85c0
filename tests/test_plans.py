"""Plan shape: one scan of the flights, pruned columns, partial aggregation, no Python."""

from __future__ import annotations

import pytest

from flightdeck.plans import carrier_delays, flight_filters, late_deliveries, night_airports
from tests.conftest import canonical, duck


def executed_plan(df) -> str:
    """The plan Spark ran: adaptive execution's final plan, without the initial one."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


REPORTS = {
    "top3": (carrier_delays.top_delayed_carriers, ["Month", "UniqueCarrier", "ArrDelay"]),
    "union": (night_airports.night_airports_union, ["Month", "DepTime", "ArrTime", "Origin", "Dest"]),
    "join": (night_airports.night_airports_join, ["Month", "DepTime", "ArrTime", "Origin", "Dest"]),
    "both": (night_airports.night_airports_both_reports, ["Month", "DepTime", "ArrTime", "Origin", "Dest"]),
    "diff": (night_airports.night_report_differences, ["Month", "DepTime", "ArrTime", "Origin", "Dest"]),
    "approx": (night_airports.approx_night_airports_top10, ["Month", "DepTime", "ArrTime", "Origin", "Dest"]),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_one_pruned_scan_and_no_python(spark, tables, name):
    query, columns = REPORTS[name]
    plan = executed_plan(query(spark, tables))
    scans = [line for line in plan.splitlines() if "flight_records.parquet" in line]
    assert len(scans) == 1, plan
    read_schema = scans[0].split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(c.split(":")[0] for c in read_schema.split(",")) == sorted(columns)
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top3", "union", "join", "both"])
def test_aggregates_are_partial_before_the_shuffle(spark, tables, name):
    plan = executed_plan(REPORTS[name][0](spark, tables))
    assert "partial_" in plan


def test_airports_are_broadcast(spark, tables):
    plan = executed_plan(night_airports.night_airports_union(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top3_is_limited_inside_each_task(spark, tables):
    plan = executed_plan(carrier_delays.top_delayed_carriers(spark, tables))
    assert "WindowGroupLimit" in plan


def test_late_deliveries_match_sql(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        con = duck(folder)
        for query, sql in [
            (late_deliveries.dedup_delay_totals, late_deliveries.DEDUP_DELAY_TOTALS_SQL),
            (late_deliveries.carrier_delay_by_year_month, late_deliveries.CARRIER_DELAY_BY_YEAR_MONTH_SQL),
            (late_deliveries.late_delivery_report, late_deliveries.LATE_DELIVERIES_SQL),
        ]:
            assert canonical(query(spark, folder).collect()) == canonical(con.execute(sql).fetchall())


def test_night_halves_read_the_flights_once(spark, tables):
    plan = flight_filters.union_night_halves(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
