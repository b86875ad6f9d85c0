"""The night-airport reports and their steps, on hand-made rows and on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import movements as M
from flightdeck.plans import flight_filters, night_airports
from flightdeck.plans.night_airports import both_reports, join_report, report_differences, union_report
from tests.conftest import canonical, duck
from tests.fixtures import (
    EXPECTED_JOIN_FORM,
    EXPECTED_UNION_FORM,
    edge_airports,
    edge_flights,
)


def test_union_form_on_edge_rows(spark):
    got = union_report(edge_flights(spark), edge_airports(spark)).collect()
    assert canonical(got) == canonical(EXPECTED_UNION_FORM)


def test_join_form_on_edge_rows(spark):
    got = join_report(edge_flights(spark), edge_airports(spark)).collect()
    assert canonical(got) == canonical(EXPECTED_JOIN_FORM)


def test_both_reports_and_differences_on_edge_rows(spark):
    reports = both_reports(edge_flights(spark), edge_airports(spark))
    expected = [("union", *r) for r in EXPECTED_UNION_FORM] + [("join", *r) for r in EXPECTED_JOIN_FORM]
    assert canonical(reports.collect()) == canonical(expected)
    diffs = report_differences(reports).collect()
    assert canonical(diffs) == canonical(
        [("AAA", 2, 2), ("BBB", 2, 2), ("ARR", 1, None), ("DEP", 1, None), ("UNK", None, 2)]
    )


def test_codes_listed_twice_and_unlisted(spark):
    # made-up airport list: AAA listed twice, BBB with a null name
    airports = edge_airports(spark, [("AAA", "Alpha"), ("AAA", "Alpha Two"), ("BBB", None)])
    union = canonical(union_report(edge_flights(spark), airports).collect())
    assert union == canonical([("AAA", "Alpha", 2), ("AAA", "Alpha Two", 2), ("BBB", None, 2)])
    join = canonical(join_report(edge_flights(spark), airports).collect())
    assert join == canonical(
        [("AAA", "Alpha", 2), ("AAA", "Alpha Two", 2), ("BBB", None, 2), ("UNK", None, 2)]
    )


def test_join_form_keeps_ten_codes_and_their_names(spark):
    # made-up flights: 12 airports each with one night departure and arrival, counts 12..1
    rows = []
    for i in range(12):
        code = f"C{i:02d}"
        rows += [("7", "2200", "2300", "AA", "0", code, code)] * (12 - i)
    flights = edge_flights(spark, rows)
    airports = edge_airports(spark, [("C00", "Zero"), ("C00", "Zero bis"), ("C05", "Five")])
    got = join_report(flights, airports).collect()
    assert len(got) == 11 and {r.code for r in got} == {f"C{i:02d}" for i in range(10)}
    union = union_report(flights, airports).collect()
    assert canonical(union) == canonical([("C00", "Zero", 24), ("C00", "Zero bis", 24), ("C05", "Five", 14)])


def test_union_of_halves_equals_window_and_single_scan_equals_join(spark, tables):
    flights = night_airports.read_movement_flights(spark, tables)
    summer = M.month_range(flights)
    dep = M.strict_time("DepTime")
    late, early = summer.where(dep >= 2100), summer.where(dep <= 600)
    window = summer.where((dep >= 2100) | (dep <= 600))
    assert canonical(late.unionByName(early).collect()) == canonical(window.collect())
    fused = M.departures_and_arrivals(flights)
    joined = M.join_departures_arrivals(M.count_night_departures(flights), M.count_night_arrivals(flights))
    assert canonical(fused.collect()) == canonical(joined.collect())


def test_forms_agree_on_clean_input(spark):
    # made-up clean flights: every airport listed once with both kinds of movement
    rows = [("7", "2200", "2300", "AA", "0", a, b) for a, b in [("X", "Y"), ("Y", "X"), ("X", "Z"), ("Z", "X")]]
    airports = edge_airports(spark, [("X", "Ex"), ("Y", "Why"), ("Z", "Zed")])
    flights = edge_flights(spark, rows)
    assert canonical(union_report(flights, airports).collect()) == canonical(join_report(flights, airports).collect())


QUERIES = {
    "typed": (flight_filters.typed_flights, flight_filters.TYPED_FLIGHTS_SQL),
    "months": (flight_filters.filter_month_range, flight_filters.SUMMER_RECORDS_SQL),
    "bound": (flight_filters.filter_time_bound, flight_filters.LATE_DEPARTURE_RECORDS_SQL),
    "window": (flight_filters.filter_night_window, flight_filters.NIGHT_DEPARTURE_RECORDS_SQL),
    "movements": (flight_filters.project_movements, flight_filters.MOVEMENTS_SQL),
    "halves": (flight_filters.union_night_halves, flight_filters.NIGHT_HALVES_RECORDS_SQL),
    "union_moves": (flight_filters.union_movements, flight_filters.SUMMER_NIGHT_MOVEMENTS_SQL),
    "count": (night_airports.count_movements, night_airports.NIGHT_MOVEMENTS_PER_CODE_SQL),
    "departures": (night_airports.count_night_departures, night_airports.NIGHT_DEPARTURES_PER_ORIGIN_SQL),
    "arrivals": (night_airports.count_night_arrivals, night_airports.NIGHT_ARRIVALS_PER_DEST_SQL),
    "pairs": (night_airports.join_departures_arrivals, night_airports.DEPARTURES_WITH_ARRIVALS_SQL),
    "inner": (night_airports.join_airports_inner, night_airports.NAMED_MOVEMENTS_LISTED_SQL),
    "left": (night_airports.join_airports_left, night_airports.NAMED_MOVEMENTS_ALL_SQL),
    "union": (night_airports.night_airports_union, night_airports.UNION_FORM_TOP10_SQL),
    "join": (night_airports.night_airports_join, night_airports.JOIN_FORM_TOP10_SQL),
    "both": (night_airports.night_airports_both_reports, night_airports.BOTH_NIGHT_REPORTS_SQL),
    "diff": (night_airports.night_report_differences, night_airports.NIGHT_REPORT_DIFFERENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, which):
    tables_dir = f"{data_root}/{which}"
    query, sql = QUERIES[name]
    got = query(spark, tables_dir)
    assert canonical(got.collect()) == canonical(duck(tables_dir).execute(sql).fetchall())


def test_project_movements_gives_two_rows_per_flight(spark, tables):
    flights = spark.read.parquet(f"{tables}/flight_records.parquet")
    moves = flight_filters.project_movements(spark, tables)
    assert moves.count() == 2 * flights.count()
    assert moves.groupBy("kind").count().where(F.col("count") == flights.count()).count() == 2


def test_night_reports_do_not_depend_on_partitioning(spark, tables):
    flights = night_airports.read_movement_flights(spark, tables)
    airports = night_airports.read_airports(spark, tables)
    a = both_reports(flights, airports)
    b = both_reports(flights.repartition(11), airports.repartition(3))
    assert canonical(a.collect()) == canonical(b.collect())


def test_a_missing_name_sorts_after_the_names_of_its_code(spark):
    # made-up list: AAA listed with a null name and a real name; only 1 row fits
    airports = edge_airports(spark, [("AAA", None), ("AAA", "Alpha")])
    got = union_report(edge_flights(spark), airports, k=1).collect()
    assert got == [("AAA", "Alpha", 2)]
