"""Connections, aircraft, versions, summaries and loads: against SQL on the tables, and small made-up cases worked out directly."""

from __future__ import annotations

import bisect
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import rotations
from flightdeck.plans import aircraft, carrier_history, connections, delay_summaries, flight_table, flight_versions, late_deliveries
from flightdeck.sources.delivered import FLIGHT_COLUMNS
from tests.conftest import canonical, duck
from tests.fixtures import HEADER, flight_line

JOBS = [
    (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (aircraft.aircraft_rotations, aircraft.AIRCRAFT_ROTATIONS_SQL),
    (aircraft.aircraft_on_ground_peaks, aircraft.GROUND_PEAKS_SQL),
    (delay_summaries.delay_totals_all_levels, delay_summaries.DELAY_TOTALS_ALL_LEVELS_SQL),
    (flight_versions.current_flights, flight_versions.CURRENT_FLIGHTS_SQL),
    (flight_versions.schedule_periods, flight_versions.SCHEDULE_PERIODS_SQL),
    (flight_table.incremental_flight_load, flight_table.DELIVERY_LOADS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_jobs_match_sql(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert canonical(job(spark, folder).collect()) == canonical(duck(folder).execute(sql).fetchall())


def test_connections_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        leaves = rng.randrange(3000)
        rows.append((rng.choice("AB"), rng.choice("BC"), leaves, leaves + rng.randrange(-60, 200), rng.choice([0, 0, 30, 200]),
                     rng.choice([0, 0, 40]), rng.random() < 0.1, rng.random() < 0.1))
    want = defaultdict(lambda: [0, 0])
    for a in rows:
        for b in rows:
            if a[1] == b[0] and 45 <= b[2] - a[3] <= 180:
                want[a[0], a[1], b[1]][0] += 1
                want[a[0], a[1], b[1]][1] += a[6] or b[6] or a[7] or b[2] - a[3] - a[4] + b[5] < 45
    flights = spark.createDataFrame(rows, "origin string, dest string, leaves bigint, arrives bigint, arr_delay bigint, dep_delay bigint, cancelled boolean, diverted boolean")
    assert {tuple(row) for row in connections.count_connections(flights).collect()} == {(*key, *counts) for key, counts in want.items()}


def test_a_crowded_hour_is_counted_without_its_ten_billion_pairs(spark, monkeypatch):
    monkeypatch.setattr(connections, "ARRIVALS", 30_000)
    n = 100_000
    rows = spark.range(n).selectExpr("id % 60 as minute", "id * 7919 % 5003 as arr_delay", "id * 104729 % 4999 as dep_delay", "id % 50 = 0 as cancelled")
    into = rows.selectExpr("'A' as origin", "'B' as dest", "-1000 as leaves", "minute as arrives", "arr_delay", "dep_delay", "cancelled", "false as diverted")
    out = rows.selectExpr("'B' as origin", "'C' as dest", "minute + 120 as leaves", "minute + 9000 as arrives", "arr_delay", "dep_delay", "cancelled", "false as diverted")
    went = [i for i in range(n) if i % 50]
    landed = sorted(i % 60 + i * 7919 % 5003 for i in went)
    kept = sum(bisect.bisect_right(landed, i % 60 + 120 + i * 104729 % 4999 - 45) for i in went)
    assert [tuple(row) for row in connections.count_connections(into.union(out)).collect()] == [("A", "B", "C", n * n, n * n - kept)]


@pytest.mark.parametrize("crowded", [0, 2, 100])
def test_next_flight_lies_in_any_later_period(spark, monkeypatch, crowded):
    monkeypatch.setattr(rotations, "CROWDED", crowded)
    monkeypatch.setattr(rotations, "PERIOD", 100)
    times = {"N1": [5, 99, 100, 350, 351, 900], "N2": [40], "N3": [0, 1000]}
    flights = spark.createDataFrame([(tail, at, at + 10) for tail, all_ in times.items() for at in all_], "tail_num string, took_off bigint, landed bigint")
    found = {(row.tail_num, row.took_off): row.next and row.next.took_off for row in rotations.with_next_flight(flights, "took_off").collect()}
    assert found == {(tail, at): later for tail, all_ in times.items() for at, later in zip(all_, [*all_[1:], None])}


def test_peaks_keep_only_the_columns_in_use(spark, tables, monkeypatch):
    kept = []
    monkeypatch.setattr(rotations, "written", lambda rows, purpose: kept.append(rows.columns) or rows)
    aircraft.aircraft_on_ground_peaks(spark, tables)
    assert kept == [["tail_num", "took_off", "landed", "dest"]]


def test_flights_that_differ_in_any_field_are_not_one(spark):
    columns = (*FLIGHT_COLUMNS, "source_file")
    first = dict.fromkeys(columns, "1") | {"Year": "2007", "TailNum": "N1"}
    rows = [first, first, first | {"source_file": "2"}, first | {"Distance": "2"}, first | {"Distance": None}, first | {"TailNum": None}]
    flights = spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], ", ".join(f"{c} string" for c in columns))
    assert rotations.flown(flights).count() == 3


@pytest.mark.parametrize("crowded", [0, 100])
def test_flights_of_one_aircraft_at_once_are_no_next_flight(spark, monkeypatch, crowded):
    monkeypatch.setattr(rotations, "CROWDED", crowded)
    monkeypatch.setattr(rotations, "PERIOD", 100)
    rows = [("N1", 5, "A"), ("N1", 99, "B"), ("N1", 99, "C"), ("N1", 99, None), ("N1", 120, None), ("N1", 300, "D"), ("N1", 300, "D"), ("N2", 99, "E")]
    flights = spark.createDataFrame(rows, "tail_num string, took_off bigint, origin string")
    found = rotations.with_next_flight(flights, "took_off", "origin").collect()
    assert {(row.tail_num, row.took_off): row.next and tuple(row.next) for row in found} == {("N1", 5): (120, None), ("N1", 120): None, ("N2", 99): None}
    assert len(found) == 3


def test_flights_of_an_aircraft_move_once_to_be_put_in_order(spark, tables, capsys):
    aircraft.aircraft_rotations(spark, tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("- Sort [") == 1


def test_peaks_match_a_minute_by_minute_count(spark):
    rng = random.Random(2)
    stays = [(rng.choice("AB"), begins, begins + rng.choice([0, 1, 50, 700, 1440, 6000])) for begins in rng.sample(range(20_000), 60)]
    stays += [("C", 1440, 2880), ("C", 2880, 2881), ("C", 5, 5)]
    standing = Counter((airport, minute) for airport, begins, ends in stays for minute in range(begins, ends))
    want = defaultdict(int)
    for (airport, minute), count in standing.items():
        want[airport, minute // 1440] = max(want[airport, minute // 1440], count)
    found = aircraft.most_at_once(spark.createDataFrame(stays, "airport string, begins bigint, ends bigint")).selectExpr("airport", "unix_date(day)", "aircraft")
    assert {tuple(row) for row in found.collect()} == {(*key, count) for key, count in want.items()}


def test_percentiles_stay_within_their_bound_however_files_are_merged(spark, tables, tmp_path):
    path = str(tmp_path / "sketches")
    found = delay_summaries.delay_percentiles_from_files(spark, tables, path).collect()
    ranks = {row[:3]: row[3:] for row in duck(tables).execute(delay_summaries.DELAY_RANKS_SQL).fetchall()}
    assert len(found) == len({key[:2] for key in ranks})
    halves = delay_summaries.merged_percentiles(spark.read.parquet(path).repartition(7, "arrived")).collect()
    for row in [*found, *halves]:
        for share, value in ((0.5, row.median_delay), (0.95, row.p95_delay)):
            below, up_to, arrived = ranks[row.month, row.carrier, value]
            assert arrived == row.arrived and below <= (share + 0.01) * arrived and up_to >= (share - 0.01) * arrived


def test_fleet_sizes_stay_within_5_per_cent(spark, tables, tmp_path):
    path = str(tmp_path / "fleets")
    sizes = {tuple(row)[:3]: row.aircraft for row in aircraft.fleet_size_by_period(spark, tables, path).collect()}
    exact = {row[:3]: row[3] for row in duck(tables).execute(aircraft.EXACT_FLEET_SIZES_SQL).fetchall()}
    assert sizes.keys() == exact.keys()
    assert all(abs(sizes[key] - count) <= max(1, 0.05 * count) for key, count in exact.items())
    summaries = spark.read.parquet(path)  # the same months loaded twice change nothing
    assert {tuple(row) for row in aircraft.fleet_sizes(summaries.union(summaries)).collect()} == {(*key, size) for key, size in sizes.items()}


def test_an_old_version_delivered_again_replaces_nothing(spark):
    blank = dict.fromkeys(FLIGHT_COLUMNS, "1")
    rows = [
        {**blank, "ArrDelay": "5", "source_file": "ontime_200701_a.csv"},
        {**blank, "ArrDelay": "9", "TailNum": None, "source_file": "ontime_200702_a.csv"},
        {**blank, "ArrDelay": "5", "source_file": "ontime_200703_a.csv"},
    ]
    flights = spark.createDataFrame([tuple(row[c] for c in (*FLIGHT_COLUMNS, "source_file")) for row in rows], ", ".join(f"{c} string" for c in (*FLIGHT_COLUMNS, "source_file")))
    newest = flight_versions.newest_versions(flights).collect()
    assert [(row.ArrDelay, row.TailNum, row.versions, row.changed) for row in newest] == [("9", None, 2, ["TailNum", "ArrDelay"])]


def test_crowded_flights_have_the_same_newest_versions(spark, tables, monkeypatch):
    flights = spark.read.parquet(f"{tables}/flight_records.parquet").where("UniqueCarrier is not null and FlightNum is not null").limit(3000)
    flights = flights.union(flights.limit(50).withColumn("ArrDelay", F.lit("1"))).localCheckpoint()
    usual = canonical(flight_versions.newest_versions(flights).collect())
    monkeypatch.setattr(flight_versions, "GROUPS", 7)
    monkeypatch.setattr(flight_versions, "CROWDED", 430)
    assert canonical(flight_versions.newest_versions(flights).collect()) == usual


@pytest.mark.parametrize("crowded", [0, 1000])
def test_versions_with_nulls_repeats_and_other_spellings(spark, monkeypatch, crowded):
    monkeypatch.setattr(flight_versions, "CROWDED", crowded)
    rng = random.Random(3)
    choices = {"Month": ["1", "01", "2"], "FlightNum": ["7", ""], "Origin": ["A", None], "TailNum": [None, "", "N1"], "ArrDelay": [None, "5", "-5"]}
    rows = [{c: rng.choice(choices.get(c, ["1"])) for c in FLIGHT_COLUMNS} | {"source_file": rng.choice([None, "a", "b", "c"])} for _ in range(150)]
    flights = defaultdict(dict)
    for row in rows:
        record, file = tuple(row[c] for c in FLIGHT_COLUMNS), row["source_file"]
        versions = flights[int(row["Month"]), row["FlightNum"], row["Origin"]]
        versions[record] = min(filter(None, (versions.get(record), file)), default=None)
    lowest = lambda values: tuple((v is not None, v or "") for v in values)
    want = [
        (*max(versions, key=lambda record: lowest((versions[record], *record))), len(versions),
         [c for c, values in zip(FLIGHT_COLUMNS, zip(*versions)) if len(set(values)) > 1])
        for versions in flights.values()
    ]
    columns = (*FLIGHT_COLUMNS, "source_file")
    found = flight_versions.newest_versions(spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], ", ".join(f"{c} string" for c in columns)))
    assert canonical(found.collect()) == canonical(want)


def test_records_of_a_flight_move_once_and_are_sorted_once(spark, tables, capsys):
    flight_versions.current_flights(spark, tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("- Sort [") == 1 and "Aggregate" not in plan


def test_periods_are_read_without_another_aggregate(spark, tables, capsys):
    flight_versions.schedule_periods(spark, tables).explain()
    after_window = capsys.readouterr().out.split("Window")[0]
    assert "Aggregate" not in after_window


@pytest.mark.parametrize("job", [late_deliveries.dedup_delay_totals, carrier_history.carrier_delay_revisions])
def test_repeats_are_found_without_moving_whole_records(spark, tables, capsys, job):
    job(spark, tables).explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys" in line]
    assert keys and not any("TailNum" in line for line in keys)


def part_files(folder) -> dict[str, set[str]]:
    """The data files of every stored month."""
    return {str(month.relative_to(folder)): {file.name for file in month.glob("*.parquet")} for month in folder.glob("Year=*/Month=*")}


def test_deliveries_added_one_by_one_equal_one_load(spark, tmp_path):
    def lines(*deliveries):
        rows = [(f"landing/{name}/a.csv", offset, line) for name, body in deliveries for offset, line in enumerate([HEADER, *body])]
        return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")

    january, february = flight_line("1", "AA", "5"), flight_line("2", "AA", "5")
    first = ("2007-01", [january, january, "too,short", ""])
    second = ("2007-02", [february, january + "\r", flight_line("2", "BB", "7")])
    step = str(tmp_path / "steps")
    reports = [tuple(r) for r in flight_table.add_deliveries(lines(first), step).collect()]
    files = part_files(tmp_path / "steps" / "flights")
    reports += [tuple(r) for r in flight_table.add_deliveries(lines(first, second), step).collect()]
    assert sorted(reports) == [("2007-01", 2007, 1, 1, 1), ("2007-02", 2007, 1, 0, 1), ("2007-02", 2007, 2, 2, 2)]
    after = part_files(tmp_path / "steps" / "flights")
    assert all(after[month] == names for month, names in files.items())  # January gained no flight
    assert flight_table.add_deliveries(lines(first, second), step).collect() == [] and part_files(tmp_path / "steps" / "flights") == after
    whole = str(tmp_path / "whole")
    assert sorted(tuple(r) for r in flight_table.add_deliveries(lines(first, second), whole).collect()) == sorted(reports)
    assert canonical(flight_table.stored_flights(spark, whole).collect()) == canonical(flight_table.stored_flights(spark, step).collect())
    assert [tuple(r) for r in spark.read.parquet(f"{step}/unusable").collect()] == [("landing/2007-01/a.csv", "too,short")]
