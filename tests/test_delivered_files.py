"""Delivered files: lines tables, text and CSV files, and the end-to-end file reports.

Files written here hold made-up flights built by ``tests.fixtures.flight_line``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from flightdeck.operators.delays import subtotals_from_records
from flightdeck.plans import delivered_files, delivered_lines
from flightdeck.sources import delivered as S
from tests.conftest import canonical, duck
from tests.fixtures import HEADER, flight_line

# Made-up monthly totals: three carriers a month, in rank order.
TOP3 = {month: [("AA", 900 + month), ("BB", 500 + month), ("CC", 100 + month)] for month in range(1, 13)}


def write_files(root, files: dict[str, list[str]], line_end="\n"):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("".join(line + line_end for line in lines))
    return str(root)


def report_files(root) -> str:
    """Delivered files whose monthly top 3 are ``TOP3`` (made-up flights)."""
    first, second = [HEADER], [HEADER]
    for month, top in TOP3.items():
        target = first if month % 2 else second
        for carrier, total in top:
            target.append(flight_line(str(month), carrier, str(total)))
            target.append(flight_line(str(month), carrier, "-25"))   # early: adds 0
            target.append(flight_line(str(month), carrier, "NA"))    # missing: adds 0
        target.append(flight_line(str(month).zfill(2), "ZZ", "3"))  # a small fourth carrier
    second.append("")                                                  # a blank line
    write_files(os.path.join(root, "2007-01"), {"a.csv": first}, "\r\n")
    write_files(os.path.join(root, "2007-02"), {"b.csv": second, "header_only.csv": [HEADER]})
    return str(root)


def written_lines(path) -> list[list[str]]:
    """The lines of each file of an output folder, in file order."""
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return [open(os.path.join(path, part), encoding="utf-8").read().splitlines() for part in parts]


@pytest.mark.parametrize("shards", [1, 2, 4, 8])
def test_delay_report_layout(spark, tmp_path, shards):
    out = str(tmp_path / "report")
    rows = delivered_files.carrier_delay_report_files(spark, report_files(tmp_path / "landing"), out, shards=shards).collect()
    assert len(rows) == 36 and all(r.shard == r.month % shards for r in rows)
    assert written_lines(out) == [
        [f"{month}\t{carrier} - {total} min." for month in TOP3 if month % shards == shard for carrier, total in TOP3[month]]
        for shard in range(shards)
    ]


def test_file_reports_read_new_files_on_every_run(spark, tables, tmp_path):
    """A second run over the same folder finds the flights of a file that came in between."""
    landing = str(tmp_path / "landing")

    def flight(code: str) -> str:
        fields = flight_line("7", "AA", "10").split(",")
        fields[4], fields[6], fields[16], fields[17] = "2200", "2330", code, code
        return ",".join(fields)

    code = spark.read.parquet(f"{tables}/airport_records.parquet").where("airport is not null").orderBy("iata").first().iata
    for run in (1, 2):
        write_files(landing, {f"{run}.csv": [HEADER, flight(code)]})
        delays = delivered_files.carrier_delay_report_files(spark, landing, str(tmp_path / f"delays{run}")).collect()
        assert [r.line for r in delays] == [f"7\tAA - {10 * run} min."]
        assert written_lines(tmp_path / f"delays{run}") == [[f"7\tAA - {10 * run} min."]]
        ranked = delivered_files.night_airports_ranked_file(spark, landing, tables, str(tmp_path / "ranked")).orderBy("rank").collect()
        assert {r.movements for r in ranked} == {2 * run}
        assert written_lines(tmp_path / "ranked") == [[r.text for r in ranked]]
        saved = delivered_files.night_airports_csv_export(spark, landing, tables, str(tmp_path / "csv")).collect()
        assert {r.movements for r in saved} == {2 * run}
        lines = [line for part in written_lines(tmp_path / "csv") for line in part]
        assert lines[0] == "code,airport,movements" and lines[1].endswith(f",{2 * run}")


def test_delay_extract_from_files(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {"a.csv": [HEADER, flight_line("03", "XY", "-4"), flight_line("3", "XY", "9"), ""]}, "\r\n")
    got = delivered_files.delay_extract_files(spark, landing, str(tmp_path / "out"))
    assert sorted(r.line for r in got.collect()) == ["3\tXY,0", "3\tXY,9"]
    with pytest.raises(PySparkException):
        delivered_files.delay_extract_files(spark, landing, str(tmp_path / "out"))


def test_missing_month_and_subtotal_without_comma_fail(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {"a.csv": [HEADER, "no comma here"]})
    with pytest.raises(PySparkException, match="not an integer"):
        delivered_files.delay_extract_files(spark, landing, str(tmp_path / "out"))
    with pytest.raises(PySparkException, match="not a whole number"):
        subtotals_from_records(spark.createDataFrame([(1, "120")], "month int, carrier_total string")).collect()


def test_quotes_are_part_of_flight_values(spark, tmp_path):
    line = flight_line("7", '"N1', "5")  # a made-up carrier code with a stray quote
    landing = write_files(tmp_path, {"a.csv": [HEADER, line]})
    row = S.read_flights_csv(spark, landing).first()
    assert (row.UniqueCarrier, row.LateAircraftDelay) == ('"N1', "0")


def test_delay_report_refuses_existing_output(spark, tmp_path):
    landing = report_files(tmp_path / "landing")
    out = tmp_path / "report"
    out.mkdir()
    (out / "keep.txt").write_text("earlier output")
    with pytest.raises(PySparkException):
        delivered_files.carrier_delay_report_files(spark, landing, str(out), shards=2)
    assert os.listdir(out) == ["keep.txt"]


def test_delay_report_fails_on_a_month_that_is_not_a_number(spark, tmp_path):
    landing = write_files(tmp_path, {"x.csv": [HEADER, flight_line("June", "AA", "5")]})
    with pytest.raises(PySparkException, match="not an integer"):
        delivered_files.carrier_delay_report_files(spark, landing, str(tmp_path / "out")).collect()


def test_first_line_is_dropped_even_when_not_a_header(spark, tmp_path):
    landing = write_files(tmp_path, {
        "a.csv": [flight_line("1", "AA", "100"), flight_line("1", "AA", "5")],
        "b.csv": [HEADER, flight_line("1", "BB", "7"), "2007,1,1,1,0,0,0,0,CC,1,T"],  # a short line
    })
    lines = S.read_delivered_lines(spark, landing)
    assert lines.count() == 3
    rows = delivered_files.carrier_delay_report_files(spark, landing, str(tmp_path / "out")).collect()
    assert sorted((r.month, r.pos, r.line) for r in rows) == [
        (1, 1, "1\tBB - 7 min."), (1, 2, "1\tAA - 5 min."), (1, 3, "1\tCC - 0 min."),
    ]


def test_flights_csv_reader_nulls_empty_and_missing_fields(spark, tmp_path):
    short = "2007,7,1,1,2200"
    landing = write_files(tmp_path, {"m/a.csv": [HEADER, flight_line("7", "", "5"), short, ""]}, "\r\n")
    rows = S.read_flights_csv(spark, landing).orderBy("DepTime").collect()
    assert len(rows) == 2
    assert rows[0].UniqueCarrier is None and rows[0].LateAircraftDelay == "0"
    assert rows[1].DepTime == "2200" and rows[1].ArrTime is None and rows[1].file_name.endswith("m/a.csv")


def test_lines_table_views(spark, tables):
    con = duck(tables)
    for query, sql in [
        (delivered_lines.scan_delimited_text, delivered_lines.SPLIT_LINES_SQL),
        (delivered_lines.skip_file_headers, delivered_lines.LINES_AFTER_FIRST_SQL),
        (delivered_lines.scan_flights_csv, delivered_lines.FLIGHT_COLUMNS_FROM_LINES_SQL),
        (delivered_lines.scan_airports_csv, delivered_lines.AIRPORT_NAMES_SQL),
    ]:
        assert canonical(query(spark, tables).collect()) == canonical(con.execute(sql).fetchall())


def test_delay_extract_writes_one_line_per_data_line(spark, tables, tmp_path):
    out = str(tmp_path / "extract")
    extract = delivered_lines.flight_delay_extract(spark, tables, out)
    expected = duck(tables).execute(delivered_lines.LINE_DELAYS_SQL).fetchall()
    assert canonical(extract.collect()) == canonical(expected)
    written = [r.value for r in spark.read.text(out).collect()]
    assert sorted(written) == sorted(f"{m}\t{c},{d}" for _, _, m, c, d in expected)


def test_files_match_lines_table(spark, tables, tmp_path):
    """Reading the delivered files gives the same flights as the lines table."""
    lines = spark.read.parquet(f"{tables}/flight_lines.parquet").collect()
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.byte_offset, r.line))
    files = {name: [line for _, line in sorted(rows)] for name, rows in by_file.items()}
    landing = write_files(tmp_path, files)
    from_files = S.read_flights_csv(spark, landing).drop("file_name")
    from_table = delivered_lines.scan_flights_csv(spark, tables).drop("file_name")
    assert canonical(from_files.collect()) == canonical(from_table.collect())


def test_a_blank_first_line_costs_no_data(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(["", flight_line("5", "AA", "4"), "", flight_line("6", "BB", "1")]) + "\r\n", newline="")
    (tmp_path / "in" / "b.csv").write_text(f"{HEADER}\n")
    (tmp_path / "in" / "c.csv").write_text("")
    rows = S.read_delivered_lines(spark, str(tmp_path / "in")).collect()
    assert sorted((row.file_name.rpartition("/")[2], row.fields[1], len(row.fields)) for row in rows) == [("a.csv", "5", 29), ("a.csv", "6", 29)]


def test_a_line_of_spaces_fails_the_job(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\n   \n")
    with pytest.raises(Exception, match="month field is not an integer"):
        delivered_files.delay_extract_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
