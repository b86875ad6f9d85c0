"""Streaming jobs: running results, late rows, and restarts from the checkpoint.

Every landed line and record is made up for the test.
"""

from __future__ import annotations

import os
import time

from flightdeck.operators import delays as D
from flightdeck.streaming import jobs
from flightdeck.streaming.sources import (
    FLIGHT_RECORDS_SCHEMA,
    stream_delivered_text,
    stream_flight_records,
    stream_line_batches,
)
from tests.conftest import canonical
from tests.fixtures import HEADER, flight_line


def land_lines(spark, landing, name, lines):
    rows = [(name, offset, line) for offset, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    df.coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination(300)
    assert not query.isActive and query.exception() is None


def test_ranking_survives_restart_and_counts_late_rows(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    land_lines(spark, landing, "f1", [HEADER, flight_line("1", "AA", "10"), flight_line("1", "BB", "5")])
    def start():
        lines = stream_line_batches(spark, landing, files_per_batch=1)
        return jobs.carrier_delay_ranking(D.line_delays(lines), out, ckpt, available_now=True)

    run(start())
    assert canonical(jobs.latest_snapshot(spark, out).collect()) == canonical([(1, "AA", 10, 1), (1, "BB", 5, 2)])
    # a later file brings a late January row and a February row; the job restarts
    land_lines(spark, landing, "f2", [HEADER, flight_line("1", "BB", "20"), flight_line("2", "CC", "1")])
    run(start())
    assert canonical(jobs.latest_snapshot(spark, out).collect()) == canonical(
        [(1, "BB", 25, 1), (1, "AA", 10, 2), (2, "CC", 1, 1)]
    )
    # restarting with nothing new changes nothing
    run(start())
    assert jobs.latest_snapshot(spark, out).count() == 3


def test_delay_extract_writes_each_line_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    land_lines(spark, landing, "f1", [HEADER, flight_line("3", "AA", "-2"), ""])
    run(jobs.delay_extract(stream_line_batches(spark, landing), out, ckpt, available_now=True))
    land_lines(spark, landing, "f2", [HEADER, flight_line("4", "BB", "9"), flight_line("4", "BB", "9")])
    run(jobs.delay_extract(stream_line_batches(spark, landing), out, ckpt, available_now=True))
    run(jobs.delay_extract(stream_line_batches(spark, landing), out, ckpt, available_now=True))
    rows = spark.read.parquet(f"{out}/rows").select("file_name", "byte_offset", "month", "carrier", "delay")
    assert canonical(rows.collect()) == canonical([("f1", 1, 3, "AA", 0), ("f2", 1, 4, "BB", 9), ("f2", 2, 4, "BB", 9)])
    text = sorted(r.value for r in spark.read.text(f"{out}/text").collect())
    assert text == ["3\tAA,0", "4\tBB,9", "4\tBB,9"]


def test_night_counts_from_streamed_records(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    schema = FLIGHT_RECORDS_SCHEMA
    cols = [f.name for f in schema.fields]

    def land(rows):
        full = [{**dict.fromkeys(cols, "0"), **r} for r in rows]
        spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema).coalesce(1) \
            .write.mode("append").parquet(landing)

    land([{"Month": "07", "DepTime": "2200", "ArrTime": "2300", "Origin": "AAA", "Dest": "BBB"}])
    run(jobs.night_movement_counts(stream_flight_records(spark, landing), out, ckpt, available_now=True))
    land([{"Month": "8", "DepTime": "NA", "ArrTime": "600", "Origin": "AAA", "Dest": "AAA"},
          {"Month": "10", "DepTime": "2200", "ArrTime": "2300", "Origin": "AAA", "Dest": "BBB"}])
    run(jobs.night_movement_counts(stream_flight_records(spark, landing), out, ckpt, available_now=True))
    assert canonical(jobs.latest_snapshot(spark, out).collect()) == canonical([("AAA", 2), ("BBB", 1)])


def test_raw_text_stream_drops_first_lines(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    (tmp_path / "landing" / "2007-05").mkdir(parents=True)
    (tmp_path / "landing" / "2007-05" / "a.csv").write_text(
        "\n".join([HEADER, flight_line("5", "AA", "4"), "", flight_line("5", "AA", "x")]) + "\n"
    )
    delays = D.fields_delays(stream_delivered_text(spark, landing))
    run(jobs.carrier_delay_ranking(delays, out, ckpt, available_now=True))
    assert jobs.latest_snapshot(spark, out).collect() == [(5, "AA", 4, 1)]


def test_latest_snapshot_orders_batches_numerically(spark, tmp_path):
    out = str(tmp_path / "out")
    for batch_id in (2, 9, 10, 11):
        spark.createDataFrame([(batch_id,)], "value int").write.parquet(jobs.batch_folder(out, batch_id))
    assert jobs.latest_snapshot(spark, out).collect() == [(11,)]


def test_latest_snapshot_skips_an_unfinished_batch(spark, tmp_path):
    out = str(tmp_path / "out")
    for batch_id in (1, 2):
        spark.createDataFrame([(batch_id,)], "value int").write.parquet(jobs.batch_folder(out, batch_id))
    (tmp_path / "out" / "batch=000000000002" / "_SUCCESS").unlink()
    assert jobs.latest_snapshot(spark, out).collect() == [(1,)]


def test_a_redone_micro_batch_changes_nothing(spark, tmp_path):
    """Without its last commit a stream redoes the last micro-batch on restart."""
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    spark.createDataFrame([("f", 0, HEADER), ("f", 9, flight_line("5", "AA", "4"))], "file_name string, byte_offset bigint, line string").write.parquet(landing)
    for _ in range(2):
        run(jobs.delay_extract(stream_line_batches(spark, landing), out, ckpt, available_now=True))
        assert [(r.month, r.delay) for r in spark.read.parquet(f"{out}/rows").collect()] == [(5, 4)]
        last = max((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
        last.unlink()
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


def test_an_old_file_in_a_later_wave_counts(spark, tmp_path):
    landing, out, ckpt = (tmp_path / p for p in ("landing", "out", "ckpt"))
    landing.mkdir()
    for name, delay, age_days in (("new.csv", "100", 0), ("old.csv", "5", 400)):
        file = landing / name
        file.write_text(f"{HEADER}\n{flight_line('5', 'AA', delay)}\n")
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        run(jobs.carrier_delay_ranking(D.fields_delays(stream_delivered_text(spark, str(landing))), str(out), str(ckpt), available_now=True))
    assert jobs.latest_snapshot(spark, str(out)).collect() == [(5, "AA", 105, 1)]


def test_lines_delivered_again_count_once_even_after_a_restart(spark, tmp_path):
    landing, out, ckpt = (tmp_path / p for p in ("landing", "out", "ckpt"))
    landing.mkdir()
    waves = [
        ("a.csv", [flight_line("1", "AA", "10"), flight_line("1", "AA", "10")]),
        ("a-again.csv", [flight_line("1", "AA", "10"), flight_line("1", "AA", "3"), flight_line("2", "BB", "-4")]),
        ("a-third.csv", [flight_line("1", "AA", "3") + "\r"]),
    ]
    for name, lines in waves:
        (landing / name).write_text("\n".join([HEADER, *lines]) + "\n", newline="")
        run(jobs.distinct_delay_totals(stream_delivered_text(spark, str(landing)), str(out), str(ckpt), available_now=True))
    assert canonical(jobs.current_delay_totals(spark, str(out)).collect()) == [(1, "AA", 13), (2, "BB", 0)]
