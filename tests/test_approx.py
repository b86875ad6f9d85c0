"""The approximate night report: bounded sketch, counts within the stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightdeck.operators import movements as M
from flightdeck.plans import night_airports
from flightdeck.plans.night_airports import approx_top_airports
from tests.fixtures import edge_airports, edge_flights


def check_within_bounds(approx_rows, exact_counts: dict, listed: set, total: int, k: int = 10):
    eps = 0.001 * total
    for row in approx_rows:
        assert row.code in listed
        assert abs(row.movements - exact_counts[row.code]) <= eps
    candidates = sorted((c for c in exact_counts if c in listed), key=lambda c: -exact_counts[c])
    if len(candidates) >= k:
        tenth = exact_counts[candidates[k - 1]]
        must = {c for c in candidates if exact_counts[c] > tenth + 2 * eps}
        assert must <= {r.code for r in approx_rows}
    assert len(approx_rows) == min(k, len(candidates))


def test_approx_report_on_tables(spark, data_root):
    for which in ("sf0.01", "odd"):
        tables = f"{data_root}/{which}"
        got = night_airports.approx_night_airports_top10(spark, tables).collect()
        exact = {r.code: r.movements for r in night_airports.count_movements(spark, tables).collect()}
        listed = {r.iata for r in spark.read.parquet(f"{tables}/airport_records.parquet").collect()}
        check_within_bounds(got, exact, listed, sum(exact.values()))


def test_approx_report_with_more_codes_than_the_sketch_holds(spark):
    # made-up flights over 3,000 codes (more than a sketch of 200 items holds); a few heavy ones
    n_codes, sketch_items = 3000, 200
    base = spark.range(0, 60_000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("H"), (F.floor(F.col("id") / 3) % 12).cast("string")))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % n_codes).cast("string"))).alias("Origin"),
    )
    flights = base.select(
        F.lit("7").alias("Month"), F.lit("2200").alias("DepTime"), F.lit("NA").alias("ArrTime"),
        "Origin", F.lit("none").alias("Dest"),
    )
    codes = [f"H{i}" for i in range(12)] + [f"C{i}" for i in range(0, n_codes, 2)]
    airports = edge_airports(spark, [(c, f"name {c}") for c in codes])
    got = approx_top_airports(flights, airports, 10, sketch_items).collect()
    exact = {r.code: r.movements for r in M.count_night_movements(flights).collect()}
    total = sum(exact.values())
    eps = 3.5 * total / sketch_items
    for row in got:
        assert abs(row.movements - exact[row.code]) <= eps
    # twelve heavy codes of about 1,667 movements each against about 13 for the others
    assert len(got) == 10 and all(r.code.startswith("H") for r in got)


def test_approx_report_on_edge_rows(spark):
    got = approx_top_airports(edge_flights(spark), edge_airports(spark)).collect()
    assert sorted((r.code, r.movements) for r in got) == [("AAA", 2), ("ARR", 1), ("BBB", 2), ("DEP", 1)]
