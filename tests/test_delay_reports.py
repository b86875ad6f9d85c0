"""The carrier delay report and its steps, on hand-made rows and on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import delays as D
from flightdeck.plans import carrier_delays
from tests.conftest import canonical, duck
from tests.fixtures import EXPECTED_TOP3, edge_flights


def test_top3_on_edge_rows(spark):
    report = D.top_carriers(D.total_delays(D.flight_delays(edge_flights(spark))), 3)
    assert canonical(report.collect()) == canonical(EXPECTED_TOP3)


def test_null_and_odd_carriers_are_their_own_groups(spark):
    # made-up rows: a null carrier is the carrier '', case and spaces matter
    rows = [("1", "AA", "5"), ("1", None, "7"), ("1", "aa", "3"), ("1", "AA ", "2"), ("01", "AA", "1")]
    flights = spark.createDataFrame(rows, "Month string, UniqueCarrier string, ArrDelay string")
    totals = D.total_delays(D.flight_delays(flights))
    assert canonical(totals.collect()) == canonical([(1, "AA", 6), (1, "", 7), (1, "aa", 3), (1, "AA ", 2)])


def test_fewer_carriers_than_n_keeps_them_all(spark):
    flights = spark.createDataFrame([("3", "ZZ", "1")], "Month string, UniqueCarrier string, ArrDelay string")
    assert D.top_carriers(D.total_delays(D.flight_delays(flights)), 5).collect() == [(3, "ZZ", 1, 1)]


def test_subtotal_text_splits_at_first_comma_and_repeats_add(spark):
    # made-up subtotals: one sent twice, one with a lower-case carrier and a zero total
    rows = [(1, 2, "AA,10"), (1, 2, "AA,10"), (2, 2, "aa,0"), (2, 3, "AA,7")]
    subtotals = spark.createDataFrame(rows, "batch_id bigint, month int, carrier_total string")
    merged = D.merge_partial_delays(D.subtotals_from_records(subtotals))
    assert canonical(merged.collect()) == canonical([(2, "AA", 20), (2, "aa", 0), (3, "AA", 7)])


@pytest.mark.parametrize("text", ["AA", "AA,", "AA,B,5", "AA,-3"])
def test_subtotal_without_a_whole_number_fails(spark, text):
    subtotals = spark.createDataFrame([(1, 2, text)], "batch_id bigint, month int, carrier_total string")
    with pytest.raises(Exception, match="subtotal is not a whole number"):
        D.subtotals_from_records(subtotals).collect()


def test_merging_any_split_equals_merging_all(spark, tables):
    subtotals = D.subtotals_from_records(
        spark.read.parquet(f"{tables}/delay_subtotals.parquet")
    )
    whole = D.merge_partial_delays(subtotals)
    parts = [subtotals.where(F.pmod(F.hash("carrier", "total"), F.lit(3)) == i) for i in range(3)]
    staged = D.merge_partial_delays(*(D.merge_partial_delays(p).withColumnRenamed("total_delay", "total") for p in parts))
    assert canonical(whole.collect()) == canonical(staged.collect())


def test_file_subtotals_add_up_to_month_totals(spark, tables):
    per_file = carrier_delays.delay_subtotals_per_file(spark, tables)
    rolled = per_file.groupBy("month", "carrier").agg(F.sum("subtotal").alias("total_delay"))
    whole = carrier_delays.sum_delay_by_month_carrier(spark, tables)
    assert canonical(rolled.collect()) == canonical(whole.collect())


def test_result_does_not_depend_on_partitioning(spark, tables):
    flights = spark.read.parquet(f"{tables}/flight_records.parquet")
    a = D.top_carriers(D.total_delays(D.flight_delays(flights)), 3)
    b = D.top_carriers(D.total_delays(D.flight_delays(flights.repartition(13))), 3)
    assert canonical(a.collect()) == canonical(b.collect())


QUERIES = {
    "sum": (carrier_delays.sum_delay_by_month_carrier, carrier_delays.SUM_DELAY_BY_MONTH_CARRIER_SQL),
    "rank": (carrier_delays.rank_carriers_in_month, carrier_delays.RANK_CARRIERS_IN_MONTH_SQL),
    "top5": (carrier_delays.top_n_per_group, carrier_delays.TOP_5_CARRIERS_PER_MONTH_SQL),
    "top3": (carrier_delays.top_delayed_carriers, carrier_delays.TOP_DELAYED_CARRIERS_SQL),
    "merge": (carrier_delays.merge_partial_delays, carrier_delays.MERGED_SUBTOTALS_SQL),
    "top3_subtotals": (carrier_delays.top_carriers_from_subtotals, carrier_delays.TOP_CARRIERS_FROM_SUBTOTALS_SQL),
    "top3_both": (
        carrier_delays.top_carriers_flights_and_subtotals,
        carrier_delays.TOP_CARRIERS_FLIGHTS_AND_SUBTOTALS_SQL,
    ),
    "per_file": (carrier_delays.delay_subtotals_per_file, carrier_delays.DELAY_SUBTOTALS_PER_FILE_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, which):
    tables_dir = f"{data_root}/{which}"
    query, sql = QUERIES[name]
    got = query(spark, tables_dir)
    assert canonical(got.collect()) == canonical(duck(tables_dir).execute(sql).fetchall())


def test_report_schema(spark, tables):
    report = carrier_delays.top_delayed_carriers(spark, tables)
    assert [(f.name, f.dataType.simpleString()) for f in report.schema.fields] == [
        ("month", "int"), ("carrier", "string"), ("total_delay", "bigint"), ("pos", "int")
    ]
