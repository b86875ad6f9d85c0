"""End-to-end reports from delivered files on disk.

These jobs read the raw delivered files (text with a header line per file),
write their report files and return the report rows. The few report rows are written once
to the shared folder; report files and returned rows both come from there, so every run
reads its input once and as it is at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.formatting import delay_report_line
from flightdeck.operators import delays as D
from flightdeck.plans import night_airports as N
from flightdeck.sources.delivered import read_delivered_lines, read_flights_csv
from flightdeck.sources.sinks import preview_rows, write_csv_replacing, write_modulo_shards, write_ranked_text
from flightdeck.sources.tables import read_table
from flightdeck.storage import written


def carrier_delay_report_files(
    spark: SparkSession, input_path: str, output_path: str, shards: int = 1, n: int = 3
) -> DataFrame:
    """The monthly top-3 carrier delay report from delivered text files.

    Drops the first line of each input file, sums delays per month and
    carrier, keeps the top ``n`` per month, and writes ``shards`` text files:
    file ``i`` holds the months with ``month mod shards == i``, each ordered by
    month and position, one ``month<TAB>carrier - total min.`` line per row.
    Fails without writing if ``output_path`` exists. Returns
    ``(shard, month, pos, line)``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    delays = D.fields_delays(read_delivered_lines(spark, input_path, with_file_name=False))
    report = D.top_carriers(D.total_delays(delays), n).select(
        F.pmod(F.col("month"), F.lit(shards)).alias("shard"),
        "month",
        "pos",
        delay_report_line("month", "carrier", "total_delay").alias("line"),
    )
    report = written(report, "delay-report-rows")
    write_modulo_shards(report, output_path, shards, key="month", text="line", order=("month", "pos"))
    return report


def night_airports_ranked_file(
    spark: SparkSession, flights_path: str, tables_dir: str, output_path: str
) -> DataFrame:
    """The union-form night report from delivered CSV files, as one ranked text file.

    Returns ``(rank, code, airport, movements, text)``; the file holds the
    ``text`` lines in rank order and replaces earlier output.
    """
    flights = read_flights_csv(spark, flights_path).select(*N.MOVEMENT_COLUMNS)
    ranked = written(N.ranked_lines(N.union_report(flights, N.read_airports(spark, tables_dir))), "ranked-rows")
    write_ranked_text(ranked, output_path, rank="rank", text="text")
    return ranked


def night_airports_csv_export(
    spark: SparkSession, flights_path: str, tables_dir: str, output_path: str, preview: int = 20
) -> DataFrame:
    """The join-form night report from delivered CSV files, saved as CSV and previewed.

    Writes CSV with a header line, replacing earlier output, then shows the
    first ``preview`` rows. Returns ``(code, airport, movements)``.
    """
    flights = read_flights_csv(spark, flights_path).select(*N.MOVEMENT_COLUMNS)
    airports = read_table(spark, tables_dir, "airport_records").select("iata", "airport")
    report = written(N.join_report(flights, airports), "night-rows")
    write_csv_replacing(report, output_path)
    preview_rows(report, preview)
    return report


def delay_extract_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Cleaned ``month<TAB>carrier,delay`` lines from delivered text files, one per data line.

    Drops the first line of each input file and aggregates nothing. The input is read
    once, without a shuffle. Fails without writing if ``output_path``
    exists. Returns the written lines, ``(line)``.
    """
    delays = D.fields_delays(read_delivered_lines(spark, input_path, with_file_name=False))
    D.extract_text(delays).write.mode("errorifexists").text(output_path)
    return spark.read.schema("line string").text(output_path)
