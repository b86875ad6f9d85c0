"""Run a report from the command line.

    python -m flightdeck night_airports_union /data/ontime
    spark-submit --py-files flightdeck.zip flightdeck/__main__.py \
        top_delayed_carriers hdfs:///data/ontime --output hdfs:///out/top3

Without ``--output`` the first rows are shown; with it the result is saved
as CSV with a header line, replacing earlier output at that path.

Reports straight from delivered files take the files' folder and an output path:

    python -m flightdeck carrier_delay_report_files /landing /reports/delays --shards 4
    python -m flightdeck delay_extract_files /landing /reports/delay-lines
    python -m flightdeck night_airports_ranked_file /landing /reports/night --tables /data/ontime
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flightdeck.plans import (
    aircraft,
    carrier_delays,
    carrier_history,
    connections,
    delay_summaries,
    delivered_files,
    delivered_lines,
    field_values,
    flight_filters,
    flight_table,
    flight_versions,
    night_airports,
)
from flightdeck.sources.sinks import write_csv_replacing

REPORTS = {
    "sum_delay_by_month_carrier": carrier_delays.sum_delay_by_month_carrier,
    "rank_carriers_in_month": carrier_delays.rank_carriers_in_month,
    "top_delayed_carriers": carrier_delays.top_delayed_carriers,
    "merge_partial_delays": carrier_delays.merge_partial_delays,
    "top_carriers_from_subtotals": carrier_delays.top_carriers_from_subtotals,
    "top_carriers_flights_and_subtotals": carrier_delays.top_carriers_flights_and_subtotals,
    "delay_subtotals_per_file": carrier_delays.delay_subtotals_per_file,
    "carrier_punctuality_report": carrier_history.carrier_punctuality_report,
    "carrier_delay_revisions": carrier_history.carrier_delay_revisions,
    "load_flight_deliveries": flight_table.load_flight_deliveries,
    "missed_connections": connections.missed_connections,
    "aircraft_rotations": aircraft.aircraft_rotations,
    "aircraft_on_ground_peaks": aircraft.aircraft_on_ground_peaks,
    "fleet_size_by_period": aircraft.fleet_size_by_period,
    "delay_percentiles_from_files": delay_summaries.delay_percentiles_from_files,
    "delay_totals_all_levels": delay_summaries.delay_totals_all_levels,
    "schedule_periods": flight_versions.schedule_periods,
    "night_airports_union": night_airports.night_airports_union,
    "night_airports_join": night_airports.night_airports_join,
    "night_airports_both_reports": night_airports.night_airports_both_reports,
    "night_report_differences": night_airports.night_report_differences,
    "approx_night_airports_top10": night_airports.approx_night_airports_top10,
    "count_movements": night_airports.count_movements,
    "join_departures_arrivals": night_airports.join_departures_arrivals,
    "typed_flights": flight_filters.typed_flights,
    "is_digits": field_values.is_digits,
    "scan_flights_csv": delivered_lines.scan_flights_csv,
}


FILE_REPORTS = {
    "carrier_delay_report_files": delivered_files.carrier_delay_report_files,
    "delay_extract_files": delivered_files.delay_extract_files,
    "night_airports_ranked_file": delivered_files.night_airports_ranked_file,
    "night_airports_csv_export": delivered_files.night_airports_csv_export,
}
NIGHT_FILE_REPORTS = ("night_airports_ranked_file", "night_airports_csv_export")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightdeck", description="Run a flight report over a folder of tables.")
    parser.add_argument("report", choices=sorted([*REPORTS, *FILE_REPORTS]))
    parser.add_argument("input", help="folder of tables (flight_records.parquet, ...), or of delivered files")
    parser.add_argument("output_path", nargs="?", help="where a report from delivered files is written")
    parser.add_argument("--shards", type=int, default=1, help="files of carrier_delay_report_files")
    parser.add_argument("--tables", help="folder holding airport_records.parquet, for the night reports from files")
    parser.add_argument("--output", help="save the result here as CSV instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    if args.report in FILE_REPORTS:
        if not args.output_path or (args.report in NIGHT_FILE_REPORTS and not args.tables):
            parser.error(f"{args.report} needs an output path" + " and --tables" * (args.report in NIGHT_FILE_REPORTS))
    spark = SparkSession.builder.appName(f"flightdeck {args.report}").getOrCreate()
    if args.report in NIGHT_FILE_REPORTS:
        result = FILE_REPORTS[args.report](spark, args.input, args.tables, args.output_path)
    elif args.report in FILE_REPORTS:
        shards = {"shards": args.shards} if args.report == "carrier_delay_report_files" else {}
        result = FILE_REPORTS[args.report](spark, args.input, args.output_path, **shards)
    else:
        result = REPORTS[args.report](spark, args.input)
    if args.output:
        write_csv_replacing(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
