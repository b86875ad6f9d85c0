"""The night-airport reports: busiest airports by summer night movements.

Two forms answer the question and can differ:

* the *union* form reads times as plain digits, counts departures and
  arrivals of every code together, looks the names up (dropping unlisted
  codes) and then keeps the top 10 rows;
* the *join* form reads times leniently, keeps only codes with both night
  departures and night arrivals, takes the top 10 codes and only then looks
  the names up (keeping unlisted codes with no name).

Every form reads the flights once and shuffles them once, on the airport
code, with partial counts in each task before the shuffle; what follows is
bounded (a top k). The airport list is a small dimension; Spark picks its join by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.formatting import airport_tuple_text
from flightdeck.functions.predicates import in_clock_window
from flightdeck.operators import movements as M
from flightdeck.operators.ranking import top_k
from flightdeck.plans.sql_text import SUMMER, digits_int, lenient_int, night
from flightdeck.sources.tables import read_table

MOVEMENT_COLUMNS = ("Month", "DepTime", "ArrTime", "Origin", "Dest")
REPORT_SIZE = 10

# Frequent-items sketch size for the approximate report. The sketch's error
# on any count is at most 3.5 / size of all movements counted (the a priori
# bound of the frequent-items sketch), so 10,000 keeps it under 0.001 N.
SKETCH_ITEMS = 10_000
# Codes are hashed into this many groups, each summarised by its own sketch;
# the final merge then combines at most this many sketches, however many
# tasks read the input.
SKETCH_GROUPS = 64


def union_order():
    """Order of the union form (and of every printed report): movements, code, name.

    A missing name sorts after every name of the same code.
    """
    return (F.desc("movements"), F.asc("code"), F.asc_nulls_last("airport"))


def join_order():
    """Order in which the join form picks its top codes: movements, then code."""
    return (F.desc("movements"), F.asc("code"))


def read_movement_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five flight columns the night reports use."""
    return read_table(spark, tables_dir, "flight_records").select(*MOVEMENT_COLUMNS)


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and display name of every row of the airport list."""
    return read_table(spark, tables_dir, "airport_records").select("iata", "airport")


def union_report_from_counts(counts: DataFrame, airports: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Names first (unlisted codes dropped), then the top ``k`` rows."""
    named = M.with_airport_names(counts.select("code", "movements"), airports, "inner")
    return top_k(named, union_order(), k).select("code", "airport", "movements")


def join_report_from_pairs(pairs: DataFrame, airports: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Top ``k`` codes first, then names (an unlisted code keeps a null name)."""
    top = top_k(pairs.select("code", "movements"), join_order(), k)
    named = M.with_airport_names(top, airports, "left")
    return named.orderBy(*union_order()).select("code", "airport", "movements")


def union_report(flights: DataFrame, airports: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The ten listed airports with the most summer night movements, times read as digits."""
    return union_report_from_counts(M.count_night_movements(flights, M.strict_time), airports, k)


def join_report(flights: DataFrame, airports: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The ten airports with both night departures and arrivals and the most of them."""
    return join_report_from_pairs(M.departures_and_arrivals(flights, M.lenient_time), airports, k)


def night_counts_both_readings(flights: DataFrame) -> DataFrame:
    """Per code, in one scan: movements under the digits reading, and
    departures and arrivals under the lenient reading.

    Returns ``(code, union_movements, departures, arrivals)``. A digit-only
    time reads the same both ways, so rows not night under the lenient reading
    are dropped before the shuffle.
    """
    summer = M.month_range(flights)

    def movement(kind: str, code: str, time: str):
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(code).alias("code"),
            M.strict_time(time).alias("strict_t"),
            M.lenient_time(time).alias("lenient_t"),
        )

    moves = summer.select(
        F.inline(F.array(movement(M.DEPARTURE, "Origin", "DepTime"), movement(M.ARRIVAL, "Dest", "ArrTime")))
    )
    lenient_night = in_clock_window("lenient_t")
    kind = F.col("kind")
    return (
        moves.where(lenient_night & F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count_if(in_clock_window("strict_t")).alias("union_movements"),
            F.count_if((kind == M.DEPARTURE) & lenient_night).alias("departures"),
            F.count_if((kind == M.ARRIVAL) & lenient_night).alias("arrivals"),
        )
    )


def both_reports(flights: DataFrame, airports: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Both reports from one scan and one shuffle: ``(report, code, airport, movements)``.

    Each code's counts become one ``union`` row and one ``join`` row (the
    latter only with both kinds of movement); a single name lookup follows,
    then each report keeps its own top ``k``: the union form by rows
    (movements, code, name; unlisted codes dropped), the join form by codes
    (movements, code; every name of a code kept, a null one for unlisted
    codes). Producing both rows from one projection keeps the two reports on
    one aggregate, which two separate branches would each recompute.
    """
    counts = night_counts_both_readings(flights)
    both_kinds = (F.col("departures") > 0) & (F.col("arrivals") > 0)
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("union").alias("report"),
                    F.col("code"),
                    F.col("union_movements").alias("movements"),
                ),
                F.struct(
                    F.lit("join").alias("report"),
                    F.col("code"),
                    F.when(both_kinds, F.col("departures") + F.col("arrivals"))
                    .otherwise(F.lit(0).cast("bigint"))
                    .alias("movements"),
                ),
            )
        )
    ).where(F.col("movements") > 0)
    names = airports
    named = rows.join(names, rows["code"] == names["iata"], "left")
    union_form = F.col("report") == "union"
    named = named.where(~union_form | F.col("iata").isNotNull())
    # Every report row lies among the first k codes of its report, so a dense
    # rank on codes bounds what moves first (Spark keeps k codes per task
    # before the shuffle); the union form then ranks the remaining rows.
    by_code = Window.partitionBy("report").orderBy(*join_order())
    top_codes = named.withColumn("code_rank", F.dense_rank().over(by_code)).where(
        F.col("code_rank") <= k
    )
    by_row = Window.partitionBy("report").orderBy(*union_order())
    ranked = top_codes.withColumn("row_rank", F.row_number().over(by_row))
    keep = ~union_form | (F.col("row_rank") <= k)
    return ranked.where(keep).select("report", "code", "airport", "movements")


def report_differences(reports: DataFrame) -> DataFrame:
    """Per code present in either report, its movements under each (null where absent).

    ``reports`` is the output of :func:`both_reports`; a code named twice in a
    report carries the same count both times.
    """
    report = F.col("report")
    return reports.groupBy("code").agg(
        F.max(F.when(report == "union", F.col("movements"))).alias("union_movements"),
        F.max(F.when(report == "join", F.col("movements"))).alias("join_movements"),
    )


def approx_top_airports(
    flights: DataFrame,
    airports: DataFrame,
    k: int = REPORT_SIZE,
    sketch_items: int = SKETCH_ITEMS,
    sketch_groups: int = SKETCH_GROUPS,
) -> DataFrame:
    """Approximate top ``k`` listed airports by summer night movements, in bounded memory.

    Codes are hashed into ``sketch_groups`` groups, and a frequent-items sketch
    (``approx_top_k_accumulate``) summarises each group in at most ``sketch_items``
    codes, pre-aggregated in every task. The group sketches cover disjoint codes and are
    combined into one. All codes that it tracks are read from it; names are joined
    to those, which drops unlisted codes, and the top rows stay. Each returned count
    is within ``3.5 / sketch_items`` of all movements counted.
    """
    moves = M.night_movements(flights, M.strict_time)
    group_sketches = moves.groupBy(
        F.pmod(F.xxhash64("code"), F.lit(sketch_groups)).alias("sketch_group")
    ).agg(F.expr(f"approx_top_k_accumulate(code, {sketch_items})").alias("sketch"))
    merged = group_sketches.agg(F.expr(f"approx_top_k_combine(sketch, {sketch_items})").alias("sketch"))
    estimates = merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {sketch_items})"))).select(
        F.col("item").alias("code"), F.col("count").cast("bigint").alias("movements")
    )
    return top_k(M.with_airport_names(estimates, airports, "inner"), union_order(), k).select("code", "airport", "movements")


def ranked_lines(report: DataFrame) -> DataFrame:
    """Add ``rank`` (1..k in report order) and the ``(code,(movements,airport))`` text.

    The report is bounded (a top k), so ranking it in one partition is cheap.
    """
    window = Window.orderBy(*union_order())
    return report.select(
        F.row_number().over(window).alias("rank"),
        "code",
        "airport",
        "movements",
        airport_tuple_text("code", "movements", "airport").alias("text"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def count_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer night take-offs plus landings per airport code, listed or not."""
    return M.count_night_movements(read_movement_flights(spark, tables_dir), M.strict_time)


def count_night_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer night departures per origin, times read leniently."""
    return M.count_night_departures(read_movement_flights(spark, tables_dir))


def count_night_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer night arrivals per destination, times read leniently."""
    return M.count_night_arrivals(read_movement_flights(spark, tables_dir))


def join_departures_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with both night departures and arrivals, with both counts and their sum."""
    return M.departures_and_arrivals(read_movement_flights(spark, tables_dir))


def join_airports_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted code with its listed names; unlisted codes dropped; no top-k."""
    counts = count_movements(spark, tables_dir)
    return M.with_airport_names(counts, read_airports(spark, tables_dir), "inner")


def join_airports_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted code with its listed names; unlisted codes kept with a null name."""
    counts = count_movements(spark, tables_dir)
    return M.with_airport_names(counts, read_airports(spark, tables_dir), "left")


def night_airports_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The union-form report: ten listed airports, names looked up before the top 10."""
    return union_report(read_movement_flights(spark, tables_dir), read_airports(spark, tables_dir))


def night_airports_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join-form report: top 10 codes with both kinds, names looked up afterwards."""
    return join_report(read_movement_flights(spark, tables_dir), read_airports(spark, tables_dir))


def night_airports_both_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports from one job over the same summer flights, labelled by ``report``."""
    return both_reports(read_movement_flights(spark, tables_dir), read_airports(spark, tables_dir))


def night_report_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code of either report with its movements under both, showing disagreements."""
    reports = both_reports(read_movement_flights(spark, tables_dir), read_airports(spark, tables_dir))
    return report_differences(reports)


def approx_night_airports_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten busiest listed airports by summer night movements, bounded memory."""
    return approx_top_airports(read_movement_flights(spark, tables_dir), read_airports(spark, tables_dir))


# ---- DuckDB restatements -------------------------------------------------------------

_STRICT_MOVES = f"""
SELECT Origin AS code, {digits_int('DepTime')} AS t FROM flight_records WHERE {SUMMER}
UNION ALL
SELECT Dest AS code, {digits_int('ArrTime')} AS t FROM flight_records WHERE {SUMMER}"""

NIGHT_MOVEMENTS_PER_CODE_SQL = f"""
SELECT code, count(*) AS movements FROM ({_STRICT_MOVES})
WHERE {night('t')} AND code IS NOT NULL GROUP BY code"""

NIGHT_DEPARTURES_PER_ORIGIN_SQL = f"""
SELECT Origin AS code, count(*) AS departures FROM flight_records
WHERE {SUMMER} AND {night(lenient_int('DepTime'))} AND Origin IS NOT NULL GROUP BY 1"""

NIGHT_ARRIVALS_PER_DEST_SQL = f"""
SELECT Dest AS code, count(*) AS arrivals FROM flight_records
WHERE {SUMMER} AND {night(lenient_int('ArrTime'))} AND Dest IS NOT NULL GROUP BY 1"""

DEPARTURES_WITH_ARRIVALS_SQL = f"""
SELECT code, departures, arrivals, departures + arrivals AS movements
FROM ({NIGHT_DEPARTURES_PER_ORIGIN_SQL}) JOIN ({NIGHT_ARRIVALS_PER_DEST_SQL}) USING (code)"""

NAMED_MOVEMENTS_LISTED_SQL = f"""
SELECT c.code, a.airport, c.movements
FROM ({NIGHT_MOVEMENTS_PER_CODE_SQL}) c JOIN airport_records a ON c.code = a.iata"""

NAMED_MOVEMENTS_ALL_SQL = f"""
SELECT c.code, a.airport, c.movements
FROM ({NIGHT_MOVEMENTS_PER_CODE_SQL}) c LEFT JOIN airport_records a ON c.code = a.iata"""

UNION_FORM_TOP10_SQL = f"""
SELECT code, airport, movements FROM ({NAMED_MOVEMENTS_LISTED_SQL})
ORDER BY movements DESC, code, airport ASC NULLS LAST LIMIT 10"""

JOIN_FORM_TOP10_SQL = f"""
SELECT t.code, a.airport, t.movements
FROM (SELECT code, movements FROM ({DEPARTURES_WITH_ARRIVALS_SQL})
      ORDER BY movements DESC, code LIMIT 10) t
LEFT JOIN airport_records a ON t.code = a.iata"""

BOTH_NIGHT_REPORTS_SQL = f"""
SELECT 'union' AS report, * FROM ({UNION_FORM_TOP10_SQL})
UNION ALL
SELECT 'join' AS report, * FROM ({JOIN_FORM_TOP10_SQL})"""

NIGHT_REPORT_DIFFERENCES_SQL = f"""
SELECT coalesce(u.code, j.code) AS code, u.movements AS union_movements, j.movements AS join_movements
FROM (SELECT code, max(movements) AS movements FROM ({UNION_FORM_TOP10_SQL}) GROUP BY code) u
FULL OUTER JOIN (SELECT code, max(movements) AS movements FROM ({JOIN_FORM_TOP10_SQL}) GROUP BY code) j
ON u.code = j.code"""
