"""Streaming report jobs.

Running totals are Spark's streaming aggregation: the totals live in the
state store under the checkpoint and are pre-aggregated in every micro-batch
before the shuffle. Key counts are small (months x carriers, airport codes),
so each micro-batch publishes the complete table as a snapshot in its own
folder, ``batch=<id>``, under the output folder; :func:`latest_snapshot`
reads the newest. The micro-batch id is fixed by the checkpoint, so a batch
redone after a restart rewrites only its own folder with the same result:
every input line counts exactly once, and nothing else is ever replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.operators import delays as D
from flightdeck.operators import movements as M


def batch_folder(output_path: str, batch_id: int) -> str:
    """The folder of one micro-batch's output; zero-padded so names sort by batch."""
    return f"{output_path}/batch={batch_id:012d}"


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete snapshot published under ``output_path``.

    A snapshot is complete once its folder holds the ``_SUCCESS`` file that Spark
    writes last. Only folder names are listed, and only one folder is read.
    """
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{output_path}/batch=*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    folders = [str(status.getPath().getParent()) for status in found or ()]
    if not folders:
        raise FileNotFoundError(f"No complete snapshot under {output_path}")
    return spark.read.parquet(max(folders, key=lambda folder: int(folder.rpartition("=")[2])))


def _start(stream: DataFrame, mode: str, publish, checkpoint_path: str, available_now: bool, name: str | None):
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def carrier_delay_ranking(
    delays: DataFrame,
    output_path: str,
    checkpoint_path: str,
    n: int = 3,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the monthly top ``n`` carrier ranking current as delay rows stream in.

    ``delays`` is a streaming DataFrame of ``(month, carrier, delay)``, e.g.
    :func:`flightdeck.operators.delays.line_delays` over a line stream. Late
    rows add to their own month, whichever file brings them. Each micro-batch
    publishes ``(month, carrier, total_delay, pos)``; read the current
    ranking with :func:`latest_snapshot`.
    """
    totals = D.total_delays(delays)

    def publish(batch: DataFrame, batch_id: int) -> None:
        D.top_carriers(batch, n).write.mode("overwrite").parquet(batch_folder(output_path, batch_id))

    return _start(totals, "complete", publish, checkpoint_path, available_now, name)


def distinct_delay_totals(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Add up monthly carrier delays as lines stream in, each distinct line once however often and late it comes again.

    ``lines`` is a streaming DataFrame with ``fields``, such as :func:`flightdeck.streaming.sources.stream_delivered_text`.
    The checkpoint keeps two 64-bit hashes of every line for good, as a repeat may come at any time, so choose the
    RocksDB state store for large streams. Each micro-batch publishes the subtotals of its new
    lines; :func:`current_delay_totals` adds them up.
    """
    marks = [F.xxhash64(F.lit(seed), "fields").alias(f"line_{seed}") for seed in (1, 2)]
    new = lines.select("fields", *marks).dropDuplicates(["line_1", "line_2"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        D.total_delays(D.fields_delays(batch)).write.mode("overwrite").parquet(batch_folder(output_path, batch_id))

    return _start(new, "append", publish, checkpoint_path, available_now, name)


def current_delay_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """``(month, carrier, total_delay)`` over all subtotals that :func:`distinct_delay_totals` has published."""
    published = spark.read.schema("month int, carrier string, total_delay bigint").parquet(f"{output_path}/batch=*")
    return D.total_delays(published, value="total_delay")


def night_movement_counts(
    flights: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Keep summer night take-off plus landing counts per code current as records stream in.

    ``flights`` is a streaming DataFrame of raw flight records. Each
    micro-batch publishes ``(code, movements)``; read the current counts
    with :func:`latest_snapshot`.
    """
    counts = M.count_night_movements(flights, M.strict_time)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output_path, batch_id))

    return _start(counts, "complete", publish, checkpoint_path, available_now, name)


def delay_extract(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Turn each new delivered line into a cleaned delay row, exactly once across restarts.

    ``lines`` is a streaming lines table ``(file_name, byte_offset, line)``.
    Each micro-batch appends ``month<TAB>carrier,delay`` text under
    ``output_path/text`` and the rows with their file and offset under
    ``output_path/rows``, both in a folder named by the micro-batch id, so a
    redone micro-batch replaces its own output and nothing else.
    """
    extract = D.line_delays(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        D.extract_text(batch).write.mode("overwrite").text(batch_folder(f"{output_path}/text", batch_id))
        batch.write.mode("overwrite").parquet(batch_folder(f"{output_path}/rows", batch_id))
        batch.unpersist()

    return _start(extract, "append", publish, checkpoint_path, available_now, name)
