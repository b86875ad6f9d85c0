"""Documents dealt into shards of near equal bytes by a k-d tree over their metadata.

Each node of the tree is split at the weighted median of its widest dimension until
every leaf has the target bytes. All nodes of a level are split together: one
aggregation measures their extents, and others sum their bytes by slices of the
chosen dimension, so that only per-slice sums are ever ordered. A source or a
language that holds much of the data is cut within by a hash of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.sources.tables import read_table
from flightdeck.storage import written

SHARDS = 40
#: Bytes that a document takes beside its text.
ROW_BYTES = 16
#: Metadata dimensions, each scaled to 0..1.
DIMENSIONS = ("source_at", "language_at", "length_at")
#: Slices of a node whose bytes are summed to place its cut.
SLICES = 1024
#: Runs of documents within a shard that are numbered side by side.
RUNS = 256


def _unit(*columns):
    """A hash of the columns, uniform from 0 to 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _per_node(values: dict[int, float], kind: str = "double"):
    """A column that looks up each row's node in a small table; other nodes get null."""
    pairs = [F.lit(x) for node, value in values.items() for x in (int(node), value)]
    return F.create_map(*pairs)[F.col("node")].cast(kind)


def _crossing(rows: DataFrame, targets: dict[int, float]) -> dict[int, tuple]:
    """For each node, the slice in which its summed bytes reach the target, and the bytes before and with it."""
    summed = rows.groupBy("node", "slice").agg(F.sum("size").alias("bytes"))
    running = summed.withColumn("with", F.sum("bytes").over(Window.partitionBy("node").orderBy("slice")))
    target = _per_node(targets)
    crossing = running.where((F.col("with") >= target) & (F.col("with") - F.col("bytes") < target))
    return {row["node"]: (row["slice"], row["with"] - row["bytes"], row["with"]) for row in crossing.collect()}


def _split(points: DataFrame, leaves: dict[int, int]) -> DataFrame:
    """Split every node that ``leaves`` gives more than one leaf; children are ``2n`` and ``2n + 1``.

    The driver sees a handful of numbers per node, at most one node per shard.
    """
    parted = points.where(F.col("node").isin([node for node, count in leaves.items() if count > 1]))
    extents = parted.groupBy("node").agg(
        F.sum("size").alias("size"), *(f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max))
    ).collect()
    widest, low, width, target = {}, {}, {}, {}
    for row in extents:
        spans = [row[f"max_{d}"] - row[f"min_{d}"] for d in DIMENSIONS]
        best = spans.index(max(spans))
        node = row["node"]
        widest[node], low[node], width[node] = best, row[f"min_{DIMENSIONS[best]}"], spans[best] or 1.0
        target[node] = float(row["size"]) * (leaves[node] // 2) / leaves[node]
    if not extents:
        return points.withColumn("node", F.col("node") * 2)
    along = F.get(F.array(*DIMENSIONS), _per_node(widest, "int"))
    sliced = points.withColumn("slice", F.floor((along - _per_node(low)) / _per_node(width) * (SLICES - 1)))
    cut = _crossing(sliced.where("slice is not null"), target)
    slices = {node: float(found[0]) for node, found in cut.items()}
    begins = {node: 0.0 for node in cut}
    scale = 1.0
    for _ in range(3):
        target = {node: target[node] - cut[node][1] for node in cut}
        scale *= SLICES
        within = (F.col("slice") == _per_node(slices)) & (F.col("spread") >= _per_node(begins)) & (
            F.col("spread") < _per_node(begins) + SLICES / scale
        )
        finer = sliced.where(within).withColumn("slice", F.floor((F.col("spread") - _per_node(begins)) * scale))
        cut = _crossing(finer, target)
        begins = {node: begins[node] + found[0] / scale for node, found in cut.items()}
    for node, (_, before, reached) in cut.items():
        if reached - target[node] < target[node] - before:
            begins[node] += 1 / scale
    slice_, split = F.col("slice"), _per_node(slices)
    right = (slice_ > split) | ((slice_ == split) & (F.col("spread") >= _per_node(begins)))
    return sliced.withColumn("node", F.col("node") * 2 + F.coalesce(right, F.lit(False)).cast("int")).drop("slice")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal bytes.

    ``documents`` has ``doc_id`` (bigint), ``text``, ``source`` and ``lang``; other
    columns are ignored. Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes
    of the text and 16 more), ``text_crc32``, ``shard`` and ``slot``, its place in the
    shard, from 0 without gaps. Null text counts as empty; null metadata is a value
    of its own. Shard sizes differ by about one document. Rows alike in id and
    text stay together; a table with fewer documents than shards leaves some empty.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + ROW_BYTES
    points = written(
        documents.select(
            "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
            _unit("source").alias("source_at"), _unit("lang").alias("language_at"),
            (F.log2(size.cast("double")) / 40).alias("length_at"), _unit("doc_id", F.crc32(text)).alias("spread"),
        ),
        "points",
    ).withColumn("node", F.lit(1))
    leaves = {1: shards}
    while max(leaves.values()) > 1:
        points = written(_split(points, leaves), "points")
        left = {2 * node: max(1, count // 2) for node, count in leaves.items()}
        leaves = left | {2 * node + 1: count - count // 2 for node, count in leaves.items() if count > 1}
    numbers = {node: number for number, node in enumerate(sorted(leaves))}
    placed = points.select(
        "doc_id", "size", "text_crc32", "spread", _per_node(numbers, "int").alias("shard"), F.floor(F.col("spread") * RUNS).alias("run")
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "run").agg(F.count("*").alias("rows")).select(
        "shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("spread", "doc_id"))
    return placed.withColumn("within", within).join(firsts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``; shards have near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
