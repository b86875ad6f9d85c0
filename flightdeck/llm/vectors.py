"""Near-duplicate embeddings, found through a pivot-permutation index.

A sample of the vectors serves as pivots. Every vector is described by its nearest
pivots, in order of nearness, and stands in the inverted lists of those pivots. Close vectors
have most of their nearest pivots in common, so vectors that share at least two
are retrieved: an inverted list for each pair of pivots holds them directly. Their cosine is then
checked in double precision. Equal vectors are indexed once and counted with their copies.

A few close vectors have fewer nearest pivots in common, and no bound on the pivots tells which. So a sweep by matrix products
completes the links: it compares blocks of vectors and keeps the pairs that stand in no list together. Its memory
is bounded by the blocks; its time grows with the square of the number of different vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.graph import connected_components
from flightdeck.llm.runs import matching_pairs, whole_runs
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: Most pivots, the vectors sampled to choose them from, and the cosine that keeps two of them apart.
PIVOTS = 256
SAMPLED = 4 * PIVOTS
APART = 0.7
#: Nearest pivots kept for each vector.
NEAREST = 6
#: Longer inverted lists are compared block against block, each pair of blocks on its own.
BLOCK = 2000
#: Components in a block of the sweep, the least number of blocks, and the vectors on each side of one matrix product.
SWEPT = 1 << 22
LEAST_BLOCKS = 4
TILE = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample, of two or more, that lie apart; two in any case.

    Pivots within one dense group would be equally near to all its vectors, whose orders would then differ by chance.
    """
    chosen: list[int] = []
    free = np.ones(len(sample), bool)
    for row in range(len(sample)):
        if free[row] and len(chosen) < PIVOTS:
            chosen.append(row)
            free &= sample @ sample[row] < APART
    if len(chosen) < 2:
        chosen = [0, 1]
    return sample[chosen]


def _nearest_pivots(pivots: np.ndarray):
    count = min(NEAREST, len(pivots))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                order = np.argsort(-(_unit(_matrix(part["embedding"])) @ pivots.T), axis=1, kind="stable")[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(order.astype(np.int32).tolist(), pa.list_(pa.int32()))], [*part.schema.names, "nearest"]
                )

    return described


def _tallied(ids: np.ndarray, copies: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Per vector with a link, how many vectors it links to and the smallest of them and itself."""
    count, least = np.zeros(len(ids), np.int64), ids.copy()
    for i, j in pairs:
        np.add.at(count, i, copies[j])
        np.add.at(count, j, copies[i])
        np.minimum.at(least, i, ids[j])
        np.minimum.at(least, j, ids[i])
    some = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(count[some]), pa.array(least[some])], ["node", "links", "to"])


def _linked(cosine: float):
    """Confirm the pairs of each list; per vector, how many vectors it links to there and the smallest of them."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell"):
            table = table.combine_chunks()
            cells, ids, copies, blocks, lists, crossed = (
                table[c].to_numpy() for c in ("cell", "first_id", "copies", "block", "pair", "crossed")
            )
            vectors = _unit(_matrix(table["embedding"].combine_chunks()))
            nearest = np.sort(np.asarray(table["nearest"].combine_chunks().flatten()).reshape(len(ids), -1), axis=1).astype(np.int64)

            def matches(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                accepted = np.zeros(len(i), bool)
                for at in range(0, len(i), 8192):
                    a, b = i[at : at + 8192], j[at : at + 8192]
                    close = np.einsum("nd,nd->n", vectors[a], vectors[b]) >= cosine
                    close &= ~crossed[a] | (blocks[a] != blocks[b])
                    a, b = a[close], b[close]
                    shared = (nearest[a][:, :, None] == nearest[b][:, None, :]).any(axis=2)
                    first = shared.argmax(axis=1)
                    shared[np.arange(len(a)), first] = False
                    rows = np.arange(len(a))
                    name = nearest[a][rows, first] * PIVOTS + nearest[a][rows, shared.argmax(axis=1)]
                    close[close] = name == lists[a]
                    accepted[at : at + 8192] = close
                return accepted

            yield _tallied(ids, copies, matching_pairs(cells, matches))

    return links


def _close_tiles(vectors: np.ndarray, cosine: float, split: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose cosine may reach ``cosine``: all pairs ``i < j``, or those across ``split`` if it isn't 0.

    Single precision finds them, with room for its rounding.
    """
    single = vectors.astype(np.float32)
    bound = cosine - 2.0**-23 * (vectors.shape[1] + 4)
    for a in range(0, split or len(single), TILE):
        left = single[a : min(a + TILE, split or len(single))]
        for b in range(split or a, len(single), TILE):
            i, j = np.divmod(np.flatnonzero(left @ single[b : b + TILE].T >= bound), len(single[b : b + TILE]))
            i, j = i + a, j + b
            yield i[i < j], j[i < j]


def _swept(cosine: float):
    """Links between vectors that share fewer than two pivots, and so no list; per cell and vector, as in ``_linked``."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell"):
            starts = np.unique(table["cell"].to_numpy(), return_index=True)[1]
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                yield compared(table.slice(start, stop - start).combine_chunks())

    def compared(cell: pa.Table) -> pa.RecordBatch:
        ids, copies, blocks, crossed = (cell[c].to_numpy() for c in ("first_id", "copies", "block", "crossed"))
        vectors = _unit(_matrix(cell["embedding"].combine_chunks()))
        nearest = np.asarray(cell["nearest"].combine_chunks().flatten()).reshape(len(ids), -1)
        split = int(np.searchsorted(blocks, blocks[0], "right")) if crossed[0] else 0

        def confirmed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, j in _close_tiles(vectors, cosine, split):
                for at in range(0, len(i), 8192):
                    a, b = i[at : at + 8192], j[at : at + 8192]
                    apart = (nearest[a][:, :, None] == nearest[b][:, None, :]).sum(axis=(1, 2)) < 2
                    a, b = a[apart], b[apart]
                    close = np.einsum("nd,nd->n", vectors[a], vectors[b]) >= cosine
                    yield a[close], b[close]

        return _tallied(ids, copies, confirmed())

    return links


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of float or double); other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether it is that smallest id). Vectors that are null, empty, zero, hold a
    null, infinite or NaN value, or differ in length from most, link with nothing, and so do rows without an id.
    """
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    classes = written(
        vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    length = classes.agg(F.mode(F.size("embedding"))).first()[0]
    indexed = classes.where(F.size("embedding") == F.lit(length or 0))
    sample = indexed.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLED).select("embedding").toArrow()["embedding"]
    links = _links(indexed, choose_pivots(_unit(_matrix(sample.combine_chunks()))), cosine) if len(sample) > 1 else None
    if links is None:
        placed = classes.select("embedding", F.lit(0).alias("links"), F.col("first_id").alias("component_id"), "copies")
    else:
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        placed = (
            classes.join(counts, F.col("first_id") == counts["node"], "left").drop("node")
            .join(connected_components(links.select("node", "to")), F.col("first_id") == F.col("node"), "left")
            .select("embedding", "links", F.coalesce("component_id", "first_id").alias("component_id"), "copies")
        )
    component = F.coalesce("component_id", "vec_id")
    alone = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    return alone.join(placed, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _compared(rows: DataFrame, links) -> DataFrame:
    """Apply ``links`` to every two blocks of each list. ``rows`` names its list ``pair`` and the number of its ``blocks``."""
    cells = (
        rows.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("pair", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossed", F.col("block") != F.col("other"))
    )
    return (
        cells.select("cell", "pair", "block", "crossed", "first_id", "copies", "nearest", "embedding")
        .repartition("cell").sortWithinPartitions("cell", "block")
        .mapInArrow(links, "node bigint, links bigint, to bigint")
    )


def _links(indexed: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """All links, from the inverted lists and the sweep: per cell and vector, ``links`` and the smallest partner ``to``."""

    def pivot(place: int):
        return F.get("nearest", F.lit(place)).cast("bigint")

    fields = indexed.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ", 3)
    described = written(indexed.mapInArrow(_nearest_pivots(pivots), f"{fields}, nearest array<int>"), "pivots")
    pairs = [
        F.least(pivot(a), pivot(b)) * PIVOTS + F.greatest(pivot(a), pivot(b))
        for a, b in combinations(range(min(NEAREST, len(pivots))), 2)
    ]
    lists = described.withColumn("pair", F.explode(F.array(*pairs)))
    long = lists.groupBy("pair").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    listed = lists.join(long, "pair", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocks = max(LEAST_BLOCKS, -(-described.count() * pivots.shape[1] // SWEPT))
    everything = described.withColumn("pair", F.lit(-1).cast("bigint")).withColumn("blocks", F.lit(blocks).cast("bigint"))
    return written(_compared(listed, _linked(cosine)).union(_compared(everything, _swept(cosine))), "vector-links")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups over the whole ``embeddings`` table, whatever the labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
