"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

Every document is the set of its five-word shingles. Documents with equal sets
form one class, and only each class's first document goes on. Independent trees
then divide the documents: a node picks one of the minwise tokens kept for each
document, now and then a second one, and its documents branch by that token's
value. Two documents take the same branch with the probability of their
similarity, and the extra branches make up for what a deeper tree would lose.
Nodes of few documents are compared exhaustively. A node that hardly shrinks holds
near copies, or texts on one template: it is cut into blocks around shared centres, and
its documents also branch by every token that most of the node does not hold, where near
copies within a template meet. Links are confirmed on the full shingle sets of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.graph import connected_components
from flightdeck.llm.runs import matching_pairs, smallest_reachable, whole_runs
from flightdeck.llm.words import mix, shingle_hashes, text_slices
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: Minwise tokens kept for each document, and independent trees grown from them.
TOKENS = 64
TREES = 12
#: Documents of a node that are compared exhaustively.
NODE_DOCUMENTS = 400
#: A node that keeps this share of its parent's documents is dense: one more token hardly divides it.
DENSE_SHARE = 0.85
#: Documents that stand for a dense node, and how many of them hold a token that most of the node shares.
CENTRES = 8
SHARED_CENTRES = 3
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch["text"]):
            shingles, offsets = shingle_hashes(texts)
            rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
            distinct = np.sort((rows << np.uint64(52)) | (shingles >> np.uint64(12)))
            distinct = distinct[np.diff(distinct, prepend=distinct[:1] + np.uint64(1)) != 0]
            sizes = np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=len(texts))
            stops = np.cumsum(sizes)
            tokens = distinct << np.uint64(12)
            filled = sizes > 0
            starts = (stops - sizes)[filled]
            sums = np.zeros((2, len(texts)), np.uint64)
            least = np.zeros((len(texts), TOKENS), np.uint32)
            if len(starts):
                sums[0, filled] = np.add.reduceat(mix(tokens), starts)
                sums[1, filled] = np.add.reduceat(mix(tokens + np.uint64(1)), starts)
                for k, factor in enumerate(_FACTORS):
                    values = ((tokens ^ factor) * factor) >> np.uint64(32)
                    least[filled, k] = np.minimum.reduceat(values.astype(np.uint32), starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(start, len(texts)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(0, least.size + 1, TOKENS, dtype=np.int32), least.view(np.int32).ravel()
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "tokens"],
            )


def _branches(node, tokens, threshold: float):
    """The child nodes of a document in ``node``: one for sure, a second in some nodes."""

    def child(choice: int):
        picked = F.pmod(F.xxhash64(node, F.lit(choice)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, picked, F.get(tokens, picked))

    second = F.pmod(F.xxhash64(node, F.lit(3)), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    return F.explode(F.when(second, F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1))))


def _small_nodes(documents: DataFrame, threshold: float) -> DataFrame:
    """Grow all trees level by level; returns ``(node, doc_id)`` for nodes small enough to compare."""
    roots = documents.select("doc_id", "tokens", F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree"))
    level = roots.select("doc_id", _branches(F.col("tree"), F.col("tokens"), threshold).alias("node"), F.lit(None).cast("bigint").alias("above"))
    small = dense_nodes = None
    while True:
        level = written(level, "branches")
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        members = written(level.join(sizes, "node").select("node", "doc_id", "size", "above"), "nodes")
        compared = members.where(F.col("size") <= NODE_DOCUMENTS).select("node", "doc_id")
        small = compared if small is None else small.union(compared)
        large = members.where(F.col("size") > NODE_DOCUMENTS)
        dense = F.coalesce(F.col("size") > DENSE_SHARE * F.col("above"), F.lit(False))
        counts = large.agg(F.count_if(dense), F.count_if(~dense)).first()
        if counts[0]:
            found = large.where(dense).select("node", "doc_id", "size")
            dense_nodes = found if dense_nodes is None else dense_nodes.union(found)
        if not counts[1]:
            break
        level = (
            large.where(~dense)
            .join(documents, "doc_id")
            .select("doc_id", _branches(F.col("node"), F.col("tokens"), threshold).alias("node"), F.col("size").alias("above"))
        )
    if dense_nodes is None:
        return small
    return small.union(_blocks(dense_nodes)).union(_unshared_branches(dense_nodes, documents))


def _centres(dense: DataFrame) -> DataFrame:
    """A few documents of each node, drawn by hash: ``(node, centres)``."""
    return dense.groupBy("node").agg(
        F.array_distinct(F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed))) for seed in range(CENTRES)))).alias("centres")
    )


def _blocks(dense: DataFrame) -> DataFrame:
    """Cut nodes full of near copies into blocks that all hold the node's same few centres.

    Near copies link to most of the centres, which joins the blocks' links into
    one component without comparing every pair of a node.
    """
    blocks = F.ceil(F.col("size") / (NODE_DOCUMENTS // 2))
    rows = dense.select(
        F.col("node").alias("whole"), F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), blocks)).alias("node"), "doc_id"
    )
    shared = rows.select("whole", "node").distinct().join(_centres(dense).withColumnRenamed("node", "whole"), "whole")
    return rows.select("node", "doc_id").union(shared.select("node", F.explode("centres"))).distinct()


def _unshared_branches(dense: DataFrame, documents: DataFrame) -> DataFrame:
    """Branch dense nodes by every token that few of their centres hold; returns ``(node, doc_id)``.

    Texts on one template agree in the template's tokens, near copies among them also in
    others. A token that many documents hold all the same is cut into blocks around centres of its own.
    """
    held = F.transform("tokens", lambda value, place: place.cast("bigint") * (1 << 32) + value)
    values = documents.select("doc_id", held.alias("held"))
    shared = (
        _centres(dense).select("node", F.explode("centres").alias("doc_id"))
        .join(values, "doc_id").select("node", F.explode("held").alias("value"))
        .groupBy("node", "value").count().where(F.col("count") >= SHARED_CENTRES)
        .groupBy("node").agg(F.collect_list("value").alias("shared"))
    )
    unshared = F.array_except("held", F.coalesce("shared", F.array().cast("array<bigint>")))
    branches = written(
        dense.select("node", "doc_id").join(shared, "node", "left").join(values, "doc_id")
        .select(F.explode(unshared).alias("node"), "doc_id").distinct(),
        "unshared-branches",
    )
    sizes = branches.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    members = written(branches.join(sizes, "node").select(F.xxhash64("node").alias("node"), "doc_id", "size"), "unshared-nodes")
    return members.where(F.col("size") <= NODE_DOCUMENTS).select("node", "doc_id").union(
        _blocks(members.where(F.col("size") > NODE_DOCUMENTS))
    )


def _similar_groups(threshold: float):
    """Within each node, groups of documents whose minwise tokens agree about as often as linked ones do."""
    enough = int(TOKENS * threshold - 4 * (TOKENS * threshold * (1 - threshold)) ** 0.5)

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "node"):
            nodes = table["node"].to_numpy()
            ids = table["doc_id"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
            pairs = list(matching_pairs(nodes, lambda i, j: (tokens[i] == tokens[j]).sum(axis=1) >= enough))
            if not pairs:
                continue
            left, right = (np.concatenate(side) for side in zip(*pairs))
            least = smallest_reachable(len(ids), left, right)
            members = np.unique(np.concatenate([left, right]))
            names = np.zeros(len(ids), np.uint64)
            np.add.at(names, least[members], mix(ids[members].view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[least[members]].view(np.int64)), pa.array(ids[members])], ["similar", "doc_id"]
            )

    return groups


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the given sets of distinct values share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    kept = (counts > 1)[place]
    owners, place = owners[kept], common[place[kept]]
    order = np.argsort(place, kind="stable")
    owners, place = owners[order], place[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        part = slice(*np.searchsorted(place, [start, start + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[owners[part], place[part] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _confirmed(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_numpy(), []
        for _, texts in text_slices(table["text"].combine_chunks()):
            shingles, offsets = shingle_hashes(texts)
            sets += [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        unions = sizes[:, None] + sizes[None, :] - shared
        left, right = np.nonzero(np.triu((100 * shared >= percent * unions) & (unions > 0), 1))
        least = smallest_reachable(len(ids), left, right)
        moved = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"node": ids[moved], "to": ids[least[moved]]})

    return links


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that share at least ``percent`` per cent of their united shingles.

    ``documents`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether it is that smallest id). A text without words, or null, has
    no shingles and links with nothing. Rows with the same id count as one
    document wherever they link. A row without an id takes part by its text and is never kept.
    """
    signed = written(documents.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, tokens array<int>"), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    firsts = written(
        signed.join(classes.select(F.col("first_id").alias("doc_id"), *same_set), ["doc_id", *same_set]).select("doc_id", "tokens"),
        "class-firsts",
    )
    nodes = _small_nodes(firsts, percent / 100)
    similar = (
        nodes.join(firsts, "doc_id")
        .repartition("node").sortWithinPartitions("node")
        .mapInArrow(_similar_groups(percent / 100), "similar bigint, doc_id bigint")
        .distinct()
    )
    links = (
        similar.join(documents.select("doc_id", "text"), "doc_id")
        .groupBy("similar").applyInArrow(_confirmed(percent), "node bigint, to bigint")
    )
    components = connected_components(links)
    placed = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component_id", "first_id").alias("class_component")
    )
    component = F.coalesce("class_component", "doc_id")
    return signed.drop("tokens").join(placed, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
