"""Connected components of a link table, found by Spark jobs that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.storage import written


def _summary(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two bigint columns, ``node`` and ``to``, in either direction;
    repeated links, links to oneself and links with a null end add nothing.
    Returns one row ``(node, component_id)`` per id whose component holds a
    smaller id; every other id is its own component's smallest.

    Each pass hooks the larger neighbours of every id, then its smaller ones, to
    the smallest neighbour, until the links form stars. Passes grow with
    the logarithm of the longest chain, and minima are taken before rows move.
    """
    links = written(
        links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct(),
        "links",
    )
    seen = _summary(links)
    while seen[0]:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        hooked = (
            both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        )
        least = hooked.groupBy("node").agg(F.min("to").alias("least"))
        moved = hooked.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = written(moved.union(least).distinct(), "links")
        before, seen = seen, _summary(links)
        if seen == before:
            break
    return links.select("node", F.col("to").alias("component_id"))
