"""Ranking: positions within groups, per-group top n, and global top k.

Positions come from ``row_number``, so a tie never adds a row; callers break
ties explicitly through the order columns. Spark plans ``row_number <= n`` as
a ``WindowGroupLimit`` on both sides of the shuffle, so each task keeps only
n rows per group before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], pos: str = "pos"
) -> DataFrame:
    """Add ``pos`` = 1, 2, ... within each group in the given order."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(pos, F.row_number().over(window))


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int, pos: str = "pos"
) -> DataFrame:
    """The first ``n`` rows of each group (all of a smaller group), with ``pos``."""
    return rank_within_groups(rows, group, order, pos).where(F.col(pos) <= n)


def top_k(rows: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order, planned as a bounded top-k, not a full sort."""
    return rows.orderBy(*order).limit(k)
