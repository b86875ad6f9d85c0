"""Whitened embeddings from covariances that are computed exactly.

Vectors are whole numbers. Squares are all that is added up: of every dimension, centred, and of the sum of every two
dimensions. By polarisation half of what the variance of a sum exceeds the two variances by is the covariance of
the two, so exact sums of squares give every entry of the covariance matrix exactly, whatever the offset of
the values. The matrix has the size of a vector squared, and its eigenvectors are found in one process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.storage import written

COMPONENTS = 32
#: Rows computed at a time.
ROWS = 4096


def fixed_point(vector: str, steps: int) -> Column:
    """Each entry of an array in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * steps))


def finite(vector: str) -> Column:
    """Whether an array is not null and holds no null, infinite or NaN entry."""
    bad = F.exists(vector, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers in 64 bits if results up to ``largest`` fit, else as Python's whole numbers."""
    return numbers if largest < 1 << 62 else numbers.astype(object)


def _summed(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Add up ``measure`` of the whole table; tasks add up their own rows first."""

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = measure(_matrix(batch[vector].slice(start, ROWS))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total, pa.float64()) if kind == "double" else pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "total"])

    found = rows.select(vector).mapInArrow(totals, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return found.orderBy("place").toArrow()["total"].to_pylist()


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """For each dimension, the sum of its squares and of those of its sums with every later dimension."""

    def measure(vectors: np.ndarray) -> np.ndarray:
        vectors = vectors - centre
        vectors = _exact(vectors, 4 * len(vectors) * int(np.abs(vectors).max()) ** 2)
        sums = []
        for first in range(vectors.shape[1]):
            both = vectors[:, first:] + vectors[:, first : first + 1]
            both[:, 0] = vectors[:, first]
            sums.append((both * both).sum(axis=0))
        return np.concatenate(sums)

    return measure


def covariance(count: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, each entry correctly rounded.

    ``sums`` and ``squares`` belong to whole numbers near their centre. ``count * square - sum ** 2`` is
    ``count ** 2`` times a variance.
    """
    size = len(sums)
    scaled, place = {}, 0
    for first in range(size):
        for second in range(first, size):
            total = sums[first] + (sums[second] if second > first else 0)
            scaled[first, second] = count * squares[place] - total * total
            place += 1
    matrix = np.zeros((size, size))
    for (first, second), value in scaled.items():
        if second > first:
            value = value - scaled[first, first] - scaled[second, second]
        matrix[first, second] = matrix[second, first] = value / ((2 if second > first else 1) * count * count)
    return matrix


def whitened(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, each scaled to a variance of one.

    ``vector`` names an array of whole numbers (bigint) of less than 2**61; all other columns stay, unless
    they have the names of new ones. Rows without a vector, and those whose length isn't the most common one, are left out; an empty
    table gives an empty one. Adds ``n`` (vectors used); ``deviation`` (decimal: the exact sum over dimensions of the square of
    ``n`` times the value minus the sum of all values); ``whitened`` (one double per component, by falling
    variance); ``explained`` (each component's share of all variance); and ``identity_error`` (by how much an
    entry of the covariance of ``whitened`` differs from the identity at most). Components without variance are null.
    """
    sized = vectors.where(F.size(vector) > 0)
    size = sized.agg(F.mode(F.size(vector), True)).first()[0] or 0
    kept = vectors.where(F.size(vector) == size) if size else vectors.where("false")
    ones = _summed(kept, vector, lambda rows: np.append(_exact(rows, len(rows) * int(np.abs(rows).max())).sum(axis=0).astype(object), len(rows)), "decimal(38,0)")
    count, sums = (int(ones[-1]), [int(total) for total in ones[:-1]]) if ones else (0, [])
    centre = np.array([total // count for total in sums], np.int64)
    over = [total - count * int(middle) for total, middle in zip(sums, centre)]
    matrix = covariance(count, over, [int(s) for s in _summed(kept, vector, _squares(centre), "decimal(38,0)")])
    values, axes = np.linalg.eigh(matrix) if size else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > len(centre) * np.finfo(float).eps * max(values.max(initial=0), 0)
    scaled = axes[:, varied] / np.sqrt(values[varied])
    over_exact = np.array(over, object)
    squared_over = sum(o * o for o in over)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = _matrix(part[vector]) - centre
                largest = int(np.abs(rows).max())
                exact = _exact(rows, rows.shape[1] * largest * max(largest, count))
                squares, crossed = (exact * exact).sum(axis=1), (exact * over_exact.astype(exact.dtype)).sum(axis=1)
                deviation = [Decimal(count * count * int(s) - 2 * count * int(c) + squared_over) for s, c in zip(squares, crossed)]
                found = np.full((len(rows), len(varied)), np.nan)
                found[:, varied] = (rows - np.array([o / count for o in over])) @ scaled
                flat = pa.array(found.ravel(), from_pandas=True)
                offsets = np.arange(0, len(flat) + 1, len(varied), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in others), pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, flat)],
                    [*others, "deviation", "whitened"],
                )

    new = {"n", "deviation", "whitened", "explained", "identity_error"}
    others = [field.name for field in vectors.schema.fields if field.name not in {vector, *new}]
    fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in vectors.schema.fields if field.name in others)
    result = written(kept.select(*others, vector).mapInArrow(projected, f"{fields}deviation decimal(38,0), whitened array<double>"), "whitened")
    total = float(np.trace(matrix))
    explained = F.array(*(F.lit(float(v) / total if total > 0 else None).cast("double") for v in values)).cast("array<double>")
    return result.select(
        *others, F.lit(count).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(_identity_error(result, varied, count)).alias("identity_error"),
    )


def _identity_error(result: DataFrame, varied: np.ndarray, count: int) -> float:
    """Measure the covariance of the whitened values and compare it with the identity."""
    if not varied.any():
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = rows[:, varied]
        return np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel()])

    found = np.array(_summed(result, "whitened", moments, "double")) / count
    mean, products = found[: varied.sum()], found[varied.sum() :].reshape(varied.sum(), -1)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(len(mean))).max())
