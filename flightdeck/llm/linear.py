"""Logistic models on hashed words and a few numeric columns, trained in numpy on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import span_hashes, text_bytes, text_slices, word_hashes, word_spans

BUCKETS = 1 << 18
#: Words that tell the classes apart best; the model uses no others.
INFORMATIVE_WORDS = 3000
_LETTERS_ONLY = np.ones(256, bool)
_LETTERS_ONLY[128:] = False
for _range in ((48, 58), (65, 91), (97, 123)):
    _LETTERS_ONLY[slice(*_range)] = False


@dataclass
class Rows:
    """Distinct word buckets of each row, flat with ``len + 1`` offsets, and numeric columns."""

    words: np.ndarray
    offsets: np.ndarray
    numbers: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.offsets)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.offsets[:-1][rows] - ends[:-1], sizes)
        return Rows(self.words[at], ends, self.numbers[rows])

    def with_numbers(self, *columns: np.ndarray) -> Rows:
        return Rows(self.words, self.offsets, np.column_stack([self.numbers, *columns]))

    def joined(self, other: Rows) -> Rows:
        return Rows(
            np.concatenate([self.words, other.words]),
            np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]]),
            np.concatenate([self.numbers, other.numbers]),
        )


def word_rows(texts: pa.Array, wanted: np.ndarray | None = None, separators: np.ndarray = _LETTERS_ONLY, stem: int = 0) -> Rows:
    """Distinct words of each text of a slice, parted at all ASCII characters but letters and digits.

    ``wanted`` marks the buckets to keep; ``separators`` marks other bytes to part at.
    With ``stem`` the first so many bytes of each longer word count as a word too.
    """
    hashes, offsets = word_hashes(texts, separators)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if stem and len(hashes):
        data, ends = text_bytes(texts)
        starts, stops = word_spans(data, ends, separators)
        long = stops - starts > stem
        stems = span_hashes(data, starts[long], starts[long] + stem) >> np.uint64(20)
        hashes, row = np.concatenate([hashes, stems]), np.concatenate([row, row[long]])
    buckets = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
    if wanted is not None:
        kept = wanted[buckets]
        buckets, row = buckets[kept], row[kept]
    distinct = np.unique(row * BUCKETS + buckets)
    return Rows(
        (distinct % BUCKETS).astype(np.int32),
        np.searchsorted(distinct, np.arange(len(texts) + 1) * BUCKETS),
        np.zeros((len(texts), 0)),
    )


@dataclass
class LogisticModel:
    """Weights by word bucket and by standardised numeric column."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(0))
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))
    bias: float = 0.0

    def scores(self, rows: Rows) -> np.ndarray:
        """Log odds of each row."""
        sums = np.concatenate([[0.0], np.cumsum(self.words[rows.words], dtype=np.float64)])
        scores = np.diff(sums[rows.offsets]) + self.bias
        return scores + (rows.numbers - self.centre) / self.scale @ self.numbers if len(self.numbers) else scores


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _informative(rows: Rows, labels: np.ndarray) -> np.ndarray:
    """The buckets whose presence differs most between the classes, by chi-square."""
    owners = np.repeat(labels, np.diff(rows.offsets))
    positive = np.bincount(rows.words[owners > 0.5], minlength=BUCKETS)
    present = np.bincount(rows.words, minlength=BUCKETS)
    share = labels.mean()
    expected = present * share
    strength = np.where(present > 2, (positive - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9), 0)
    best = np.argsort(-strength, kind="stable")[:INFORMATIVE_WORDS]
    return best[strength[best] > 6]


def fit(rows: Rows, labels: np.ndarray, penalty: float = 1e-3, steps: int = 250) -> LogisticModel:
    """Train by full-batch gradient steps; one class alone gives a constant model."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    model = LogisticModel(numbers=np.zeros(rows.numbers.shape[1]), bias=float(np.log(share / (1 - share))))
    model.centre, model.scale = np.zeros(rows.numbers.shape[1]), np.ones(rows.numbers.shape[1])
    if not len(labels) or labels.min() == labels.max():
        return model
    model.centre, model.scale = rows.numbers.mean(axis=0), rows.numbers.std(axis=0) + 1e-6
    used = _informative(rows, labels)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    columns = place[rows.words]
    owners = np.repeat(np.arange(len(rows)), np.diff(rows.offsets))[columns >= 0]
    columns = columns[columns >= 0]
    numbers = (rows.numbers - model.centre) / model.scale
    weights = np.zeros(len(used) + numbers.shape[1] + 1)
    weights[-1] = model.bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.bincount(owners, weights[columns], len(rows)) + numbers @ weights[len(used) : -1] + weights[-1]
        error = (probability(scores) - labels) / len(rows)
        slope = np.concatenate([np.bincount(columns, error[owners], len(used)), error @ numbers, [error.sum()]])
        slope[:-1] += penalty * weights[:-1] / 10
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.words[used] = weights[: len(used)]
    model.numbers, model.bias = weights[len(used) : -1], float(weights[-1])
    return model


def held_out_scores(rows: Rows, labels: np.ndarray, folds: int = 3) -> np.ndarray:
    """Each row's log odds from a model that was trained without its fold."""
    scores = np.zeros(len(rows))
    fold = np.random.default_rng(11).permutation(len(rows)) % folds
    for number in range(folds):
        kept, left_out = np.flatnonzero(fold != number), np.flatnonzero(fold == number)
        if len(left_out):
            scores[left_out] = fit(rows.take(kept), labels[kept]).scores(rows.take(left_out))
    return scores


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn held-out scores into calibrated log odds."""
    if not len(labels) or labels.min() == labels.max():
        return 1.0, 0.0
    slope, shift = 1.0, 0.0
    design = np.column_stack([scores, np.ones(len(scores))])
    for _ in range(30):
        chance = probability(slope * scores + shift)
        weight = np.maximum(chance * (1 - chance), 1e-6)
        step = np.linalg.solve((design.T * weight) @ design + 1e-2 * np.eye(2), design.T @ (chance - labels) + [1e-2 * (slope - 1), 1e-2 * shift])
        slope, shift = slope - float(np.clip(step[0], -1, 1)), shift - float(np.clip(step[1], -1, 1))
    return max(slope, 0.05), shift


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of unique ``doc_id``, the same whatever the partitioning; small enough to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def collected_texts(rows: DataFrame, stem: int = 0) -> tuple[pa.Table, Rows]:
    """Word rows of a bounded sample with a ``text`` column, and its other columns.

    Executors turn the texts into word buckets; only those reach the driver.
    """
    fields = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def words(batches):
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                found = word_rows(texts, stem=stem)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name].slice(start, len(texts)) for f in fields),
                     pa.ListArray.from_arrays(found.offsets.astype(np.int32), found.words)],
                    [*(f.name for f in fields), "word_buckets"],
                )

    table = rows.mapInArrow(words, f"{schema}, word_buckets array<int>").toArrow()
    buckets = table["word_buckets"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.int32()))
    offsets = np.concatenate([[0], np.cumsum(np.array(buckets.value_lengths(), np.int64))]).astype(np.int64)
    return table, Rows(np.asarray(buckets.flatten()), offsets, np.zeros((len(table), 0)))
