"""Document quality by co-training a classifier of the text and one of the page's metadata.

One view sees the words of a text, the other its page's metadata: source, declared
language, length, and measures of its layout. Both start from the same labelled
documents. In each round, both views score all other documents, and each labels those it is
most confident about for the other to learn from: Spark counts how often every word, or band of
a measure, stands in documents labelled good and bad, and the log odds of these counts enter the
other view's model. Calibrated on held-out labels, the two views' log odds are then added up
for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.linear import BUCKETS, LogisticModel, Rows, calibration, fit, sampled, word_rows
from flightdeck.llm.words import _SPACE, mix, text_bytes, text_slices, word_hashes
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: Labelled documents that the classifiers are fitted on at most.
LABELLED_ROWS = 6_000
ROUNDS = 3
#: Share of all other documents that a view labels for the other, in the first round; each round adds as much.
EXCHANGED_SHARE = 0.1
#: Share of the good documents that the threshold has to keep.
KEPT_SHARE = 0.998
#: Bands that one unit of a measure is cut into, to be counted like words.
BANDS = 6
#: Width of the steps in which scores are counted, and the largest score told apart.
SCORE_STEP, MOST_SCORE = 0.05, 30

_CLASSES = np.zeros((256, 5), np.float32)
_CLASSES[65:91, 0] = 1
_CLASSES[48:58, 1] = 1
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[]^_{|}~\\"], 2] = 1
_CLASSES[[ord(c) for c in "!?.,;:"], 3] = 1
_CLASSES[10, 4] = 1


def content_view(texts: pa.Array) -> Rows:
    """The distinct words of each text, with the signs written on to them."""
    return word_rows(texts, None, _SPACE)


def metadata_view(texts: pa.Array, pages: pa.Array, distinct: np.ndarray) -> Rows:
    """The page's stated source and language, its length, and measures of its layout.

    ``distinct`` has the number of different words of each text.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    totals = np.zeros((len(data) + 1, _CLASSES.shape[1]))
    np.cumsum(_CLASSES[data], axis=0, out=totals[1:])
    shares = np.diff(totals[offsets], axis=0) / np.maximum(sizes, 1)[:, None]
    hashes, words = word_hashes(texts)
    counts = np.diff(words)
    repeats = hashes[1:] == hashes[:-1]
    repeated = np.diff(np.concatenate([[0], np.cumsum(repeats), [repeats.sum()]])[np.minimum(words, len(repeats))])
    numbers = np.column_stack([
        np.log1p(sizes), np.sqrt(shares), distinct / np.maximum(counts, 1), repeated / np.maximum(counts, 1),
        np.log1p(sizes / np.maximum(counts, 1)),
    ])
    stated = word_rows(pages)
    bands = np.floor(numbers * BANDS).astype(np.int64) + 1000 * np.arange(1, numbers.shape[1] + 1)
    bands = (mix(bands.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int32)
    before = np.repeat(stated.offsets[1:], bands.shape[1])
    return Rows(np.insert(stated.words, before, bands.ravel()), stated.offsets + bands.shape[1] * np.arange(len(texts) + 1), numbers)


@dataclass
class ViewModel:
    """A classifier of one view, with the log odds of its words in documents that the other view labelled."""

    told: LogisticModel = field(default_factory=LogisticModel)
    model: LogisticModel = field(default_factory=LogisticModel)

    def _rows(self, rows: Rows) -> Rows:
        return rows.with_numbers(self.told.scores(rows) / np.maximum(np.diff(rows.offsets), 1))

    def fitted(self, rows: Rows, labels: np.ndarray) -> ViewModel:
        return ViewModel(self.told, fit(self._rows(rows), labels))

    def scores(self, rows: Rows) -> np.ndarray:
        """Log odds of each row."""
        return self.model.scores(self._rows(rows)) if len(self.model.numbers) else self.model.scores(rows)


@dataclass
class QualityModel:
    """A model for each view, the calibration of its scores, and the log odds to keep a document at."""

    content: ViewModel
    metadata: ViewModel
    calibrations: list[tuple[float, float]]
    threshold: float = 0.0

    def scores(self, content: Rows, metadata: Rows) -> np.ndarray:
        """Mean of the two views' calibrated log odds."""
        views = (self.content.scores(content), self.metadata.scores(metadata))
        return sum(np.clip(slope * score + shift, -12, 12) for score, (slope, shift) in zip(views, self.calibrations)) / 2


def _page() -> Column:
    """What is stated about a document's page, as words."""
    return F.concat_ws(" ", F.concat(F.lit("source"), "source"), F.concat(F.lit("language"), "lang"))


def _both_views(texts: pa.Array, pages: pa.Array) -> Iterator[tuple[int, int, Rows, Rows]]:
    pages = pages.cast(pa.large_string())
    for start, part in text_slices(texts):
        content = content_view(part)
        yield start, len(part), content, metadata_view(part, pages.slice(start, len(part)), np.diff(content.offsets))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _viewed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count, content, metadata in _both_views(batch["text"], batch["page"]):
            width = metadata.numbers.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(start, count), _lists(content.words, content.offsets), _lists(metadata.words, metadata.offsets),
                 _lists(metadata.numbers.astype(np.float32).ravel(), width * np.arange(count + 1))],
                ["doc_id", "content", "metadata", "numbers"],
            )


def _views(table: pa.RecordBatch | pa.Table) -> tuple[Rows, Rows]:
    """Both views of rows that ``_viewed`` made."""

    def rows(name: str, numbers: np.ndarray) -> Rows:
        lists = table[name]
        return Rows(np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths(), np.int64))]), numbers)

    numbers = np.asarray(table["numbers"].flatten(), np.float64).reshape(table.num_rows, -1)
    return rows("content", np.zeros((table.num_rows, 0))), rows("metadata", numbers)


def _tally(viewed: DataFrame, size: int, slots: Callable[[tuple[Rows, Rows]], Iterable[np.ndarray]], least: int = 1) -> np.ndarray:
    """How often ``slots`` names each number below ``size``, over all rows; counts below ``least`` become 0."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for found in slots(_views(batch)) if batch.num_rows else ():
                counts += np.bincount(found, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = viewed.mapInArrow(counted, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    counts = np.zeros(size, np.int64)
    counts[np.asarray(found["slot"], np.int64)] = np.asarray(found["n"], np.int64)
    return counts


def _exchange(viewed: DataFrame, models: list[ViewModel], share: float, labelled: list[Rows], labels: np.ndarray) -> list[LogisticModel]:
    """What each view learns from the other: log odds of its words in the documents the other is surest about.

    The labelled rows count too. Each view labels ``share`` of all others, as many of them good as of the labelled; scores are told apart in steps of ``SCORE_STEP``,
    and rows on one step get their label together. A view that scores all rows alike labels none.
    """
    good = labels.mean()
    steps = int(2 * MOST_SCORE / SCORE_STEP) + 1

    def step(model: ViewModel, view: Rows) -> np.ndarray:
        return np.round((np.clip(model.scores(view), -MOST_SCORE, MOST_SCORE) + MOST_SCORE) / SCORE_STEP).astype(np.int64)

    scores = _tally(viewed, 2 * steps, lambda views: [step(m, v) + i * steps for i, (m, v) in enumerate(zip(models, views))])
    bounds = []
    for counts in scores.reshape(2, steps):
        below = np.cumsum(counts)
        low = np.searchsorted(below, below[-1] * share * (1 - good), "left")
        high = np.searchsorted(below, below[-1] * (1 - share * good), "right")
        bounds.append((min(low, steps // 2 - 1), max(high, steps // 2 + 1)) if low < high else (-1, steps))

    def told(views: tuple[Rows, Rows]) -> Iterator[np.ndarray]:
        for learner, teacher in ((0, 1), (1, 0)):
            found = step(models[teacher], views[teacher])
            for label, rows in enumerate((found <= bounds[teacher][0], found >= bounds[teacher][1])):
                yield views[learner].take(np.flatnonzero(rows)).words.astype(np.int64) + (2 * learner + label) * BUCKETS

    counts = _tally(viewed, 4 * BUCKETS, told, least=3).reshape(2, 2, BUCKETS)
    for learner, rows in enumerate(labelled):
        for label in (0, 1):
            counts[learner, label] += np.bincount(rows.take(np.flatnonzero(labels == label)).words, minlength=BUCKETS)
    shares = (counts + 1) / (counts.sum(axis=2, keepdims=True) + BUCKETS)
    odds = np.log(shares[:, 1] / shares[:, 0]) * (counts.sum(axis=1) >= 3)
    return [LogisticModel(words=words.astype(np.float32)) for words in odds]


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on a bounded sample of the labelled documents and on all others.

    ``labels`` has unique ``doc_id`` and ``quality`` (1 good, 0 bad). Executors turn all texts
    into word buckets and measures, written once; the driver gets those of the sample, and counts by bucket. Of rows
    that share a sampled id, one is learned from. A quarter of the sample is held out to calibrate the views and to set the threshold.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = written(sampled(labels, LABELLED_ROWS), "labelled")
    viewed = written(
        documents.select("doc_id", "text", _page().alias("page"))
        .mapInArrow(_viewed, "doc_id bigint, content array<int>, metadata array<int>, numbers array<float>"),
        "views",
    )
    sample = viewed.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow().combine_chunks()
    if not len(sample):
        return QualityModel(ViewModel(), ViewModel(), [(1.0, 0.0)] * 2)
    rest = viewed.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    views, truth = _views(sample.to_batches()[0]), np.asarray(sample["quality"])
    order = np.random.default_rng(13).permutation(len(truth))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    learned = [view.take(used) for view in views]
    models = [ViewModel().fitted(view, truth[used]) for view in learned]
    for number in range(ROUNDS if truth[used].min() < truth[used].max() else 0):
        told = _exchange(rest, models, EXCHANGED_SHARE * (number + 1), learned, truth[used])
        models = [ViewModel(news).fitted(view, truth[used]) for news, view in zip(told, learned)]
    model = QualityModel(*models, [calibration(m.scores(v.take(held)), truth[held]) for v, m in zip(views, models)])
    kept = np.sort(model.scores(*(view.take(held) for view in views))[truth[held] == 1])
    if len(kept):
        model.threshold = min(0.0, float(kept[int((1 - KEPT_SHARE) * len(kept))]) - 0.5)
    return model


def quality_score(model: QualityModel) -> Column:
    """Column of log odds of good quality, from the columns ``text``, ``source`` and ``lang``.

    Null text counts as empty, null metadata as not stated.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, pages: pa.Array) -> pa.Array:
        scores = [model.scores(content, metadata) for _, _, content, metadata in _both_views(texts, pages)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score("text", _page())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of good quality, and whether to keep the document.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``p_good``, ``kept``. Rows are judged
    on their own, so repeated rows get equal results. A model without labels keeps everything.
    """
    scored = documents.select("doc_id", quality_score(model).alias("score"))
    return scored.select("doc_id", (1 / (1 + F.exp(-F.col("score")))).alias("p_good"), (F.col("score") >= model.threshold).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    return score_quality(documents, train_quality(documents, read_table(spark, tables_dir, "labels")))
