"""Toxicity of whole texts by a classifier chain.

The chain predicts one category after another. Each link is a linear model on a
text's words and on the scores of the links before it. In training those
scores come from models that had not seen the row, so that later links learn how
far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.linear import LogisticModel, Rows, calibration, collected_texts, fit, held_out_scores, probability, sampled, word_rows
from flightdeck.llm.words import text_slices
from flightdeck.sources.tables import read_table

#: Labelled documents that the chain is trained on at most.
LABELLED_ROWS = 10_000
#: Words that place a toxic English text in a finer category.
INSULTS = ("idiot", "moron", "stupid", "loser", "clown")
CONTEMPT = ("trash", "scum", "worthless", "pathetic", "disgusting")
#: Beginnings of words that count as words too, in bytes: inflected and compound words share them.
STEM = 6
CATEGORIES = ("insult", "contempt", "toxic")


@dataclass
class ClassifierChain:
    """One model per category, the calibration of its scores, and the last category's threshold."""

    links: list[LogisticModel]
    calibrations: list[tuple[float, float]]
    threshold: float

    def words(self) -> np.ndarray:
        """Marks the word buckets that any link uses."""
        return np.any([link.words != 0 for link in self.links], axis=0)

    def probabilities(self, rows: Rows) -> np.ndarray:
        """One column of probabilities per category."""
        out = []
        for link, (slope, shift) in zip(self.links, self.calibrations):
            scores = np.clip(slope * link.scores(rows) + shift, -10, 10)
            rows = rows.with_numbers(scores)
            out.append(probability(scores))
        return np.column_stack(out)


def train_chain(rows: Rows, labels: np.ndarray) -> ClassifierChain:
    """Train on labelled rows; ``labels`` has one 0/1 column per category, in chain order.

    The last category's threshold is where held-out F1 is best.
    """
    links, calibrations = [], []
    scores = np.zeros(len(rows))
    for truth in labels.T:
        held_out = held_out_scores(rows, truth)
        slope, shift = calibration(held_out, truth)
        links.append(fit(rows, truth))
        calibrations.append((slope, shift))
        scores = np.clip(slope * held_out + shift, -10, 10)
        rows = rows.with_numbers(scores)
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order, -1]) if len(order) else np.zeros(0)
    if not len(hits) or hits[-1] == 0:
        return ClassifierChain(links, calibrations, 1.0)
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
    between = scores[order[best : best + 2]].mean()
    return ClassifierChain(links, calibrations, float(probability(between)))


def score_toxicity(documents: DataFrame, labelled: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Score every text for each category, the last of which decides.

    ``labelled`` holds ``doc_id``, ``text`` and a 0/1 column per category, a bounded
    number of rows. Returns one row per row of ``documents``: ``doc_id``, ``p_<category>``
    for each category, and ``toxic``. A null or empty text gets the scores of a
    text without telling words. Without labelled toxic rows nothing is toxic.
    """
    table, rows = collected_texts(labelled, STEM)
    chain = train_chain(rows, np.column_stack([np.asarray(table[c], np.float64) for c in categories]))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = chain.words()
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                chances = chain.probabilities(word_rows(texts, wanted, stem=STEM))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), *map(pa.array, chances.T), pa.array(chances[:, -1] > chain.threshold)],
                    ["doc_id", *(f"p_{c}" for c in categories), "toxic"],
                )

    columns = ", ".join(f"p_{c} double" for c in categories)
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id bigint, {columns}, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``.

    ``labels`` has one toxicity label. The finer categories of the chain are
    labelled here: toxic texts that hold words of insult, or of contempt.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = sampled(read_table(spark, tables_dir, "labels").where("toxic is not null").select("doc_id", "toxic"), LABELLED_ROWS)

    def holds(words: tuple[str, ...]):
        return ((F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({'|'.join(words)})\b")).cast("int")

    labelled = documents.where("text is not null").join(labels, "doc_id").select(
        "doc_id", "text", holds(INSULTS).alias("insult"), holds(CONTEMPT).alias("contempt"), F.col("toxic").cast("int").alias("toxic")
    )
    return score_toxicity(documents, labelled, CATEGORIES)
