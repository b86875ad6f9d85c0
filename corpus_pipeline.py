"""Prepare a text corpus for training: good, distinct documents without benchmark questions or secrets, as tokens.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before
kept, and returns documents with the same columns; the last returns tokens. Between
stages the documents are written to the shared checkpoint folder, so a lost executor
never costs more than the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.byte_pairs import RANKS_FILE, encode_documents
from flightdeck.llm.contamination import find_contamination
from flightdeck.llm.near_duplicates import near_duplicates
from flightdeck.llm.quality import quality_score, train_quality
from flightdeck.llm.secrets import train_network, without_secrets
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: Per cent of their united shingles that documents share at least if only one of them is kept.
SAME_PERCENT = 80


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the given ids, written first so that Spark sees when they are few enough to send to the texts."""
    return docs.join(written(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects.

    Every row is judged by its own text and metadata, so null or empty texts and missing ids
    are judged like any other.
    """
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model) >= model.threshold)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows without an id stay, and so does every row that carries the kept document's id.
    """
    repeats = near_duplicates(docs, percent=SAME_PERCENT).where("not kept and doc_id is not null").select("doc_id").distinct()
    return _without(docs, repeats)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question.

    Null and empty texts and rows without an id stay.
    """
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return _without(docs, found)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew. Every row stays."""
    hidden = docs.withColumn("text", without_secrets(F.col("text"), train_network(docs)))
    return hidden.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    The vocabulary is the 50k one in the folder that ``TOKENIZER_DIR`` names. A null text has no tokens.
    """
    tokens = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return tokens.select("doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", hide_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
