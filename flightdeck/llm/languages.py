"""Languages of web pages from several kinds of evidence, combined by Bayes' rule.

What speaks for a language: the words of the page's text, the language that its markup declares,
and its address. How reliable declarations are is counted over all pages. The address
gives the prior: shares of languages on the page's host, smoothed by those of its
domain, of its address suffix, and of all pages, so that rare hosts lean on
wider groups. A page's own share is taken out of its groups before it is judged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.linear import BUCKETS, collected_texts, word_rows
from flightdeck.llm.words import text_slices
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

#: About how many texts of each language the word likelihoods are learned from at most; rarer languages give all theirs.
LABELLED_ROWS = 2_000
#: Pages that the next wider group counts for in a group's language shares.
SMOOTHING = 5.0
#: Distinct words that count in full; longer texts weigh no more, as their words are not independent.
TELLING_WORDS = 40
LEVELS = ("host", "domain", "suffix", "everything")


def word_likelihoods(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each word bucket in each.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``, a bounded number of rows.
    """
    table, rows = collected_texts(labelled)
    spoken = np.array(table["lang"].to_pylist(), dtype=object)
    languages = sorted(set(spoken))
    owner = np.repeat(np.searchsorted(languages, spoken) if languages else spoken, np.diff(rows.offsets)).astype(np.int64)
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    np.add.at(counts, (owner, rows.words), 1)
    return languages, np.log((counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)).astype(np.float32)


def _page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language and address groups of each page; missing parts are empty."""
    hidden = r"(?is)<(script|style|nav|footer|aside)\b[^>]*>.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    labels = F.split(host, r"\.")
    return pages.select(
        "page_id",
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.coalesce(F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit("")).alias("declared"),
        host.alias("host"),
        F.concat_ws(".", F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2)).alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
        F.lit("").alias("everything"),
    )


def _by_text(evidence: DataFrame, words: np.ndarray) -> DataFrame:
    """Replace each page's text by ``by_text``, the probability of every language given its words."""
    kept = [c for c in evidence.columns if c != "text"]

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                rows = word_rows(texts)
                sums = np.concatenate([np.zeros((len(words), 1)), np.cumsum(words[:, rows.words], axis=1, dtype=np.float64)], axis=1)
                sizes = np.maximum(np.diff(rows.offsets), 1)
                scores = (np.diff(sums[:, rows.offsets], axis=1) * np.minimum(1, TELLING_WORDS / sizes)).T
                chances = np.exp(scores - scores.max(axis=1, keepdims=True))
                chances = 0.999 * chances / chances.sum(axis=1, keepdims=True) + 0.001 / len(words)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(start, len(texts)) for c in kept), pa.array(chances.tolist(), pa.list_(pa.float64()))], [*kept, "by_text"]
                )

    schema = ", ".join(f"{c} {evidence.schema[c].dataType.simpleString()}" for c in kept)
    return evidence.select(*kept, "text").mapInArrow(judged, f"{schema}, by_text array<double>")


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most probable language of every page.

    ``pages`` has ``page_id`` (bigint), ``url`` and ``html``; other columns are ignored.
    ``labelled`` is a bounded table of ``doc_id``, ``text`` and ``lang`` without nulls. Returns
    one row per page: ``page_id``, ``language``, ``probability``, and ``text_language``, what its
    words alone suggest. Missing or empty parts of a page count as no evidence; ties go to
    the first language by name. Without labelled texts the languages are null.
    """
    languages, words = word_likelihoods(labelled)
    if not languages:
        return pages.select("page_id", *(F.lit(None).cast(kind).alias(c) for c, kind in (("language", "string"), ("probability", "double"), ("text_language", "string"))))
    known = range(len(languages))
    judged = written(_by_text(_page_evidence(pages), words), "page-languages")

    def totals(*groups: str) -> DataFrame:
        sums = F.array(*(F.sum(F.get("by_text", F.lit(n))) for n in known))
        return judged.groupBy(*groups).agg(sums.alias(f"{groups[-1]}_pages"))

    joined = judged
    for level in (*LEVELS[:-1], "declared"):
        joined = joined.join(totals(level), level)
    joined = joined.join(F.broadcast(totals("everything")), "everything")

    def share(level: int, n: int) -> Column:
        """Share of language ``n`` among the other pages of the group, smoothed by the wider ones."""
        if level == len(LEVELS):
            return F.lit(1 / len(languages))
        others = F.zip_with(f"{LEVELS[level]}_pages", "by_text", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        return (F.get(others, F.lit(n)) + SMOOTHING * share(level + 1, n)) / (size + SMOOTHING)

    def declares(n: int) -> Column:
        """How often pages of language ``n`` declare what this page declares."""
        return (F.get("declared_pages", F.lit(n)) + 0.5) / (F.get("everything_pages", F.lit(n)) + 1)

    weights = F.array(*(share(0, n) * declares(n) * F.get("by_text", F.lit(n)) for n in known))
    names = F.array(*map(F.lit, languages))
    most = joined.select("page_id", "by_text", weights.alias("weights"))
    return most.select(
        "page_id",
        F.get(names, F.array_position("weights", F.array_max("weights")).cast("int") - 1).alias("language"),
        (F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        F.get(names, F.array_position("by_text", F.array_max("by_text")).cast("int") - 1).alias("text_language"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of ``pages``; word likelihoods come from ``documents`` of stated language."""
    documents = read_table(spark, tables_dir, "documents").where("text is not null and lang is not null")
    sizes = documents.groupBy("lang").agg(F.count("*").alias("size"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    labelled = documents.join(F.broadcast(sizes), "lang").where(chance * F.col("size") < LABELLED_ROWS).select("doc_id", "text", "lang")
    return identify_languages(read_table(spark, tables_dir, "pages"), labelled)
