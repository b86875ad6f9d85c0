"""Benchmark questions in the corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Runs of
eight template words are hash-joined between the corpus and the benchmark: first each
question's rarest ones, then, for the pairs that share one, all of them. The
values behind the placeholders of joined runs must then map one to one, as
they do where a question was copied with its values exchanged. Each place where a text
holds the question is judged on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.linear import _LETTERS_ONLY
from flightdeck.llm.words import _SPACE, span_hashes, text_bytes, text_slices, window_hashes, word_spans
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

WINDOW_WORDS = 8
#: Words besides placeholders that a window needs to tell a question; windows with fewer must agree word by word.
LEAST_WORDS = 2
#: Questions of fewer words are found only as whole texts, as such phrases stand in texts of any kind.
SHORTEST_WORDS = 3
#: Share of a question's windows that a document must hold, and share of its values that must map consistently.
COVERED_SHARE = 0.5
CONSISTENT_SHARE = 0.9
#: Size of the table of window hashes that preselects the corpus's windows.
FILTER_BITS = 22
#: Words that count as units after a number.
UNITS = (
    "mm cm m km in ft yd mi g kg mg lb oz t ml l s ms min h hr hours hour minutes minute seconds second days day weeks week "
    "months month years year percent dollars dollar euros euro cents cent usd eur gbp mph kph w kw kwh v a hz c f k"
).split()

_PLACEHOLDERS = np.array([0, 11, 22, 33], np.uint64)


def _hashes_of(words: Iterable[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(span_hashes(data, *word_spans(data, np.array([0, len(data)]), _LETTERS_ONLY)))


def template_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a slice's texts: hashes with placeholders, offsets, kinds of placeholder, plain hashes.

    A word with an ASCII digit is a number, and numbers without white space between them, as in
    1,000 or 3.5, are one. A unit is one of
    ``UNITS`` after a number. A name is a word with a capital ``A-Z`` that does not begin a sentence or line.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        empty = np.zeros(0, np.uint64)
        return empty, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64), empty
    starts, ends = word_spans(data, offsets, _LETTERS_ONLY)
    plain = span_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
    number = digits[ends] > digits[starts]
    after_number = np.concatenate([[False], number[:-1]])
    breaks = np.isin(data, np.frombuffer(b".!?:;\n\r\"", np.uint8))
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    broken = np.concatenate([[0], np.cumsum(breaks)])
    previous = np.concatenate([[0], ends[:-1]])
    name = (data[starts] >= 65) & (data[starts] < 91) & (broken[np.minimum(starts + 1, len(data))] == broken[previous])
    unit = after_number & np.isin(plain, _hashes_of(UNITS))
    kinds = np.select([number, unit, name], [1, 2, 3], 0)
    row_first = np.searchsorted(starts, offsets)
    spaces = np.concatenate([[0], np.cumsum(_SPACE[data])])
    kept = ~(number & after_number & (spaces[starts] == spaces[previous]))
    kept[row_first[:-1][row_first[:-1] < len(kept)]] = True
    firsts = np.flatnonzero(kept)
    plain = span_hashes(data, starts[firsts], ends[np.append(firsts[1:], len(kept)) - 1])
    kinds = kinds[firsts]
    hashes = np.where(kinds > 0, _PLACEHOLDERS[kinds], plain)
    return hashes, np.concatenate([[0], np.cumsum(kept)])[row_first], kinds, plain


def template_windows(rows: DataFrame, key: str, buckets: np.ndarray | None = None, short: Iterable[int] = ()) -> DataFrame:
    """Every window of template words: ``key``, ``window`` (its hash), ``place`` in the text, ``slots`` (its values).

    A window with placeholders is also returned by its plain words, with ``exact`` set, and one
    with fewer than ``LEAST_WORDS`` words besides them only so. ``buckets`` marks the hash buckets worth returning;
    ``short`` has further lengths, whose windows are returned by their plain words.
    """
    lengths = [WINDOW_WORDS, *short]

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            for start, texts in text_slices(batch["text"]):
                words, offsets, kinds, plain = template_words(texts)
                slots = np.concatenate([[0], np.cumsum(kinds > 0)])
                for length, exact in [(WINDOW_WORDS, False), *((length, True) for length in lengths)]:
                    hashes, ends, at = window_hashes(plain if exact else words, offsets, length)
                    last = np.minimum(at + length, np.repeat(offsets[1:], np.diff(ends)))
                    held = slots[last] - slots[at]
                    if length < WINDOW_WORDS:
                        kept = last - at == length
                    else:
                        kept = held > 0 if exact else (held == 0) | (last - at - held >= LEAST_WORDS)
                    if buckets is not None:
                        kept &= buckets[hashes >> np.uint64(64 - FILTER_BITS)]
                    kept = np.flatnonzero(kept)
                    owners = np.searchsorted(ends, kept, "right") - 1
                    values = [plain[a:b][kinds[a:b] > 0].view(np.int64) for a, b in zip(at[kept], last[kept])]
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(owners + start)), pa.array(hashes[kept].view(np.int64)), pa.array(kept - ends[owners]),
                         pa.array(values, pa.list_(pa.int64())), pa.array(np.full(len(kept), exact)), pa.array((last - at)[kept])],
                        [key, "window", "place", "slots", "exact", "length"],
                    )

    schema = f"{key} bigint, window bigint, place bigint, slots array<bigint>, exact boolean, length bigint"
    return rows.select(key, "text").mapInArrow(windows, schema)


def _sharing_pairs(windows: DataFrame, questions: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, item_id)`` that may share enough of the question's windows.

    Whoever holds ``COVERED_SHARE`` of a question's places also holds one of its rarest, if
    these are one more than may be missing. So windows that very many texts share are not joined.
    """
    counts = windows.groupBy("window").agg(F.count("*").alias("rows"))
    asked = questions.join(counts, "window", "left").select(
        "item_id", "asked_at", "window", "asked_exact", F.coalesce("rows", F.lit(0)).alias("rows")
    )
    rare = None
    for some in (asked, asked.where("not asked_exact")):
        places = some.groupBy("item_id", "asked_at").agg(F.sum("rows").alias("rows"), F.collect_set("window").alias("windows"))
        item = Window.partitionBy("item_id")
        missing = F.count("*").over(item) * (1 - COVERED_SHARE)
        place = F.row_number().over(item.orderBy("rows", "asked_at"))
        chosen = places.select("item_id", "windows", (place <= F.floor(missing) + 1).alias("chosen")).where("chosen")
        chosen = chosen.select("item_id", F.explode("windows").alias("window"))
        rare = chosen if rare is None else rare.union(chosen)
    return windows.select("doc_id", "window").join(rare.distinct(), "window").select("doc_id", "item_id").distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark questions.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Returns one row per document and question found in it:
    ``doc_id``, ``item_id``, ``covered`` (share of the question's windows) and
    ``consistent`` (share of its placeholder values that map to one value each), at the place that holds most. Null and empty
    texts hold nothing. A question of three to seven words is found where it stands word by
    word, and any question of under eight as a whole text, also with other values.
    Rows that share an id count as one document or question; rows without one are left out.
    """
    questions = template_windows(benchmark.where("item_id is not null"), "item_id").withColumnsRenamed(
        {"slots": "asked", "place": "asked_at", "exact": "asked_exact", "length": "asked_length"}
    )
    short = questions.where(F.col("asked_length").between(SHORTEST_WORDS, WINDOW_WORDS - 1)).select("asked_length").distinct()
    bucket = F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bucket")
    buckets = np.zeros(1 << FILTER_BITS, bool)
    buckets[np.asarray(questions.select(bucket).distinct().toArrow()["bucket"], np.int64)] = True
    windows = written(
        template_windows(documents.where("doc_id is not null"), "doc_id", buckets, [r[0] for r in short.collect()]), "template-windows"
    )
    found = _sharing_pairs(windows, questions).join(questions, "item_id").join(windows, ["doc_id", "window"])
    # Words may have been put in or left out, so the windows of a pair are also judged together, as shift null.
    shifts = F.explode(F.array(F.col("place") - F.col("asked_at"), F.lit(None)))
    pair = ["doc_id", "item_id", "shift"]
    template = ~F.col("asked_exact")
    # A window that agrees word by word has the question's own values, whatever counts as a value in the text.
    agreed = F.when(F.col("asked_exact") | F.col("exact") | (F.size("slots") != F.size("asked")), F.col("asked")).otherwise(F.col("slots"))
    first = F.min_by(F.struct(agreed.alias("slots"), "asked"), "place")
    covered = (
        found.withColumn("shift", shifts).groupBy(*pair, "asked_at")
        .agg(first.alias("first"), F.max(template).alias("template")).select(*pair, "asked_at", "template", "first.*")
    )
    held = covered.groupBy(pair).agg(
        F.count("*").alias("windows"), F.count_if("template").alias("templates"), F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("asked", "slots")))).alias("values")
    )
    sizes = questions.groupBy("item_id").agg(
        F.countDistinct("asked_at").alias("size"), F.count_if(template).alias("template_size")
    )
    # Windows that must agree word by word do not count against a question with other values.
    share = F.greatest(F.col("windows") / F.col("size"), F.try_divide("templates", "template_size"))
    one_to_one = F.greatest(F.size("values"), F.lit(1))
    distinct = F.size(F.array_distinct("values.asked"))
    places = (
        held.join(sizes, "item_id")
        .select(*pair, share.alias("covered"),
                F.when(F.size("values") == 0, 1.0).otherwise(distinct / one_to_one).alias("consistent"))
        .where((F.col("covered") >= COVERED_SHARE) & (F.col("consistent") >= CONSISTENT_SHARE))
    )
    best = F.max(F.struct("covered", "consistent")).alias("best")
    return places.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` that holds a question of ``benchmark``, and which."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
