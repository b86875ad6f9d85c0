"""Spelling variants of words, found through pivotal grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. All bigrams are
ordered from rare to common. A word's *prefix* is its three rarest bigrams, and its two *pivots* are disjoint
bigrams of the prefix, the rarest such pair. One edit touches one of two disjoint bigrams at most, so of two near words, the one
whose prefix ends with the rarer bigram has a pivot that is unharmed in the other word's prefix.

An unharmed bigram has the edit on one side only. So it keeps its place counted from the other side, and
all letters there are equal. Of the letters on the edited side, the first or the last half is equal too. The index is
looked up by all of this at once, which leaves few candidates however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import mix, span_hashes
from flightdeck.storage import written

#: A word is a longest run of these letters; only A-Z are lower-cased.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters and occurrences that a word needs to take part.
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: Bigrams are counted in this many buckets.
GRAMS = 1 << 16
_PARTS = (np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the words of the whole texts that are long and frequent enough. A null text has none."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("run"))
    # Spellings are counted as they stand first, so that each is lower-cased once.
    spellings = runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count("*").alias("n"))
    counts = spellings.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words of a batch, and ``len + 1`` offsets into them."""
    texts = words.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)


def _grams(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bigrams of the words start, and their buckets."""
    inside = np.ones(len(points), bool)
    inside[offsets[1:][np.diff(offsets) > 0] - 1] = False
    at = np.flatnonzero(inside)
    return at, ((points[at] << np.uint32(8)) ^ points[at + 1]).astype(np.int64) % GRAMS


def _counted_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(GRAMS, np.int64)
    for batch in batches:
        counts += np.bincount(_grams(*_letters(batch["word"]))[1], minlength=GRAMS)
    grams = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts[grams])], ["gram", "n"])


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often each bigram bucket occurs in the words; at most ``GRAMS`` numbers reach this process."""
    found = words.select("word").mapInArrow(_counted_grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(GRAMS, np.int64)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    return counts


def disjoint_pivots(places: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Mark the two bigrams of each row that don't overlap and cost least together.

    Each row holds three places in ascending order. ``single[j]`` is the cheapest bigram that ends before
    bigram ``j`` begins; the best pair ends with the ``j`` where that and its own cost add up to least.
    """
    rows = np.arange(len(places))
    total, pair = np.full(len(places), np.iinfo(np.int64).max), np.zeros((len(places), 2), np.int64)
    for j in range(1, places.shape[1]):
        apart = places[:, :j] + 2 <= places[:, j : j + 1]
        earlier = np.where(apart, costs[:, :j], np.iinfo(np.int64).max)
        single = earlier.argmin(axis=1)
        better = apart.any(axis=1)
        better[better] = earlier[better, single[better]] + costs[better, j] < total[better]
        total[better] = earlier[better, single[better]] + costs[better, j]
        pair[better] = np.column_stack([single[better], np.full(int(better.sum()), j)])
    chosen = np.zeros(places.shape, bool)
    chosen[rows, pair[:, 0]] = chosen[rows, pair[:, 1]] = True
    return chosen


def _prefixes(at: np.ndarray, words: np.ndarray, ranks: np.ndarray, counts: np.ndarray):
    """The prefix bigrams of every word: their places, words and pivot marks, and each word's last rank.

    Bigrams of equal rank as the third one belong to the prefix too. One edit
    makes two new bigrams at most, so the first five hold every pivot of a near word.
    """
    order = np.lexsort((at, ranks, words))
    at, words, ranks, counts = at[order], words[order], ranks[order], counts[order]
    starts = np.searchsorted(words, np.arange(words[-1] + 1))
    place = np.arange(len(at)) - starts[words]
    last = ranks[starts + 2]
    three = starts[:, None] + np.arange(3)
    by_place = np.take_along_axis(three, at[three].argsort(axis=1), axis=1)
    pivot = np.zeros(len(at), bool)
    pivot[by_place[disjoint_pivots(at[by_place], counts[by_place])]] = True
    kept = (place < 5) & (ranks <= last[words])
    return at[kept], words[kept], pivot[kept], last


def _index(counts: np.ndarray):
    """Rows to look up words by: each prefix bigram with what must be equal if the edit lies on one side of it."""
    ranks = np.empty(GRAMS, np.int64)
    ranks[np.lexsort((np.arange(GRAMS), counts))] = np.arange(GRAMS)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, offsets = _letters(batch["word"])
            at, grams = _grams(points, offsets)
            owners = np.searchsorted(offsets, at, "right") - 1
            at, owners, pivot, last = _prefixes(at, owners, ranks[grams], counts[grams])
            data = np.append(points, np.uint32(0)).view(np.uint8)  # so that the empty end of the last word has a place
            start, stop = offsets[owners], offsets[owners + 1]
            found = []
            for side, (same, rest) in enumerate((((start, at + 2), (at + 2, stop)), ((at, stop), (start, at)))):
                equal = span_hashes(data, 4 * same[0], 4 * same[1])
                length = rest[1] - rest[0]
                # Letters on the edited side in the shorter of the two words: as many as here, or one fewer.
                for shorter in (length, length - 1):
                    half = shorter // 2
                    for end, (a, b) in enumerate(((rest[0], rest[0] + half), (rest[1] - half, rest[1]))):
                        used = np.flatnonzero((shorter >= 0) & ((half > 0) | (end == 0)))
                        part = span_hashes(data, 4 * a[used], 4 * b[used])
                        key = equal[used] * _PARTS[side] + part * _PARTS[2 + end] + shorter[used].astype(np.uint64) * _PARTS[4]
                        found.append((mix(key), used))
            used = np.concatenate([u for _, u in found])
            words = pa.array(owners[used])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([k for k, _ in found]).view(np.int64)), batch["word"].take(words), batch["n"].take(words),
                 pa.array(last[owners[used]].astype(np.int32)), pa.array(pivot[used])],
                ["key", "word", "n", "last", "pivot"],
            )

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each two distinct words one edit apart, in both directions.

    ``words`` has distinct values of ``word``, of three bigrams or more, and their counts ``n``.
    The index has some twenty rows a word, which Spark can't foresee; so its join is told to shuffle them, as a
    broadcast would gather them in the driver.
    """
    index = words.select("word", "n").mapInArrow(
        _index(gram_counts(words)), "key bigint, word string, n bigint, last int, pivot boolean"
    )
    near = index.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    # Most rows meet no other word; the cheap comparisons come before the letters are compared.
    pairs = (
        index.where("pivot").join(near.hint("merge"), "key")
        .where("last <= near_last and word <> near and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n")
    )
    return pairs.select(F.inline(F.expr(
        "array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n))"
    ))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: where the forms end. Steps double, and each form is twice as frequent as its word."""
    steps = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(
            steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of a ``text`` column, each with the more frequent word that it is a variant of.

    Returns ``word``; its count ``n``; ``n_near``, the number of near words; ``form``, the most frequent near word (the
    first in code-point order of several) if it occurs at least twice as often, else null, and its count ``form_n``;
    and ``root``, the word reached by following forms to the last. Words need ``least_letters`` letters,
    four at least, and ``least_count`` occurrences. Null and empty texts have no words; other columns are ignored.
    """
    if least_letters < 4:
        raise ValueError("words need at least four letters")
    words = written(word_counts(documents, least_letters, least_count), "word-counts")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("form"))).alias("best")
    )
    accepted = -F.col("best.fewer") >= 2 * F.col("n")
    near = written(
        best.select("word", "n_near", F.when(accepted, F.col("best.form")).alias("form"), F.when(accepted, -F.col("best.fewer")).alias("form_n")),
        "near-words",
    )
    return (
        words.join(near.hint("merge"), "word", "left").join(_roots(near.where("form is not null")).hint("merge"), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
    )
