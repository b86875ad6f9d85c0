"""Pack tokenised documents into training sequences of near-equal length.

Documents are cut into pieces: whole sequences first, and what is left over in one or two pieces
and a short one. The leftover pieces of a few million tokens at a time are divided among sequences by
Karmarkar-Karp multiway differencing: the two partial partitions with the largest imbalance are merged, the fullest
sequence of one with the emptiest of the other, until one partition is left. If a sequence of it
exceeds the capacity, the number of sequences rises and differencing starts again.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm.words import text_slices
from flightdeck.sources.tables import read_table
from flightdeck.storage import written

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
#: The id that ends every document.
END_ID = 2
#: Leftover tokens that are packed together, in about 500 sequences.
BLOCK_TOKENS = 1 << 21
#: Smaller pieces are packed in bundles of about this many tokens.
GRAIN = BLOCK_TOKENS >> 15
#: Words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 700_000
#: Text tokenised at a time, in bytes.
SLICE_BYTES = 1 << 23


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space, one call for each distinct word."""

    def __init__(self, definition: str):
        self.definition = definition
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and where each text's ids begin and the last one's end.

        The tokenizer never joins a letter with a punctuation mark after it, so such marks may be
        split off first; that leaves fewer distinct words.
        """
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,;:!?()\"-])", r"\1 \2"))
        starts = np.asarray(words.offsets, np.int64)
        found = words.flatten().dictionary_encode()
        # Case matters only beside characters that combine with a letter.
        distinct = [word.lower() if word.isascii() else word for word in found.dictionary.to_pylist()]
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = list(dict.fromkeys(word for word in distinct if word not in self.known))
        if new:
            encoded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(found.indices)]
        sizes = self.ends[at + 1] - self.ends[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.ends[at] - stops[:-1], sizes)]
        return ids, stops[starts - starts[0]]


def cuts(tokens: int, capacity: int, place: float) -> list[int]:
    """Where the pieces of a document of so many tokens begin.

    Whole sequences come first. Of the rest, a last piece of a half down to a 512th is cut off, as ``place`` between 0 and 1
    tells, so that even equal documents give pieces of many sizes; more than half a sequence is halved.
    """
    whole, rest = divmod(tokens, capacity)
    starts = [capacity * n for n in range(whole)]
    if rest:
        first = capacity * whole
        last = int(rest * 2 ** (-1 - 8 * place))
        starts.append(first)
        if rest - last > capacity // 2:
            starts.append(first + (rest - last) // 2)
        if last:
            starts.append(tokens - last)
    return starts


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text, followed by ``end_id``, in pieces of at most ``capacity``.

    ``documents`` has ``doc_id`` (bigint) and ``text``. Returns ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens`` (ids of the whole document) and ``ids`` (binary, each id in four bytes, lowest
    first). A null text counts as empty and has the last id only. Names of special tokens within a text
    are ordinary text. Rows are independent, so repeated rows and null ids stay as they are.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        shared = documents.sparkSession.sparkContext.broadcast(WordTokenizer(definition.read()))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer, row = shared.value, 0
        for batch in batches:
            for start, texts in text_slices(batch["text"], SLICE_BYTES):
                ids, stops = tokenizer.encode(texts)
                ids = np.insert(ids, stops[1:], end_id).astype("<i4")
                stops = stops + np.arange(len(stops))
                sizes = np.diff(stops)
                begins = [cuts(size, capacity, (row + n) * 0.6180339887498949 % 1) for n, size in enumerate(sizes.tolist())]
                row += len(texts)
                counts = np.array([len(b) for b in begins])
                owners = np.repeat(np.arange(len(texts)), counts)
                starts = np.concatenate([np.array(b, np.int64) for b in begins])
                bounds = np.append(stops[owners] + starts, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, len(texts)).take(pa.array(owners)),
                        pa.array(starts),
                        pa.array(np.diff(bounds)),
                        pa.array(sizes[owners]),
                        pa.Array.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        pieces, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def differencing(sizes: np.ndarray, sequences: int) -> np.ndarray:
    """Divide items among ``sequences`` so that their sums come out nearly equal; returns each item's sequence.

    A partial partition is a descending row of sums. Merging keeps only the new row and how it
    was sorted; afterwards the sequences are handed down from the last partition to the items.
    """
    sums: dict[int, np.ndarray] = {}
    merges = []
    largest_first = [(-int(size), item) for item, size in enumerate(sizes)]
    heapq.heapify(largest_first)

    def row(node: int) -> np.ndarray:
        if node >= len(sizes):
            return sums.pop(node)
        single = np.zeros(sequences, np.int64)
        single[0] = sizes[node]
        return single

    while len(largest_first) > 1:
        one, other = heapq.heappop(largest_first)[1], heapq.heappop(largest_first)[1]
        merged = row(one) + row(other)[::-1]
        order = np.argsort(-merged, kind="stable").astype(np.int32)
        merged, node = merged[order], len(sizes) + len(merges)
        sums[node] = merged
        merges.append((one, other, order))
        heapq.heappush(largest_first, (int(merged[-1] - merged[0]), node))
    placed = np.zeros(len(sizes), np.int64)
    handed = {len(sizes) + len(merges) - 1: np.arange(sequences, dtype=np.int32)}
    for node in range(len(sizes) + len(merges) - 1, -1, -1):
        places = handed.pop(node)
        if node < len(sizes):
            placed[node] = places[0]
            continue
        one, other, order = merges[node - len(sizes)]
        back = np.empty_like(places)
        back[order] = places
        handed[one], handed[other] = back, back[::-1]
    return placed


def windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece; none exceeds ``capacity``, which no piece does either."""
    whole = lengths == capacity
    placed = np.zeros(len(lengths), np.int64)
    rest = np.flatnonzero(~whole)
    small = lengths[rest] < min(GRAIN, capacity // 64)
    bundles = np.empty(len(rest), np.int64)
    bundles[~small] = np.arange(int((~small).sum()))
    bundles[small] = int((~small).sum()) + np.cumsum(lengths[rest][small]) // GRAIN
    _, bundles = np.unique(bundles, return_inverse=True)
    sizes = np.bincount(bundles, lengths[rest]).astype(np.int64)
    sequences = -(-int(sizes.sum()) // capacity)
    while len(sizes):
        chosen = differencing(sizes, sequences)
        excess = np.maximum(np.bincount(chosen, sizes, sequences) - capacity, 0).sum()
        if not excess:
            placed[rest] = chosen[bundles]
            break
        sequences += max(1, int(excess) // capacity)
    placed[whole] = sequences + np.arange(int(whole.sum()))
    return placed


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length`` (bigint, from 1 to ``capacity``); all its columns stay. Pieces are dealt out by row number to
    blocks of about ``BLOCK_TOKENS`` leftover tokens, so that a key that many rows share makes no block larger. The offsets of a
    sequence leave no gap. Each block wastes one or two sequences at most unless its pieces
    are of few sizes.
    """
    numbered = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    leftover = numbered.agg(F.sum(F.when(F.col("length") < capacity, F.col("length")))).first()[0] or 0
    blocks = max(1, round(leftover / BLOCK_TOKENS))

    def placed(table: pa.Table) -> pa.Table:
        table = table.sort_by("_piece")  # so that a task run again gives the same sequences
        lengths = table["length"].to_numpy()
        sequence = windows(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - before[first]
        return (
            table.append_column("sequence_id", pa.array(table["_block"].to_numpy() << 32 | sequence))
            .append_column("offset", pa.array(offset)).drop_columns(["_piece", "_block"])
        )

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema.fields)
    return (
        numbered.withColumn("_block", F.pmod(F.xxhash64("_piece"), F.lit(blocks)))
        .groupBy("_block").applyInArrow(placed, f"{fields}, sequence_id bigint, offset bigint")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``length`` and its ``ids``, joined in the order of the offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every row of ``documents`` lies, with a checksum of its ids instead of the ids.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path)
    return packed(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
