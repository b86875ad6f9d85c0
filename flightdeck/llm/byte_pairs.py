"""Byte-level BPE tokens of whole texts, and texts back from tokens.

Texts are cut by the vocabulary's split pattern, and every distinct piece is merged
on its own. A segment tree over the piece's byte positions holds, at every node,
the lowest rank of a mergeable pair below it and its leftmost position. The root
names the next merge; a merge changes the leaves of the pair and its live
neighbours, and only the nodes above them are computed again. Trees of pieces of
like length lie side by side in one array, so one numpy step advances all of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.words import text_slices
from flightdeck.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose tokens a task remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 700_000
_NONE = np.int64(1) << 62


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id and ids by token, and which two ids merge into which: ``pairs`` is sorted, ``merged`` beside it."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one token per line, base64, with its rank, which is its id."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        pairs = np.array(sorted(merges), np.int64)
        return cls(tokens, ranks, pairs, np.array([merges[pair] for pair in pairs.tolist()], np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each two neighbours merge into, or a value above all ids."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NONE >> 32)


def _merge_alike(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces of at most ``width`` bytes, a power of two; one segment tree per row.

    Returns the ids of all pieces one after another, and each piece's number of ids.
    """
    byte_ids = np.array([vocabulary.ids[bytes([value])] for value in range(256)], np.int64)
    count = len(pieces)
    lengths = np.array([len(piece) for piece in pieces])
    ids = np.full((count, width + 1), -1, np.int64)
    filled = np.arange(width + 1) < lengths[:, None]
    ids[filled] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.minimum(np.arange(1, width + 2), lengths[:, None])
    before = np.tile(np.arange(-1, width), (count, 1))
    tree = np.full((count, 2 * width), _NONE)
    rows, places = np.nonzero(filled[:, 1:])
    tree[rows, width + places] = vocabulary.rank(ids[rows, places], ids[rows, places + 1]) << 32 | places
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    def update(rows: np.ndarray, leaves: np.ndarray, values: np.ndarray) -> None:
        nodes = leaves + width
        tree[rows, nodes] = values
        while nodes[0] > 1:
            nodes = nodes >> 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])

    rows = np.arange(count)
    while True:
        best = tree[rows, 1]
        mergeable = best >> 32 < _NONE >> 32
        rows, best = rows[mergeable], best[mergeable]
        if not len(rows):
            break
        place, token = best & 0xFFFFFFFF, best >> 32
        gone = after[rows, place]
        follows = after[rows, gone]
        ids[rows, place], ids[rows, gone] = token, -1
        after[rows, place] = follows
        before[rows, follows] = place
        update(rows, gone, np.full(len(rows), _NONE))
        right = np.where(follows < lengths[rows], ids[rows, follows], -1)
        update(rows, place, np.where(right >= 0, vocabulary.rank(token, right), _NONE >> 32) << 32 | place)
        previous = before[rows, place]
        has = previous >= 0
        if has.any():
            update(rows[has], previous[has], vocabulary.rank(ids[rows, previous][has], token[has]) << 32 | previous[has])
    return ids[ids >= 0], (ids >= 0).sum(axis=1)


def merge_pieces(pieces: Iterable[str], vocabulary: Vocabulary) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Merge distinct pieces of text, none empty; yields groups of pieces with their ids and numbers of ids."""
    whole: list[str] = []
    alike: dict[int, list[tuple[str, bytes]]] = {}
    for piece in pieces:
        data = piece.encode()
        if data in vocabulary.ids:
            whole.append(piece)
        else:
            alike.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
    yield whole, np.array([vocabulary.ids[piece.encode()] for piece in whole], np.int64), np.ones(len(whole), np.int64)
    for power, group in alike.items():
        step = max(1, (1 << 19) >> power)
        for start in range(0, len(group), step):
            texts, datas = zip(*group[start : start + step])
            yield list(texts), *_merge_alike(datas, 1 << power, vocabulary)


class Encoder:
    """Turns texts into token ids, remembering the tokens of pieces it has met.

    Broadcast as a whole, one encoder serves all tasks of a Python worker.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and where each text's ids begin and the last one's end."""
        split = [self.pattern.findall(text) for text in texts]
        pieces = [piece for parts in split for piece in parts]
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        for group, ids, sizes in merge_pieces(set(pieces).difference(self.known), self.vocabulary):
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.ends[at + 1] - self.ends[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.ends[at] - stops[:-1], sizes)]
        return ids, stops[np.cumsum([0, *map(len, split)])]


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text, and the text that the ids decode to.

    ``documents`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``token_ids`` (array of int) and
    ``decoded`` (binary). A null text counts as empty and has no tokens. Rows are
    independent, so repeated rows and null ids stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(Vocabulary.read(ranks_path)))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                ids, stops = encoder.encode(texts.to_pylist())
                tokens = ids.tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, len(texts)),
                        pa.ListArray.from_arrays(stops.astype(np.int32), ids),
                        pa.array([decode(tokens[a:b], encoder.vocabulary) for a, b in zip(stops, stops[1:])], pa.binary()),
                    ],
                    ["doc_id", "token_ids", "decoded"],
                )

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, token_ids array<int>, decoded binary")


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Texts (``doc_id``, ``text``) from rows of ``doc_id`` and ``token_ids``; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary.read(ranks_path))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(ids or (), shared.value).decode(errors="replace") for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decoded, "doc_id bigint, text string")


def document_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every row of ``documents``.

    ``ranks_path`` defaults to the 50k vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(read_table(spark, tables_dir, "documents"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
