"""Packing: every token in one place, sequences within their capacity, little padding. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightdeck.llm.packing import END_ID, TOKENIZER_FILE, cuts, differencing, packed, sequences, token_pieces, windows


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_sequences_hold_every_document_exactly_once(spark, tokenizer_path):
    texts = [None, "", "  \n", "Hello, world!", "Isn't it (odd)?", "İstanbul École K", "<|endoftext|> a<|startoftext|>.",
             "日本語 текст", "w" * 3000, "Some words, and more words. " * 900, "x"]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    want = {n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID] for n, text in enumerate(texts)}
    documents = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id bigint, text string, offset int")
    placed = packed(token_pieces(documents, tokenizer_path, capacity=64), capacity=64)
    joined = {row.sequence_id: np.frombuffer(row.ids, "<i4") for row in sequences(placed).collect()}
    assert max(map(len, joined.values())) <= 64
    found = {n: {} for n in want}
    for row in placed.collect():
        ids = joined[row.sequence_id][row.offset : row.offset + row.length].tolist()
        assert len(ids) == row.length and row.doc_tokens == len(want[row.doc_id])
        found[row.doc_id][row.start] = ids
    assert {n: [i for start in sorted(parts) for i in parts[start]] for n, parts in found.items()} == want
    assert sum(map(len, joined.values())) == sum(map(len, want.values()))


def test_no_documents_give_no_pieces(spark, tokenizer_path):
    assert packed(token_pieces(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path)).collect() == []


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1, 12_000, 1500), np.full(900, 2731), np.full(3000, 1), np.full(40, 4096), np.array([7]),
])
def test_windows_waste_little(lengths):
    pieces = np.array([b - a for n, size in enumerate(lengths.tolist())
                       for starts in [[*cuts(size, 4096, n * 0.618 % 1), size]] for a, b in zip(starts, starts[1:])])
    assert pieces.sum() == lengths.sum() and pieces.min() > 0 and pieces.max() <= 4096
    sums = np.bincount(windows(pieces, 4096), pieces)
    assert 0 < sums.min() and sums.max() <= 4096
    assert len(sums) <= 1 + 1.05 * lengths.sum() / 4096


def test_differencing_divides_evenly():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(differencing(sizes, 2), sizes)) == [14, 16]  # worked by hand
    many = np.random.default_rng(2).integers(1, 1000, 4000)
    sums = np.bincount(differencing(many, 100), many, 100)
    assert np.ptp(sums) <= 2
