"""Words and word shingles of whole texts as 64-bit hashes, computed column-wise with numpy.

A word is a run of characters other than the six ASCII white-space characters;
``A-Z`` compare equal to ``a-z``. Texts come as Arrow string arrays, so one call
handles every text of a slice without a Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; the arrays in use take about thirty times as much.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_PLACES = np.random.default_rng(8).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an Arrow string array into runs of rows of bounded size, with each run's first row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        stop = min(stop, start + 4096, len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice's texts, and where each text begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts from ``text_bytes`` start and end; no word spans two texts."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; ``A-Z`` hash like ``a-z``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def word_hashes(texts: pa.Array, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice from ``text_slices``.

    Returns the hashes in text order and ``len(texts) + 1`` offsets into them.
    ``separators`` marks the byte values that part words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends = word_spans(data, offsets, separators)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words of each text; repeats stay.

    A text of fewer words has one window, its whole word sequence; a text
    without words has none. Returns the hashes, their offsets by text, and each window's first word.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], sizes)
    stop = np.repeat(offsets[1:], sizes)
    total = np.zeros(len(at), np.uint64)
    for place, factor in enumerate(_PLACES[:length] if len(at) else ()):
        word = at + place
        total += np.where(word < stop, words[np.minimum(word, len(words) - 1)] * factor, np.uint64(0))
    return mix(total), ends, at


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every five-word window of a slice's texts; returns hashes and offsets like ``word_hashes``."""
    return window_hashes(*word_hashes(texts), SHINGLE_WORDS)[:2]
