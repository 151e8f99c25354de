"""Words of whole texts as 64-bit hashes, computed on Arrow's UTF-8 buffers.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased first, all else is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS = np.multiply.accumulate(np.full(1 << 12, _BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs differ in every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset :][: len(batch) + 1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def _powers(n: int) -> np.ndarray:
    global _POWERS
    while len(_POWERS) < n:
        _POWERS = np.concatenate([_POWERS, _POWERS * _POWERS[-1]])
    return _POWERS


def word_hashes(texts: pa.Array, tails: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    Null and empty texts have no words. If ``tails`` is given and there are words, the
    last two bytes of each word are appended to it as one array.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if n and texts.null_count:
        texts = texts.fill_null("")
    if not n:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    if last == first:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    bounds = bounds - first
    inside = ~_SPACE[data]
    # A word starts where its byte follows a space, or at the first byte of a text.
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[heads] = inside[heads]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    positions = np.flatnonzero(inside)
    first_of_word = np.searchsorted(positions, at)
    lengths = np.diff(np.append(first_of_word, len(positions)))
    place = np.arange(len(positions)) - np.repeat(first_of_word, lengths)
    if tails is not None:
        ends = positions[first_of_word + lengths - 1]
        tails.append(_LOWER[data[ends]] << np.uint64(8) | _LOWER[data[np.maximum(ends - 1, at)]])
    values = (_LOWER[data[positions]] + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first_of_word)), np.searchsorted(at, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for j in range(size):
        runs = runs * _BASE + words[j : j + count]
    return np.unique(mix(runs))
