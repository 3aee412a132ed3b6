"""Per-word numbers for text models, computed once for each distinct word of a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Distinct words whose numbers a task remembers at a time.
REMEMBERED = 400_000


def ngram_buckets(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of each word with a blank before and after it.

    Gives the buckets of all words in a row and where each word's begin.  A word
    of n bytes has n trigrams, so no word is without one.
    """
    flat = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    # Two codes after each word reach into the next one.
    inside = np.arange(int(lengths.sum())) + 2 * np.repeat(np.arange(len(words)), lengths)
    hashed = codes[inside] * np.uint32(2654435761)
    return ((hashed >> np.uint32(8)) % np.uint32(buckets)).astype(np.int64), starts


class WordRows:
    """A row of numbers for each distinct word, from ``compute(words)``."""

    def __init__(self, width: int, compute: Callable[[list[bytes]], np.ndarray]):
        self.compute = compute
        self.width = width
        self.forget()

    def forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.rows = np.empty((0, self.width), np.float32)

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all words of the texts in a row, and the words of each text."""
        if len(self.index) > REMEMBERED:
            self.forget()
        new = list({w for text in texts for w in text if w not in self.index})
        if new:
            self.rows = np.concatenate([self.rows, self.compute(new).astype(np.float32)])
            self.index.update(zip(new, range(len(self.index), len(self.rows)), strict=True))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter((i for text in texts for i in map(self.index.__getitem__, text)), np.int64, int(sizes.sum()))
        return at, sizes


def text_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the rows of each text; 0 for a text without words."""
    sums = np.zeros((len(sizes), *values.shape[1:]), np.float64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        sums[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.float64)
    return sums
