"""Word sequences of texts as 64-bit hashes, for numpy code inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers that spread bits (from the SplitMix64 and xxHash mixers).
SPREAD = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xC2B2AE3D27D4EB4F)
# Distinct words whose hashes a task remembers at a time.
REMEMBERED = 500_000


class WordHashes(dict):
    """Hash of each word, computed when first met.  ``bytes.split`` parts words
    at exactly space, tab, line feed, vertical tab, form feed and carriage return."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * SPREAD + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FOLD
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from the hashes of the words.

    Windows are doubled: two that stand side by side make one of twice the
    length, and two that overlap make the last step.
    """
    if len(hashes) < length:
        return hashes[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        hashes = _joined(hashes[: len(hashes) - step], hashes[step:])
        size += step
    return hashes
