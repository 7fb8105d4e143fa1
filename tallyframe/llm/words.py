"""Words and word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import xxhash


class WordHashes(dict):
    """Hash of each word met so far; starts anew at ``limit`` words, so that memory stays bounded."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def grouped(texts: Iterable[Sized], size: int) -> Iterator[list]:
    """Texts in groups of about ``size`` words or shingles; one group is held at a time."""
    group, total = [], 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A different pseudo-random order of 64-bit hashes for each seed."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; shorter texts are one run, texts without words none.

    A-Z count as a-z; words end at spaces and ASCII control white space.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    runs = h[:len(h) - size + 1].copy()
    for k in range(1, size):
        runs = mix(runs, k) + h[k:len(h) - size + 1 + k]
    return np.unique(mix(runs, size))
