"""Word hashes of texts in numpy, for operators that work on word sequences inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers that tell the places inside a window apart.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that minima over different multiples of them are independent."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the windows of ``size`` words; a shorter text is one window, an empty one has none."""
    words = word_hashes(text)
    if len(words) == 0:
        return words
    if len(words) < size:
        padded = np.zeros(size, np.uint64)
        padded[: len(words)] = words
        words = padded
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total += mix(words[i : i + len(total)]) * _PLACES[i]
    return np.unique(mix(total))
