"""Word shingles of whole texts as sorted 64-bit codes."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: Words whose codes a worker remembers.
REMEMBERED = 200_000


class _WordCodes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


WORD_CODES = _WordCodes()


def mix(codes: np.ndarray) -> np.ndarray:
    """Spreads codes evenly over 64 bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * SPREAD
    codes = (codes ^ (codes >> np.uint64(29))) * STEP
    return codes ^ (codes >> np.uint64(32))


def word_codes(text: str | None) -> np.ndarray:
    """Codes of the words, which ASCII white space separates; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(WORD_CODES.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct shingles of ``width`` words, ascending. A shorter text is one
    shingle; a text without words has none."""
    words = word_codes(text)
    width = min(width, len(words))
    if not width:
        return words
    codes = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        codes = mix(codes + words[k : len(words) - width + 1 + k])
    return np.unique(codes)
