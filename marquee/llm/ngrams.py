"""Byte n-grams of whole texts as hashed feature ids."""

from __future__ import annotations

import numpy as np

#: Odd multipliers: one mixes the bytes of an n-gram, one spreads the result.
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def ngram_ids(text: str | None, orders: tuple[int, ...], bits: int, lower: bool = False) -> np.ndarray:
    """Distinct ids (0 .. 2^bits - 1, ascending) of the UTF-8 n-grams of
    ``text``, which is padded with a space on either side. A missing or empty
    text has none."""
    if not text:
        return np.empty(0, np.int32)
    data = np.frombuffer(f" {text.lower() if lower else text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    data += np.uint64(1)
    seen = np.zeros(1 << bits, bool)
    for n in orders:
        if len(data) >= n:
            codes = data[: len(data) - n + 1].copy()
            for k in range(1, n):
                codes *= STEP
                codes += data[k : len(data) - n + 1 + k]
            codes ^= codes >> np.uint64(32)
            codes *= SPREAD
            seen[codes >> np.uint64(64 - bits)] = True
    return np.flatnonzero(seen).astype(np.int32)
