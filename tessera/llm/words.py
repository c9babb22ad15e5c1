"""Find words in whole texts, many texts at a time, and give each word and word shingle a 64-bit key."""

from __future__ import annotations

import numpy as np

from tessera.llm.batches import MIX, slice_keys

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text as plain words between spaces, and where each word starts and ends; no word crosses texts."""
    text = np.frombuffer(data.tobytes().translate(PLAIN), np.uint8)
    inside = text != 32
    bounds = offsets[(offsets > 0) & (offsets < len(text))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[bounds], closes[bounds - 1] = inside[bounds], inside[bounds - 1]
    return text, np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_keys(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return slice_keys(text, starts, ends)


def shingle_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """The key of ``size`` words in a row, for each word that begins such a row."""
    n = max(0, len(keys) - size + 1)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = (found ^ (found >> np.uint64(29)) ^ keys[i : i + n]) * MIX
    return found ^ (found >> np.uint64(32))
