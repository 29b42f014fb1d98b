"""Words, word hashes and shingles shared by the text operators.

A word is a maximal run of letters, digits or underscores of the lower-cased
text. Hashes are 64 bits wide and equal in every process.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    """The words of a whole text in order; none for null."""
    return WORD.findall(text.lower()) if text else []


def word_hashes(tokens: list[str]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    if not tokens:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter, non-empty text is one shingle."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        out ^= out >> np.uint64(29)
        out *= MIX
        out += hashes[i : len(hashes) - size + 1 + i]
    return scrambled(out)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values evenly."""
    out = (values ^ (values >> np.uint64(31))) * MIX
    return out ^ (out >> np.uint64(32))
