"""Words and word shingles of texts as 64-bit hashes.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` separates at ASCII white space only, whatever the language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null is an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def spaced_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in text order.

    A text with fewer words is one shingle; a text without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    mixed = hashes[:n].copy()
    for i in range(1, size):
        mixed *= _MIX
        mixed += hashes[i:i + n]
        mixed ^= mixed >> _SHIFT
    return mixed
