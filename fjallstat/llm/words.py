"""Words and word n-grams of texts, shared by the corpus jobs.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  ``bytes.split()`` splits at
exactly these, so Python tasks and SQL expressions agree on what a word is.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_CHARACTERS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, null as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """One 32-bit hash for each word of a text, in order."""
    return np.fromiter(map(crc32, text.split()), dtype=np.uint32)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of `size` words, in order.

    A text with fewer words has one n-gram, the whole text; a text without
    words has none.
    """
    if len(words) == 0:
        return np.empty(0, dtype=np.uint64)
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, dtype=np.uint64)
    for offset in range(size):
        out = (out ^ words[offset : offset + count]) * _MIX
        out ^= out >> _HALF
    out *= _FINISH
    return out ^ (out >> _HALF)
