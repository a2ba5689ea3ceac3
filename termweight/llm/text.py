"""Words and shingles of a text, as the operators of this subpackage see them.

A word is a maximal run of bytes other than space and TAB to CR, with A-Z in
lower case. Texts reach Python as UTF-8 bytes, whose ``lower`` and ``split``
do exactly that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


def utf8(column: str = "text") -> Column:
    """The column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def few_at_a_time(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows in small batches, for steps that need several times the memory of their texts."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` token hashes, in order."""
    n = len(tokens) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mixed(total + tokens[k : k + n] * np.uint64(_ODD[k % len(_ODD)]))
    return total


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words. A text with fewer
    words has its whole word sequence as its only shingle; one without words
    has none."""
    tokens = hashes(words(text))
    if not len(tokens):
        return tokens
    return np.unique(window_hashes(tokens, min(width, len(tokens))))
