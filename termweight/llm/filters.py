"""A small filter ahead of a join.

Before rows are moved to be joined by a 64-bit hash, most of those without a
partner can be dropped where they are read. The filter has a few bits for each
hash, up to a size that still fits everywhere: beyond it more rows pass, and the
join after it stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BitFilter:
    """Tells which hashes may be among those of a column, by 2^``bits`` bits."""

    def __init__(self, rows: DataFrame, column: str, bits: int = 23) -> None:
        word = F.shiftright(F.col(column), 6).bitwiseAND(F.lit((1 << (bits - 6)) - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(F.lit(63)).cast("int"))
        self.words = np.zeros(1 << (bits - 6), np.int64)
        # At most 2^(bits - 6) rows.
        found = rows.where(F.col(column).isNotNull()).groupBy(word.alias("at")).agg(F.bit_or(bit).alias("word")).toArrow()
        self.words[found["at"].to_numpy()] = found["word"].to_numpy()

    @classmethod
    def sized(cls, rows: DataFrame, column: str) -> BitFilter:
        """A filter of 8 to 16 bits for each row, and 2^28 (32 MB) at most."""
        return cls(rows, column, min(28, max(20, (8 * rows.count()).bit_length())))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.int64)
        return self.words[(hashes >> 6) & (len(self.words) - 1)] >> (hashes & 63) & 1 == 1
