"""A set of hashes that stays small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a set, a power of two.
BITS = 1 << 26


class HashSet:
    """64-bit hashes in ``BITS`` bits, however many there are.

    It has all its hashes, and some others: more of them the fuller it is. Use it
    where these cost needless work but change no result.
    """

    def __init__(self, rows: DataFrame, hash_: Column) -> None:
        at = rows.select(F.explode(F.array(F.shiftrightunsigned(hash_, 65 - BITS.bit_length()), hash_.bitwiseAND(BITS - 1))).alias("at"))
        # The built-in bitmaps count from one and hold 32,768 bits each.
        parts = at.groupBy(F.bitmap_bucket_number(F.col("at") + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bits"))
        self.bits = np.zeros(BITS // 8, np.uint8)
        for part in parts.collect():
            self.bits[(part["part"] - 1) * 4096:part["part"] * 4096] = np.frombuffer(part["bits"], np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes, as unsigned numbers, may be in the set."""
        places = hashes >> np.uint64(65 - BITS.bit_length()), hashes & np.uint64(BITS - 1)
        first, second = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 for at in places)
        return (first & second).astype(bool)
