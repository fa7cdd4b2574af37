"""A membership filter of fixed size: which codes may belong to a large set.

A code that belongs always passes; one that doesn't passes now and then.  So a
filter can spare work on what can't matter, while exact counting follows for
the rest.  It takes the same 16 MB however large the set grows, which is why
it may be sent to every task; a very large set only makes it spare less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Codes have 32 bits; the filter has one bit for their upper 27.
DROPPED_BITS = 5
FILTER_BYTES = 1 << (32 - DROPPED_BITS - 3)


def membership_filter(codes: DataFrame) -> bytes:
    """The filter of all values of the int column ``code``."""
    bit = F.shiftrightunsigned("code", DROPPED_BITS)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 32)
    masks = codes.select(F.shiftright(bit, 5).alias("at"), mask.alias("mask"))
    found = masks.groupBy("at").agg(F.bit_or("mask").alias("mask")).toPandas()  # 2**22 rows at most
    words = np.zeros(FILTER_BYTES // 4, "<u4")
    words[found["at"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).astype(np.uint32)
    return words.tobytes()


def may_belong(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of the codes (uint32) pass a filter, given as an array of its bytes."""
    bit = codes >> np.uint32(DROPPED_BITS)
    return (bits[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
