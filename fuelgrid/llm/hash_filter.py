"""A bitmap over hashed keys that tells most rows without a partner before they are shuffled.

Its size is fixed, so it can be sent to every task however many keys there are; with more keys it lets
more other rows pass, which the join that follows removes.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def hash_filter(keys: DataFrame, column: str) -> Broadcast:
    """The filter for a column of 64-bit hashes, gathered as at most BITS / 64 words."""
    place = F.col(column).bitwiseAND(BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int"))
    words = np.zeros(BITS // 64, dtype=np.int64)
    for word, mask in keys.groupBy(F.shiftright(place, 6)).agg(F.bit_or(bit)).toLocalIterator():
        words[word] = mask
    flags = np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)
    return keys.sparkSession.sparkContext.broadcast(flags)


def passes(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among the keys."""
    return flags[hashes.view(np.uint64) & np.uint64(BITS - 1)]
