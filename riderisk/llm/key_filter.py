"""A filter of fixed size that tells which keys may be in a set."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB, whatever the number of keys; a power of two


def broadcast_filter(keys: DataFrame, key: Column, bits: int = BITS) -> Broadcast:
    """Send every task a bit for each remainder of the 64-bit keys.

    It lets every key of the set through and some others.  With more keys it lets
    more others through, so what follows must be right without it.
    """
    place = key.bitwiseAND(F.lit(bits - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = (keys.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.astype(np.int64) & (len(table) * 64 - 1)
    return (table[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
