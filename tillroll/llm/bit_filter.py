"""A set of hashes as a bit table of fixed size, to drop most rows that an exact step would drop later.

Whatever is in the set passes; of the rest few do, as long as the set is small
beside the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bit_table(keys: DataFrame) -> np.ndarray:
    """The hashes in the long column ``key`` as ``2**BITS`` bits; tasks set them, and 16 MB at most come to the driver."""
    slot = F.col("key").bitwiseAND((1 << BITS) - 1) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def passes(key: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be in the set."""
    slot = (key & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1) > 0
