"""A filter of fixed size for 64-bit keys: one bit for each cell of the key
space. It lets every key through that it was made of, and few others while it is
sparse, so it can go to all executors however many keys there are."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def make_filter(keys: DataFrame, bits: int) -> bytes:
    """The filter of the one column of ``keys``, with 2^bits cells."""
    cell = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits) + 1
    cells = np.zeros((1 << bits - 15, 4096), np.uint8)  # Spark builds bitmaps of 4 KB each
    for row in keys.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect():
        cells[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return cells.tobytes()


def may_hold(packed: bytes, key: np.ndarray) -> np.ndarray:
    """Whether each of the int64 keys falls into a cell of the filter."""
    cells = np.frombuffer(packed, np.uint8)
    cell = key.view(np.uint64) >> np.uint64(64 - (len(cells).bit_length() + 2))
    return (cells[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
