"""Bit filters of fixed size: which of very many values occur in a table, sent to all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one row of the table that the driver reads.
_ROW_BITS = 1 << 15


def bit_filter(values: DataFrame, bits: int = 1 << 26) -> np.ndarray:
    """One bit for each remainder of the only column of ``values`` (long) by ``bits``, a power of two.

    The bits are combined inside the tasks, so the driver reads a few thousand short rows at most, however many values
    there are.
    """
    low = F.col(values.columns[0]).bitwiseAND(bits - 1)
    rows = (values.select(F.floor(low / _ROW_BITS).cast("int").alias("row"), (low.bitwiseAND(_ROW_BITS - 1) + 1).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    wanted = np.zeros((bits // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row, found in zip(rows.column("row").to_pylist(), rows.column("bits").to_pylist()):
        wanted[row] = np.frombuffer(found, np.uint8)
    return wanted.ravel()


def may_hold(wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value (64 bits wide) may be in the filter; true for all that are."""
    bit = values.view(np.uint64) % np.uint64(8 * len(wanted))
    return (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
