"""Keep rows that a join can't touch out of its shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta

BITS = 22


class KeyFilter:
    """A bit for each of 2**bits ranges of 64-bit hashes: is a key in it?

    Its size is fixed, whatever the number of keys. More keys only let more other rows pass.
    """

    def __init__(self, hashes: DataFrame, bits: int = BITS):
        name = hashes.columns[0]
        slots = hashes.select(F.shiftrightunsigned(F.col(name), 64 - bits).cast("int").alias("slot")).distinct().toArrow()["slot"]
        marked = np.zeros(1 << bits, bool)
        marked[slots.to_numpy()] = True
        self.bits, self.marks = bits, hashes.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these unsigned hashes may be keys."""
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.marks.value[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def may_hold(self, hashes: Column | str) -> Column:
        """The same for a column of non-null hashes."""

        @ta.arrow_function(pa.bool_())
        def found(column: pa.Array) -> pa.Array:
            return pa.array(self.test(column.to_numpy(zero_copy_only=False).view(np.uint64)))

        return found(hashes)

