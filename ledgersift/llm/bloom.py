"""A size-bounded Bloom filter that lets tasks check which hashes may exist in another table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

from ledgersift.llm.columns import blockwise_udf

_NUM_PROBES = 4
_BITS_PER_HASH = 64
_MAX_BITS = 1 << 28


class BloomFilter:
    """A Bloom filter of at most 32 MB. Overfilling adds false positives, never false negatives.

    Args:
        hashes_df: A single-column DataFrame of well-distributed long hashes.
        row_count: The number of rows in ``hashes_df``.
    """

    def __init__(self, hashes_df: DataFrame, row_count: int):
        num_bits = min(
            1 << (_BITS_PER_HASH * max(row_count, 1)).bit_length(), _MAX_BITS
        )
        self._last = num_bits - 1
        low_bits = hashes_df[0].bitwiseAND(self._last)
        high_bits = shiftright(hashes_df[0], 32)
        probes = [
            (low_bits + i * high_bits).bitwiseAND(self._last)
            for i in range(_NUM_PROBES)
        ]
        nonzero_words = (
            hashes_df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        self._words = np.zeros(num_bits // 64, np.int64)
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        indices = np.arange(len(hashes))
        for i in range(_NUM_PROBES):
            bit_positions = (hashes + i * (hashes >> 32)) & self._last
            matches = np.flatnonzero(
                self._words[bit_positions >> 6] >> (bit_positions & 63) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices

    def may_hold(self, hashes: Column) -> Column:
        """Return a predicate for hashes that may be in the table. The column must have no nulls."""
        return blockwise_udf(self._marks, "boolean")(hashes)

    def _marks(self, hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(self.passing(hashes.to_numpy()), minlength=len(hashes)) > 0
        )
