"""A Bloom filter that lets tasks drop non-matching rows before an exact join."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**21

_CELLS_PER_KEY = 2
_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A Bloom filter over 64-bit hashes. False positives are possible; false negatives are not.

    Each key sets four bits in one cell. The size is capped at ``MAX_CELLS``; excess keys only raise
    the false positive rate, so more rows reach the exact join that must follow.
    """

    cells: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        cells = self.cells[hashes.view(np.int64) & (len(self.cells) - 1)]
        indices = np.flatnonzero(cells)
        for shift in _SHIFTS:
            bit_offsets = (hashes[indices] >> np.uint64(shift)) & np.uint64(63)
            indices = indices[(cells[indices] >> bit_offsets) & np.uint64(1) == 1]
        return indices


def build_bloom_filter(df: DataFrame, hash_col: str) -> BloomFilter:
    """Build a Bloom filter from a hash column of a materialized DataFrame.

    The bits are set on the executors; only the cells are collected to the driver.
    """
    target_cell_count = min(df.count() * _CELLS_PER_KEY, MAX_CELLS)
    cells = np.zeros(1 << max(target_cell_count - 1, 0).bit_length(), np.uint64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(`{hash_col}`, {shift}) & 63))"
        for shift in _SHIFTS
    )
    cell_masks = (
        df.groupBy(F.col(hash_col).bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
    return BloomFilter(cells)
