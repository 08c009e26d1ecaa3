"""NumPy helpers for ragged arrays, and an Arrow UDF wrapper for text columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfspark.llm.columns import null_to_empty

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[[bytes], object], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in Arrow batches, treating null as empty."""

    def apply(texts):
        raise_malloc_trim_threshold()
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(
        null_to_empty(text).cast("binary")
    )


def raise_malloc_trim_threshold() -> None:
    """Allocate and free one large block so that glibc stops returning smaller ones to the OS.

    Otherwise each text's temporary arrays cause new page faults, which can double the run time.
    """
    np.empty(16 << 20, np.uint8)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that the high bits depend on all input bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    indexes = np.repeat(starts - offsets, lengths)
    indexes += np.arange(len(indexes))
    return indexes


class HashIndex:
    """A lookup index over a fixed array of hashes, several times faster than binary search.

    A table indexed by the low bits resolves most lookups; only collisions use binary search.
    """

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._mask = (8 << len(hashes).bit_length()) - 1
        slots = hashes & self._mask
        self._table = np.zeros(self._mask + 1, np.int32)
        self._table[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(hashes))
        )

    def __len__(self) -> int:
        return len(self._hashes)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return each value's index in the hash array, or ``len(self)`` if it is not found."""
        if not len(self):
            return np.zeros(values.shape, int)
        indexes = self._table.take(values & self._mask).astype(int)
        collisions = np.nonzero(indexes < 0)
        indexes[collisions] = self._order.take(
            self._sorted.searchsorted(values[collisions]), mode="clip"
        )
        return np.where(self._hashes.take(indexes) == values, indexes, len(self))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of the runs marked by ``is_run_start``."""
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_tied_positions(is_run_start: np.ndarray) -> np.ndarray:
    """Return the positions that belong to runs of length two or more."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return np.flatnonzero(~is_singleton)


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
