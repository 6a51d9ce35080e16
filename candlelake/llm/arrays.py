"""NumPy views of Arrow batches, for kernels that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Kernels allocate many temporary arrays. At this input size they still fit in a core's CPU cache.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash 64-bit integers. Each salt selects a different bijective hash function."""
    mixed = values.view(np.uint64) + np.array(salt, np.uint64, ndmin=1) * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def ranges(cls, lengths: np.ndarray, starts: np.ndarray | int = 0) -> RaggedArray:
        """Build rows of consecutive integers with the given lengths and start values."""
        offsets = cls.of_lengths(lengths, lengths).offsets
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        """Create a view of an Arrow list array, which must not contain nulls."""
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        values = list_array.values.slice(offsets[0], offsets[-1] - offsets[0])
        return cls(values.to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 as Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        value_indices = RaggedArray.ranges(
            self.offsets[row_indices + 1] - starts, starts
        )
        return RaggedArray(self.values[value_indices.values], value_indices.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers, wrapping around on overflow."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))


def iter_slices(column: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(column).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // target_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply an element-wise kernel to a text column, processing each Arrow batch in slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return arrow_udf(apply_in_slices, result_type)(text.cast("string"))
