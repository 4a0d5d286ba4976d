"""Vectorised NumPy helpers for processing many short lists without a Python loop over them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Number of 64-bit values per chunk, small enough to stay in the CPU cache between operations.
_CACHE_CHUNK_SIZE = 1 << 14


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.flatten()
    for start in range(0, len(mixed), _CACHE_CHUNK_SIZE):
        chunk = mixed[start : start + _CACHE_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= _FIRST
        chunk ^= chunk >> 27
        chunk *= _SECOND
        chunk ^= chunk >> 31
    return mixed.reshape(values.shape)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit keys in ascending order, along with their original indices.

    ``np.sort`` is several times faster than ``np.argsort``, so the first pass packs the indices into the keys' low
    bits. The exact sort then runs on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    approx_order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    nearly_sorted = keys[approx_order]
    exact_order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[exact_order], approx_order[exact_order]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def opens_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored as a flat array with offsets. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Create a byte view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binaries(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> Self:
        sizes = self.sizes()[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each list to one value with ``ufunc``. Empty lists yield 0."""
        non_empty = self.sizes() > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each list's distinct values in ascending order, along with their counts within that list."""
        sorted_lists = self.holding(self.values.copy())
        for index in np.flatnonzero(self.sizes() > 1):
            sorted_lists[index].sort()
        is_run_start = opens_run(sorted_lists.values)
        is_run_start[self.bounds[:-1][self.sizes() > 0]] = True
        return sorted_lists.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def distinct(self) -> Self:
        return self.counted()[0]
