"""Hashing, ragged arrays and intervals in numpy, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 48


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rehash(values: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """An independent hash of ``values`` for each seed."""
    return splitmix64(
        values + (np.atleast_1d(seeds).astype(np.uint64) + 1) * GOLDEN_GAMMA
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of stretches with the given sizes: the number of its stretch, and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def compute_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """How many of the half-open intervals hold each position below ``length``."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:length]


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Within each group, unite the intervals that overlap or touch. Positions lie below 2^31."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    opens = run_start_mask(groups)
    lift = np.cumsum(opens) << 32
    opens[1:] |= (starts + lift)[1:] > np.maximum.accumulate(ends + lift)[:-1]
    return (
        groups[opens],
        starts[opens],
        np.maximum.reduceat(ends, np.flatnonzero(opens)),
    )


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(
        cls, array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> "Ragged":
        """A view of strings or binary values as rows of ``dtype``. A null is an empty row."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, bounds, data = array.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """The rows of a list array. A null is an empty row."""
        sizes = pc.fill_null(pc.list_value_length(array), 0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    def to_bytes(self) -> pa.Array:
        """Each row's memory as one binary value."""
        bounds = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """The rows as a list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, combine: np.ufunc, items: np.ndarray) -> np.ndarray:
        """Combine ``items``, one for each value, row by row. An empty row gives zero."""
        result = np.zeros(len(self), np.result_type(items.dtype, np.int32))
        filled = self.sizes > 0
        result[filled] = combine.reduceat(
            items, self.offsets[:-1][filled], dtype=result.dtype
        )
        return result

    def sums(self, items: np.ndarray) -> np.ndarray:
        """Add up ``items``, one for each value, row by row."""
        return self.reduce(np.add, items)

    def places(self, rows: np.ndarray) -> "Ragged":
        """The indexes in ``values`` of each of the chosen rows."""
        sizes = self.sizes[rows]
        offsets = sizes_to_offsets(sizes)
        return Ragged(
            np.arange(offsets[-1])
            + np.repeat(self.offsets[rows] - offsets[:-1], sizes),
            offsets,
        )


def _split_keys_by_row(keys: np.ndarray, rows: int) -> Ragged:
    starts = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << _HASH_BITS)
    return Ragged(keys & (2**_HASH_BITS - 1), np.append(starts, len(keys)))


def count_hashes_per_row(
    owners: np.ndarray, hashes: np.ndarray, rows: int
) -> tuple[Ragged, np.ndarray]:
    """The distinct hashes of each of up to 2^16 rows, cut to 48 bits and in order, and how often each occurs."""
    keys = (owners.astype(np.uint64) << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))
    keys.sort()
    firsts = np.flatnonzero(run_start_mask(keys))
    return _split_keys_by_row(keys[firsts], rows), np.diff(firsts, append=len(keys))


def pack_row_hash_keys(hashes: Ragged) -> np.ndarray:
    """The hashes of a tally with their row in the leading bits, which makes them distinct and sorted."""
    return (hashes.owners.astype(np.uint64) << _HASH_BITS) | hashes.values


def add_tallies(
    first: tuple[Ragged, np.ndarray], second: tuple[Ragged, np.ndarray]
) -> tuple[Ragged, np.ndarray]:
    """Two results of :func:`tally` for the same rows as one."""
    keys = np.concatenate([pack_row_hash_keys(first[0]), pack_row_hash_keys(second[0])])
    distinct, places = np.unique(keys, return_inverse=True)
    counts = np.bincount(places, np.concatenate((first[1], second[1]))).astype(np.int64)
    return _split_keys_by_row(distinct, len(first[0])), counts


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_integer_matrices(lists: pa.Array) -> Ragged:
    """Lists of structs of integers as one matrix for each list, with a column for each field."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return Ragged(np.column_stack(fields).astype(np.int64), sizes_to_offsets(sizes))
