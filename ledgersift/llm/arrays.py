"""Helpers for ragged NumPy arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. The last offset must equal ``len(values)``."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def iter_batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return row slices whose total length, excluding the last row, is below ``target_size``."""
    batch_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return map(slice, batch_starts, [*batch_starts[1:], len(lengths)])


def iter_blocks(rows: Rows, max_bytes: int) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_blocks(rows[: len(rows) // 2], max_bytes)
        yield from iter_blocks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def list_array(values: ArrayLike, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return offsets into an Arrow list column's flattened values, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Build an Arrow struct column from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string column without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))
