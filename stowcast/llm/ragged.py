"""Helpers for ragged arrays, stored as a flat array of values and an array of row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_ids_to_offsets(row_ids: np.ndarray, num_rows: int) -> np.ndarray:
    """Convert sorted row ids to row offsets; the inverse of :func:`offsets_to_row_ids`."""
    return np.searchsorted(row_ids, np.arange(num_rows + 1))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to zero."""
    sums = np.zeros(
        (*values.shape[:-1], len(offsets) - 1), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array, null_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric Arrow list array.

    Null elements are replaced with ``null_value``; the lists themselves must not be null.
    """
    values = list_array.flatten().fill_null(null_value).to_numpy()
    return values, sizes_to_offsets(pc.list_value_length(list_array).to_numpy())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one value per row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data of an Arrow string or binary array viewed as ``dtype``, and its row offsets."""
    _, offsets_buffer, data_buffer = (array := array.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
