"""Conversions between Arrow list columns and flat NumPy arrays."""

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def field_values(lists: pa.Array, name: str) -> np.ndarray:
    """Flatten lists of structs and return the field ``name`` as a NumPy array."""
    return lists.flatten().field(name).to_numpy(zero_copy_only=False)


def build_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
