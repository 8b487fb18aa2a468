"""Varint encoding for lists of mostly small integers: 7 data bits and a continuation bit per byte."""

import numpy as np
import pyarrow as pa

from rollcall.llm.batches import to_list_array, sizes_to_offsets, get_bytes_and_offsets

_CONTINUATION_BIT = 128


def pack(int_lists: pa.ListArray) -> pa.Array:
    """Encode each list of non-negative 32-bit integers as a binary value. Nulls are not allowed."""
    remaining = int_lists.values.to_numpy()
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, 32, 7):
        byte_lengths += remaining >= 1 << bits
    value_offsets = sizes_to_offsets(byte_lengths)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(remaining):
        data[positions] = remaining
        pending_indices = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        positions = positions[pending_indices] + 1
        remaining = remaining[pending_indices] >> 7
        data[positions - 1] |= _CONTINUATION_BIT
    list_offsets = value_offsets[int_lists.offsets.to_numpy()].astype(np.int32)
    buffers = [None, pa.py_buffer(list_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(int_lists), buffers)


def unpack(packed: pa.Array) -> pa.ListArray:
    data, list_offsets = get_bytes_and_offsets(packed)
    value_offsets = np.concatenate([[0], np.flatnonzero(data < _CONTINUATION_BIT) + 1])
    byte = data[value_offsets[:-1]]
    values = (byte & _CONTINUATION_BIT - 1).astype(np.int32)
    pending_indices = np.flatnonzero(byte >= _CONTINUATION_BIT)
    for byte_index in range(1, 5):
        byte = data[value_offsets[pending_indices] + byte_index]
        values[pending_indices] |= (byte & _CONTINUATION_BIT - 1).astype(
            np.int32
        ) << 7 * byte_index
        pending_indices = pending_indices[byte >= _CONTINUATION_BIT]
    return to_list_array(values, np.searchsorted(value_offsets, list_offsets))
