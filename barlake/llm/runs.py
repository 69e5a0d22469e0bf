"""Varint encoding (seven bits per byte) for integer sequences that would be too large to shuffle as individual rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barlake.llm.batches import as_list, split_bytes, offsets

_CONTINUATION_BIT = 0x80


def pack_runs(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Varint-encode each run between consecutive offsets as one binary value. All ``values`` must be non-negative."""
    max_width = max(int(values.max(initial=0)).bit_length() + 6, 7) // 7
    encoded = np.empty((max_width, len(values)), np.uint8)
    is_used = np.ones((max_width, len(values)), bool)
    for byte_index in range(max_width):
        encoded[byte_index], values = values & (_CONTINUATION_BIT - 1), values >> 7
        is_used[byte_index + 1 : byte_index + 2] = values > 0
    encoded[:-1] |= is_used[1:] * np.uint8(_CONTINUATION_BIT)
    byte_offsets = offsets(is_used.sum(axis=0, dtype=np.uint8))[run_offsets]
    return split_bytes(encoded.T[is_used.T].tobytes(), byte_offsets).cast(pa.binary())


def unpack_runs(
    packed_runs: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded runs into a flat integer array and the offsets that delimit each run."""
    packed_runs = as_list(packed_runs)
    data = np.frombuffer(b"".join(packed_runs), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = values[pending] << 7 | data[
            ends[pending] - offset_from_end
        ] & (_CONTINUATION_BIT - 1)
    return values, np.searchsorted(ends, offsets([len(run) for run in packed_runs]))
