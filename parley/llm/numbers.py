"""Whole numbers as compressed bytes, for shuffling long sorted runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers as compressed steps, byte plane by byte plane; close neighbours take little room."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack_numbers(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, count * 8, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())
