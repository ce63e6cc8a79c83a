"""Compact binary encoding of non-negative integer arrays for shuffles and stored tables."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress values as byte planes, least significant first, since most bytes are zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode an array encoded by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.column_stack(planes).view("<u8").ravel().astype(dtype)
