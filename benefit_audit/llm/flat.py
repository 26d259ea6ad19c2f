"""Texts of an Arrow column as one array of bytes, for work on all of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text taken on at once; a longer text is taken on alone.
PORTION = 4 << 20


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` on end, and the offsets at which each text begins and the last one ends.

    A null is an empty text.
    """
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(texts: pa.Array, most: int = PORTION) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``most`` bytes in all."""
    ends = flat_bytes(texts)[1][1:]
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), start + 1)
        yield start, end
        start = end


def to_arrow(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    )
