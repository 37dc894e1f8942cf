"""Numbers packed into binary columns, so that Spark shuffles few large rows instead of many small ones."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODEC = pa.Codec("zstd", 1)


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes of its items before all second ones.

    High bytes of small or slowly changing numbers then take next to no room.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    raw = np.ascontiguousarray(planes).tobytes()
    return len(raw).to_bytes(8, "little") + (_CODEC.compress(raw, asbytes=True) if raw else b"")


def expand(blob: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    if not size:
        return np.empty(0, dtype)
    planes = np.frombuffer(_CODEC.decompress(blob[8:], size), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def expand_all(blobs: Iterable[pa.Scalar], dtype) -> np.ndarray:
    """The arrays of all blobs, one after the other."""
    return np.concatenate([np.empty(0, dtype), *(expand(b.as_py(), dtype) for b in blobs)])


def bucket_slices(buckets: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings each bucket's items together, keeping their order, and where each bucket begins."""
    order = np.argsort(buckets.astype(np.uint16 if count <= 1 << 16 else np.uint32), kind="stable")
    return order, np.searchsorted(buckets[order], np.arange(count + 1))


def bucket_count(docs: DataFrame, column: str, bytes_each: int, least: int = 16) -> int:
    """A power of two that gives each bucket about ``bytes_each`` of text, whatever the size of ``docs``."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(least, 1 << max(0, (total // bytes_each)).bit_length())
