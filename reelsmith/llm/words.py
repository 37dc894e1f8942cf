"""Words of a whole Arrow column of texts as numpy arrays.

Splitting and hashing work on the UTF-8 bytes of many texts at once, so a task handles
its words with array operations instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that belong to a word when words are parted by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word when words are letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

#: Byte translation that lower-cases A to Z and nothing else.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Text bytes handled at once; numpy needs some 30 times as much memory for a moment.
PIECE_BYTES = 4 << 20

#: Longer words and lines are rare and are hashed one by one.
LONG_SPAN = 128

_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass
class Words:
    """Word w is ``data[start[w]:end[w]]``; text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Ranges of rows, in order, that have at most ``max_bytes`` of text or are a single row."""
    filled, begin = 0, 0
    for row, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if filled + size > max_bytes and row > begin:
            yield slice(begin, row)
            filled, begin = 0, row
        filled += size
    if begin < len(texts):
        yield slice(begin, len(texts))


def pieces(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut by the size of the texts in ``column``."""
    for batch in batches:
        for rows in slices(batch[column], max_bytes):
            yield batch.slice(rows.start, rows.stop - rows.start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of every text: longest runs of bytes for which ``in_word`` holds."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    return Words(data, start, np.flatnonzero(inside[1:-1] & ~after) + 1, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, taking eight bytes of all short spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = mix((end - start).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    is_long = end - start > LONG_SPAN
    for i in np.flatnonzero(is_long):
        hashes[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]])
    open_spans = np.flatnonzero(~is_long)
    at = start[open_spans]
    while len(open_spans):
        left = end[open_spans] - at
        lane = lanes[at] & _LANE_MASKS[np.minimum(left, 8)]
        hashes[open_spans] = mix(hashes[open_spans] * np.uint64(0x9E3779B97F4A7C15) + lane)
        more = left > 8
        open_spans, at = open_spans[more], at[more] + 8
    return hashes


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of ``length`` consecutive word hashes from every position on.

    Windows of doubled length are put together from two halves, which takes log(length)
    passes over the array.  The last ``length - 1`` positions have no window.
    """
    base = 0x5851F42D4C957F2D
    whole, whole_length, power = None, 0, hashes
    size = 1
    while size <= length:
        if length & size:
            if whole is None:
                whole = power
            else:
                n = len(power) - whole_length
                whole = whole[: max(n, 0)] * np.uint64(pow(base, size, 1 << 64)) + power[whole_length:]
            whole_length += size
        if 2 * size <= length:
            power = power[:-size] * np.uint64(pow(base, size, 1 << 64)) + power[size:]
        size *= 2
    return mix(whole[: max(len(hashes) - length + 1, 0)])
