"""Vectorised hashing of words and n-grams over Arrow text batches.

Words are runs of bytes other than space and ``\\x09-\\x0D``, with A-Z folded
to a-z. A word's hash is a polynomial over its bytes taken from prefix sums,
so hashing costs a few array passes per byte and no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Texts are handled in blocks of about this many bytes, to stay in cache.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, row offsets) blocks.

    NULL counts as an empty text. A row is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(n, max(row + 1, end))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a block.

    Returns the word hashes, each word's first and end byte, and the word
    offsets of the rows (one more than rows).
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    # A word also starts and ends where its text does.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_here[edges] |= inside[edges + 1]
    ends_here[edges - 1] |= inside[edges]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hashes of the ``n``-word sequences starting at each word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[k:k + count]
    return mix(out)


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of variable length out of one flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))


def minimizers(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places holding the smallest hash of some ``window`` neighbours.

    Also returns the first window that each place is chosen for.

    The choice depends only on the window's own values, so equal stretches of
    two texts choose the same places. The first of equal values wins. Fewer
    than ``window`` values have none.
    """
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # 32 bits of the hash, then the place: one minimum finds both.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < window:
        low = np.minimum(low[:n], low[window - span:window - span + n])
    places = (low[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return places[firsts], firsts


def byte_grams(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-byte sequences starting at each byte, case kept."""
    count = max(0, len(data) - n + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[n:n + count] - sums[:count]) * _powers(BASE_INVERSE, count))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end, case kept."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts])
