"""Rolling hash and ragged array utilities used inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


class _PowerTable:
    """Lazily grown cache of the powers of ``base`` modulo 2**64. Cached values are not pickled."""

    def __init__(self, base: int):
        self.base = base
        self.table = np.empty(0, np.uint64)

    def __reduce__(self):
        return type(self), (self.base,)

    def first(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            self.table = np.full(n + n // 4, self.base, np.uint64)
            np.cumprod(self.table, out=self.table)
        return self.table[:n]


_RISING = _PowerTable(_HASH_BASE)
_FALLING = _PowerTable(pow(_HASH_BASE, -1, 2**64))


def release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def scaled(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, n_buckets)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _RISING.first(len(values)), out=sums[1:])
    return np.cumsum(sums, out=sums)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each ``values[start:end]`` from prefix sums, O(1) per span."""
    sums = _prefix_sums(values)
    polynomials = (sums[ends] - sums[starts]) * _FALLING.first(len(sums))[starts]
    return splitmix64_mix(
        polynomials * np.uint64(_HASH_BASE) + (ends - starts).astype(np.uint64)
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values."""
    sums = _prefix_sums(values)
    window_sums = sums[width:] - sums[:-width]
    return splitmix64_mix(
        window_sums * _FALLING.first(len(window_sums)) + np.uint64(width << 32)
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def ngram_ids(tokens: pa.Array, width: int) -> np.ndarray:
    """Assign an id to each n-gram of ``width`` tokens. Ids match if and only if the n-grams do.

    Avoids hash collisions by dictionary-encoding longer n-grams as pairs of shorter n-gram ids.
    """
    ids = tokens.dictionary_encode().indices.to_numpy()
    span = 1
    while span < width:
        step = min(span, width - span)
        pairs = ids[:-step].astype(np.int64) << 32 | ids[step:]
        ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        span = span + step
    return ids


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode array segments as binary values, which Spark transfers much faster than lists."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary or string values into a flat array and its segment offsets."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if len(blobs) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
