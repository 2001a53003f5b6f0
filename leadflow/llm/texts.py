"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Every word is represented by a 64-bit hash of its bytes, so
the functions here cost a few operations per byte and never build a Python
object per word. Null texts count as empty.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20250303).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, regrouped so that a slice holds few bytes of text.

    A text longer than ``SLICE_BYTES`` gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for low, high in zip([0, *cut], [*cut, batch.num_rows]):
            if high > low:
                yield batch.slice(low, high - low)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the MurmurHash3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each text.

    ``lower`` folds A-Z first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)  # places where a text starts
    fresh[bounds] = True
    begins = np.flatnonzero(inside & (fresh[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (fresh[1:] | np.r_[~inside[1:], True])) + 1
    counts = np.diff(np.searchsorted(begins, bounds))
    if lower:
        data = _LOWER[data]
    hashes = np.empty(len(begins), np.uint64)
    low = 0
    while low < len(begins):
        high = max(low + 1, int(np.searchsorted(ends, begins[low] + _BLOCK, "right")))
        start, stop = begins[low], ends[high - 1]
        up, down = _UP, _DOWN
        if stop - start > _BLOCK:  # one giant word
            up, down = _powers(_BASE, stop - start), _DOWN
        sums = np.cumsum(_BYTE_VALUES[data[start:stop]] * up[: stop - start], dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), sums])
        own = (sums[ends[low:high] - start] - sums[begins[low:high] - start]) * down[begins[low:high] - start]
        hashes[low:high] = mix(own + (ends[low:high] - begins[low:high]).astype(np.uint64))
        low = high
    return hashes, counts


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """The hash of the ``width`` words from each position, over all texts.

    The result is as long as ``words``; where fewer words follow, zeros stand in.
    Use ``window_starts`` to tell which windows lie within one text.
    """
    out = np.full(len(words), seed, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out[: max(0, len(words) - k)] += words[k:]
        out ^= out >> np.uint64(32)
    return mix(out)


def window_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Whether ``width`` words of the same text start at each word position."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())
    return left >= width


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of integers, byte by byte, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The integers that ``pack`` has packed, as long as their high bytes were 0."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.int64).ravel()
