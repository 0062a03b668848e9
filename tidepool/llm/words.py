"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A to Z count as lower case. Texts are read straight from the
buffers of Arrow columns, so no Python string is made per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[LOWER]
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to n-1 of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, HASH_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a text column so that a piece holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column("text"))[1]
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(ends, ends[low] + SLICE_BYTES, "right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each text; ``between`` marks the bytes that part words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    space = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = ~space, ~space
    begins[1:] &= space[:-1] | edge[1:-1]
    stops[:-1] &= space[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(start, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, in order, and the number of words in each text."""
    start, stop, counts = word_spans(data, offsets)
    return span_hashes(data, start, stop), counts


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each stretch of bytes; the starts never fall, and the ends may not pass the next start by much."""
    hashes = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        first = start[low]
        high = max(low + 1, int(np.searchsorted(start, first + HASH_BYTES)))
        size = int(stop[low:high].max()) - first
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data[first : first + size]] * _power(BASE, size), out=sums[1:])
        at = start[low:high] - first
        hashes[low:high] = (sums[stop[low:high] - first] - sums[at]) * _power(BASE_INVERSE, size)[at]
        low = high
    return mix(hashes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one after another."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    shift = np.asarray(starts, np.int64) - (np.cumsum(lengths) - lengths)
    return np.arange(total) + np.repeat(shift, lengths)
