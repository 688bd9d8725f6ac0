"""The bytes and words of a batch of texts as numpy arrays, so that no Python code runs per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class _Powers:
    """Powers of the odd base of the rolling hash, and their inverses modulo 2^64, kept between batches."""

    base = 0xD6E8FEB86659FD93
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 20)
            for name, factor in (("up", cls.base), ("down", _inverse(cls.base))):
                steps = np.full(size, np.uint64(factor))
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and the n + 1 offsets between them; null counts as empty."""
    values = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def letter_codes() -> np.ndarray:
    """A code for each byte that belongs to a word: ASCII letters without case, digits, all of other scripts."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    kept = np.zeros(256, bool)
    kept[48:58] = kept[65:91] = kept[97:123] = kept[128:] = True
    codes[65:91] = codes[97:123]
    return np.where(kept, codes, np.uint64(0))


def word_spans(raw: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and 64-bit hash of each word in order, and the n + 1 offsets of the texts among the words.

    Words are runs of bytes whose code is not 0; they never cross from one text into the next.
    """
    coded = codes[raw]
    inside = coded != 0
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _Powers.get(len(raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded * up[:len(raw)], dtype=np.uint64)))
    hashes = mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    return starts, stops, hashes, np.searchsorted(starts, offsets)
