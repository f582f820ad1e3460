"""Vectorised access to Arrow text columns: bytes, word boundaries and rolling word hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return.  Hashes are 64-bit polynomials over prefix sums, so that a whole
slice of texts is hashed in a few numpy passes and any window in constant time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with at most ``limit`` bytes of text (or one row) each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows (null: empty) and where each row starts, with the end of the last."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a slice of texts: byte ranges, and the index of each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words_of(column: pa.Array) -> Words:
    """Find the words of every row of a text column."""
    data, offsets = text_bytes(column)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[data]
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    cuts = offsets[1:-1]
    opens[cuts[cuts < len(data)]] = True
    closes[cuts[cuts > 0] - 1] = True
    opens &= solid[1:-1]
    closes &= solid[1:-1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(20, int(size).bit_length())
    return _powers(size, _BASE), _powers(size, _INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of a common public generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of bounds."""
    up, down = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(words.data, words.start, words.end)


def string_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each row's bytes."""
    hashes = [np.zeros(0, np.uint64)]
    for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text", 1 << 19):
        data, offsets = text_bytes(part["text"])
        hashes.append(range_hashes(data, offsets[:-1], offsets[1:]))
    return np.concatenate(hashes)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Index of the first word of every run of ``size`` words that lies within one text."""
    index = np.arange(len(words.start))
    last = np.repeat(words.first[1:], np.diff(words.first))
    return index[index + size <= last]
