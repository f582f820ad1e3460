"""Remove long passages that occur more than once anywhere in the corpus.

A passage is a window of ``window`` consecutive words.  Every window that long holds a
whole block of ``(window + 1) // 2`` words at a fixed, non-overlapping position of its
document, so the repeats are found in two steps:

1. the fixed blocks of all documents are the index, and every rolling window of a block's
   length probes it; what occurs twice and is in the index is an *anchor*;
2. the anchors are extended: every full window around one is compared with all others, and
   overlapping repeated windows join to maximal repeats, whose words are removed.

Windows are judged on the input, so every occurrence of a repeated passage goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.blocks import answers, ask_again, meet, questions
from tidemark.llm.texts import Words, mix, range_hashes, slices, text_bytes, window_starts, word_hashes, words_of

_LOW = np.uint64(32)


def _pack(*arrays: np.ndarray) -> bytes:
    """Sorted 64-bit arrays as compressed gaps, byte plane by byte plane."""
    sizes = np.array([len(a) for a in arrays], "<u8").tobytes()
    gaps = [np.diff(a, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T for a in arrays]
    return zstandard.compress(sizes + b"".join(g.tobytes() for g in gaps), 1)


def _unpack(body: bytes, count: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(body), np.uint8)
    at, out = 8 * count, []
    for size in raw[:at].view("<u8").astype(int):
        planes = raw[at:at + 8 * size].reshape(8, size)
        out.append(np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64))
        at += 8 * size
    return out


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``; a bit table settles most of them."""
    if not len(known):
        return np.zeros(len(values), bool)
    table = np.zeros(1 << 22, bool)
    table[mix(known) >> np.uint64(42)] = True
    found = table[mix(values) >> np.uint64(42)]
    maybe = values[found]
    found[found] = known[np.minimum(np.searchsorted(known, maybe), len(known) - 1)] == maybe
    return found


def _twice_at_most(values: np.ndarray) -> np.ndarray:
    """Sort, and keep no more than two of each value: once or more often is all that counts."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[2:] = values[2:] != values[:-2]
    return values[keep]


def _messages(seen: np.ndarray, bucket: np.ndarray, index: np.ndarray | None, buckets: int):
    """One message per bucket, with or without values: each block has to get an answer."""
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    seen = seen[order]
    index = index[order] if index is not None else None
    for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if end > start or i == 0:
            part = seen[start:end]
            indexed = part[index[start:end]] if index is not None else part[:0]
            yield i, _pack(_twice_at_most(part), np.unique(indexed))


def _repeated(only_indexed: bool):
    """For each block of a bucket: which of its values occur twice or more in the bucket."""

    def answer(messages: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        held = list(messages)
        if not held:
            return
        parts = [_unpack(body, 2) for _, body in held]
        every = np.sort(np.concatenate([seen for seen, _ in parts]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        if only_indexed:
            repeated = repeated[_contains(np.unique(np.concatenate([i for _, i in parts])), repeated)]
        for (block, _), (seen, _) in zip(held, parts):
            own = np.unique(seen)
            yield block, _pack(own[_contains(repeated, own)])

    return answer


def _anchor_codes(words: Words, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, bucket and code of every rolling run of ``length`` words.

    A code has the bucket and 32 more bits; as buckets grow in number with the data, few
    different runs share one, and the second step tells those apart.
    """
    start = window_starts(words, length)
    hashes = range_hashes(word_hashes(words), start, start + length)
    bucket = hashes % np.uint64(buckets)
    return start, bucket.astype(np.int64), bucket << _LOW | hashes >> _LOW


def _window_codes(words: Words, start: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 64-bit hash of full windows; the bucket comes from a second, independent hash."""
    hashes = word_hashes(words)
    other = range_hashes(mix(hashes), start, start + length)
    return (other % np.uint64(buckets)).astype(np.int64), range_hashes(hashes, start, start + length)


def _union(replies: list[bytes]) -> np.ndarray:
    return np.unique(np.concatenate([_unpack(body, 1)[0] for body in replies]))


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    edges = np.zeros(size + 1, np.int32)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _kept_texts(words: Words, offsets: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single blanks."""
    kept = np.flatnonzero(~removed)
    doc = np.searchsorted(words.first, kept, "right")
    data = np.append(words.data, np.uint8(32))
    take = np.zeros(len(data) + 1, np.int8)
    take[words.start[kept]] += 1
    take[words.end[kept]] -= 1
    take = np.cumsum(take[:-1], dtype=np.int8).astype(bool)
    joints = words.end[kept[:-1][doc[:-1] == doc[1:]]]
    take[joints] = True
    data[joints] = 32
    ends = np.concatenate([[0], np.cumsum(take)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[take]))


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to each document.

    Words covered by a window of ``window`` words that also starts anywhere else, in the same
    document too, are removed; the others are joined by single blanks.  A null or empty text,
    or one shorter than a window, loses nothing.  Repeated rows are repeats of each other.
    Columns already named like the added ones are replaced.  ``docs`` must be read from stored
    files (see ``blocks``).
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    length = (window + 1) // 2
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def ask(block, buckets):
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for part in slices(block, text):
            words = words_of(part[text])
            start, bucket, codes = _anchor_codes(words, length, buckets)
            first = words.first[np.searchsorted(words.first, start, "right") - 1]
            for held, new in zip(found, (bucket, codes, (start - first) % length == 0)):
                held.append(new)
        bucket, codes, fixed = map(np.concatenate, found)
        return _messages(codes, bucket, fixed, buckets)

    def extend(block, replies, buckets):
        anchors = _union(replies)
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for part in slices(block, text):
            words = words_of(part[text])
            start, _, codes = _anchor_codes(words, length, buckets)
            hits = start[_contains(anchors, codes)]
            near = np.zeros(len(words.start) + 1, np.int32)
            np.add.at(near, np.maximum(hits - (window - length), 0), 1)
            near[hits + 1] -= 1
            full = window_starts(words, window)
            full = full[np.cumsum(near)[full] > 0]
            for held, new in zip(found, _window_codes(words, full, window, buckets)):
                held.append(new)
        bucket, codes = map(np.concatenate, found)
        return _messages(codes, bucket, None, buckets)

    def cut(block, replies):
        repeated = _union(replies)
        for part in slices(block, text):
            words = words_of(part[text])
            full = window_starts(words, window)
            _, codes = _window_codes(words, full, window, 1)
            removed = _covered(full[_contains(repeated, codes)], window, len(words.start))
            lost = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.diff(words.first)), pa.array(np.diff(lost[words.first])),
                 _kept_texts(words, text_bytes(part[text])[1], removed)],
                names=[*part.schema.names, "n_words", "n_removed", "kept_text"])

    anchors = answers(questions(docs, text, ask), _repeated(only_indexed=True))
    windows = answers(ask_again(docs, text, anchors, extend), _repeated(only_indexed=False))
    return meet(docs, text, windows, cut, schema)


def repeated_passages_removed(docs: DataFrame) -> DataFrame:
    """How much of each document repeats elsewhere, with a digest of what is left."""
    kept = remove_repeats(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
