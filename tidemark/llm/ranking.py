"""Ranked lexical search with exact integer scores, by a hybrid of term-at-a-time and document-at-a-time.

Documents are indexed in segments.  Within a segment, the postings of a query's rare terms are
summed up front into accumulators, which then act as one more postings list with known bounds.
That list and the long lists of common terms are walked together, document range by document
range: a range whose bounds cannot lift any document over the query's k-th best score is skipped,
and within a range the search stops adding lists once no document there can reach that score.

The queries are a stated set of rows.  They are searched in batches of bounded size, so that what
is sent to the executors does not grow with them; the documents never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import pack, unpack
from tidemark.llm.texts import range_hashes, slices, text_bytes
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

BATCH_BYTES = 1 << 20  # of query text searched together
SEGMENT_BYTES = 32 << 20  # of document text indexed together
SEGMENT_ROWS = 1 << 18
PIECE_BYTES = 1 << 20  # of text whose terms are found at a time
RANGE = 512  # documents that are skipped or read together
LONG_SHARE = 1 / 32  # of a segment's documents from which on a postings list counts as long

#: Digits, letters and everything outside ASCII make up terms; only A to Z are lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_TERM = np.zeros(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z"), ("\x80", "\xff")):
    _IN_TERM[ord(_first):ord(_last) + 1] = True


def term_hashes(column: pa.Array, longest: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of a text column: the row of every term, then row and 64-bit hash of the usable ones.

    Terms of more than ``longest`` bytes (a piece, if not given) are counted but have no hash, so
    that a text of any length takes the memory of one piece.
    """
    data, offsets = text_bytes(column)
    size = len(data) if longest is None else max(PIECE_BYTES, longest + 1)
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        if end < len(data):  # cut behind a separator, if there is one
            gaps = np.flatnonzero(~_IN_TERM[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        inside = np.zeros(end - at + 2, bool)
        inside[1:-1] = _IN_TERM[data[at:end]]
        inside[0] = at > 0 and _IN_TERM[data[at - 1]]
        inside[-1] = end < len(data) and _IN_TERM[data[end]]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")]
        first = rows[rows < end] - at
        opens[first] |= inside[1:-1][first]
        last = rows[rows > at] - at - 1
        closes[last] |= inside[1:-1][last]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = np.searchsorted(offsets, start + at, "right") - 1
        if len(stop) and (not len(start) or stop[0] <= start[0]):
            stop = stop[1:]  # the end of a term that an earlier piece counted
        yield row, row[:len(stop)], range_hashes(_LOWER[data[at:end]], start[:len(stop)], stop)
        at = end


class Queries(NamedTuple):
    """A batch of queries: item ids, the hashes of all their terms, and per item (term, count) pairs."""

    items: pa.Array
    terms: np.ndarray
    first: np.ndarray
    term: np.ndarray
    count: np.ndarray
    longest: int


def _as_queries(rows: pa.Table) -> Queries:
    text = rows["text"].combine_chunks()
    found = [(row, hashes) for _, row, hashes in term_hashes(text)]
    row = np.concatenate([r for r, _ in found] or [np.zeros(0, int)])
    terms, term = np.unique(np.concatenate([h for _, h in found] or [np.zeros(0, np.uint64)]), return_inverse=True)
    pairs, count = np.unique(row * max(1, len(terms)) + term, return_counts=True)
    row, term = np.divmod(pairs, max(1, len(terms)))
    longest = int(np.diff(text_bytes(text)[1]).max(initial=0))
    return Queries(rows["item_id"].combine_chunks(), terms, np.searchsorted(row, np.arange(len(text) + 1)), term,
                   count, longest)


def _batches(items: DataFrame) -> Iterator[Queries]:
    """The queries in batches of up to ``BATCH_BYTES`` of text (or one query)."""
    schema = pa.schema([("item_id", pa.from_numpy_dtype(np.int64)), ("text", pa.string())])
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        held.append({"item_id": row.item_id, "text": row.text})
        size += len((row.text or "").encode())
        if size >= BATCH_BYTES:
            yield _as_queries(pa.Table.from_pylist(held, schema=schema))
            held, size = [], 0
    if held:
        yield _as_queries(pa.Table.from_pylist(held, schema=schema))


# ---------------------------------------------------------------- the index

class _Segment:
    """Collects the postings of a run of documents."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.postings: list[np.ndarray] = []  # term * 2**32 + document, once per occurrence group
        self.counts: list[np.ndarray] = []
        self.rows = self.bytes = 0

    def add(self, ids: pa.Array, texts: pa.Array, longest: int) -> None:
        lengths = np.zeros(len(ids), np.int64)
        for row, own, hashes in term_hashes(texts, longest):
            lengths += np.bincount(row, minlength=len(ids))
            if not len(self.terms):
                continue
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            hit = self.terms[at] == hashes
            keys, counts = np.unique((at[hit] << 32) + own[hit] + self.rows, return_counts=True)
            self.postings.append(keys)
            self.counts.append(counts)
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.rows += len(ids)
        self.bytes += texts.nbytes

    def row(self) -> pa.RecordBatch:
        keys = np.concatenate(self.postings or [np.zeros(0, np.int64)])
        keys, group = np.unique(keys, return_inverse=True)  # a long text adds to a posting piece by piece
        counts = np.bincount(group, np.concatenate(self.counts or [np.zeros(0)]), len(keys)).astype(np.int64)
        terms, df = np.unique(keys >> 32, return_counts=True)
        lengths = np.concatenate(self.lengths)
        docs = pa.RecordBatch.from_arrays([pa.concat_arrays(self.ids), pa.array(lengths)], names=["doc_id", "length"])
        postings = pa.RecordBatch.from_arrays(
            [pa.array((keys >> 32).astype(np.uint32)), pa.array((keys & 0xFFFFFFFF).astype(np.uint32)),
             pa.array(counts.astype(np.uint32))], names=["term", "doc", "count"])
        values = [int((lengths > 0).sum()), int(lengths.sum()), terms.tolist(), df.tolist(), pack(docs), pack(postings)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _SEGMENT)], schema=_SEGMENT)


_SEGMENT = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())),
                      ("df", pa.list_(pa.int64())), ("docs", pa.binary()), ("postings", pa.binary())])


def index_segments(docs: DataFrame, queries: Queries) -> DataFrame:
    """Postings of the queries' terms in every document, packed by segment, with the segment's statistics."""
    terms, longest = queries.terms, queries.longest

    def indexed(batches):
        segment = _Segment(terms)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                segment.add(part["doc_id"], part["text"], longest)
                if segment.bytes >= SEGMENT_BYTES or segment.rows >= SEGMENT_ROWS:
                    yield segment.row()
                    segment = _Segment(terms)
        if segment.rows:
            yield segment.row()

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(
        indexed, "n_docs long, n_terms long, terms array<int>, df array<long>, docs binary, postings binary")


class Statistics(NamedTuple):
    n_docs: int
    n_terms: int
    weight: np.ndarray  # of each query term


def corpus_statistics(segments: DataFrame, terms: int) -> Statistics:
    """Documents with a term, all terms, and the weight of each query term, over all segments."""
    n_docs, n_terms = segments.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    df = np.zeros(terms, np.int64)
    pairs = segments.select(F.inline(F.arrays_zip("terms", "df"))).groupBy("terms").agg(F.sum("df").alias("df"))
    for row in pairs.collect():  # one row per query term
        df[row.terms] = row.df
    n_docs = n_docs or 0
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df]
    return Statistics(n_docs, n_terms or 0, np.array(weight, np.int64))


# ---------------------------------------------------------------- the search

class _Postings:
    """A segment's postings with what each adds to a score, and bounds of the long lists by range."""

    def __init__(self, docs: pa.RecordBatch, postings: pa.RecordBatch, stats: Statistics):
        lengths = docs["length"].to_numpy()
        spread = 100 - 75 + 75 * lengths * stats.n_docs // max(1, stats.n_terms)
        term = postings["term"].to_numpy().astype(np.int64)
        self.doc = postings["doc"].to_numpy().astype(np.int64)
        count = postings["count"].to_numpy().astype(np.int64)
        self.adds = stats.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * spread[self.doc]))
        self.docs = len(lengths)
        self.ranges = -(-self.docs // RANGE)
        self.first = np.searchsorted(term, np.arange(len(stats.weight) + 1))
        long_ = np.flatnonzero(np.diff(self.first) > self.docs * LONG_SHARE)
        self.long = np.full(len(stats.weight), -1)
        self.long[long_] = np.arange(len(long_))
        # where each long list enters each range, and the most it adds to a document there
        places = term * self.ranges + self.doc // RANGE
        self.enters = np.searchsorted(places, long_[:, None] * self.ranges + np.arange(self.ranges + 1))
        filled = self.enters[:, 1:] > self.enters[:, :-1]
        self.most = np.zeros(filled.shape, np.int64)
        if filled.any():
            edges = np.flatnonzero(np.diff(places, prepend=-1))
            tops = np.maximum.reduceat(self.adds, edges)
            self.most[filled] = tops[np.searchsorted(edges, self.enters[:, :-1][filled])]


class _Best:
    """The ``k`` best documents of a query so far, over all segments that a task has searched."""

    def __init__(self, k: int):
        self.k, self.score, self.doc = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def beat(self) -> int:
        """The score below which no document counts."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def offer(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.concatenate([self.score, score]), np.concatenate([self.doc, doc])
        kept = np.lexsort((doc, -score))[:self.k]
        self.score, self.doc = score[kept], doc[kept]


def _search_segment(own: _Postings, ids: np.ndarray, term: np.ndarray, count: np.ndarray, best: _Best) -> None:
    short, long_ = own.long[term] < 0, own.long[term] >= 0
    sums = np.zeros(own.ranges * RANGE, np.int64)
    for t, n in zip(term[short], count[short]):  # term at a time; a list holds a document once
        part = slice(own.first[t], own.first[t + 1])
        sums[own.doc[part]] += n * own.adds[part]
    bounds = sums.reshape(own.ranges, RANGE).max(axis=1)
    lists, times = own.long[term[long_]], count[long_]
    most = own.most[lists] * times[:, None]
    reach = bounds + most.sum(axis=0)
    for at in np.flatnonzero(reach >= best.beat):  # document range at a time
        if reach[at] < best.beat:
            continue
        scores, left = sums[at * RANGE:(at + 1) * RANGE], int(most[:, at].sum())
        for i in np.argsort(-most[:, at]):
            if not most[i, at]:
                break
            part = slice(own.enters[lists[i], at], own.enters[lists[i], at + 1])
            scores[own.doc[part] - at * RANGE] += times[i] * own.adds[part]
            left -= int(most[i, at])
            if scores.max() + left < best.beat:
                break
        if scores.max() + left >= best.beat:
            found = np.flatnonzero(scores >= best.beat)
            best.offer(scores[found], ids[at * RANGE + found])


def _search(queries: Queries, stats: Statistics, k: int):
    def search(batches) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in range(len(queries.items))]
        for batch in batches:
            for docs, postings in zip(batch["docs"], batch["postings"]):
                documents = unpack(docs.as_py())
                own, ids = _Postings(documents, unpack(postings.as_py()), stats), documents["doc_id"].to_numpy()
                for q, (start, end) in enumerate(zip(queries.first, queries.first[1:])):
                    _search_segment(own, ids, queries.term[start:end], queries.count[start:end], best[q])
        query = np.repeat(np.arange(len(best)), [len(b.doc) for b in best])
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), queries.items.take(pa.array(query)),
                 pa.array(np.concatenate([b.doc for b in best])), pa.array(np.concatenate([b.score for b in best]))],
                names=["query", "item_id", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item by weighted term frequencies, best first, ties to the smaller id.

    ``docs`` has doc_id and text, ``items`` item_id and text; both ids are whole numbers.  Terms
    are compared by 64-bit hashes.  Documents that share no weighted term with an item are not
    returned, so null or empty texts on either side give no row.  Repeated items count once and an
    item with several texts gets a ranking for each; repeated documents are ranked side by side,
    and those without an id take no part.  Returns item_id, rank, doc_id, score.
    """
    spark, found = docs.sparkSession, []
    for queries in _batches(items):
        segments = materialize(spark, index_segments(docs, queries), new_run_dir(spark, "segments"))
        stats = corpus_statistics(segments, len(queries.terms))
        rows = segments.select("docs", "postings").mapInArrow(
            _search(queries, stats, k), "query int, item_id long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found.append(rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
