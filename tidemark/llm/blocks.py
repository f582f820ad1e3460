"""Ask questions about the whole corpus from blocks of documents, without exploding them to rows.

Some operators need, for every word or word window of a document, a fact about the whole
corpus.  One row per word would shuffle many times the size of the texts.  Instead:

1. every task gathers its documents into *blocks* and, per block, packs what it asks about
   into one compressed message per *bucket* (a hash range of the things asked about);
2. one task per bucket sees all messages about its hash range and answers each block;
3. the compressed blocks are shuffled once and meet their answers.

A message per block and bucket is what any shuffle keeps per map task and reducer, so the
number of messages grows as shuffles do.  Buckets follow ``spark.sql.shuffle.partitions``:
raise it with the data, as for any shuffle, and a bucket's size stays the same.

The documents are read twice, so they must come from stored files (or a checkpoint), whose
splits do not change.  Each block's number is a hash of its contents, so that a source that
changes between the two reads stops the job instead of giving wrong results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.texts import slices, text_bytes

BLOCK_BYTES = 32 << 20  # of text
_ANSWER, _DOCS = 0, 1
_MESSAGE = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("body", pa.binary())])
_QUESTION = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("body", pa.binary())])

Ask = Callable[[pa.RecordBatch, int], Iterator[tuple[int, bytes]]]
Answer = Callable[[Iterator[tuple[int, bytes]]], Iterator[tuple[int, bytes]]]


def pack(batch: pa.RecordBatch) -> bytes:
    """A record batch as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(body: bytes) -> pa.RecordBatch:
    """The record batch that ``pack`` took."""
    return pa.ipc.open_stream(body).read_next_batch()


def _blocks(batches: Iterable[pa.RecordBatch], column: str,
            block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    task, made = TaskContext.get().partitionId(), 0
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> tuple[int, pa.RecordBatch]:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        data, offsets = text_bytes(batch[column])
        number = xxhash.xxh64(data, seed=task)
        number.update(offsets)
        number.update(made.to_bytes(8, "little"))
        return number.intdigest() >> 1, batch

    for batch in batches:
        for part in slices(batch, column, block_bytes // 8) if batch.num_rows else ():
            held.append(part)
            size += part[column].nbytes
            if size >= block_bytes:
                yield block()
                held, size, made = [], 0, made + 1
    if held:
        yield block()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _one(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def buckets_of(docs: DataFrame) -> int:
    """How many buckets the session's shuffles use."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def questions(docs: DataFrame, column: str, ask: Ask, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Ask about each block of ``docs``: ``ask(block, buckets)`` yields buckets and messages.

    Smaller blocks take less memory and more messages; ``meet`` needs the same size.
    """
    buckets = buckets_of(docs)

    def asked(batches):
        for number, block in _blocks(batches, column, block_bytes):
            for bucket, body in ask(block, buckets):
                yield _one(_QUESTION, number, bucket, body)

    return docs.mapInArrow(asked, "block long, bucket int, body binary")


def answers(asked: DataFrame, answer: Answer) -> DataFrame:
    """``answer(messages)`` gets every (block, message) of one bucket and yields (block, answer)."""

    def answered(batches):
        for block, body in answer((block, body) for block, _, body in _rows(batches)):
            yield _one(_MESSAGE, block, _ANSWER, body)

    return (asked.repartitionById(buckets_of(asked), F.col("bucket"))
            .mapInArrow(answered, "block long, kind int, body binary"))


def meet(docs: DataFrame, column: str, replies: DataFrame, finish: Callable,
         schema: T.StructType | str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Bring the blocks of ``docs`` and their answers together.

    ``finish(block, answers)`` yields record batches that match ``schema``.  Every block must
    have got at least one answer.
    """
    return _meet(docs, column, replies, lambda _, block, got: finish(block, got), schema, block_bytes)


def ask_again(docs: DataFrame, column: str, replies: DataFrame, ask: Callable) -> DataFrame:
    """Questions that depend on earlier answers: ``ask(block, answers, buckets)``."""
    buckets = buckets_of(docs)

    def asked(number, block, got):
        for bucket, body in ask(block, got, buckets):
            yield _one(_QUESTION, number, bucket, body)

    return _meet(docs, column, replies, asked, "block long, bucket int, body binary")


def _meet(docs, column, replies, finish, schema, block_bytes=BLOCK_BYTES):
    def keep(batches):
        for number, block in _blocks(batches, column, block_bytes):
            yield _one(_MESSAGE, number, _DOCS, pack(block))

    def results(batches):
        got, of = [], None
        for block, kind, body in _rows(batches):
            if block != of:
                got, of = [], block
            if kind == _ANSWER:
                got.append(body)
            elif not got:
                raise RuntimeError("the documents changed between two reads; store or checkpoint them first")
            else:
                yield from finish(block, unpack(body), got)

    return (docs.mapInArrow(keep, "block long, kind int, body binary").unionByName(replies)
            .repartition(buckets_of(docs), "block").sortWithinPartitions("block", "kind")
            .mapInArrow(results, schema))
