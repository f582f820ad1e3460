"""Byte-pair encoding and decoding through a table of distinct words.

Encoding splits each text into words, gathers the distinct words of the corpus by hash
range, encodes every distinct word once and joins the ids back at the words' positions.
A byte-level tokenizer never merges across a blank that follows a visible character, so
the ids of a text are exactly the ids of its words in order.  Decoding joins each id to its
piece in the vocabulary, which holds a fixed number of rows.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.blocks import answers, buckets_of, meet, pack, questions, unpack
from tidemark.llm.texts import slices, string_hashes

_BLOCK_BYTES = 16 << 20  # of text that asks for its words together
_PART_BYTES = 2 << 20  # of text whose words are Python objects at a time
_BLANK_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def split_words(text: str) -> list[str]:
    """Cut ``text`` before each blank that follows a visible character."""
    if _BLANK_RUN.search(text) or "\0" in text:
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _pieces(definition: str) -> pa.Array:
    """The bytes of every id; ids without a piece are empty."""
    tokenizer = _tokenizer(definition)
    # Byte-level vocabularies write each byte as a printable character: the printable
    # Latin-1 bytes as themselves, the others as the characters from U+0100 on, in order.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    to_byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(to_byte[c] for c in piece) if all(c in to_byte for c in piece) else piece.encode()
    return pa.array(pieces, pa.large_binary())


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _split_texts(texts: pa.Array) -> list[list[str]]:
    return [split_words(value.as_py() or "") for value in texts]


def _distinct_words(block: pa.RecordBatch, text: str, buckets: int) -> Iterator[tuple[int, pa.Array]]:
    """The distinct words of a block by bucket, always in the same order; never none at all."""
    parts = [pa.array([""])]
    for part in slices(block, text, _PART_BYTES):
        parts.append(pa.array(sorted(set().union(*_split_texts(part[text]))), pa.string()))
    words = pc.unique(pa.concat_arrays(parts))
    bucket = (string_hashes(words) % np.uint64(buckets)).astype(np.int64)
    words = words.take(pa.array(np.argsort(bucket, kind="stable")))
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if end > start:
            yield i, words[start:end]


def _encoded(docs: DataFrame, tokenizer_file: str, text: str, finished: Callable, schema: T.StructType | str) -> DataFrame:
    """Encode each whole text and make rows of ``finished(part, ids)``: some of the documents with their packed ids."""
    definition = _read(tokenizer_file)
    word_schema = pa.schema([("bucket", pa.int32()), ("word", pa.string())])
    buckets = buckets_of(docs)
    id_type = pa.uint16() if _tokenizer(definition).get_vocab_size() <= 1 << 16 else pa.uint32()
    id_schema = pa.schema([("bucket", pa.int32()), ("ids", pa.list_(id_type))])

    def ask(block: pa.RecordBatch, buckets: int) -> Iterator[tuple[int, bytes]]:
        for bucket, words in _distinct_words(block, text, buckets):
            yield bucket, pack(pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), bucket, np.int32)), words], schema=word_schema))

    def answer(messages):
        known: dict[str, bytes] = {}
        tokenizer = _tokenizer(definition)
        for block, body in messages:
            asked = unpack(body)
            words = asked["word"].to_pylist()
            new = [w for w in words if w not in known]
            for start in range(0, len(new), 1000):
                part = new[start:start + 1000]
                for word, coded in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    known[word] = np.array(coded.ids, "<u4").tobytes()
            found = [known[w] for w in words]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                           pa.array(np.frombuffer(b"".join(found), "<u4")).cast(id_type))
            yield block, pack(pa.RecordBatch.from_arrays(
                [asked["bucket"], ids], schema=id_schema))

    def finish(block: pa.RecordBatch, replies: list[bytes]) -> Iterator[pa.RecordBatch]:
        asked, words, ids = dict(_distinct_words(block, text, buckets)), [], []
        while replies:
            part = unpack(replies.pop())
            words.append(asked.pop(part["bucket"][0].as_py()))
            ids.append(part["ids"])
        words, ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        for part in slices(block, text, _PART_BYTES):
            texts = _split_texts(part[text])
            own = pa.array(set().union(*texts), pa.string())
            found = ids.take(pc.index_in(own, value_set=words))
            ends = (found.offsets.to_numpy() * 4).tolist()
            packed = found.values.cast(pa.uint32()).to_numpy().tobytes()
            table = {word: packed[start:end] for word, start, end in zip(own.to_pylist(), ends, ends[1:])}
            coded = [b"".join(map(table.__getitem__, pieces)) for pieces in texts]
            yield finished(part, coded)

    return meet(docs, text, answers(questions(docs, text, ask, _BLOCK_BYTES), answer), finish, schema, _BLOCK_BYTES)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add ``to``: the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` defines a byte-level BPE tokenizer for the ``tokenizers`` library and is
    read where this is called; its size does not depend on the data.  Special tokens written
    in a text get their own id; none are added.  A null or empty text has no ids (empty
    binary).  Repeated rows stay, other columns pass unchanged; a column already named ``to``
    is replaced.  ``docs`` must be read from stored files (see ``blocks``).
    """
    if to in docs.columns:
        docs = docs.drop(to)

    def with_ids(part: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], names=[*part.schema.names, to])

    return _encoded(docs, tokenizer_file, text, with_ids,
                    T.StructType([*docs.schema.fields, T.StructField(to, T.BinaryType())]))


def _joined(packed: bytes, pieces: pa.Array) -> bytes:
    """The bytes of a text: the pieces of its packed ids, in order."""
    row = pieces.take(pa.array(np.frombuffer(packed, "<u4")))
    _, offsets, data = row.buffers()
    return data[:int(np.frombuffer(offsets, np.int64)[len(row)])].to_pybytes() if len(row) else b""


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add ``to``: the text of the packed token ids in ``ids``, special tokens included.

    Ids join the vocabulary's id-to-piece table by position.  Byte sequences that are not
    UTF-8 become replacement characters.  Null ids give a null text, and an id outside the
    vocabulary an error.  A column already named ``to`` is replaced.
    """
    pieces = _pieces(_read(tokenizer_file))
    if to in docs.columns:
        docs = docs.drop(to)
    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.StringType())])

    def joined(batches):
        for batch in batches:
            for part in slices(batch, ids, 4 << 20):
                texts = []
                for packed in part[ids]:
                    texts.append(_joined(packed.as_py(), pieces).decode("utf-8", "replace") if packed.is_valid else None)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, to])

    return docs.mapInArrow(joined, schema)


def token_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode whole documents and return digests of both, to compare stores by.

    Each text is decoded where it was encoded, so that neither texts nor ids travel further.
    """
    pieces = _pieces(_read(tokenizer_file))

    def digests(part: pa.RecordBatch, coded: list[bytes]) -> pa.RecordBatch:
        back = [_joined(ids, pieces).decode("utf-8", "replace").encode() for ids in coded]
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(ids) // 4 for ids in coded], pa.int64()),
             *(pa.array([hashlib.sha256(x).hexdigest() for x in column], pa.string()) for column in (coded, back))],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select("doc_id", "text")
    return _encoded(docs, tokenizer_file, "text", digests,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
