"""Near-duplicate documents by SimHash, with candidates from pigeonring filtering.

A fingerprint has a bit for each bit position set in over half of a text's shingle hashes.
Its 64 bits form a ring of five segments.  If two fingerprints differ in at most four bits,
some segment starts a chain in which any first k segments differ in at most 4k/5 bits
together.  So the first segment of that chain is equal and the second differs in one bit at
most, which 64 keys per fingerprint express as equality; longer chains and then the
whole distance are checked only for fingerprints that share a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.texts import free_name
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

MAX_BITS = 4
_WIDTHS = (13, 13, 13, 13, 12)
_SMALL, _CHUNK = 32, 512


def _ring() -> tuple[list[int], np.ndarray]:
    """The 64 key masks, and for each the chains of three and four segments that it starts."""
    starts = np.cumsum((0, *_WIDTHS))
    segments = [((1 << w) - 1) << int(s) for w, s in zip(_WIDTHS, starts)]
    masks, chains = [], []
    for i in range(5):
        one, two, three, four = (segments[(i + k) % 5] for k in range(4))
        for bit in (b for b in range(64) if two >> b & 1):
            masks.append((one | two) & ~(1 << bit))
            chains.append((one | two | three, one | two | three | four))
    return masks, np.array(chains, np.uint64)


_MASKS, _CHAINS = _ring()


def _fingerprint(text: str, shingle: int, seed: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42, text: str = "text", to: str = "simhash") -> DataFrame:
    """Add ``to``: the 64-bit SimHash of each whole text, as a signed long.

    Texts are lower-cased in A-Z and hashed as overlapping runs of ``shingle`` words; shorter
    texts as one run.  Null texts and texts without words have fingerprint 0.
    """
    docs = docs.drop(to)
    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.LongType())])

    def hashed(batches):
        for batch in batches:
            values = [_fingerprint(value.as_py() or "", shingle, seed) for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())],
                                             names=[*batch.schema.names, to])

    return docs.mapInArrow(hashed, schema)


def _in_budget(differing: np.ndarray, mask: np.ndarray | int) -> np.ndarray:
    """Whether the chains of three and four segments that ``mask`` starts differ little enough."""
    return ((np.bitwise_count(differing & _CHAINS[mask, 0]) <= 2)
            & (np.bitwise_count(differing & _CHAINS[mask, 1]) <= 3))


def _linked(a: np.ndarray, b: np.ndarray, mask: np.ndarray | int) -> np.ndarray:
    """Pigeonring check of pairs that share the key of ``mask``, then the full distance."""
    differing = a ^ b
    return _in_budget(differing, mask) & (np.bitwise_count(differing) <= MAX_BITS)


def _first_shared(a: np.ndarray, b: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Whether no earlier key mask also makes the pair a candidate."""
    differing, first = a ^ b, np.full(len(a), 64)
    for i in range(63, -1, -1):
        first[(differing & np.uint64(_MASKS[i]) == 0) & _in_budget(differing, i)] = i
    return first == mask


def _stars(prints: np.ndarray, mask: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from one member of each connected set to its others: as many links as members."""
    left = np.ones(len(prints), bool)
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        reached, edge = [], np.array([root])
        while len(edge):
            hit = np.zeros(len(prints), bool)
            for at in range(0, len(edge), 64):
                hit |= _linked(prints[edge[at:at + 64], None], prints[None, :], mask).any(axis=0)
            edge = np.flatnonzero(hit & left)
            left[edge] = False
            reached.append(edge)
        others = np.concatenate(reached)
        if len(others):
            yield np.full(len(others), prints[root]), prints[others]


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("mask", pa.int32()), ("chunk", pa.int32())])


def _found(a, b, mask=-1, chunk=-1) -> pa.RecordBatch:
    size = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(a).view(np.int64)), pa.array(np.asarray(b).view(np.int64)),
         pa.array(np.full(size, mask, np.int32)), pa.array(np.full(size, chunk, np.int32))], schema=_FOUND)


def _link_small(mask: np.ndarray, prints: np.ndarray, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All links within groups of up to ``_SMALL`` rows, each under the first key it shares."""
    for lag in range(1, _SMALL):
        same = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(same):
            break
        same = same[_linked(prints[same], prints[same + lag], mask[same])]
        same = same[_first_shared(prints[same], prints[same + lag], mask[same])]
        yield _found(prints[same], prints[same + lag])


def _link_groups(batches) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a key, from rows sorted by mask and key.

    Groups of up to ``_CHUNK`` rows are linked here.  A larger one passes through in numbered
    chunks, which are compared pair by pair in tasks of their own.
    """
    rest: tuple[np.ndarray, ...] | None = None
    chunk = 0

    def split(mask, key, prints, last):
        """Link whole groups; return the rows of the last one unless it has ended."""
        nonlocal chunk
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(key)))
        if not last:
            starts, sizes, tail = starts[:-1], sizes[:-1], starts[-1]
        else:
            tail = len(key)
        out = []
        for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
            members, of = prints[start:start + size], int(mask[start])
            if size > _CHUNK or chunk and start == 0:
                out += [_found(members[at:at + _CHUNK], key[start:start + size][at:at + _CHUNK], of, chunk + i)
                        for i, at in enumerate(range(0, size, _CHUNK))]
            else:
                out += [_found(a, b) for a, b in _stars(members, of)]
            chunk = 0 if start == 0 else chunk
        if len(starts) and sizes[0] <= _SMALL and chunk:
            out.append(_found(prints[:sizes[0]], key[:sizes[0]], int(mask[0]), chunk))
            starts, sizes, chunk = starts[1:], sizes[1:], 0
        small = np.repeat(sizes <= _SMALL, sizes)
        at = slice(starts[0], tail) if len(starts) else slice(0, 0)
        group = np.repeat(np.arange(len(sizes)), sizes)
        out += _link_small(mask[at][small], prints[at][small], group[small])
        return out, (mask[tail:], key[tail:], prints[tail:])

    for batch in batches:
        rows = tuple(batch[name].to_numpy() for name in ("mask", "key", "simhash"))
        rows = (rows[0], rows[1], rows[2].view(np.uint64))
        if rest is not None:
            rows = tuple(np.concatenate(x) for x in zip(rest, rows))
        if not len(rows[0]):
            continue
        out, rest = split(*rows, last=False)
        yield from out
        while len(rest[0]) > 8 * _CHUNK:  # a large group goes on: pass its full chunks
            mask, key, prints = rest
            yield _found(prints[:_CHUNK], key[:_CHUNK], int(mask[0]), chunk)
            rest, chunk = (mask[_CHUNK:], key[_CHUNK:], prints[_CHUNK:]), chunk + 1
    if rest is not None and len(rest[0]):
        yield from split(*rest, last=True)[0]


def _link_chunks(batches) -> Iterator[pa.RecordBatch]:
    """Link the members of two chunks of a large group."""
    for batch in batches:
        for i in range(batch.num_rows):
            members = np.unique(np.array(batch["members"][i].as_py(), np.int64).view(np.uint64))
            for a, b in _stars(members, batch["mask"][i].as_py()):
                yield _found(a, b)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``simhash``) at four or fewer differing bits.

    Not every close pair is listed: sets of close fingerprints get enough links to stay
    connected.  Takes distinct fingerprints.
    """
    spark = prints.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = [m - (1 << 64) if m >> 63 else m for m in _MASKS]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("simhash", F.explode(keys).alias("k")).select("k.mask", "k.key", "simhash")
    found = (keyed.repartition(parts, "mask", "key").sortWithinPartitions("mask", "key", "simhash")
             .mapInArrow(_link_groups, "a long, b long, mask int, chunk int"))
    found = materialize(spark, found, new_run_dir(spark, "simhash"))
    large = found.where("mask >= 0").select("mask", F.col("b").alias("key"), "chunk", F.col("a").alias("simhash"))
    chunks = large.groupBy("mask", "key").agg((F.max("chunk") + 1).alias("chunks"))
    pairs = (large.join(chunks, ["mask", "key"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .groupBy("mask", "key", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"))
             .agg(F.collect_list("simhash").alias("members")))
    crossed = pairs.select("mask", "members").mapInArrow(_link_chunks, "a long, b long, mask int, chunk int")
    return found.where("mask < 0").select("a", "b").unionByName(crossed.select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """Each document's ``simhash`` and ``component_id``: the smallest key it is linked to.

    Documents link at four or fewer differing bits, directly or through others, and copies
    through their common fingerprint.  Documents with a null key take part; their component
    is null only if it holds no other key.  Returns ``key``, ``simhash`` and ``component_id``.
    """
    spark = docs.sparkSession
    prints = materialize(spark, fingerprints(docs.select(key, "text"), shingle).select(key, "simhash"),
                         new_run_dir(spark, "simhash"))
    distinct = prints.groupBy("simhash").agg(F.min(key).alias("low"))
    components = connected_components(link_fingerprints(distinct.select("simhash")))
    placed = (distinct.join(components, F.col("simhash") == F.col("node"), "left")
              .select("simhash", "low", F.coalesce("component", "simhash").alias("component")))
    lows = placed.groupBy("component").agg(F.min("low").alias("component_id")) \
        .select(F.bitwise_not("component").alias("group"), "component_id")
    # Joined on another expression than grouped by, so that a very large component can be split.
    named = placed.withColumn("group", F.bitwise_not("component")).join(lows, "group").select("simhash", "component_id")
    named = materialize(spark, named, new_run_dir(spark, "simhash"))
    return prints.join(named, "simhash").select(key, "simhash", "component_id")


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group, with all its columns.

    A document is a key with its text, so different texts that share a key, or have none, are
    judged on their own.  Of rows equal in both one stays.
    """
    own = free_name(docs, "own_hash")
    named = docs.withColumn(own, F.struct(F.col(key).alias("key"), F.xxhash64(key, "text").alias("hash")))
    first = (near_duplicates(named, own).where(F.col(own).eqNullSafe(F.col("component_id")))
             .select(f"{own}.hash", F.col(f"{own}.key").alias("first_key")).distinct())
    hashed = docs.withColumn(own, F.xxhash64(key, "text"))
    same = (hashed[own] == first["hash"]) & hashed[key].eqNullSafe(first["first_key"])
    return hashed.join(first, same, "left_semi").dropDuplicates([key, own]).drop(own)
