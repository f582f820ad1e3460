"""Operators on documents against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import contextlib
import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm import chat, lines, mixing, repeats, simhash, tokens
from tidemark.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies, odd blanks and control strings, made up for the tests."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["é", "中文", "<|endoftext|>", "don't", "\0", "A,B"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", "\t "]) for _ in range(n))
    shared = text(50)
    texts = [text(rng.randrange(120)) for _ in range(30)] + [text(20) + shared + text(20) for _ in range(4)]
    return [*texts, texts[3], texts[3], None, "", " \n", shared * 3, text(4000), "a b c"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored rows with an extra column whose name an operator also uses."""
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(f"{folder}/d")
    return spark.read.parquet(f"{folder}/d")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file())
    for row in tokens.token_round_trip(docs, tokenizer_file()).collect():
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row[1:] == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(texts[row.doc_id] or ""))


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in repeats.repeated_passages_removed(docs).collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert row[1:] == (len(own), len(gone), digest(kept))


def test_repeated_lines(docs, texts):
    found = {r.doc_id: r.text for r in lines.repeated_lines_removed(docs).collect()}
    seen = set()
    for i in sorted(texts):
        own, gone = (texts[i] or "").split("\n"), set()
        for at in range(len(own) - 2):
            run = tuple(own[at:at + 3])
            gone |= set(range(at, at + 3)) if run in seen else set()
            seen |= {run} if "".join(run).strip(" ") else set()
        # equal ids and texts aside, a later copy loses its lines
        expected = "\n".join(line for at, line in enumerate(own) if at not in gone)
        assert (found[i] or "") == expected


def fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """The smallest key that each key reaches over links of up to four bits."""
    low = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(low[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, low[a] = changed or best < low[a], min(best, low[a])
    return low


def test_near_duplicate_documents(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    low = components(prints)
    for row in simhash.near_duplicate_documents(docs).collect():
        assert row[1:] == (f"{prints[row.doc_id]:016x}", low[row.doc_id])


def test_links_within_a_large_family(spark):
    """More fingerprints share a key than one task compares at once."""
    rng = np.random.default_rng(2)
    prints = {0x0F0F_1234_5678_9ABC}
    while len(prints) < 1300:
        value = 0x0F0F_1234_5678_9ABC
        for bit in rng.integers(0, 64, rng.integers(0, 6)):
            value ^= 1 << int(bit)
        prints.add(value)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed.values()], "simhash long")
    links = [(r.a, r.b) for r in simhash.link_fingerprints(table).collect()]
    parent = {s: s for s in signed.values()}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    values = np.array(list(prints), np.uint64)
    for i, p in enumerate(values):
        for q in values[np.bitwise_count(values ^ p) <= 4]:
            assert root(signed[int(p)]) == root(signed[int(q)])


def test_mixture_follows_weights_and_caps(spark):
    rows = [(i, "w " * (1 + i % 9), s) for i, s in enumerate(["a"] * 900 + ["b"] * 900 + ["c"] * 900 + [None] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(table).collect()
    source = {i: s for i, _, s in rows}
    taken, target, size = collections.Counter(), {}, {}
    for row in found:
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]], size[source[row.doc_id]] = row.target, row.source_size
        assert row.taken <= 3 * row["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target[None] == 3 * size[None]  # the fourth source weighs 5 again, above its limit
    assert target["a"] / target["b"] == pytest.approx(2.5) and target["b"] / target["c"] == pytest.approx(2)
    assert all(abs(taken[s] - target[s]) < 0.15 * target[s] for s in "abc")
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mixture(table).collect()))


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"w{i} " * (1 + i % 5), s) for i in range(1500) for s in "ab"]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = collections.Counter(), {}
    for row in mixing.mixture(table).collect():
        taken[row.target] += row.taken
    assert len(taken) == 2 and all(abs(words - target) < 0.1 * target for target, words in taken.items())


def test_columns_of_any_name_pass(spark):
    names = ["own_hash", "split_lines", "kept_lines", "run_starts", "mixed_source", "Own_Hash_", "lang"]
    table = spark.createDataFrame([(i, "a\nb\nc\nd", "s", *names) for i in range(3)],
                                  ["doc_id", "text", "source", *names])
    for result in (lines.remove_repeated_lines(table), mixing.mix_sources(table), simhash.one_of_each(table)):
        rows = result.collect()
        assert rows and all(row[name] == name for row in rows for name in names)


def test_common_runs_of_lines_can_be_split_over_tasks(spark, docs):
    """The occurrences of a run are shuffled for the join itself, which adaptive execution can divide."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            lines.remove_repeated_lines(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert out.getvalue().count("hashpartitioning(run") == 2


def test_conversations_read_back(spark):
    turns = [  # made up, with control strings and escapes inside the texts
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|<||\n|>"),
        (2, 1, "assistant", None), (2, 0, "us\ner<|n|>", "x"), (3, 0, None, ""), (3, 0, None, "")]
    found = {r.conv_id: r for r in chat.formatted_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv][1:5] == (len(own), digest("".join(f"{r}\n{x}\n" for _, r, x in own)),
                                    len(learned), digest(learned))
    assert [found[c].in_order for c in (1, 2, 3)] == [True, False, False]


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for result in (lines.repeated_lines_removed(none), simhash.near_duplicate_documents(none), mixing.mixture(none),
                   tokens.token_round_trip(none, tokenizer_file()), repeats.repeated_passages_removed(none)):
        assert result.collect() == []


def test_tokenizer_folder_is_set():
    assert os.path.isfile(tokenizer_file())
