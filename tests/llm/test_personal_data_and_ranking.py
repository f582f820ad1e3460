"""Personal data, ranked search and whitening against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from tidemark.llm import pii, ranking, whitening

# ---------------------------------------------------------------- personal data

# Made-up personal data: none of it belongs to anyone.
PIECES = ["a.b+c@mail.example.com", "@x.y@z.w", "a@b", "x@a.b@c.d", "..@-.-", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1",
          "001.0.0.0000255", "4465758382889437", "4465 7583-8288 9437", "4465758382889438", "+1 (743) 555-3824", "+1 2",
          "++49 30 123456", "+1 ((((", "7", " ", "\n", "é", "中文", "-", ".", "tel", "+", "(", "12345678901234567890", "@"]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The certain kinds by their plain definitions."""
    number = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(n[::-1])) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(number(t)) <= 19 and luhn(number(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(number(t)) <= 15)}
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, good)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if good(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_spans_equal_their_definitions(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(1500)] + [None, "", "x" * 300_000 + "@a.bc"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data_report(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = base_spans(text or "")
        counts = collections.Counter(kind for kind, *_ in expected)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        assert found[i][1:6] == (*(counts[k] for k in pii.CERTAIN), hashlib.sha256(listed.encode()).hexdigest())
        assert [s for s in found[i].spans.split(",") if s.split(":")[0] in pii.CERTAIN] == (listed.split(",") if listed else [])


def test_other_numbers_need_a_checksum_or_a_word_nearby():
    kinds = lambda text: [s.kind for s in pii.personal_data(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 NOW") == ["account"]  # a published example number
    assert kinds("pay to GB82 WEST 1234 5698 7654 33 NOW") == []
    assert kinds("ssn 123-45-6789") == ["social_security"] and kinds("part 123-45-6789") == []
    assert kinds("Tel. (0171) 234 56 78") == ["local_phone"] and kinds("order 0171 2345678") == []
    assert kinds("call +1 743 555 3824") == ["phone"]


def test_long_digit_runs_are_read_once():
    for text in ("1" * 400_000, "1." * 200_000, "(1" * 200_000, "a@" * 200_000, "AB12 " * 80_000):
        pii.personal_data(text)  # would take hours if each start read to the end


def test_masking_keeps_the_other_text_and_columns(spark):
    rows = [(1, "write to a@b.cd, or +1 743 555 3824.", "x"), (2, None, "y"), (3, "", None), (3, "plain", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert sorted(map(tuple, pii.mask_personal_data(table).collect()), key=str) == sorted(
        [(1, "write to [email], or [phone].", "x"), *rows[1:]], key=str)


# ---------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_ranking(docs, items, k=10):
    terms = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = collections.Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in terms:
            m = 25 + 75 * own.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in terms_of(text) if own[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture
def small_pieces(monkeypatch):
    """Cut texts, segments and ranges often, as large tables do."""
    for name, value in (("PIECE_BYTES", 64), ("SEGMENT_ROWS", 150), ("RANGE", 16), ("BATCH_BYTES", 300)):
        monkeypatch.setattr(ranking, name, value)


def test_terms_of_pieces_equal_the_terms_of_the_text(small_pieces):
    import pyarrow as pa

    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "B", "é", "中", " ", "-", "w" * 90], k=rng.randrange(120))) for _ in range(50)]
    texts += [None, "", "x" * 1000, "y"]
    whole = {t: h for t in {t for x in texts for t in terms_of(x)}
             for *_, h in ranking.term_hashes(pa.array([t]))}
    counted, hashed = collections.Counter(), collections.Counter()
    for row, own, hashes in ranking.term_hashes(pa.array(texts), longest=10):
        counted.update(row.tolist())
        hashed.update(zip(own.tolist(), hashes.tolist()))
    assert counted == +collections.Counter({i: len(terms_of(t)) for i, t in enumerate(texts)})
    for i, text in enumerate(texts):
        for term, times in collections.Counter(terms_of(text)).items():
            if len(term.encode()) <= 10:
                assert hashed[i, int(whole[term][0])] == times


def test_ranking_equals_brute_force(spark, small_pieces):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["É", "中文", "Don't", "A,B"]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.05)), len(words) - 1)] for _ in range(n))
    docs = [(i, draw(rng.randrange(60))) for i in range(900)]
    docs += [(900 + i, docs[5][1]) for i in range(40)] + [(950, None), (951, ""), (952, draw(20_000)), (953, "-- !")]
    items = [(i, draw(rng.randrange(1, 40))) for i in range(20)] + [(20, None), (21, ""), (22, docs[5][1]), (23, "nowhere")]
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = sorted(map(tuple, ranking.rank_documents(table, asked).collect()))
    assert found == brute_ranking(docs, items)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs, items.where("false")).collect() == []
    assert ranking.rank_documents(docs.where("false"), items).collect() == []


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("values", [[5.0, 3, 3, 1, 1e-9, 0], [2.0] * 6, np.geomspace(1, 1e-12, 6)])
def test_spectrum_of_known_matrices(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    a = (basis * values) @ basis.T
    found, vectors = whitening.spectrum((a + a.T) / 2)
    assert np.allclose(found, values, atol=1e-14) and np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-14)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-14)


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(7) * np.arange(1, 8) + 3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(200)]  # copies do not weigh more
    odd = [(600, None), (601, [1.0, None] * 3 + [1.0]), (602, [float("nan")] * 7), (603, [float("inf")] * 7), (604, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, n int").repartition(5)
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whitened_embeddings(table).collect()
    assert len(found) == 4 * len(rows)
    by_component = collections.defaultdict(dict)
    for r in found:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        by_component[r.component][r.vec_id] = r.whitened
    for c, own in by_component.items():
        expected = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        got = np.array([own[i] for i in range(len(rows))])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-9


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_embeddings(rows).collect() == []
    assert whitening.whitened_embeddings(rows.where("false")).collect() == []
    more = rows.unionByName(spark.createDataFrame([(2, [1.0, 5.0])], rows.schema))
    assert sorted((str(r.vec_id), r.component, abs(r.whitened)) for r in whitening.whitened_embeddings(more).collect()) == [
        ("1", 1, 1.0), ("2", 1, 1.0), ("None", 1, 1.0)]


def test_deviations_beyond_64_bits_are_null():
    fit = whitening.Whitening(10 ** 9, np.array([0, 0], object), np.eye(2), np.ones(2), np.ones(2))
    x = np.array([[1, 1], [10, 0]])
    assert whitening._deviation(x, fit).to_pylist() == [2 * 10 ** 18, None]
