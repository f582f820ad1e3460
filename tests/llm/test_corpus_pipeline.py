"""Each stage of the corpus pipeline on made-up documents with repeated ids, nulls and clashing columns."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline
from tests.conftest import data_dir

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "copies string, target string, n_removed string, own_hash string, others string")


def _text(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Stores rows of (id, text) with the other columns of documents and some that operators also use."""
    def store(rows):
        folder = str(tmp_path_factory.mktemp("docs"))
        spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), *"vwxyz") for i, t in rows], COLUMNS) \
            .write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    return store


def _kept(result, docs) -> collections.Counter:
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(row)[-5:] == tuple("vwxyz") for row in rows)
    return collections.Counter((row.doc_id, row.text) for row in rows)


def test_quality_judges_each_row_by_its_text(spark, stored):
    source = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    rows = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    good = [r.text for r in rows if labels.get(r.doc_id) == 1][:40]
    bad = [r.text for r in rows if labels.get(r.doc_id) == 0][:40]
    known = [(r.doc_id, r.text) for r in rows if r.doc_id in labels]
    docs = stored(known + [(-1, t) for t in good + bad] + [(None, t) for t in good])
    kept = _kept(corpus_pipeline.keep_good(spark, docs, source), docs)
    assert sum(kept[-1, t] for t in set(good)) > 0.9 * len(set(good)) > 0
    assert sum(kept[-1, t] > 0 for t in set(bad)) < 0.1 * len(set(bad))
    assert sum(kept[None, t] for t in set(good)) > 0.9 * len(set(good))


def test_repeated_lines_go_and_other_texts_stay(spark, stored):
    docs = stored([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc"), (2, "other"), (3, "a\nb\nc"), (4, None), (None, "e"), (5, "")])
    kept = _kept(corpus_pipeline.drop_repeated_lines(spark, docs, ""), docs)
    assert kept == collections.Counter([(1, "a\nb\nc\nd"), (2, "x"), (2, "other"), (4, None), (None, "e"), (5, "")])


def test_one_of_each_group_stays_whatever_the_ids(spark, stored):
    rng = random.Random(2)
    a, b, c, d = (_text(rng) for _ in range(4))
    docs = stored([(5, a), (3, a), (4, a), (3, b), (3, b), (None, c), (None, d), (7, c)])
    kept = _kept(corpus_pipeline.keep_one_of_each(spark, docs, ""), docs)
    assert kept == collections.Counter([(3, a), (3, b), (None, c), (None, d)])


def test_mix_takes_documents_without_ids(spark, stored):
    rng = random.Random(3)
    docs = stored([(None, _text(rng, 5)) for _ in range(50)])
    assert _kept(corpus_pipeline.mix(spark, docs, ""), docs).total() == 50


def test_tokens_are_added(spark, stored):
    docs = stored([(1, "some text"), (1, "other"), (None, None), (2, "")])
    rows = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert sorted(len(r.token_ids) > 0 for r in rows) == [False, False, True, True]
