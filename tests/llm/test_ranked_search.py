"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from rankmart.llm.ranked_search import RankOptions, rank_documents, ranked_search


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, top=10):
    """(item_id, rank, doc_id, score) by scoring all documents."""
    docs = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    docs = [(doc_id, tf, tf.total()) for doc_id, tf in docs if tf]
    n_docs, n_terms, df = len(docs), sum(n for _, _, n in docs), Counter(t for _, tf, _ in docs for t in tf)
    result = []
    for item_id, text in items:
        query = {t: q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t, q in Counter(terms_of(text)).items()}
        scores = []
        for doc_id, tf, n in docs:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(w * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t, w in query.items() if t in tf)
            scores += [(-score, doc_id)] if score else []
        result += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(result)


def rows_of(spark, path, *columns):
    return [tuple(r) for r in spark.read.parquet(path).select(*columns).collect()]


@pytest.mark.parametrize("options", [RankOptions(), RankOptions(3, 100_000, 2_000, 4, 40)])
def test_all_documents_against_scoring_each(spark, odd, options):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark"))
    want = expected(rows_of(spark, f"{odd}/documents.parquet", "doc_id", "text"),
                    rows_of(spark, f"{odd}/benchmark.parquet", "item_id", "text"), options.top)
    assert sorted(map(tuple, rank_documents(docs, items, options).collect()), key=repr) == sorted(want, key=repr)


def test_columns(spark, sf0001):
    assert ranked_search(spark, sf0001).columns == ["item_id", "rank", "doc_id", "score"]


def test_ties_repeats_and_texts_without_terms(spark):
    docs = [(i, "Aa bb") for i in range(12, 0, -1)] + [(20, None), (21, "--"), (22, "é1 é1 aa"), (23, "x " * 100_000)]
    items = [("p", "bb BB aa"), ("q", None), ("r", "é1"), ("s", "unknown"), (None, "x")]
    got = rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                         spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected_with_nulls(docs, items), key=repr)


def expected_with_nulls(docs, items):
    named = expected(docs, [(str(i), text) for i, (_, text) in enumerate(items)])
    return [(items[int(i)][0], *rest) for i, *rest in named]


def test_repeated_and_missing_ids_and_no_documents(spark):
    schema = "doc_id long, text string"
    items = spark.createDataFrame([(1, "aa"), (1, "aa")], "item_id int, text string")
    docs = spark.createDataFrame([(5, "aa"), (5, "aa"), (None, "aa"), (6, "bb"), (7, "cc"), (8, "dd")], schema)
    got = sorted(map(tuple, rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()))
    assert got == sorted([(1, 1, None), (1, 2, 5), (1, 3, 5)] * 2)
    assert rank_documents(spark.createDataFrame([], schema), items).count() == 0
