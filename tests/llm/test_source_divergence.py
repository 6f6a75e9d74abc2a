"""Word use per source against a plain dense version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from rankmart.llm.source_divergence import AuditOptions, audit_sources, source_divergence


def expected(rows, min_docs=30):
    """(lang, source, part, item, value, rank), comparing all terms of all sources one by one."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {source: c for (own, source), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, part = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source in groups:
            pairs = [(-sum(abs(part[source][t] - part[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(whole[t] - part[source][t], t.encode()) for t in kept
                     if groups[source][t] and part[source][t] > whole[t]]
            for name, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                result += [(lang, source, name, item.decode(), -value, i + 1) for i, (value, item) in enumerate(values)]
    return sorted(result)


def test_all_documents_against_dense_comparison(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
        got = source_divergence(spark, folder)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == expected(rows)


ROWS = [("x", "s", "Aa bb É"), ("x", "s", "Aa bb É"), ("x", "t", "Aa bb É"), ("x", "t", "aa cc cc"), ("x", "u", None),
        ("x", None, "bb 12"), (None, "s", "aa"), (None, None, ""), ("y", "s", "--"), ("y", "t", "_")]


@pytest.mark.parametrize("min_docs", [1, 2, 100])
def test_copies_nulls_and_sources_without_terms(spark, min_docs):
    docs = spark.createDataFrame([(*row, 1) for row in ROWS], "lang string, source string, text string, n int")
    pairs, terms = audit_sources(docs, AuditOptions(min_docs=min_docs))
    got = [(r.lang, r.source, part, r.item, r.value) for part, df in (("pair", pairs), ("term", terms)) for r in df.collect()]
    assert sorted(got) == sorted(r[:5] for r in expected(ROWS, min_docs))


def test_no_documents(spark):
    pairs, terms = audit_sources(spark.createDataFrame([], "lang string, source string, text string"))
    assert pairs.count() == terms.count() == 0
