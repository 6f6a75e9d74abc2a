"""Groups of similar texts against comparing all sets with each other."""

from __future__ import annotations

import random
import re

import pytest

from rankmart.llm import similar_texts as similar_texts_module
from rankmart.llm.similar_texts import Similarity, similar_documents, similar_texts


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    """{doc_id: (set size, smallest reachable doc_id)} of distinct ids."""
    sets = [(doc_id, shingles(text, size)) for doc_id, text in sorted(rows)]
    root = {doc_id: doc_id for doc_id, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for doc_id, own in sets:
        shared = {}
        for gram in own:
            for other in holders.setdefault(gram, []):
                shared[other] = shared.get(other, 0) + 1
            holders[gram].append(doc_id)
        sizes = dict((i, len(s)) for i, s in sets) if shared else {}
        for other, common in shared.items():
            if 100 * common >= percent * (len(own) + sizes[other] - common):
                a, b = sorted((find(doc_id), find(other)))
                root[b] = a
    return {doc_id: (len(own), find(doc_id)) for doc_id, own in sets}


def test_all_documents_against_all_sets(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = similar_documents(spark, odd)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows, 3, 90)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("tile_grams", [1 << 20, 3000])
def test_chains_of_near_copies_on_both_sides_of_the_limit(spark, percent, tile_grams):
    """Made-up texts: copies of a few texts, each with some words replaced, so that many pairs lie close to the limit."""
    rng = random.Random(percent)
    rows = []
    for family in range(4):
        text = [f"w{rng.randrange(5000)}" for _ in range(60 * (family + 1))]
        for _ in range(60):
            if rng.random() < 0.3:  # go on from a changed copy, which makes chains
                text = list(text)
                text[rng.randrange(len(text))] = f"n{rng.randrange(10 ** 6)}"
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) * (100 - percent) // 350)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(copy)))
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), Similarity(5, percent), tile_grams).collect()
    least = {}
    for r in got:
        least[r.component] = min(least.get(r.component, r.doc_id), r.doc_id)
    want = expected(rows, 5, percent)
    assert len({component for _, component in want.values()}) > 8
    assert {r.doc_id: (r.n_grams, least[r.component]) for r in got} == want


def test_members_of_keys_are_not_sent_whole(spark, monkeypatch):
    """Stored members take little room on disk and much in memory, so the join that adds their sets may not send them through the driver."""
    plans, within_keys = [], similar_texts_module._within_keys

    def noted(rows, links):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return within_keys(rows, links)

    monkeypatch.setattr(similar_texts_module, "_within_keys", noted)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(words[i:] + words[:i])) for i in range(4)]
    similar_texts_module.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [re.search(r"\w+Join", plan)[0] for plan in plans] == ["SortMergeJoin"] * 2
