"""Editions joined into works, against plain Python over whole tables and on made-up books."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from doc_reference import load
from oracle import rows_of
from rankmart.plans.works import editions_as_works, work_records, works
from rankmart.schemas import BOOKS_SCHEMA, PLACEMENTS_SCHEMA


def plain(text):
    return " ".join(text.split()).lower()


def joined_works(books):
    """{book: work} by comparing every book with every other until nothing changes."""
    names = {sk: {plain(n) for n in re.split(r"(?i)\s(?:and|with)\s", author or "")} - {""} for sk, _, author in books}
    work = {sk: sk for sk, _, _ in books}
    changed = True
    while changed:
        changed = False
        by_title = defaultdict(list)
        for sk, title, _ in books:
            if title is not None:
                by_title[plain(title)].append(sk)
        for group in by_title.values():
            for a in group:
                for b in group:
                    if names[a] & names[b] and work[a] < work[b]:
                        work[b] = work[a]
                        changed = True
    return work


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_works_of_all_stored_books(spark, request, folder):
    folder = request.getfixturevalue(folder)
    work = joined_works([(r["book_sk"], r["title"], r["author"]) for r in load(folder, "book_catalog")])
    dates, top3, editions = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in load(folder, "list_placements"):
        own = work.get(r["book_sk"])
        dates[own].add(r["published_date"])
        if r["rank"] in (1, 2, 3):
            top3[own].add((r["published_date"], r["list_id"], r["book_sk"]))
    for own in work.values():
        editions[own] += 1
    want = sorted((sk, own, editions[own], len(dates[own]), len(top3[own])) for sk, own in work.items())
    assert max(editions.values()) > 1
    assert sorted(rows_of(editions_as_works(spark, folder))) == want


def made_up_books(spark, rows):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(sk, title, author, None, None, "", "", "", day, day, 0.0, "", None, None, None)
                                  for sk, title, author in rows], BOOKS_SCHEMA)


def test_chains_separators_and_missing_texts(spark):
    """Made-up titles and names."""
    rows = [
        (9, "The  Sea", "Ann Lee"), (8, " THE SEA ", "Bo Ray AND ann  lee"), (7, "the sea", "Bo Ray with Cy Fox"), (6, "The Sea", "Cy Fox"),
        (5, "The Sea", "Dee Andwith"), (4, "The Sea!", "Ann Lee"), (3, "Other", "Ann Lee"), (2, "Two", " and Eve "), (1, "Two", "Eve and "),
        (20, None, "Ann Lee"), (21, None, "Ann Lee"), (22, "Same", None), (23, "Same", None), (24, "Same", " and "), (25, "Same", " and ")]
    got = {r.book_sk: r.work_sk for r in works(made_up_books(spark, rows)).collect()}
    assert got == {9: 6, 8: 6, 7: 6, 6: 6, 5: 5, 4: 4, 3: 3, 2: 1, 1: 1, 20: 20, 21: 21, 22: 22, 23: 23, 24: 24, 25: 25}
    assert got == joined_works(rows)


def test_many_editions_of_one_title_and_empty_tables(spark):
    rows = [(i, "Poems", "Ann Lee") for i in range(3000, 0, -1)]
    none = spark.createDataFrame([], PLACEMENTS_SCHEMA)
    records = work_records(made_up_books(spark, rows), none)
    assert {tuple(r)[1:] for r in records.collect()} == {(1, 3000, 0, 0)}
    assert not work_records(made_up_books(spark, []), none).count()
