"""Repairs of stored facts and versions of books, against plain Python and on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from doc_reference import Fetches, book_sk, load, usable
from made_up_docs import book, lst, responses
from oracle import assert_same, rows_of
from rankmart.plans import corrections, overlaps
from rankmart.plans.documents import Documents, kept_facts, upserted_book_catalog
from rankmart.schemas import BOOKS_SCHEMA, PLACEMENTS_SCHEMA
from rankmart.sources import tables

DAY, LATER = dt.date(2024, 1, 7), dt.date(2024, 1, 14)
A, B = "9780000000001", "9780000000002"


def by_key(rows):
    return sorted(rows, key=repr)


def fact(sk, rank=1, day=DAY, lst=1, publisher="House", last=0, weeks=1):
    number = day.year * 10000 + day.month * 100 + day.day
    return (number, day, number, day, "", lst, sk, publisher, rank, last, weeks)


def books(spark, *rows):
    """Catalog rows from (key, ISBN-13, title, day of the last update)."""
    full = [(sk, title, "W", None, isbn, "", "by W", "", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, day), 0.0, "", None, None, None)
            for sk, isbn, title, day in rows]
    return spark.createDataFrame(full, BOOKS_SCHEMA)


# --- keys of an older loader

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_facts_under_right_keys(spark, request, folder):
    folder = request.getfixturevalue(folder)
    right = {r["book_sk"]: book_sk(usable(r["primary_isbn13"]) or usable(r["primary_isbn10"])) or r["book_sk"]
             for r in load(folder, "book_catalog")}
    best = {}
    for r in load(folder, "list_placements"):
        former = r["book_sk"]
        r["book_sk"] = right.get(former, former)
        key, order = (r["published_date_id"], r["list_id"], r["book_sk"]), (r["book_sk"] != former, former)
        if key not in best or order < best[key][0]:
            best[key] = order, tuple(r[c] for c in PLACEMENTS_SCHEMA.fieldNames())
    out, again = (tempfile.mkdtemp(prefix="rekeyed-") for _ in range(2))
    got = corrections.rekeyed_placements(spark, folder, out)
    assert by_key(rows_of(got)) == by_key(row for _, row in best.values())
    assert {r["book_sk"] for r in load_written(spark, out)} == set(right.values())
    assert by_key(rows_of(corrections.rekeyed_placements(spark, out, again))) == by_key(rows_of(got))
    assert by_key(rows_of(tables.catalog(spark, again))) == by_key(rows_of(tables.catalog(spark, out)))


def load_written(spark, folder):
    return tables.catalog(spark, folder).collect()


def test_keys_that_collide(spark):
    catalog = books(spark, (7, A, "OLD", 3), (5, A, "OLDER", 2), (book_sk(A), A, "RIGHT", 1), (9, None, "NO ISBN", 1))
    rows = [fact(7, 3), fact(5, 4), fact(5, 4), fact(book_sk(A), 2), fact(7, 6, LATER), fact(5, 5, LATER), fact(9, 8), fact(11, 9)]
    facts, new_books = corrections.rekey(spark.createDataFrame(rows, PLACEMENTS_SCHEMA), catalog)
    assert by_key((r.published_date, r.book_sk, r.rank) for r in facts.collect()) == by_key(
        [(DAY, book_sk(A), 2), (LATER, book_sk(A), 5), (DAY, 9, 8), (DAY, 11, 9)])
    assert by_key((r.book_sk, r.title) for r in new_books.collect()) == by_key([(book_sk(A), "OLD"), (9, "NO ISBN")])


# --- corrected documents

def expected_differences(stored, fetched):
    sides = [{}, {}]
    for side, rows in zip(sides, (stored, fetched), strict=True):
        for r in rows:
            side[r[1], r[5], r[6]] = r
    common = {k[:2] for k in sides[0]} & {k[:2] for k in sides[1]}
    result = []
    for key in sides[0].keys() | sides[1].keys():
        old, new = (side.get(key) for side in sides)
        if key[:2] in common and (old is None or new is None or old[7:] != new[7:]):
            names = ("publisher", "rank", "rank_last_week", "weeks_on_list")
            changed = tuple(n for n, x, y in zip(names, old[7:], new[7:], strict=True) if x != y) if old and new else ()
            kind = "only_stored" if new is None else "only_fetched" if old is None else "changed"
            result.append((*key, kind, changed, old and old[8], new and new[8]))
    return result


def stored_rows(folder):
    return [tuple(r[c] for c in PLACEMENTS_SCHEMA.fieldNames()) for r in load(folder, "list_placements")]


def test_all_differences_and_corrections(spark, sf001):
    documents = Fetches(sf001)
    stored, fetched = stored_rows(sf001), documents.facts()
    got = rows_of(corrections.stored_fact_differences(spark, sf001))
    assert by_key(got) == by_key(expected_differences(stored, fetched))

    rejected = {(e["published_date"], e["list_id"]) for e in documents.entries() if e["natural_key"] is None}
    replaced = ({(r[1], r[5]) for r in stored} & {(r[1], r[5]) for r in fetched}) - rejected
    want = {r for r in stored if (r[1], r[5]) not in replaced} | {r for r in fetched if (r[1], r[5]) in replaced}
    corrected = corrections.corrected_stored_facts(spark, sf001)
    assert by_key(rows_of(corrected)) == by_key(want)
    left = corrections.fact_differences(corrected, kept_facts(Documents(tables.responses(spark, sf001)).entries()))
    assert {(r.published_date, r.list_id) for r in left.collect()} <= rejected


def test_each_kind_of_difference_and_an_incomplete_ranking(spark):
    stored = spark.createDataFrame([fact(1), fact(1), fact(2, 2), fact(3, 3, last=None), fact(1, lst=2), fact(1, lst=3)], PLACEMENTS_SCHEMA)
    fetched = spark.createDataFrame([fact(1), fact(3, 4, last=None, publisher="house"), fact(4, 2), fact(5, lst=2), fact(1, day=LATER)],
                                    PLACEMENTS_SCHEMA)
    assert by_key(rows_of(corrections.fact_differences(stored, fetched))) == by_key([
        (DAY, 1, 2, "only_stored", (), 2, None), (DAY, 1, 3, "changed", ("publisher", "rank"), 3, 4), (DAY, 1, 4, "only_fetched", (), None, 2),
        (DAY, 2, 1, "only_stored", (), 1, None), (DAY, 2, 5, "only_fetched", (), None, 1)])
    incomplete = spark.createDataFrame([(2, DAY)], "list_id long, published_date date")
    corrected = corrections.correct_facts(stored, fetched, incomplete)
    assert by_key((r.list_id, r.book_sk, r.rank) for r in corrected.collect()) == [
        (1, 1, 1), (1, 3, 4), (1, 4, 2), (2, 1, 1), (3, 1, 1)]
    assert by_key(rows_of(corrections.correct_facts(corrected, fetched, incomplete))) == by_key(rows_of(corrected))


# --- versions of books

def expected_versions(folder):
    columns = BOOKS_SCHEMA.fieldNames()
    seen = {r["book_sk"]: [(None, tuple(r[c] for c in columns[1:]))] for r in load(folder, "book_catalog")}
    best = defaultdict(dict)
    for e in Fetches(folder).entries():
        if e["book_sk"] is not None:
            order = (-e["updated_date"].timestamp() if e["updated_date"] else float("inf"), e["edition"], e["list_position"], e["book_position"])
            old = best[e["book_sk"]].get(e["published_date"])
            if old is None or order < old[0]:
                best[e["book_sk"]][e["published_date"]] = order, tuple(e[c] for c in columns[1:])
    for sk, dated in best.items():
        for day, (_, values) in sorted(dated.items()):
            kept = seen.setdefault(sk, [])
            if not kept or kept[-1][1] != values:
                kept.append((day, values))
    return {sk: [(i + 1, day, (kept[i + 1:] or [(None,)])[0][0], *values) for i, (day, values) in enumerate(kept)] for sk, kept in seen.items()}


# --- lists alike

def test_closest_lists(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(overlaps.closest_lists(spark, folder), folder, overlaps.CLOSEST_LISTS_SQL)


def test_closest_lists_with_ties_and_a_book_on_every_list(spark):
    """Made-up lists of many sizes that all hold book 0."""
    held = {i: {0} | {(i * k) % 41 + 1 for k in range(i % 9)} for i in range(40)} | {99: {1000}}
    rows = [fact(sk, lst=i) for i, own in held.items() for sk in own]
    want = []
    for i, own in held.items():
        alike = {j: len(own & other) / len(own | other) for j, other in held.items() if j != i and own & other}
        want += [(i, j, len(own & held[j]), round(s, 9)) for j, s in alike.items() if s == max(alike.values())]
    got = rows_of(overlaps.closest(spark.createDataFrame(rows, PLACEMENTS_SCHEMA)))
    assert by_key(got) == by_key(want)
    assert not overlaps.closest(spark.createDataFrame([], PLACEMENTS_SCHEMA)).count()
