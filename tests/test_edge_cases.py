"""Hand-worked cases of the report rules on tiny fact tables built by the tests.

Dates w1, w2, ... are successive Sundays; books A and B are made-up keys.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from rankmart.functions.text import title_sort_key
from rankmart.plans import reports, streaks
from rankmart.schemas import BOOKS_SCHEMA, LISTS_SCHEMA, PLACEMENTS_SCHEMA

A, B, C = 101, 202, 303
W = [dt.date(2022, 1, 2) + dt.timedelta(weeks=i) for i in range(10)]


def w(i: int) -> dt.date:
    return W[i - 1]


def facts(spark, rows):
    """rows: (date, list_id, book_sk, rank[, publisher])."""
    out = []
    for r in rows:
        d, list_id, book, rank = r[:4]
        publisher = r[4] if len(r) > 4 else "House"
        did = d.year * 10000 + d.month * 100 + d.day
        out.append((did, d, did, d, "", list_id, book, publisher, rank, 0, 1))
    return spark.createDataFrame(out, PLACEMENTS_SCHEMA)


def catalog(spark, titles=None):
    titles = titles or {A: "A", B: "B", C: "C"}
    now = dt.datetime(2022, 1, 1)
    rows = [(k, t, "Writer", None, f"978{k:010d}", "", "by Writer", "", now, now, 0.0, "",
             None, None, None) for k, t in titles.items()]
    return spark.createDataFrame(rows, BOOKS_SCHEMA)


def streak_rows(spark, rows):
    df = reports.longest_streak(facts(spark, rows), catalog(spark))
    return sorted((r.title, r.consecutive_publications_on_top3) for r in df.collect())


def test_streak_breaks_on_absence(spark):
    rows = [(w(i), 1, A, 1) for i in (1, 2, 3, 5, 6)] + [(w(4), 1, B, 2)]
    assert streak_rows(spark, rows) == [("A", 3)]


def test_two_equal_runs_give_two_rows(spark):
    rows = [(w(i), 1, A, 1) for i in (1, 2, 4, 5)] + [(w(3), 1, B, 1)]
    assert streak_rows(spark, rows) == [("A", 2), ("A", 2)]


def test_single_appearances_never_qualify(spark):
    rows = [(w(1), 1, A, 1), (w(3), 1, A, 1), (w(2), 1, B, 1)]
    assert streak_rows(spark, rows) == []


def test_week_without_top_rows_does_not_break(spark):
    rows = [(w(1), 1, A, 1), (w(3), 1, A, 1), (w(2), 1, B, 9)]
    assert streak_rows(spark, rows) == [("A", 2)]


def test_two_lists_count_once_for_streak_twice_for_appearances(spark):
    rows = [(w(i), lst, A, 1) for i in (1, 2) for lst in (1, 2)]
    assert streak_rows(spark, rows) == [("A", 2)]
    df = reports.most_appearances(facts(spark, rows), catalog(spark))
    assert [(r.title, r.appeareances) for r in df.collect()] == [("A", 4)]


def test_fewest_distinct_books_keeps_three_smallest_counts(spark):
    rows = []
    for list_id, books in enumerate([1, 2, 2, 3, 4], start=1):
        rows += [(w(1), list_id, 1000 + b, b + 1) for b in range(books)]
        rows.append((w(2), list_id, 1000, 1))  # a repeated book counts once
    lists = spark.createDataFrame(
        [(i, f"L{i}", f"l{i}", f"L{i}", "WEEKLY", None, None, None) for i in range(1, 6)],
        LISTS_SCHEMA)
    got = [r.unique_books for r in reports.least_diverse(facts(spark, rows), lists).collect()]
    assert got == [1, 2, 2, 3]


def test_quarter_ties_share_dense_ranks(spark):
    rows = []
    for book, total in enumerate([9, 8, 8, 7, 6, 5, 4]):
        # each publisher's points are made of rank-1 rows (5 points) and rank-5 rows (1 point)
        fives, ones = divmod(total, 5)
        rows += [(w(1), 1, book, 1, f"P{book}")] * fives + [(w(2), 1, book, 5, f"P{book}")] * ones
    df = reports.quarterly_ranking(facts(spark, rows), "2022-01-01", "2022-12-31")
    assert [(r.points, r.ranking) for r in df.collect()] == [
        (9, 1), (8, 2), (8, 2), (7, 3), (6, 4), (5, 5)]


@pytest.mark.parametrize("rows,expected", [
    ([(w(1), 1, A, 1), (w(2), 1, A, 3)], "Jakes_team"),
    ([(w(1), 1, A, 1)], "Jakes_team"),
    ([(w(1), 1, A, 3), (w(2), 1, A, 1)], "Petes_team"),
    ([(w(1), 1, A, 3)], "Petes_team"),
    ([(w(1), 1, A, 1), (w(1), 2, A, 3)], "Petes_team"),
    ([(dt.date(2021, 12, 26), 1, A, 1), (w(2), 1, A, 3)], "Petes_team"),
])
def test_team_labels(spark, rows, expected):
    df = reports.first_to_rank(facts(spark, rows), catalog(spark), "2022-01-01", "2022-12-31")
    assert [r.bought_by for r in df.collect()] == [expected]


def test_rank_two_only_gives_no_row(spark):
    df = reports.first_to_rank(facts(spark, [(w(1), 1, A, 2)]), catalog(spark),
                               "2022-01-01", "2022-12-31")
    assert df.count() == 0


def test_date_range_includes_both_ends(spark):
    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2022, 12, 31),
            dt.date(2023, 1, 1)]
    rows = [(d, 1, A + i, 1) for i, d in enumerate(days)]
    got = streaks.publication_numbers(facts(spark, rows)).collect()
    assert [r.published_date for r in got] == days[1:3]


def test_title_order_ignores_spaces_and_punctuation(spark):
    titles = {A: "A LAMP", B: "ABLE", C: "A ZOO"}
    rows = [(w(1), 1, A, 1), (w(1), 2, B, 1), (w(1), 3, C, 1)]
    df = reports.first_to_rank(facts(spark, rows), catalog(spark, titles),
                               "2022-01-01", "2022-12-31")
    assert [r.title for r in df.collect()] == ["ABLE", "A LAMP", "A ZOO"]
    keys = spark.createDataFrame([("L'été: 2ª parte",)], "t string").select(title_sort_key("t"))
    assert keys.first()[0] == "LÉTÉ2ªPARTE"


def test_publisher_variants_merge_case_and_spacing_only(spark):
    from rankmart.plans.publishers import name_variants
    names = ["North House", "NORTH HOUSE", " North  House", "North\tHouse ",
             "North-House", "Nörth House", "South House"]
    rows = [(w(1), 1, 100 + i, 1, n) for i, n in enumerate(names)]
    got = sorted((r.normalized, r.publisher, r.rows)
                 for r in name_variants(facts(spark, rows)).collect())
    assert got == sorted([("north house", n, 1) for n in names[:4]])
