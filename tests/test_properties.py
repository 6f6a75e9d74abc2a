"""Property tests: random small fact tables against plain Python loops, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import rows_of
from rankmart.plans import history, reports
from rankmart.schemas import BOOKS_SCHEMA, PLACEMENTS_SCHEMA

WEEKS = [dt.date(2022, 1, 2) + dt.timedelta(weeks=i) for i in range(12)]

# Rows are (week index, list, book, rank): a few lists and books, ranks 1..6,
# with repeats allowed so that copies and several lists per week occur.
rows_strategy = st.lists(
    st.tuples(st.integers(0, 11), st.integers(1, 3), st.integers(1, 6), st.integers(1, 6)),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def facts(spark, rows, partitions=None):
    out = []
    for w, lst, book, rank in rows:
        d = WEEKS[w]
        did = d.year * 10000 + d.month * 100 + d.day
        out.append((did, d, did, d, "", lst, book, "House", rank, 0, 1))
    df = spark.createDataFrame(out, PLACEMENTS_SCHEMA)
    return df.repartition(partitions) if partitions else df


def catalog(spark):
    now = dt.datetime(2022, 1, 1)
    return spark.createDataFrame(
        [(b, f"T{b}", "W", None, None, "", "by W", "", now, now, 0.0, "", None, None, None)
         for b in range(1, 7)], BOOKS_SCHEMA)


def brute_longest(rows):
    dates = sorted({WEEKS[w] for w, _, _, r in rows if r <= 3})
    number = {d: i for i, d in enumerate(dates)}
    seen = defaultdict(set)
    for w, _, book, r in rows:
        if r <= 3:
            seen[book].add(number[WEEKS[w]])
    runs = []
    for book, nums in seen.items():
        nums = sorted(nums)
        start = prev = nums[0]
        for n in nums[1:] + [None]:
            if n is not None and n == prev + 1:
                prev = n
                continue
            if prev - start + 1 >= 2:
                runs.append((f"T{book}", prev - start + 1))
            if n is not None:
                start = prev = n
    best = max((length for _, length in runs), default=None)
    return sorted(r for r in runs if r[1] == best)


def brute_turnover(rows):
    on = defaultdict(set)
    for w, lst, book, _ in rows:
        on[(lst, WEEKS[w])].add(book)
    out = []
    for lst in {k[0] for k in on}:
        dates = sorted(d for (l2, d) in on if l2 == lst)
        for prev, cur in zip(dates, dates[1:]):
            now, before = on[(lst, cur)], on[(lst, prev)]
            out.append((lst, cur, prev, len(now), len(now - before), len(before - now)))
    return sorted(out)


@SETTINGS
@given(rows_strategy)
def test_longest_streak_matches_loop(spark, rows):
    df = reports.longest_streak(facts(spark, rows), catalog(spark))
    got = sorted((r[0], r[4]) for r in rows_of(df))
    assert got == brute_longest(rows)


@SETTINGS
@given(rows_strategy)
def test_turnover_matches_loop(spark, rows):
    got = sorted(rows_of(history.turnover(facts(spark, rows))))
    assert got == brute_turnover(rows)


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_partitioning_changes_nothing(spark, rows, partitions):
    one = facts(spark, rows)
    many = facts(spark, rows, partitions)
    for build in (lambda f: reports.quarterly_ranking(f, "2022-01-01", "2022-12-31"),
                  history.rank_moves, history.weekly_best_rank, history.last_week_mismatches,
                  lambda f: history.as_of(f, "2022-02-14")):
        assert sorted(rows_of(build(one)), key=repr) == sorted(rows_of(build(many)), key=repr)


@SETTINGS
@given(rows_strategy)
def test_copies_that_disagree_give_one_row_with_the_best_rank(spark, rows):
    best = {}
    for week, lst, book, rank in rows:
        best[lst, WEEKS[week], book] = min(rank, best.get((lst, WEEKS[week], book), rank))
    assert {tuple(r)[:3]: r[3] for r in rows_of(history.rank_moves(facts(spark, rows)))} == best
    for df in (history.rank_moves(facts(spark, rows)), history.last_week_mismatches(facts(spark, rows))):
        assert df.count() == df.select("list_id", "published_date", "book_sk").distinct().count()
