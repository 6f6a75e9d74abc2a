"""Estimates stay within their error bounds of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankmart.plans import estimates
from rankmart.plans.reports import POINTS_END, POINTS_START
from rankmart.sources import tables


def test_distinct_books_per_list(spark, sf001):
    exact = tables.placements(spark, sf001).groupBy("list_id").agg(F.countDistinct("book_sk"))
    want = dict(map(tuple, exact.collect()))
    got = dict(map(tuple, estimates.approx_list_distinct_books(spark, sf001).collect()))
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_distinct_books_per_quarter(spark, sf001):
    rows = tables.placements(spark, sf001).where(
        F.col("published_date").between(POINTS_START, POINTS_END))
    exact = rows.groupBy(F.year("published_date"), F.concat(F.lit("Q"), F.quarter("published_date"))) \
        .agg(F.countDistinct("book_sk"))
    want = {(y, q): n for y, q, n in exact.collect()}
    got = {(y, q): n for y, q, n in estimates.approx_quarter_distinct_books(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in want.items())


def test_weeks_quantiles_by_rank(spark, sf001):
    weeks: dict[int, list[int]] = {}
    for list_id, n in tables.placements(spark, sf001).select("list_id", "weeks_on_list").collect():
        if n is not None:
            weeks.setdefault(list_id, []).append(n)
    got = estimates.approx_weeks_on_list_quantiles(spark, sf001).collect()
    assert {r.list_id for r in got} == weeks.keys() and weeks
    for r in got:
        own = weeks[r.list_id]
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            assert sum(n < value for n in own) <= (share + 0.01) * len(own)
            assert sum(n <= value for n in own) >= (share - 0.01) * len(own)
