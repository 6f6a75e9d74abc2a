"""The forecast of stays: outcomes against SQL, held-out accuracy, and no look into the future."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import duck, rows_of
from rankmart.plans.forecasts import chart_stay_forecast, stay_forecast
from rankmart.schemas import PLACEMENTS_SCHEMA
from rankmart.sources import tables

OUTCOMES = """
WITH entries AS (SELECT DISTINCT published_date, list_id, book_sk FROM list_placements),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY list_id ORDER BY published_date) AS n FROM entries),
newest AS (SELECT list_id, max(n) AS last FROM numbered GROUP BY list_id)
SELECT e.published_date, e.list_id, e.book_sk, CASE WHEN e.n + 4 <= w.last THEN l.n IS NOT NULL END AS stayed
FROM numbered e JOIN newest w USING (list_id)
LEFT JOIN numbered l ON l.list_id = e.list_id AND l.book_sk = e.book_sk AND l.n = e.n + 4
WHERE e.published_date >= DATE '2023-07-01'
"""


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_outcomes_and_accuracy(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = rows_of(chart_stay_forecast(spark, folder))
    assert sorted((r[:4] for r in got), key=repr) == sorted(duck(folder, OUTCOMES)[1], key=repr)
    assert all(0 <= r[4] <= 1 for r in got)
    known = [(float(r[3]), r[4]) for r in got if r[3] is not None]
    mean = sum(s for s, _ in known) / len(known)
    assert sum((s - p) ** 2 for s, p in known) <= 0.85 * sum((s - mean) ** 2 for s, _ in known)


def test_later_rows_copies_and_order_change_no_chance(spark, sf0001):
    placements = tables.placements(spark, sf0001)

    def chances(rows):
        return {r[:3]: r[4] for r in rows_of(stay_forecast(rows)) if r[0] <= dt.date(2023, 9, 3)}

    want = chances(placements)
    assert want
    assert chances(placements.where("published_date <= '2023-09-03'")) == want
    assert chances(placements.union(placements).orderBy("publisher", "rank")) == want


def test_without_a_past(spark):
    """Made-up entries: nothing was settled before the first day."""
    days = [dt.date(2023, 7, 2) + dt.timedelta(7 * i) for i in range(5)]
    rows = [(1, d, 1, d, "", lst, 5, "House", 1, 0, 1) for d in days for lst in (1, 2)]
    got = rows_of(stay_forecast(spark.createDataFrame(rows, PLACEMENTS_SCHEMA)))
    assert {r[4] for r in got} == {0.5}
    assert {r[0]: r[3] for r in got} == {days[0]: True} | dict.fromkeys(days[1:])
    assert not stay_forecast(spark.createDataFrame([], PLACEMENTS_SCHEMA)).count()
