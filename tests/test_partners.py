"""A partner's feed: faults are counted and recorded, good documents load, in bulk and as a stream."""

from __future__ import annotations

import re
import tempfile

import pytest

from doc_reference import Fetches, parse_date, parse_ts, text, usable
from made_up_docs import  responses
from oracle import rows_of
from rankmart.plans.partners import  partner_feed_import


def faults_of(results):
    def digits(value):
        return value is not None and re.fullmatch("[0-9]+", text(value)) is not None

    n = 0
    for chart in results.get("lists") or []:
        n += not digits(chart.get("list_id"))
        for e in chart.get("books") or []:
            n += sum(e.get(field) is None for field in ("title", "author", "publisher")) + (not digits(e.get("rank")))
            n += sum(e.get(field) is not None and not digits(e[field]) for field in ("rank_last_week", "weeks_on_list"))
            n += e.get("price") is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text(e["price"]))
            n += sum(parse_ts(e.get(field)) is None for field in ("created_date", "updated_date"))
    return n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_fetches(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feed, newest, want = Fetches(folder, "partner_responses"), {}, {}
    for r in feed.rows:
        results = feed.results[r["fetch_id"]]
        if results is None:
            want[r["fetch_id"]] = "unreadable", 0, 0
        elif n := faults_of(results):
            want[r["fetch_id"]] = "set_aside", n, 0
        else:
            facts = {(text(chart["list_id"]), key) for chart in results.get("lists") or [] for e in chart.get("books") or []
                     if (key := usable(e.get("primary_isbn13")) or usable(e.get("primary_isbn10")))}
            want[r["fetch_id"]] = "superseded", 0, 0
            key, order = (r["edition"], parse_date(results["published_date"])), (r["fetched_at"], r["fetch_id"])
            newest[key] = max(newest.get(key, (order, 0)), (order, len(facts)))
    for (_, fetch_id), n in newest.values():
        want[fetch_id] = "loaded", 0, n
    assert sorted(rows_of(partner_feed_import(spark, folder))) == sorted((k, *v) for k, v in want.items())
