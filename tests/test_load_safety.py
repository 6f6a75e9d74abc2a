"""Loads commit all at once, see new files, and do not depend on the order of arrival."""

from __future__ import annotations

import os
import tempfile

import pytest
from made_up_docs import book, doc, lst, responses
from oracle import rows_of

from rankmart.plans.documents import snapshot_load_counts

FIRST, SECOND = "9780000000001", "9780000000002"


def _state(wh):
    return [sorted(rows_of(df), key=repr) for df in (wh.facts(), wh.books(), wh.lists(), wh.rejected())]


def _entry(isbn, title, rank=1, **more):
    return book(isbn, title, "2024-01-02 00:00:00", rank=rank, **more)


def test_a_file_added_from_outside_is_seen(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for k, date in enumerate(("2024-01-07", "2024-01-14"), 1):
        rows = responses(spark, [(k, "E", date, f"{date} 10:00:00", 200, doc(date, [lst(1, [_entry(FIRST, "A")])]))])
        rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "overview_responses.parquet"))
        assert snapshot_load_counts(spark, folder).count() == k


def _files(wh, table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(wh.path(table))
            for name in names if name.endswith(".parquet")}
