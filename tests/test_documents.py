"""Document queries against a brute-force reading of the same fetches."""

from __future__ import annotations

from collections import Counter

import pytest

from doc_reference import Fetches, book_sk, date_id, load
from oracle import rows_of
from rankmart.plans import documents as D


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, Fetches(tables_dir)


def same(got, expected):
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


def test_headers(spark, case):
    tables_dir, ref = case
    got = rows_of(D.overview_document_headers(spark, tables_dir))
    exp = []
    for edition, pub, r, res in ref.documents():
        from doc_reference import parse_date
        exp.append((r["fetch_id"], edition, pub, parse_date(res.get("bestsellers_date")),
                    res.get("published_date_description"), res.get("next_published_date"),
                    len(res.get("lists") or [])))
    same(got, exp)


def test_list_rows(spark, case):
    tables_dir, ref = case
    df = D.overview_list_rows(spark, tables_dir)
    cols = df.columns
    same(rows_of(df), [tuple(r[c] for c in cols) for r in ref.list_rows()])


def test_entry_rows(spark, case):
    tables_dir, ref = case
    df = D.overview_entry_rows(spark, tables_dir)
    cols = df.columns
    same(rows_of(df), [tuple(e[c] for c in cols) for e in ref.entries()])


def test_batch_facts(spark, case):
    tables_dir, ref = case
    got = rows_of(D.batch_fact_rows(spark, tables_dir))
    same(got, ref.facts())
    keys = [(r[0], r[5], r[6]) for r in got]
    assert len(keys) == len(set(keys))


def test_latest_books_and_upsert(spark, case):
    tables_dir, ref = case
    latest = ref.latest_books()
    same(rows_of(D.batch_latest_books(spark, tables_dir)), list(latest.values()))
    stored = load(tables_dir, "book_catalog")
    expected = {r["book_sk"]: tuple(r.values()) for r in stored}
    expected.update(latest)
    same(rows_of(D.upserted_book_catalog(spark, tables_dir)), list(expected.values()))
    actions = {r[0]: (r[1], r[2]) for r in rows_of(D.book_upsert_actions(spark, tables_dir))}
    stored_by_key = {r["book_sk"]: tuple(r.values()) for r in stored}
    for sk, row in latest.items():
        if sk in stored_by_key:
            assert actions[sk] == ("update", stored_by_key[sk] != row)
        else:
            assert actions[sk] == ("insert", None)
    assert set(actions) == set(latest)


def test_latest_lists_and_upsert(spark, case):
    tables_dir, ref = case
    latest = ref.latest_lists()
    same(rows_of(D.batch_latest_lists(spark, tables_dir)), list(latest.values()))
    expected = {r["list_id"]: tuple(r.values()) for r in load(tables_dir, "chart_lists")}
    expected.update(latest)
    same(rows_of(D.upserted_chart_lists(spark, tables_dir)), list(expected.values()))


def test_quarantine(spark, case):
    tables_dir, ref = case
    exp = [(fid, reason, None, None) for fid, reason in ref.status.items() if reason]
    exp += [(e["fetch_id"], "no_isbn", e["list_id"], e["rank"]) for e in ref.entries()
            if e["natural_key"] is None]
    same(rows_of(D.quarantined_responses(spark, tables_dir)), exp)


def test_validation(spark, case):
    tables_dir, ref = case
    stored = {(r["published_date_id"], r["list_id"], r["book_sk"])
              for r in load(tables_dir, "list_placements")}
    per_key = Counter()
    exp = []
    for e in ref.entries():
        pid = date_id(e["published_date"])
        if e["book_sk"] is None:
            exp.append(("no_isbn", pid, e["list_id"], None, 1))
        else:
            per_key[(pid, e["list_id"], e["book_sk"])] += 1
        if (None in (e["title"], e["author"], e["publisher"], e["rank"], e["created_date"],
                     e["updated_date"], e["price"])):
            exp.append(("missing_required", pid, e["list_id"], e["book_sk"], 1))
    exp += [("duplicate_fact_key", *k, n) for k, n in per_key.items() if n > 1]
    exp += [("stored_fact_key", *k, n) for k, n in per_key.items() if k in stored]
    same(rows_of(D.load_validation_report(spark, tables_dir)), exp)


def test_load_counts(spark, case):
    tables_dir, ref = case
    same(rows_of(D.snapshot_load_counts(spark, tables_dir)), ref.load_counts())


def test_chain_walk(spark, case):
    tables_dir, ref = case
    same(rows_of(D.snapshot_chain_walk(spark, tables_dir)),
         ref.chain_walk(D.CHAIN_START, D.CHAIN_END))


def test_chain_gaps(spark, case):
    tables_dir, ref = case
    import datetime as dt
    from doc_reference import parse_date
    lo, hi = dt.date.fromisoformat(D.CHAIN_START), dt.date.fromisoformat(D.CHAIN_END)
    exp = []
    for (edition, pub), r in ref.used.items():
        nxt_text = ref.results[r["fetch_id"]].get("next_published_date")
        nxt = parse_date(nxt_text)
        if lo <= pub <= hi and nxt_text and nxt is not None and nxt <= hi \
                and (edition, nxt) not in ref.used:
            exp.append((edition, pub, nxt))
    same(rows_of(D.snapshot_chain_gaps(spark, tables_dir)), exp)


def test_attempt_summary_and_late(spark, case):
    tables_dir, ref = case
    groups = {}
    used_ids = {r["fetch_id"] for r in ref.used.values()}
    for r in ref.rows:
        g = groups.setdefault((r["edition"], r["requested_date"]), [])
        g.append(r)
    exp = []
    for (edition, req), rows in groups.items():
        failed = sum(1 for r in rows if r["status_code"] not in (200, 429)
                     or (r["status_code"] == 200 and ref.status[r["fetch_id"]] == "bad_json"))
        used = [r["fetch_id"] for r in rows if r["fetch_id"] in used_ids]
        exp.append((edition, req, len(rows), sum(r["status_code"] == 429 for r in rows), failed,
                    min(r["fetched_at"] for r in rows), max(r["fetched_at"] for r in rows),
                    max(used) if used else None))
    same(rows_of(D.fetch_attempt_summary(spark, tables_dir)), exp)
    late = [(e, p, r["fetch_id"], r["fetched_at"], (r["fetched_at"].date() - p).days)
            for (e, p), r in ref.used.items() if (r["fetched_at"].date() - p).days > 7]
    same(rows_of(D.late_document_arrivals(spark, tables_dir)), late)


def test_new_lists_and_number_ones(spark, case):
    tables_dir, ref = case
    stored = {r["list_id"] for r in load(tables_dir, "chart_lists")}
    first, dates = {}, {}
    for row in ref.list_rows():
        if row["list_id"] in stored:
            continue
        k = (row["published_date"], row["edition"], row["list_name"])
        first[row["list_id"]] = min(first.get(row["list_id"], k), k)
        dates.setdefault(row["list_id"], set()).add(row["published_date"])
    exp = [(lid, f[0], f[1], f[2], len(dates[lid])) for lid, f in first.items()]
    same(rows_of(D.new_chart_lists(spark, tables_dir)), exp)

    facts = ref.facts()
    by_list = {}
    for f in facts:
        by_list.setdefault(f[5], {}).setdefault(f[1], set())
        if f[8] == 1:
            by_list[f[5]][f[1]].add(f[6])
    exp = []
    for lid, dates_map in by_list.items():
        ordered = sorted(dates_map)
        for prev, cur in zip(ordered, ordered[1:]):
            now, before = dates_map[cur], dates_map[prev]
            if now and now != before:
                exp.append((lid, cur, min(now), min(before) if before else None))
    same(rows_of(D.new_number_ones(spark, tables_dir)), exp)


def test_key_formula():
    # The documented example key of the ISBN 9780000000001.
    assert book_sk("9780000000001") == 120483347004697562


def test_chain_walk_stops_on_cycles_gaps_and_range(spark):
    """Cursors on made-up documents: a cycle, a missing successor, an empty cursor
    and a cursor past the end each stop the walk."""
    import datetime as dt

    from made_up_docs import doc, lst, responses

    d = dt.date.fromisoformat
    rows = [
        # edition A: 01-07 -> 01-14 -> 01-07 (a cycle)
        (1, "A", "2024-01-07", "2024-01-07 10:00:00", 200, doc("2024-01-07", [lst(1, [])], "2024-01-14")),
        (2, "A", "2024-01-14", "2024-01-14 10:00:00", 200, doc("2024-01-14", [lst(1, [])], "2024-01-07")),
        # edition B: 01-07 -> 01-14, which is missing
        (3, "B", "2024-01-07", "2024-01-07 10:00:00", 200, doc("2024-01-07", [lst(2, [])], "2024-01-14")),
        # edition C: 01-07 -> '' (end of the chain)
        (4, "C", "2024-01-07", "2024-01-07 10:00:00", 200, doc("2024-01-07", [lst(3, [])], "")),
        # edition E: 01-07 -> 02-04, after the end of the range
        (5, "E", "2024-01-07", "2024-01-07 10:00:00", 200, doc("2024-01-07", [lst(4, [])], "2024-02-04")),
        (6, "E", "2024-02-04", "2024-02-04 10:00:00", 200, doc("2024-02-04", [lst(4, [])], "")),
    ]
    used = D.Documents(responses(spark, rows)).used
    walked = sorted(rows_of(D.chain_walk(used, "2024-01-07", "2024-01-31")))
    assert walked == [("A", d("2024-01-07"), 0), ("A", d("2024-01-14"), 1),
                      ("B", d("2024-01-07"), 0), ("C", d("2024-01-07"), 0),
                      ("E", d("2024-01-07"), 0)]
    gaps = sorted(rows_of(D.chain_gaps(used, "2024-01-07", "2024-01-31")))
    assert gaps == [("B", d("2024-01-07"), d("2024-01-14"))]


def test_saved_response_files(spark):
    """Made-up documents saved as JSON files read like fetched responses."""
    import os
    import tempfile

    from made_up_docs import book, doc, lst
    from rankmart.sources.overview import read_saved_responses

    root = tempfile.mkdtemp(prefix="saved-")
    os.makedirs(os.path.join(root, "edition=E1"))
    os.makedirs(os.path.join(root, "edition=E2"))
    files = {
        "edition=E1/overview-2024-01-07.json": doc("2024-01-07", [lst(1, [
            book("9780000000001", "ONE", "2024-01-02 00:00:00"),
            book("9780000000002", "TWO", "2024-01-02 00:00:00", rank=2)])]),
        "edition=E2/overview-2024-01-07.json": doc("2024-01-07", [lst(2, [
            book("9780000000003", "THREE", "2024-01-02 00:00:00")])]),
        "edition=E2/broken-2024-01-14.json": doc("2024-01-14", [])[:30],
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    responses = read_saved_responses(spark, root)
    assert sorted(r.edition for r in responses.collect()) == ["E1", "E2", "E2"]
    d = D.Documents(responses)
    assert sorted(r.reason or "" for r in d.status.collect()) == ["", "", "bad_json"]
    facts = D.kept_facts(d.entries())
    assert sorted((r.list_id, r.rank) for r in facts.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert {r.requested_date for r in responses.collect()} == {"2024-01-07", "2024-01-14"}
