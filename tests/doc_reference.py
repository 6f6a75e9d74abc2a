"""Brute-force reading of the fetched documents in plain Python, for comparison.

Written straight from the rules the document queries follow, one fetch at a
time with the ``json`` module, so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
from collections import defaultdict

import duckdb

PLACEHOLDERS = ("", "None")
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def load(tables_dir: str, name: str):
    path = os.path.join(tables_dir, f"{name}.parquet")
    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def parse_date(s):
    if not isinstance(s, str) or not DATE_RE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_ts(s):
    if not isinstance(s, str) or not TS_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def text(v):
    """A JSON value as the text Spark keeps for a string column."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def to_float(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def usable(v):
    return None if v is None or v in PLACEHOLDERS else v


def book_sk(key):
    if key is None:
        return None
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:15], 16)


def date_id(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


class Fetches:
    def __init__(self, tables_dir: str, table: str = "overview_responses"):
        self.rows = load(tables_dir, table)
        self.status = {}
        self.results = {}
        for r in self.rows:
            reason = None
            results = None
            if r["status_code"] != 200:
                reason = "http_status"
            else:
                try:
                    doc = json.loads(r["body"]) if r["body"] else None
                except ValueError:
                    doc = None
                if isinstance(doc, dict) and isinstance(doc.get("results"), dict):
                    results = doc["results"]
                if results is None or parse_date(results.get("published_date")) is None:
                    reason, results = "bad_json", None
            self.status[r["fetch_id"]] = reason
            self.results[r["fetch_id"]] = results
        best = {}
        for r in self.rows:
            if self.status[r["fetch_id"]] is not None:
                continue
            key = (r["edition"], parse_date(self.results[r["fetch_id"]]["published_date"]))
            rank = (r["fetched_at"], r["fetch_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
        self.used = {k: v[1] for k, v in best.items()}

    def documents(self):
        for (edition, pub), r in self.used.items():
            yield edition, pub, r, self.results[r["fetch_id"]]

    def list_rows(self):
        for edition, pub, r, res in self.documents():
            for lpos, lst in enumerate(res.get("lists") or [], start=1):
                yield dict(edition=edition, published_date=pub, list_position=lpos,
                           list_id=lst.get("list_id"), **{k: text(lst.get(k)) for k in (
                               "list_name", "list_name_encoded", "display_name", "updated",
                               "list_image", "list_image_width", "list_image_height")},
                           books=len(lst.get("books") or []), fetch_id=r["fetch_id"])

    def entries(self):
        for edition, pub, r, res in self.documents():
            for lpos, lst in enumerate(res.get("lists") or [], start=1):
                for bpos, b in enumerate(lst.get("books") or [], start=1):
                    nk = usable(b.get("primary_isbn13")) or usable(b.get("primary_isbn10"))
                    yield dict(
                        edition=edition, published_date=pub, fetch_id=r["fetch_id"],
                        bestsellers_date=parse_date(res.get("bestsellers_date")),
                        published_date_description=res.get("published_date_description"),
                        list_id=lst.get("list_id"), list_position=lpos, book_position=bpos,
                        rank=b.get("rank"), rank_last_week=b.get("rank_last_week"),
                        weeks_on_list=b.get("weeks_on_list"), publisher=b.get("publisher"),
                        title=b.get("title"), author=b.get("author"),
                        primary_isbn10=text(b.get("primary_isbn10")),
                        primary_isbn13=text(b.get("primary_isbn13")),
                        description=b.get("description"), contributor=b.get("contributor"),
                        contributor_note=b.get("contributor_note"),
                        created_date=parse_ts(b.get("created_date")),
                        updated_date=parse_ts(b.get("updated_date")),
                        price=to_float(b.get("price")), age_group=b.get("age_group"),
                        book_image=b.get("book_image"),
                        book_image_width=text(b.get("book_image_width")),
                        book_image_height=text(b.get("book_image_height")),
                        natural_key=nk, book_sk=book_sk(nk))

    def facts(self):
        first = {}
        for e in self.entries():
            if e["book_sk"] is None:
                continue
            key = (e["published_date"], e["list_id"], e["book_sk"])
            order = (e["edition"], e["list_position"], e["book_position"])
            if key not in first or order < first[key][0]:
                first[key] = (order, e)
        out = []
        for (pub, list_id, sk), (_, e) in first.items():
            out.append((date_id(pub), pub, date_id(e["bestsellers_date"]), e["bestsellers_date"],
                        e["published_date_description"], list_id, sk, e["publisher"], e["rank"],
                        e["rank_last_week"], e["weeks_on_list"]))
        return out

    def latest_books(self):
        best = {}
        for e in self.entries():
            if e["book_sk"] is None:
                continue
            upd = e["updated_date"]
            order = (-e["published_date"].toordinal(),
                     -upd.timestamp() if upd else float("inf"),
                     e["edition"], e["list_position"], e["book_position"])
            if e["book_sk"] not in best or order < best[e["book_sk"]][0]:
                best[e["book_sk"]] = (order, e)
        cols = ["book_sk", "title", "author", "primary_isbn10", "primary_isbn13", "description",
                "contributor", "contributor_note", "created_date", "updated_date", "price",
                "age_group", "book_image", "book_image_width", "book_image_height"]
        return {sk: tuple(e[c] for c in cols) for sk, (_, e) in best.items()}

    def latest_lists(self):
        best = {}
        for row in self.list_rows():
            order = (-row["published_date"].toordinal(), row["edition"], row["list_position"])
            if row["list_id"] not in best or order < best[row["list_id"]][0]:
                best[row["list_id"]] = (order, row)
        cols = ["list_id", "list_name", "list_name_encoded", "display_name", "updated",
                "list_image", "list_image_width", "list_image_height"]
        return {k: tuple(r[c] for c in cols) for k, (_, r) in best.items()}

    def load_counts(self):
        out = []
        for edition, pub, r, res in self.documents():
            lists = res.get("lists") or []
            entries = sum(len(lst.get("books") or []) for lst in lists)
            keys = {book_sk(usable(b.get("primary_isbn13")) or usable(b.get("primary_isbn10")))
                    for lst in lists for b in (lst.get("books") or [])}
            keys.discard(None)
            out.append((edition, pub, len(lists), entries, len(keys)))
        return out

    def chain_walk(self, start, end):
        start, end = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        by_edition = defaultdict(dict)
        for (edition, pub), r in self.used.items():
            by_edition[edition][pub] = self.results[r["fetch_id"]].get("next_published_date")
        out = []
        for edition, docs in by_edition.items():
            cur, step, seen = start, 0, set()
            while cur in docs and cur not in seen:
                out.append((edition, cur, step))
                seen.add(cur)
                nxt = parse_date(docs[cur])
                if not docs[cur] or nxt is None or nxt > end:
                    break
                cur, step = nxt, step + 1
        return out
