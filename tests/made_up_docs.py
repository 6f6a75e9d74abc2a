"""Small overview documents built by the tests (titles, keys and dates are made up)."""

from __future__ import annotations

import datetime as dt
import json

from rankmart.schemas import RESPONSES_SCHEMA


def doc(published, lists, next_date=""):
    return json.dumps({"status": "OK", "results": {
        "published_date": published, "bestsellers_date": published,
        "published_date_description": "", "next_published_date": next_date, "lists": lists}})


def book(isbn, title, updated, rank=1, publisher="House", **extra):
    b = {"rank": rank, "rank_last_week": 0, "weeks_on_list": 1, "publisher": publisher,
         "title": title, "author": "A. Writer", "primary_isbn10": "", "primary_isbn13": isbn,
         "description": "", "contributor": "by A. Writer", "contributor_note": "",
         "created_date": "2024-01-01 00:00:00", "updated_date": updated, "price": "0.00",
         "book_image": None, "book_image_width": 330, "book_image_height": 500}
    b.update(extra)
    return b


def lst(list_id, books, name="List"):
    return {"list_id": list_id, "list_name": name, "list_name_encoded": name.lower(),
            "display_name": name, "updated": "WEEKLY", "list_image": None, "books": books}


def responses(spark, rows):
    data = [(fid, ed, req, dt.datetime.fromisoformat(at), code, body)
            for fid, ed, req, at, code, body in rows]
    return spark.createDataFrame(data, RESPONSES_SCHEMA)


