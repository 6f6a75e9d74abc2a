"""Parsing fetched overview documents into headers, list versions and entries.

A fetch counts when its HTTP status is 200 and its body is a complete JSON
object whose ``results.published_date`` is a ``yyyy-MM-dd`` date.  For each
edition and published date only the counting fetch with the latest
``fetched_at`` (then the highest ``fetch_id``) is used.

Choosing the used fetches needs only the header of each body, so bodies are
first parsed with a header-only schema (still a full syntax check) and only
the chosen bodies are parsed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.keys import (book_key, date_id, natural_key, parse_date, parse_price,
                                     parse_timestamp)
from rankmart.schemas import CORRUPT_FIELD, DOCUMENT_HEADER_SCHEMA, DOCUMENT_SCHEMA

REJECT_HTTP = "http_status"
REJECT_JSON = "bad_json"
REJECT_NO_ISBN = "no_isbn"
REJECT_NO_LIST = "missing_list_id"

# Malformed bodies become a null ``results`` instead of failing the job.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def read_saved_responses(spark: SparkSession, folder: str, edition: str | None = None) -> DataFrame:
    """Saved overview documents (one JSON file each) in the shape of the responses table.

    Files under ``edition=<name>/`` folders take that edition; otherwise
    ``edition`` is used.  Each file counts as one successful fetch: its id is
    a 64-bit hash of the file path, its arrival time the file's modification
    time, and its requested date a ``yyyy-MM-dd`` found in the file name
    (null if none).  Bodies are read whole and then go through the same
    checks as fetched ones, so a truncated file is rejected as ``bad_json``.
    """
    raw = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "false")
           .text(folder))
    has_edition = "edition" in raw.columns
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("fetch_id"),
        (F.col("edition") if has_edition else F.lit(edition)).cast("string").alias("edition"),
        F.nullif(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), F.lit(""))
        .alias("requested_date"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )


def fetch_status(responses: DataFrame) -> DataFrame:
    """One row per fetch with its header fields and the reason it is rejected.

    ``reason`` is ``http_status`` for a status other than 200, ``bad_json`` for
    a missing, empty, truncated or non-object body or one without a
    ``yyyy-MM-dd`` ``results.published_date``, and null for a counting fetch.
    """
    header = F.from_json("body", DOCUMENT_HEADER_SCHEMA, JSON_OPTIONS)
    parsed = responses.select("fetch_id", "edition", "requested_date", "fetched_at",
                              "status_code", "body", header.alias("_h"))
    published = parse_date(F.col("_h.results.published_date"))
    reason = (F.when(F.col("status_code").isNull() | (F.col("status_code") != 200),
                     F.lit(REJECT_HTTP))
              .when(F.col("body").isNull() | (F.col("body") == "")
                    | F.col("_h.results").isNull() | published.isNull(), F.lit(REJECT_JSON)))
    return parsed.select(
        "fetch_id", "edition", "requested_date", "fetched_at", "status_code",
        published.alias("published_date"),
        parse_date(F.col("_h.results.bestsellers_date")).alias("bestsellers_date"),
        F.col("_h.results.published_date_description").alias("published_date_description"),
        F.col("_h.results.next_published_date").alias("next_published_date"),
        reason.alias("reason"),
    )


def used_fetches(status: DataFrame) -> DataFrame:
    """Per edition and published date, the counting fetch that is used.

    ``max(struct(fetched_at, fetch_id))`` picks the latest fetch (then the
    highest id) as a plain aggregate, combined inside each task before the
    shuffle.  Returns edition, published_date, fetch_id, fetched_at and the
    header fields of the chosen fetch.
    """
    valid = status.where(F.col("reason").isNull())
    winner = F.max(F.struct("fetched_at", "fetch_id", "bestsellers_date",
                            "published_date_description", "next_published_date",
                            "requested_date"))
    return (valid.groupBy("edition", "published_date").agg(winner.alias("_w"))
            .select("edition", "published_date", "_w.*"))


def parse_used_documents(responses: DataFrame, used: DataFrame) -> DataFrame:
    """Parse the bodies of the used fetches in full.

    ``used`` holds one row per used document; it is small next to the
    bodies, so after a size check it is broadcast and the bodies are never
    shuffled.  Returns the columns of ``used`` plus ``lists`` (the parsed
    ``results.lists`` array).
    """
    bodies = responses.select("fetch_id", "body")
    picked = bodies.join(used, "fetch_id")
    doc = F.from_json("body", DOCUMENT_SCHEMA, JSON_OPTIONS)
    return picked.select(*[c for c in used.columns], doc["results"]["lists"].alias("lists"))


def _explode(df: DataFrame, array: str, pos: str, item: str, *keep: str) -> DataFrame:
    """One row per element of ``array`` with its 0-based position; rows with an
    empty or null array yield nothing.

    The outer form plus a filter gives the same rows as a plain ``posexplode``
    but stops the optimizer from inferring a ``size(array) > 0`` filter, which
    would evaluate the JSON parse feeding the array a second time.
    """
    return (df.select(*keep, F.posexplode_outer(array).alias(pos, item))
            .where(F.col(pos).isNotNull()))


def list_versions(documents: DataFrame) -> DataFrame:
    """One row per element of ``results.lists[]``, books dropped, with its 1-based position."""
    exploded = _explode(documents, "lists", "_pos", "_list",
                        "fetch_id", "edition", "published_date", "fetched_at")
    return exploded.select(
        "fetch_id", "edition", "published_date", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("list_position"),
        "_list.list_id", "_list.list_name", "_list.list_name_encoded", "_list.display_name",
        "_list.updated", "_list.list_image", "_list.list_image_width", "_list.list_image_height",
        F.coalesce(F.size("_list.books"), F.lit(0)).cast("int").alias("books"),
    )


def entry_key(entry: Column) -> Column:
    """Book key of one parsed entry struct (null without a usable ISBN)."""
    return book_key(natural_key(entry["primary_isbn13"], entry["primary_isbn10"]))


def document_entries(documents: DataFrame) -> DataFrame:
    """One typed row per element of any ``results.lists[].books[]``.

    Repeats and entries without a usable ISBN are kept; ``natural_key`` and
    ``book_sk`` are null for the latter.  Timestamps are parsed from
    ``yyyy-MM-dd HH:mm:ss`` and prices from text or number.
    """
    lists = _explode(documents, "lists", "_lpos", "_list",
                     "fetch_id", "edition", "published_date", "fetched_at", "bestsellers_date",
                     "published_date_description")
    lists = lists.select(
        "fetch_id", "edition", "published_date", "fetched_at", "bestsellers_date",
        "published_date_description",
        F.col("_list.list_id").alias("list_id"),
        (F.col("_lpos") + 1).cast("int").alias("list_position"),
        F.col("_list.books").alias("_books"))
    entries = _explode(lists, "_books", "_bpos", "_e",
                       "fetch_id", "edition", "published_date", "fetched_at", "bestsellers_date",
                       "published_date_description", "list_id", "list_position")
    nk = natural_key(F.col("_e.primary_isbn13"), F.col("_e.primary_isbn10"))
    return entries.select(
        "fetch_id", "edition", "published_date", "fetched_at", "bestsellers_date",
        "published_date_description", "list_id", "list_position",
        (F.col("_bpos") + 1).cast("int").alias("book_position"),
        "_e.rank", "_e.rank_last_week", "_e.weeks_on_list", "_e.publisher", "_e.title",
        "_e.author", "_e.primary_isbn10", "_e.primary_isbn13", "_e.description",
        "_e.contributor", "_e.contributor_note", "_e.age_group", "_e.book_image",
        "_e.book_image_width", "_e.book_image_height",
        F.col("_e.created_date").alias("created_date_text"),
        F.col("_e.updated_date").alias("updated_date_text"),
        F.col("_e.price").alias("price_text"),
        nk.alias("natural_key"),
        book_key(nk).alias("book_sk"),
        parse_timestamp(F.col("_e.created_date")).alias("created_date"),
        parse_timestamp(F.col("_e.updated_date")).alias("updated_date"),
        parse_price(F.col("_e.price")).alias("price"),
    )


def fact_columns(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project entries onto the fact table's columns and types (plus ``extra`` columns)."""
    return entries.select(
        date_id("published_date").alias("published_date_id"),
        "published_date",
        date_id("bestsellers_date").alias("bestsellers_date_id"),
        "bestsellers_date",
        "published_date_description",
        "list_id", "book_sk", "publisher", "rank", "rank_last_week", "weeks_on_list",
        *extra,
    )
