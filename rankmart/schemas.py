"""Schemas of the stored tables, the fetched documents and the report outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PLACEMENTS = "list_placements"
BOOKS = "book_catalog"
LISTS = "chart_lists"
RESPONSES = "overview_responses"
PARTNER_RESPONSES = "partner_responses"

# Fact table: one row per publication date, list and book.
PLACEMENTS_SCHEMA = T.StructType([
    T.StructField("published_date_id", T.IntegerType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("bestsellers_date_id", T.IntegerType()),
    T.StructField("bestsellers_date", T.DateType()),
    T.StructField("published_date_description", T.StringType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("book_sk", T.LongType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rank_last_week", T.IntegerType()),
    T.StructField("weeks_on_list", T.IntegerType()),
])
PLACEMENTS_KEY = ["published_date_id", "list_id", "book_sk"]
PLACEMENTS_REQUIRED = ["published_date_id", "published_date", "bestsellers_date_id",
                       "bestsellers_date", "list_id", "book_sk", "publisher", "rank"]

# Book dimension: current values, one row per book_sk.
BOOKS_SCHEMA = T.StructType([
    T.StructField("book_sk", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("primary_isbn10", T.StringType()),
    T.StructField("primary_isbn13", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("contributor", T.StringType()),
    T.StructField("contributor_note", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("updated_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("book_image", T.StringType()),
    T.StructField("book_image_width", T.StringType()),
    T.StructField("book_image_height", T.StringType()),
])
BOOKS_KEY = "book_sk"

# List dimension: current values, one row per list_id.
LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("list_name_encoded", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("list_image", T.StringType()),
    T.StructField("list_image_width", T.StringType()),
    T.StructField("list_image_height", T.StringType()),
])
LISTS_KEY = "list_id"

# Raw fetches of the overview document, one row per fetch.
RESPONSES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("edition", T.StringType()),
    T.StructField("requested_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    PLACEMENTS: PLACEMENTS_SCHEMA,
    BOOKS: BOOKS_SCHEMA,
    LISTS: LISTS_SCHEMA,
    RESPONSES: RESPONSES_SCHEMA,
    PARTNER_RESPONSES: RESPONSES_SCHEMA,
}

CORRUPT_FIELD = "_corrupt_record"

# Header fields of a document's ``results`` object.  Parsing a body with only
# these fields still walks the whole text, so a truncated or malformed body is
# detected without materialising its lists.
HEADER_FIELDS = ["published_date", "bestsellers_date", "published_date_description",
                 "previous_published_date", "next_published_date"]
DOCUMENT_HEADER_SCHEMA = T.StructType([
    T.StructField("results", T.StructType(
        [T.StructField(name, T.StringType()) for name in HEADER_FIELDS])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# One entry of a list.  Prices, image sizes and timestamps are read as text:
# the feed sends them either as numbers or as strings, and a string column
# accepts both (a number keeps its literal digits).
ENTRY_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("rank_last_week", T.IntegerType()),
    T.StructField("weeks_on_list", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("primary_isbn10", T.StringType()),
    T.StructField("primary_isbn13", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("contributor", T.StringType()),
    T.StructField("contributor_note", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("updated_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("book_image", T.StringType()),
    T.StructField("book_image_width", T.StringType()),
    T.StructField("book_image_height", T.StringType()),
])

LIST_FIELDS = ["list_name", "list_name_encoded", "display_name", "updated",
               "list_image", "list_image_width", "list_image_height"]
LIST_SCHEMA = T.StructType(
    [T.StructField("list_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in LIST_FIELDS]
    + [T.StructField("books", T.ArrayType(ENTRY_SCHEMA))])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("results", T.StructType(
        [T.StructField(name, T.StringType()) for name in HEADER_FIELDS]
        + [T.StructField("lists", T.ArrayType(LIST_SCHEMA))])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Columns of a report that lists books.
BOOK_COLUMNS = ["title", "author", "primary_isbn10", "primary_isbn13"]
