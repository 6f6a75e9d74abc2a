"""Queries over the fetched overview documents, before and while they are loaded.

A fetch counts when its status is 200 and its body is a complete JSON object
with a ``yyyy-MM-dd`` ``results.published_date``; per edition and published
date only the latest counting fetch is used.  Each element of
``results.lists[].books[]`` is an entry, keyed by its ISBN-13 (else ISBN-10,
ignoring placeholders).  Within one document a repeated (list, book) keeps
its first entry.

Book versions are chosen by newest published date, then newest
``updated_date``, then smallest edition, first list, first position; list
versions by newest published date, smallest edition, first position.  Both
choices are aggregates (``min`` over an ordering struct), so a book that
appears in a large share of all entries is combined inside each task
instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.keys import date_id, epoch_day, epoch_second, parse_date
from rankmart.operators.latest import first_by_order
from rankmart.operators.materialize import materialize
from rankmart.operators.merge import merge_actions, replace_rows
from rankmart.operators.sequences import previous_publication
from rankmart.schemas import BOOKS_SCHEMA, LIST_FIELDS, LISTS_SCHEMA, PLACEMENTS_KEY
from rankmart.sources import tables
from rankmart.sources.overview import (REJECT_JSON, REJECT_NO_ISBN, entry_key, fact_columns,
                                       fetch_status, list_versions, parse_used_documents,
                                       used_fetches, document_entries)

CHAIN_START, CHAIN_END = "2023-12-31", "2024-06-30"
LATE_AFTER_DAYS = 7
# Fields that every entry must have; dates and prices count as missing when they do not parse.
REQUIRED_FIELDS = ["title", "author", "publisher", "rank", "created_date", "updated_date", "price"]
_NEWEST_LAST = 2 ** 62  # ordering value for a missing timestamp: sorts after every real one


class Documents:
    """The used documents of a set of fetches, parsed once and shared by the queries.

    ``status`` has one row per fetch (header fields and rejection reason) and
    ``used`` one row per used document, both materialised in the shared
    folder so the header pass over all bodies runs once; ``docs`` holds the
    used documents parsed in full.
    """

    def __init__(self, responses: DataFrame):
        self.responses = responses
        self.status = materialize(fetch_status(self.responses), "fetch-status")
        self.used = materialize(used_fetches(self.status), "used-fetches")
        self.docs = parse_used_documents(self.responses, self.used)

    def entries(self) -> DataFrame:
        return document_entries(self.docs)

    def lists(self) -> DataFrame:
        return list_versions(self.docs)


def kept_facts(entries: DataFrame, extra: tuple[str, ...] = (),
               per: tuple[str, ...] = ()) -> DataFrame:
    """One fact per (published date, list, book), and per value of the ``per`` columns:
    the first entry within its document, from the smallest edition."""
    keyed = entries.where(F.col("book_sk").isNotNull())
    first = first_by_order(
        keyed, ["published_date", "list_id", "book_sk", *per],
        [F.col("edition"), F.col("list_position"), F.col("book_position")],
        ["bestsellers_date", "published_date_description", "publisher", "rank",
         "rank_last_week", "weeks_on_list", *extra])
    return fact_columns(first, (*per, *extra))


# Orderings of document versions: smaller is newer.  Rows that predate every
# document (stored base rows) take the largest value, so any document wins.
_MAX_INT = 2 ** 31 - 1


def book_order() -> Column:
    """Newest published date, then newest updated_date, smallest edition, first list,
    first position; as one ascending struct."""
    return F.struct(
        (-epoch_day("published_date")).cast("int").alias("day"),
        F.coalesce(-epoch_second("updated_date"), F.lit(_NEWEST_LAST)).cast("long")
        .alias("updated"),
        F.col("edition").alias("edition"),
        F.col("list_position").alias("list_position"),
        F.col("book_position").alias("book_position"))


def base_book_order() -> Column:
    return F.struct(F.lit(_MAX_INT).alias("day"), F.lit(_NEWEST_LAST).cast("long").alias("updated"),
                    F.lit("").alias("edition"), F.lit(0).alias("list_position"),
                    F.lit(0).alias("book_position"))


def list_order() -> Column:
    """Newest published date, then smallest edition, first position."""
    return F.struct((-epoch_day("published_date")).cast("int").alias("day"),
                    F.col("edition").alias("edition"),
                    F.col("list_position").alias("list_position"))


def base_list_order() -> Column:
    return F.struct(F.lit(_MAX_INT).alias("day"), F.lit("").alias("edition"),
                    F.lit(0).alias("list_position"))


BOOK_COLUMNS_ALL = [f.name for f in BOOKS_SCHEMA.fields]
LIST_COLUMNS_ALL = [f.name for f in LISTS_SCHEMA.fields]


def book_versions(entries: DataFrame) -> DataFrame:
    """The chosen version of every keyed book in the entries, with its ordering
    key (``_order``) and source fetch (``_fetch_id``)."""
    keyed = (entries.where(F.col("book_sk").isNotNull())
             .withColumn("_order", book_order()).withColumn("_fetch_id", F.col("fetch_id")))
    return first_by_order(keyed, ["book_sk"], [F.col("_order")],
                          [*BOOK_COLUMNS_ALL, "_order", "_fetch_id"])


def list_versions_chosen(list_rows: DataFrame) -> DataFrame:
    """The chosen version of every list, with ``_order`` and ``_fetch_id``."""
    rows = list_rows.withColumn("_order", list_order()).withColumn("_fetch_id", F.col("fetch_id"))
    return first_by_order(rows, ["list_id"], [F.col("_order")],
                          [*LIST_COLUMNS_ALL, "_order", "_fetch_id"])


def latest_books(entries: DataFrame) -> DataFrame:
    """The chosen version of every keyed book in the entries, as catalog rows."""
    return book_versions(entries).select(*BOOK_COLUMNS_ALL)


def latest_lists(list_rows: DataFrame) -> DataFrame:
    """The chosen version of every list in the documents, as list-dimension rows."""
    return list_versions_chosen(list_rows).select(*LIST_COLUMNS_ALL)


def stored_facts_on_dates(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored facts restricted to the publication dates present in ``facts``.

    A batch covers few dates, and the date set is bounded by the calendar, so
    it is broadcast; the stored table is filtered during its scan instead of
    being shuffled whole.
    """
    dates = facts.select("published_date_id").distinct()
    return stored.join(F.broadcast(dates), "published_date_id", "left_semi")


def new_facts(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Facts whose key is not already stored: those a load appends."""
    held = stored_facts_on_dates(stored, facts).select(*PLACEMENTS_KEY)
    return facts.join(held, PLACEMENTS_KEY, "left_anti").select(*facts.columns)


def rejections(d: Documents) -> DataFrame:
    fetches = d.status.where(F.col("reason").isNotNull()).select(
        "fetch_id", "reason", F.lit(None).cast("long").alias("list_id"),
        F.lit(None).cast("int").alias("rank"))
    entries = d.entries().where(F.col("natural_key").isNull()).select(
        "fetch_id", F.lit(REJECT_NO_ISBN).alias("reason"), "list_id", "rank")
    return fetches.unionByName(entries)


def validation(d: Documents, stored: DataFrame) -> DataFrame:
    """One row per violation of the fact key and not-null rules in a batch."""
    entries = d.entries().withColumn("published_date_id", date_id("published_date"))
    keyed = entries.where(F.col("book_sk").isNotNull())
    per_key = keyed.groupBy(*PLACEMENTS_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
    cols = ["check", "published_date_id", "list_id", "book_sk", "occurrences"]
    duplicate = (per_key.where(F.col("occurrences") > 1)
                 .withColumn("check", F.lit("duplicate_fact_key")))
    held = stored_facts_on_dates(stored, per_key).select(*PLACEMENTS_KEY)
    already = (per_key.join(held, PLACEMENTS_KEY, "left_semi")
               .withColumn("check", F.lit("stored_fact_key")))
    one = F.lit(1).cast("long").alias("occurrences")
    no_isbn = entries.where(F.col("book_sk").isNull()).select(
        F.lit(REJECT_NO_ISBN).alias("check"), "published_date_id", "list_id", "book_sk", one)
    missing = F.array_contains(F.array(*(F.col(field).isNull() for field in REQUIRED_FIELDS)), True)
    required = entries.where(missing).select(
        F.lit("missing_required").alias("check"), "published_date_id", "list_id", "book_sk", one)
    return (duplicate.select(*cols).unionByName(already.select(*cols))
            .unionByName(no_isbn).unionByName(required))


def load_counts(docs: DataFrame, keep: tuple[str, ...] = ("edition", "published_date")) -> DataFrame:
    """Lists, entries and distinct keyed books per document, from the parsed
    arrays of each row (higher-order functions: no explode, no shuffle)."""
    lists = F.coalesce(F.col("lists"), F.array().cast(docs.schema["lists"].dataType))
    with_books = F.filter(lists, lambda lst: lst["books"].isNotNull())
    keys = F.flatten(F.transform(with_books, lambda lst: F.transform(lst["books"], entry_key)))
    entries = F.aggregate(with_books, F.lit(0).cast("long"),
                          lambda acc, lst: acc + F.size(lst["books"]))
    return docs.select(
        *keep,
        F.size(lists).cast("long").alias("lists"),
        entries.alias("entries"),
        F.size(F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))).cast("long")
        .alias("distinct_books"))


def chain_gaps(used: DataFrame, start: str = CHAIN_START, end: str = CHAIN_END) -> DataFrame:
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    nxt = parse_date("next_published_date")
    candidates = (used.where(F.col("published_date").between(lo, hi)
                             & F.col("next_published_date").isNotNull()
                             & (F.col("next_published_date") != "") & (nxt <= hi))
                  .select("edition", "published_date", nxt.alias("next_published_date")))
    present = used.select("edition", F.col("published_date").alias("next_published_date"))
    return candidates.join(present, ["edition", "next_published_date"], "left_anti").select(
        "edition", "published_date", "next_published_date")


def chain_walk(used: DataFrame, start: str = CHAIN_START, end: str = CHAIN_END) -> DataFrame:
    """Publications reached per edition by following ``next_published_date`` from ``start``.

    An edition has at most one used document a day, so its cursors fit one map, which is
    walked in place.  A cursor back to a document already reached ends the walk.
    """
    first = F.lit(start).cast("date")
    nxt = parse_date("next_published_date")
    cursor = F.when((F.col("next_published_date") != "") & (nxt <= F.lit(end).cast("date")), nxt)
    editions = (used.where(F.col("published_date").isNotNull()).groupBy("edition")
                .agg(F.map_from_entries(F.collect_list(F.struct("published_date", cursor.alias("next")))).alias("onward"))
                .where(F.map_contains_key("onward", first)))

    def follow(walk: Column, _: Column) -> Column:
        ahead = F.element_at("onward", F.element_at(walk, -1))
        reached = ahead.isNotNull() & F.array_contains(F.map_keys("onward"), ahead) & ~F.array_contains(walk, ahead)
        return F.when(reached, F.concat(walk, F.array(ahead))).otherwise(walk)

    walk = F.aggregate(F.map_keys("onward"), F.array(first), follow)
    return editions.select("edition", F.posexplode(walk).alias("step", "published_date")).select(
        "edition", "published_date", "step")


def attempt_summary(d: Documents) -> DataFrame:
    used_ids = d.used.select("fetch_id", F.lit(True).alias("_used"))
    status = d.status.join(used_ids, "fetch_id", "left")
    code = F.col("status_code")
    failed = (~code.isin(200, 429)) | ((code == 200) & (F.col("reason") == REJECT_JSON))
    return status.groupBy("edition", "requested_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(code == 429).alias("rate_limited"),
        F.count_if(failed).alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("_used").isNotNull(), F.col("fetch_id"))).alias("used_fetch_id"))


def late_arrivals(used: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    late = F.datediff(F.to_date("fetched_at"), F.col("published_date"))
    return (used.select("edition", "published_date", "fetch_id", "fetched_at",
                        late.cast("int").alias("days_late"))
            .where(F.col("days_late") > days))


def unseen_lists(list_rows: DataFrame, stored_lists: DataFrame) -> DataFrame:
    fresh = list_rows.join(stored_lists.select("list_id"), "list_id", "left_anti")
    return (fresh.groupBy("list_id")
            .agg(F.min(F.struct("published_date", "edition", "list_name")).alias("_f"),
                 F.countDistinct("published_date").alias("publications"))
            .select("list_id", F.col("_f.published_date").alias("first_published_date"),
                    F.col("_f.edition").alias("edition"), F.col("_f.list_name").alias("list_name"),
                    "publications"))


def number_one_changes(facts: DataFrame) -> DataFrame:
    """List publications whose set of rank-1 books differs from the previous publication's."""
    prev = previous_publication(facts).where(F.col("previous_date").isNotNull())
    ones = (facts.where(F.col("rank") == 1).groupBy("list_id", "published_date")
            .agg(F.array_sort(F.collect_set("book_sk")).alias("_set"),
                 F.min("book_sk").alias("book_sk")))
    before = ones.select("list_id", F.col("published_date").alias("previous_date"),
                         F.col("_set").alias("_prev_set"),
                         F.col("book_sk").alias("previous_book_sk"))
    return (ones.join(prev, ["list_id", "published_date"])
            .join(before, ["list_id", "previous_date"], "left")
            .where(F.col("_prev_set").isNull() | (F.col("_set") != F.col("_prev_set")))
            .select("list_id", "published_date", "book_sk", "previous_book_sk"))


# Entry points.

def _docs(spark: SparkSession, tables_dir: str) -> Documents:
    return Documents(tables.responses(spark, tables_dir))


def overview_document_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header row per used document: dates, next-publication cursor, list count."""
    d = _docs(spark, tables_dir)
    return d.docs.select("fetch_id", "edition", "published_date", "bestsellers_date",
                         "published_date_description", "next_published_date",
                         F.coalesce(F.size("lists"), F.lit(0)).cast("int").alias("lists"))


def overview_list_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list of each used document, without its books."""
    return _docs(spark, tables_dir).lists().select(
        "edition", "published_date", "list_position", "list_id", *LIST_FIELDS, "books")


def overview_entry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of the used documents as one typed row with its derived key."""
    return _docs(spark, tables_dir).entries().select(
        "edition", "published_date", "list_id", "list_position", "book_position", "rank",
        "rank_last_week", "weeks_on_list", "publisher", "title", "author", "primary_isbn10",
        "primary_isbn13", "natural_key", "book_sk", "updated_date", "price")


def batch_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All publication facts the fetched documents carry, one per fact key."""
    return kept_facts(_docs(spark, tables_dir).entries())


def batch_latest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every book in the fetched documents."""
    return latest_books(_docs(spark, tables_dir).entries())


def batch_latest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every list in the fetched documents."""
    return latest_lists(_docs(spark, tables_dir).lists())


def upserted_book_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book dimension after merging every fetched book into the stored catalog."""
    latest = latest_books(_docs(spark, tables_dir).entries())
    return replace_rows(tables.catalog(spark, tables_dir), latest, "book_sk")


def upserted_chart_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list dimension after merging every fetched list into the stored lists."""
    latest = latest_lists(_docs(spark, tables_dir).lists())
    return replace_rows(tables.chart_lists(spark, tables_dir), latest, "list_id")


def book_upsert_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched book: whether merging updates a stored row (and changes it) or inserts."""
    latest = latest_books(_docs(spark, tables_dir).entries())
    return merge_actions(latest, tables.catalog(spark, tables_dir), "book_sk")


def quarantined_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected fetches and entries, each with its reason."""
    return rejections(_docs(spark, tables_dir))


def load_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the fetched documents, checked before any write."""
    return validation(_docs(spark, tables_dir), tables.placements(spark, tables_dir))


def snapshot_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per used document: lists, entries and distinct books."""
    return load_counts(_docs(spark, tables_dir).docs)


def snapshot_chain_gaps(spark: SparkSession, tables_dir: str, start: str = CHAIN_START,
                        end: str = CHAIN_END) -> DataFrame:
    """Used documents whose announced next publication is missing for their edition."""
    return chain_gaps(_docs(spark, tables_dir).used, start, end)


def snapshot_chain_walk(spark: SparkSession, tables_dir: str, start: str = CHAIN_START,
                        end: str = CHAIN_END) -> DataFrame:
    """Per edition, the publications reached by following next-publication cursors."""
    return chain_walk(_docs(spark, tables_dir).used, start, end)


def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition and requested date: attempts, failures and the fetch used."""
    return attempt_summary(_docs(spark, tables_dir))


def late_document_arrivals(spark: SparkSession, tables_dir: str,
                           days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Used documents that arrived more than a week after their publication date."""
    return late_arrivals(_docs(spark, tables_dir).used, days)


def new_chart_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists in the fetched documents that the stored list dimension lacks."""
    return unseen_lists(_docs(spark, tables_dir).lists(), tables.chart_lists(spark, tables_dir))


def new_number_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List publications in the fetched documents whose number one changed."""
    return number_one_changes(kept_facts(_docs(spark, tables_dir).entries()))
