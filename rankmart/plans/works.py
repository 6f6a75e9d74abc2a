"""Editions of one book, joined into works.

Reports count every ISBN as a book of its own.  Here two books belong together when their
titles are equal and they share an author, directly or through a chain of such pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.text import author_names, normalized_text
from rankmart.operators.components import component_roots
from rankmart.operators.materialize import materialize
from rankmart.sources import tables


def works(catalog: DataFrame) -> DataFrame:
    """(book_sk, work_sk): every book with the smallest key of its work.

    The books of one title and author are each linked to the smallest of them, never to one
    another, so a title with very many editions makes one link a book.  A book without title
    or author is a work of its own; rows without a key are left out.
    """
    books = catalog.where("book_sk is not null")
    named = materialize(books.select("book_sk", normalized_text("title").alias("title"), F.explode(author_names("author")).alias("author"))
                        .where("title is not null").distinct(), "book-authors")
    first = named.groupBy("title", "author").agg(F.min("book_sk").alias("first"), F.count("*").alias("books")).where("books > 1")
    links = (named.join(first, ["title", "author"]).where("book_sk != first")
             .select(F.col("book_sk").alias("a"), F.col("first").alias("b")).distinct())
    roots = component_roots(materialize(links, "edition-links"))
    return (books.select("book_sk").distinct().join(roots.withColumnRenamed("node", "book_sk"), "book_sk", "left")
            .select("book_sk", F.coalesce("root", "book_sk").alias("work_sk")))


def work_records(catalog: DataFrame, placements: DataFrame) -> DataFrame:
    """Every book with its work's number of editions, publications and top-3 entries.

    A publication at which several editions charted counts once; each edition's top-3 entry
    on a list counts, however often its row is stored.
    """
    members = materialize(works(catalog), "works")
    editions = members.groupBy("work_sk").agg(F.count("*").alias("editions"))
    publications = (placements.select("book_sk", "published_date").distinct().join(members, "book_sk")
                    .groupBy("work_sk").agg(F.count_distinct("published_date").alias("publications")))
    top3 = (placements.where("rank between 1 and 3").select("published_date", "list_id", "book_sk").distinct()
            .groupBy("book_sk").agg(F.count("*").alias("entries"))
            .join(members, "book_sk").groupBy("work_sk").agg(F.sum("entries").alias("top3_entries")))
    return (members.join(editions.join(publications, "work_sk", "left").join(top3, "work_sk", "left"), "work_sk")
            .select("book_sk", "work_sk", "editions", F.coalesce("publications", F.lit(0)).cast("long").alias("publications"),
                    F.coalesce("top3_entries", F.lit(0)).cast("long").alias("top3_entries")))


def editions_as_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored books grouped into works, with each work's joint chart record."""
    return work_records(tables.catalog(spark, tables_dir), tables.placements(spark, tables_dir))
