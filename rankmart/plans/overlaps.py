"""Lists that largely repeat each other, by the books they share.

Comparing all pairs of lists would grow with the square of their number, and so would pairing
all lists of one book that stands on every list.  ``closest`` needs neither:

1. Each book's lists are put in order of size, and neighbours there are counted.  The neighbour
   a list meets most often is compared with it, which gives a similarity that its closest list
   reaches at least.
2. A list that reaches it shares so many books that one of them is among the list's rarest few.
   Only lists found under those books, and of a possible size, are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.operators.materialize import materialize
from rankmart.sources import tables


def _compare(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (a, b, size_a, size_b) with their number of shared books and their similarity."""
    books = items.select("list_id", "book_sk")
    shared = (pairs.join(books.withColumnRenamed("list_id", "a"), "a").join(books.withColumnRenamed("list_id", "b"), ["b", "book_sk"])
              .groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared")))
    return shared.withColumn("together", F.col("size_a") + F.col("size_b") - F.col("shared"))


def closest(placements: DataFrame) -> DataFrame:
    """Per list, the other lists with the highest similarity (shared books / all books of both), ties kept.

    Rows without a list or book are left out.
    """
    held = placements.where("list_id is not null and book_sk is not null").select("list_id", "book_sk").distinct()
    per_list = held.groupBy("list_id").agg(F.count("*").alias("size"))
    per_book = held.groupBy("book_sk").agg(F.count("*").alias("lists")).where("lists > 1")
    items = materialize(held.join(per_book, "book_sk").join(per_list, "list_id"), "shared-books")

    in_size = Window.partitionBy("book_sk").orderBy("size", "list_id")
    beside = (F.struct(move("list_id").over(in_size).alias("b"), move("size").over(in_size).alias("size_b")) for move in (F.lag, F.lead))
    neighbours = items.select(F.col("list_id").alias("a"), F.col("size").alias("size_a"), F.array(*beside).alias("beside"))
    met = neighbours.select("a", "size_a", F.inline("beside")).where("b is not null").groupBy("a", "size_a", "b", "size_b").agg(F.count("*").alias("times"))
    first = (met.groupBy("a", "size_a").agg(F.max(F.struct("times", "b", "size_b")).alias("n")).select("a", "size_a", "n.b", "n.size_b"))
    reached = _compare(first, items).select("a", "size_a", F.col("shared").alias("least_shared"), F.col("together").alias("least_together"))

    # Closest lists share at least `needed` books, so one of them is among the rarest size - needed + 1.
    needed = F.ceil(F.col("least_shared") * F.col("size_a") / F.col("least_together") - F.lit(1e-9))
    rarest = Window.partitionBy("list_id").orderBy("lists", "book_sk")
    # Books on one list only come first in that order; they take places but lead nowhere.
    alone = F.col("size") - F.count("*").over(Window.partitionBy("list_id"))
    few = (items.withColumn("place", F.row_number().over(rarest) + alone)
           .join(reached.withColumnRenamed("a", "list_id"), "list_id").where(F.col("place") <= F.col("size_a") - needed + 1)
           .select(F.col("list_id").alias("a"), "size_a", "book_sk", "least_shared", "least_together"))
    possible = (few.join(items.select("book_sk", F.col("list_id").alias("b"), F.col("size").alias("size_b")), "book_sk").where("a != b")
                .where(F.least("size_a", "size_b") * F.col("least_together") >= F.greatest("size_a", "size_b") * F.col("least_shared"))
                .select("a", "b", "size_a", "size_b").distinct())
    compared = materialize(_compare(possible, items).select(
        F.col("a").alias("list_id"), F.col("b").alias("closest_list_id"), F.col("shared").alias("shared_books"),
        (F.col("shared") / F.col("together")).alias("similarity")), "compared-lists")
    best = compared.groupBy("list_id").agg(F.max("similarity").alias("similarity"))
    return compared.join(best, ["list_id", "similarity"]).select(*compared.columns)


def closest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each list, the other list (or lists) whose books are most like its own."""
    return closest(tables.placements(spark, tables_dir))


CLOSEST_LISTS_SQL = """
WITH held AS (SELECT DISTINCT list_id, book_sk FROM list_placements WHERE list_id IS NOT NULL AND book_sk IS NOT NULL),
sizes AS (SELECT list_id, count(*) AS n FROM held GROUP BY list_id),
pairs AS (
  SELECT a.list_id, b.list_id AS closest_list_id, count(*) AS shared_books
  FROM held a JOIN held b ON a.book_sk = b.book_sk AND a.list_id <> b.list_id GROUP BY 1, 2),
compared AS (
  SELECT p.*, shared_books / (a.n + b.n - shared_books) AS similarity
  FROM pairs p JOIN sizes a ON a.list_id = p.list_id JOIN sizes b ON b.list_id = p.closest_list_id)
SELECT list_id, closest_list_id, shared_books, similarity FROM compared c
WHERE similarity = (SELECT max(similarity) FROM compared o WHERE o.list_id = c.list_id)
"""
