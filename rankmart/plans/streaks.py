"""Top-3 presence in detail: publication numbers, appearances, gaps, runs and rankings.

These break the streak report into its steps (so each can be inspected) and
extend it: streaks per year, rank-1 reigns per list, author rankings and
books that take a large share of all top-3 entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.operators.joins import broadcast_bounded
from rankmart.operators.ranking import competition_rank, rows_at_group_max
from rankmart.operators.sequences import islands, number_dates
from rankmart.plans.reports import (STREAK_END, STREAK_START, TOP_N, as_date, days_between,
                                    top_appearances, top_rows, top_runs)
from rankmart.sources import tables

STREAK_YEARS = (2021, 2022, 2023)


def publication_numbers(placements: DataFrame, start: str = STREAK_START, end: str = STREAK_END,
                        top_n: int = TOP_N) -> DataFrame:
    dates = top_rows(placements, start, end, top_n).select("published_date")
    return number_dates(dates).select("published_date", "publication_number")


def appearance_gaps(placements: DataFrame, start: str = STREAK_START, end: str = STREAK_END,
                    top_n: int = TOP_N) -> DataFrame:
    """Each top-n appearance with the publications since the book's previous one.

    The window is per book over distinct dates, so it holds at most one row
    per publication date of the range however often the book charts.
    """
    app = top_appearances(placements, start, end, top_n)
    w = Window.partitionBy("book_sk").orderBy("publication_number")
    gap = F.col("publication_number") - F.lag("publication_number").over(w)
    return app.select("published_date", "book_sk", "publication_number",
                      gap.cast("int").alias("gap"))


def year_runs(placements: DataFrame, years=STREAK_YEARS, top_n: int = TOP_N) -> DataFrame:
    """Every top-n run of two or more publications per calendar year and book;
    publication numbers restart each year, so no run spans two years."""
    first, last = f"{min(years)}-01-01", f"{max(years)}-12-31"
    year = F.year("published_date").cast("int")
    rows = placements.where(F.col("published_date").between(as_date(first), as_date(last))
                            & year.isin(*years) & F.col("rank").between(1, top_n))
    pairs = rows.select(year.alias("published_year"), "published_date", "book_sk").distinct()
    numbers = number_dates(pairs, partition_cols=["published_year"])
    app = pairs.join(broadcast_bounded(numbers, days_between(first, last)),
                     ["published_year", "published_date"])
    return islands(app, ["published_year", "book_sk"], "publication_number", min_length=2)


def streaks_by_year(placements: DataFrame, years=STREAK_YEARS, top_n: int = TOP_N) -> DataFrame:
    """Longest top-n runs per calendar year, ties kept."""
    return (rows_at_group_max(year_runs(placements, years, top_n), ["published_year"], "length")
            .select("published_year", "book_sk", "first_date", "length"))


def rank1_reigns(placements: DataFrame) -> DataFrame:
    """Per list, the longest unbroken runs of one book at rank 1 over that list's
    own publications (a single week counts as a reign of 1)."""
    numbers = number_dates(placements.select("list_id", "published_date"),
                           partition_cols=["list_id"])
    ones = placements.where(F.col("rank") == 1).select("list_id", "published_date",
                                                       "book_sk").distinct()
    app = ones.join(numbers, ["list_id", "published_date"])
    reigns = islands(app, ["list_id", "book_sk"], "publication_number")
    return (rows_at_group_max(reigns, ["list_id"], "length")
            .select("list_id", "book_sk", "first_date", "length"))


def author_appearances(placements: DataFrame, catalog: DataFrame, start: str = STREAK_START,
                       end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Top-n entries per exact author text, with distinct books and a competition rank.

    Entries are counted per book first, so only one row per book crosses the
    join with the catalog.
    """
    per_book = (top_rows(placements, start, end, top_n).groupBy("book_sk")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_author = (per_book.join(catalog.select("book_sk", "author"), "book_sk")
                  .groupBy("author")
                  .agg(F.sum("_n").alias("appearances"), F.countDistinct("book_sk").alias("books")))
    return competition_rank(per_author, "appearances").select(
        "author", "appearances", "books", "ranking")


def frequent_books(placements: DataFrame, start: str = STREAK_START, end: str = STREAK_END,
                   top_n: int = TOP_N, share: float = 0.005) -> DataFrame:
    """Books holding at least ``share`` of all top-n entries in range.

    Counts are exact (a grouped count combined inside each task before the
    shuffle, so a hot book costs one partial count per task).  The total is
    the sum of the same grouped counts, a plan Spark reuses rather than
    scanning again.
    """
    counts = (top_rows(placements, start, end, top_n).groupBy("book_sk")
              .agg(F.count(F.lit(1)).alias("estimated_count")))
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.where(F.col("estimated_count") >= total * F.lit(share))


# Entry points.

def top3_publication_numbers(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                             end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Publication dates of the range that have top-3 rows, numbered 1..n."""
    return publication_numbers(tables.placements(spark, tables_dir), start, end, top_n)


def top3_book_dates(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                    end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Each book's distinct top-3 dates, with the number of lists behind each."""
    return (top_rows(tables.placements(spark, tables_dir), start, end, top_n)
            .groupBy("published_date", "book_sk")
            .agg(F.countDistinct("list_id").alias("lists")))


def top3_appearance_gaps(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                         end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Publications passed since each book's previous top-3 appearance."""
    return appearance_gaps(tables.placements(spark, tables_dir), start, end, top_n)


def top3_runs(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
              end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Every run of two or more consecutive top-3 publications per book."""
    return (top_runs(tables.placements(spark, tables_dir), start, end, top_n)
            .select("book_sk", "first_date", "last_date", "length"))


def top3_appearance_ranking(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                            end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Every book's top-3 entry count with its competition rank."""
    counts = (top_rows(tables.placements(spark, tables_dir), start, end, top_n)
              .groupBy("book_sk").agg(F.count(F.lit(1)).alias("appearances")))
    return competition_rank(counts, "appearances").select("book_sk", "appearances", "ranking")


def top3_streaks_by_year(spark: SparkSession, tables_dir: str, years=STREAK_YEARS,
                         top_n: int = TOP_N) -> DataFrame:
    """Longest consecutive top-3 streaks computed separately per year, ties kept."""
    return streaks_by_year(tables.placements(spark, tables_dir), years, top_n)


def list_rank1_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list, the longest reign of one book at rank 1, ties kept."""
    return rank1_reigns(tables.placements(spark, tables_dir))


def author_top3_appearances(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                            end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Authors ranked by their books' top-3 entries."""
    return author_appearances(tables.placements(spark, tables_dir),
                              tables.catalog(spark, tables_dir), start, end, top_n)


def frequent_top3_books(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                        end: str = STREAK_END, top_n: int = TOP_N,
                        share: float = 0.005) -> DataFrame:
    """Books taking at least 0.5% of all top-3 entries of the range."""
    return frequent_books(tables.placements(spark, tables_dir), start, end, top_n, share)


_TOP3_2022 = ("published_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' "
              "AND rank BETWEEN 1 AND 3")

TOP3_PUBLICATION_NUMBERS_SQL = f"""
SELECT published_date, CAST(row_number() OVER (ORDER BY published_date) AS INTEGER)
         AS publication_number
FROM (SELECT DISTINCT published_date FROM list_placements WHERE {_TOP3_2022})
"""

TOP3_BOOK_DATES_SQL = f"""
SELECT published_date, book_sk, count(DISTINCT list_id) AS lists
FROM list_placements WHERE {_TOP3_2022}
GROUP BY published_date, book_sk
"""

TOP3_APPEARANCE_GAPS_SQL = f"""
WITH pairs AS (SELECT DISTINCT published_date, book_sk FROM list_placements WHERE {_TOP3_2022}),
numbered AS (
  SELECT published_date, book_sk,
         CAST(dense_rank() OVER (ORDER BY published_date) AS INTEGER) AS publication_number
  FROM pairs)
SELECT published_date, book_sk, publication_number,
       CAST(publication_number - lag(publication_number)
              OVER (PARTITION BY book_sk ORDER BY publication_number) AS INTEGER) AS gap
FROM numbered
"""

TOP3_RUNS_SQL = f"""
WITH pairs AS (SELECT DISTINCT published_date, book_sk FROM list_placements WHERE {_TOP3_2022}),
numbered AS (
  SELECT published_date, book_sk, dense_rank() OVER (ORDER BY published_date) AS n FROM pairs),
grouped AS (
  SELECT *, n - row_number() OVER (PARTITION BY book_sk ORDER BY n) AS g FROM numbered)
SELECT book_sk, min(published_date) AS first_date, max(published_date) AS last_date,
       count(*) AS length
FROM grouped GROUP BY book_sk, g HAVING count(*) >= 2
"""

TOP3_APPEARANCE_RANKING_SQL = f"""
WITH c AS (SELECT book_sk, count(*) AS appearances FROM list_placements WHERE {_TOP3_2022}
           GROUP BY book_sk)
SELECT book_sk, appearances, CAST(rank() OVER (ORDER BY appearances DESC) AS INTEGER) AS ranking
FROM c
"""

TOP3_STREAKS_BY_YEAR_SQL = """
WITH pairs AS (
  SELECT DISTINCT CAST(year(published_date) AS INTEGER) AS y, published_date, book_sk
  FROM list_placements
  WHERE year(published_date) IN (2021, 2022, 2023) AND rank BETWEEN 1 AND 3),
numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY y ORDER BY published_date) AS n FROM pairs),
grouped AS (
  SELECT *, n - row_number() OVER (PARTITION BY y, book_sk ORDER BY n) AS g FROM numbered),
runs AS (
  SELECT y, book_sk, min(published_date) AS first_date, count(*) AS length
  FROM grouped GROUP BY y, book_sk, g HAVING count(*) >= 2)
SELECT y AS published_year, book_sk, first_date, length
FROM runs r WHERE length = (SELECT max(length) FROM runs r2 WHERE r2.y = r.y)
"""

LIST_RANK1_STREAKS_SQL = """
WITH dates AS (
  SELECT list_id, published_date, row_number() OVER (PARTITION BY list_id ORDER BY published_date) AS n
  FROM (SELECT DISTINCT list_id, published_date FROM list_placements)),
ones AS (SELECT DISTINCT list_id, published_date, book_sk FROM list_placements WHERE rank = 1),
app AS (SELECT o.*, d.n FROM ones o JOIN dates d USING (list_id, published_date)),
grouped AS (
  SELECT *, n - row_number() OVER (PARTITION BY list_id, book_sk ORDER BY n) AS g FROM app),
reigns AS (
  SELECT list_id, book_sk, min(published_date) AS first_date, count(*) AS length
  FROM grouped GROUP BY list_id, book_sk, g)
SELECT list_id, book_sk, first_date, length FROM reigns r
WHERE length = (SELECT max(length) FROM reigns r2 WHERE r2.list_id = r.list_id)
"""

AUTHOR_TOP3_APPEARANCES_SQL = """
WITH a AS (
  SELECT c.author, count(*) AS appearances, count(DISTINCT p.book_sk) AS books
  FROM list_placements p JOIN book_catalog c USING (book_sk)
  WHERE p.published_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    AND p.rank BETWEEN 1 AND 3
  GROUP BY c.author)
SELECT author, appearances, books,
       CAST(rank() OVER (ORDER BY appearances DESC) AS INTEGER) AS ranking
FROM a
"""

FREQUENT_TOP3_BOOKS_SQL = f"""
WITH c AS (SELECT book_sk, count(*) AS n FROM list_placements WHERE {_TOP3_2022} GROUP BY book_sk)
SELECT book_sk, n AS estimated_count FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)
"""
