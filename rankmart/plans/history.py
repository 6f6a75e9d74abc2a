"""List history and book trajectories over the stored facts.

A list's *previous publication* of a date is the latest earlier date that
list has in the facts (calendar distance does not matter, so monthly lists
compare with the previous month).  Comparisons between consecutive
publications re-date the earlier entries to the following publication and
equi-join on (list, date, book), instead of sorting every entry of a list in
one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.functions.scoring import quarter_label
from rankmart.operators.latest import first_by_order
from rankmart.operators.ranking import dense_rank_values
from rankmart.operators.sequences import (carry_to_next_publication, islands, number_dates,
                                          previous_publication)
from rankmart.plans.reports import (TEAMS_END, TEAMS_START, distinct_books_per_list,
                                    first_rank_dates)
from rankmart.sources import tables

AS_OF = "2022-07-04"
ENTRY_KEY = ["list_id", "published_date", "book_sk"]


def turnover(placements: DataFrame) -> DataFrame:
    """Books, newcomers and leavers of every publication but a list's first.

    Publications are numbered per list, so a book stayed when its own previous (or next)
    entry carries the neighbouring number.  An entry without a book never counts as staying.
    """
    entries = placements.select(*ENTRY_KEY).distinct()
    number = F.col("publication_number")
    own = Window.partitionBy("list_id", "book_sk").orderBy("publication_number")
    known = F.col("book_sk").isNotNull()
    counts = (entries.join(number_dates(placements, partition_cols=["list_id"]), ["list_id", "published_date"])
              .withColumn("_stayed", known & F.lag(number).over(own).eqNullSafe(number - 1))
              .withColumn("_stays", known & F.lead(number).over(own).eqNullSafe(number + 1))
              .groupBy("list_id", "published_date")
              .agg(F.count("*").alias("books"), F.count_if(~F.col("_stayed")).alias("new_books"),
                   F.count_if(~F.col("_stays")).alias("_leaving")))
    by_date = Window.partitionBy("list_id").orderBy("published_date")
    return (counts.withColumn("previous_date", F.lag("published_date").over(by_date))
            .withColumn("dropped_books", F.lag("_leaving").over(by_date))
            .where(F.col("previous_date").isNotNull())
            .select("list_id", "published_date", "previous_date", "books", "new_books",
                    "dropped_books"))


def best_entries(placements: DataFrame, *columns: str) -> DataFrame:
    """One row per list, date and book; of copies that disagree, the one with the best rank."""
    return first_by_order(placements, ENTRY_KEY, [F.col("rank").isNull(), F.col("rank")], ["rank", *columns])


def rank_moves(placements: DataFrame) -> DataFrame:
    entries = best_entries(placements)
    prev = previous_publication(entries)
    carried = (carry_to_next_publication(entries, prev)
               .withColumnRenamed("rank", "previous_rank"))
    return (entries.join(carried, ENTRY_KEY, "left")
            .select(*ENTRY_KEY, "rank", "previous_rank",
                    (F.col("previous_rank") - F.col("rank")).cast("int").alias("change")))


def last_week_mismatches(placements: DataFrame) -> DataFrame:
    rows = best_entries(placements, "rank_last_week")
    prev = previous_publication(placements)
    carried = carry_to_next_publication(rows.select(*ENTRY_KEY, "rank"), prev) \
        .withColumnRenamed("rank", "_prev_rank")
    not_first = prev.where(F.col("previous_date").isNotNull()).select("list_id", "published_date")
    actual = F.coalesce(F.col("_prev_rank"), F.lit(0)).cast("int")
    return (rows.where(F.col("rank_last_week").isNotNull())
            .join(not_first, ["list_id", "published_date"])
            .join(carried, ENTRY_KEY, "left")
            .where(F.col("rank_last_week") != actual)
            .select(*ENTRY_KEY, "rank", "rank_last_week", actual.alias("actual")))


def weeks_regressions(placements: DataFrame) -> DataFrame:
    """Rows reporting fewer weeks on list than the same book already reported earlier.

    The window is per (list, book) over its distinct dated rows; the range
    frame on the date id ends one day before the row, so same-day rows never
    count as earlier.
    """
    rows = placements.distinct()
    w = (Window.partitionBy("list_id", "book_sk").orderBy("published_date_id")
         .rangeBetween(Window.unboundedPreceding, -1))
    with_max = rows.withColumn("earlier_max", F.max("weeks_on_list").over(w))
    return (with_max.where(F.col("weeks_on_list").isNotNull() & F.col("earlier_max").isNotNull()
                           & (F.col("weeks_on_list") < F.col("earlier_max")))
            .select(*ENTRY_KEY, "weeks_on_list", "earlier_max"))


def debuts_at_one(placements: DataFrame) -> DataFrame:
    debut = (placements.groupBy("list_id", "book_sk")
             .agg(F.min(F.struct("published_date", "rank")).alias("_d")))
    list_first = placements.groupBy("list_id").agg(F.min("published_date").alias("_first"))
    return (debut.where(F.col("_d.rank") == 1).join(list_first, "list_id")
            .where(F.col("_d.published_date") != F.col("_first"))
            .select("list_id", "book_sk", F.col("_d.published_date").alias("published_date")))


def multi_list_books(placements: DataFrame) -> DataFrame:
    return (placements.groupBy("published_date", "book_sk")
            .agg(F.countDistinct("list_id").alias("lists"), F.min("rank").alias("best_rank"))
            .where(F.col("lists") >= 2))


def as_of(placements: DataFrame, as_of_date: str = AS_OF) -> DataFrame:
    day = F.lit(dt.date.fromisoformat(as_of_date))
    upto = placements.where(F.col("published_date") <= day)
    latest = upto.groupBy("list_id").agg(F.max("published_date").alias("published_date"))
    return (best_entries(upto.join(latest, ["list_id", "published_date"]), "publisher")
            .select("list_id", "book_sk", "published_date", "rank", "publisher"))


def entry_counts(placements: DataFrame) -> DataFrame:
    """Ranks run 1 to n when each book has one rank and the sorted ranks are their own row numbers.

    Rows are dealt by list and date before any grouping: tasks that read large files would else
    hold most of their rows in memory, as few of them repeat.
    """
    publication = ["list_id", "published_date"]
    books = (placements.select(*publication, "book_sk", "rank").repartition(*publication)
             .groupBy(*publication, "book_sk")
             .agg(F.min("rank").alias("_first"), F.max("rank").alias("_last"), F.count_if(F.col("rank").isNull()).alias("_unranked")))
    place = F.row_number().over(Window.partitionBy(*publication).orderBy("_first"))
    in_order = (F.col("_first") == F.col("_place")) & (F.col("_last") == F.col("_place")) & (F.col("_unranked") == 0)
    return books.withColumn("_place", place).groupBy(*publication).agg(
        F.count("book_sk").alias("entries"), F.max("_last").alias("max_rank"),
        F.every(F.coalesce(in_order, F.lit(False)) & F.col("book_sk").isNotNull()).alias("complete"))


def longest_running(placements: DataFrame, k: int = 3) -> DataFrame:
    pubs = (placements.groupBy("list_id", "book_sk")
            .agg(F.countDistinct("published_date").alias("publications")))
    return (dense_rank_values(pubs, "publications", ["list_id"], descending=True, max_rank=k)
            .select("list_id", "book_sk", "publications", "ranking"))


def weekly_best_rank(placements: DataFrame) -> DataFrame:
    weekly = (placements.groupBy("book_sk", "published_date")
              .agg(F.min("rank").alias("best_rank"),
                   F.countDistinct("list_id").alias("lists")))
    w = Window.partitionBy("book_sk").orderBy("published_date")
    return weekly.withColumn("weeks_seen", F.row_number().over(w).cast("long"))


def chart_summary(placements: DataFrame) -> DataFrame:
    return placements.groupBy("book_sk").agg(
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
        F.countDistinct("published_date").alias("publications"),
        F.countDistinct("list_id").alias("lists"),
        F.min("rank").alias("best_rank"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("rank").between(1, 3)).alias("top3_entries"))


def tenures(placements: DataFrame) -> DataFrame:
    """Per (list, book), its longest unbroken run over the list's own publications.

    The list's publications are numbered over its distinct dates; a run is a
    maximal set of consecutive numbers on which the book is on the list (any
    rank).  Ties between equally long runs go to the earliest.
    """
    numbers = number_dates(placements.select("list_id", "published_date"),
                           partition_cols=["list_id"])
    on_list = placements.select("list_id", "published_date", "book_sk").distinct()
    runs = islands(on_list.join(numbers, ["list_id", "published_date"]),
                   ["list_id", "book_sk"], "publication_number")
    return first_by_order(runs, ["list_id", "book_sk"], [-F.col("length"), F.col("first_date")],
                          ["first_date", "last_date", "length"])


def debut_ranks(placements: DataFrame, top: int = 10) -> DataFrame:
    """Per list and calendar quarter: books entering the list, how many entered in
    the top ``top`` and the best entry rank (the list's first stored week excluded)."""
    debut = (placements.groupBy("list_id", "book_sk")
             .agg(F.min(F.struct("published_date", "rank")).alias("_d")))
    list_first = placements.groupBy("list_id").agg(F.min("published_date").alias("_first"))
    entered = (debut.join(list_first, "list_id")
               .where(F.col("_d.published_date") != F.col("_first"))
               .select("list_id", F.col("_d.published_date").alias("d"), F.col("_d.rank").alias("r")))
    return (entered.groupBy("list_id", F.year("d").cast("int").alias("published_year"),
                            quarter_label(F.quarter("d")).alias("published_quarter"))
            .agg(F.count(F.lit(1)).alias("debuts"),
                 F.count_if(F.col("r") <= top).alias("top10_debuts"),
                 F.min("r").alias("best_debut_rank")))


# Entry points.

def book_list_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and book, the longest unbroken run of publications on that list."""
    return tenures(tables.placements(spark, tables_dir)).select(
        "list_id", "book_sk", "first_date", "last_date", "length")


def list_debut_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and quarter: books entering, entries into the top 10, best entry rank."""
    return debut_ranks(tables.placements(spark, tables_dir))


def weekly_list_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and publication: books, books new since and dropped since the previous one."""
    return turnover(tables.placements(spark, tables_dir))


def rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's rank at the list's previous publication and the change since."""
    return rank_moves(tables.placements(spark, tables_dir))


def rank_last_week_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose reported rank_last_week disagrees with the stored history."""
    return last_week_mismatches(tables.placements(spark, tables_dir))


def weeks_on_list_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose weeks_on_list is below one already reported earlier on the list."""
    return weeks_regressions(tables.placements(spark, tables_dir))


def debut_at_number_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books entering a list straight at rank 1 (the list's first week excluded)."""
    return debuts_at_one(tables.placements(spark, tables_dir))


def books_on_multiple_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication date, books on two or more lists, with their best rank."""
    return multi_list_books(tables.placements(spark, tables_dir))


def lists_as_of_date(spark: SparkSession, tables_dir: str, as_of_date: str = AS_OF) -> DataFrame:
    """Each list's ranking as shown on a given day (its latest publication by then)."""
    return as_of(tables.placements(spark, tables_dir), as_of_date)


def list_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and date: entries, highest rank and whether ranks run 1..n."""
    return entry_counts(tables.placements(spark, tables_dir))


def list_longest_running_books(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per list, the books among the k largest distinct publication counts."""
    return longest_running(tables.placements(spark, tables_dir), k)


def list_distinct_book_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list's distinct-book count with its dense rank from fewest upward."""
    counts = distinct_books_per_list(tables.placements(spark, tables_dir))
    return dense_rank_values(counts, "unique_books").select("list_id", "unique_books", "ranking")


def book_weekly_best_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's best rank and number of lists on every date it charted."""
    return weekly_best_rank(tables.placements(spark, tables_dir)).select(
        "book_sk", "published_date", "best_rank", "lists", "weeks_seen")


def book_chart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, its whole chart life: dates, weeks, lists, best rank and entries."""
    return chart_summary(tables.placements(spark, tables_dir))


def book_first_rank_dates(spark: SparkSession, tables_dir: str, start: str = TEAMS_START,
                          end: str = TEAMS_END) -> DataFrame:
    """Per book ranked 1st or 3rd in range, its first date at rank 1 and at rank 3."""
    return first_rank_dates(tables.placements(spark, tables_dir), start, end)


_PREV = """
prev AS (
  SELECT list_id, published_date,
         lag(published_date) OVER (PARTITION BY list_id ORDER BY published_date) AS previous_date
  FROM (SELECT DISTINCT list_id, published_date FROM list_placements))"""

WEEKLY_LIST_TURNOVER_SQL = f"""
WITH e AS (SELECT DISTINCT list_id, published_date, book_sk FROM list_placements),{_PREV}
SELECT p.list_id, p.published_date, p.previous_date,
  (SELECT count(*) FROM e WHERE e.list_id = p.list_id AND e.published_date = p.published_date)
    AS books,
  (SELECT count(*) FROM e WHERE e.list_id = p.list_id AND e.published_date = p.published_date
     AND e.book_sk NOT IN (SELECT book_sk FROM e e2 WHERE e2.list_id = p.list_id
                           AND e2.published_date = p.previous_date)) AS new_books,
  (SELECT count(*) FROM e WHERE e.list_id = p.list_id AND e.published_date = p.previous_date
     AND e.book_sk NOT IN (SELECT book_sk FROM e e2 WHERE e2.list_id = p.list_id
                           AND e2.published_date = p.published_date)) AS dropped_books
FROM prev p WHERE p.previous_date IS NOT NULL
"""

RANK_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT list_id, published_date, book_sk, rank FROM list_placements),{_PREV}
SELECT e.list_id, e.published_date, e.book_sk, e.rank, o.rank AS previous_rank,
       CAST(o.rank - e.rank AS INTEGER) AS change
FROM e JOIN prev p USING (list_id, published_date)
LEFT JOIN e o ON o.list_id = e.list_id AND o.published_date = p.previous_date
             AND o.book_sk = e.book_sk
"""

RANK_LAST_WEEK_MISMATCHES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM list_placements),{_PREV}
SELECT * FROM (
  SELECT e.list_id, e.published_date, e.book_sk, e.rank, e.rank_last_week,
         CAST(coalesce(o.rank, 0) AS INTEGER) AS actual
  FROM e JOIN prev p USING (list_id, published_date)
  LEFT JOIN e o ON o.list_id = e.list_id AND o.published_date = p.previous_date
               AND o.book_sk = e.book_sk
  WHERE p.previous_date IS NOT NULL AND e.rank_last_week IS NOT NULL)
WHERE rank_last_week <> actual
"""

WEEKS_ON_LIST_REGRESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM list_placements),
m AS (
  SELECT e.list_id, e.published_date, e.book_sk, e.weeks_on_list,
         (SELECT max(x.weeks_on_list) FROM e x WHERE x.list_id = e.list_id
            AND x.book_sk = e.book_sk AND x.published_date < e.published_date) AS earlier_max
  FROM e WHERE e.weeks_on_list IS NOT NULL)
SELECT * FROM m WHERE earlier_max IS NOT NULL AND weeks_on_list < earlier_max
"""

DEBUT_AT_NUMBER_ONE_SQL = """
WITH d AS (SELECT list_id, book_sk, min(published_date) AS debut FROM list_placements
           GROUP BY list_id, book_sk),
f AS (SELECT list_id, min(published_date) AS first_date FROM list_placements GROUP BY list_id)
SELECT d.list_id, d.book_sk, d.debut AS published_date
FROM d JOIN f USING (list_id)
WHERE d.debut <> f.first_date
  AND EXISTS (SELECT 1 FROM list_placements p WHERE p.list_id = d.list_id
              AND p.book_sk = d.book_sk AND p.published_date = d.debut AND p.rank = 1)
"""

BOOKS_ON_MULTIPLE_LISTS_SQL = """
SELECT published_date, book_sk, count(DISTINCT list_id) AS lists, min(rank) AS best_rank
FROM list_placements GROUP BY published_date, book_sk HAVING count(DISTINCT list_id) >= 2
"""

LISTS_AS_OF_DATE_SQL = """
WITH a AS (SELECT list_id, max(published_date) AS d FROM list_placements
           WHERE published_date <= DATE '2022-07-04' GROUP BY list_id)
SELECT DISTINCT p.list_id, p.book_sk, p.published_date, p.rank, p.publisher
FROM list_placements p JOIN a ON p.list_id = a.list_id AND p.published_date = a.d
"""

LIST_ENTRY_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT list_id, published_date, book_sk, rank FROM list_placements)
SELECT list_id, published_date, count(DISTINCT book_sk) AS entries, max(rank) AS max_rank,
       (count(*) = count(DISTINCT book_sk) AND count(DISTINCT rank) = count(DISTINCT book_sk)
        AND min(rank) = 1 AND max(rank) = count(DISTINCT book_sk)) AS complete
FROM e GROUP BY list_id, published_date
"""

LIST_LONGEST_RUNNING_BOOKS_SQL = """
WITH c AS (SELECT list_id, book_sk, count(DISTINCT published_date) AS publications
           FROM list_placements GROUP BY list_id, book_sk),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY list_id ORDER BY publications DESC)
                     AS INTEGER) AS ranking FROM c)
SELECT list_id, book_sk, publications, ranking FROM r WHERE ranking <= 3
"""

LIST_DISTINCT_BOOK_RANKING_SQL = """
WITH c AS (SELECT list_id, count(DISTINCT book_sk) AS unique_books FROM list_placements
           GROUP BY list_id)
SELECT list_id, unique_books,
       CAST(dense_rank() OVER (ORDER BY unique_books) AS INTEGER) AS ranking
FROM c
"""

BOOK_WEEKLY_BEST_RANK_SQL = """
WITH w AS (SELECT book_sk, published_date, min(rank) AS best_rank,
                  count(DISTINCT list_id) AS lists
           FROM list_placements GROUP BY book_sk, published_date)
SELECT book_sk, published_date, best_rank, lists,
       row_number() OVER (PARTITION BY book_sk ORDER BY published_date) AS weeks_seen
FROM w
"""

BOOK_CHART_SUMMARY_SQL = """
SELECT book_sk, min(published_date) AS first_date, max(published_date) AS last_date,
       count(DISTINCT published_date) AS publications, count(DISTINCT list_id) AS lists,
       min(rank) AS best_rank, count(*) AS entries,
       count(*) FILTER (WHERE rank BETWEEN 1 AND 3) AS top3_entries
FROM list_placements GROUP BY book_sk
"""

BOOK_FIRST_RANK_DATES_SQL = """
SELECT book_sk,
       min(CASE WHEN rank = 1 THEN published_date END) AS first_ranked_1st,
       min(CASE WHEN rank = 3 THEN published_date END) AS first_ranked_3rd
FROM list_placements
WHERE published_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND rank IN (1, 3)
GROUP BY book_sk
"""

BOOK_LIST_TENURE_SQL = """
WITH d AS (
  SELECT list_id, published_date,
         row_number() OVER (PARTITION BY list_id ORDER BY published_date) AS n
  FROM (SELECT DISTINCT list_id, published_date FROM list_placements)),
e AS (SELECT DISTINCT list_id, published_date, book_sk FROM list_placements),
g AS (
  SELECT e.*, d.n - row_number() OVER (PARTITION BY e.list_id, e.book_sk ORDER BY d.n) AS grp
  FROM e JOIN d USING (list_id, published_date)),
r AS (
  SELECT list_id, book_sk, min(published_date) AS first_date, max(published_date) AS last_date,
         count(*) AS length
  FROM g GROUP BY list_id, book_sk, grp),
b AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, book_sk ORDER BY length DESC, first_date)
           AS rn
  FROM r)
SELECT list_id, book_sk, first_date, last_date, length FROM b WHERE rn = 1
"""

LIST_DEBUT_RANKS_SQL = """
WITH d AS (SELECT list_id, book_sk, min(published_date) AS debut FROM list_placements
           GROUP BY list_id, book_sk),
f AS (SELECT list_id, min(published_date) AS first_date FROM list_placements GROUP BY list_id),
r AS (
  SELECT d.list_id, d.book_sk, d.debut, min(p.rank) AS rank
  FROM d JOIN list_placements p
    ON p.list_id = d.list_id AND p.book_sk = d.book_sk AND p.published_date = d.debut
  GROUP BY d.list_id, d.book_sk, d.debut)
SELECT r.list_id, CAST(year(r.debut) AS INTEGER) AS published_year,
       'Q' || quarter(r.debut) AS published_quarter, count(*) AS debuts,
       count(*) FILTER (WHERE r.rank <= 10) AS top10_debuts, min(r.rank) AS best_debut_rank
FROM r JOIN f USING (list_id)
WHERE r.debut <> f.first_date
GROUP BY 1, 2, 3
"""
