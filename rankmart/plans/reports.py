"""The five chart reports over the stored warehouse.

* longest_top3_streak: longest run of consecutive publications in the top 3
* most_top3_appearances: most top-3 entries, consecutive or not
* least_diverse_lists: lists with the fewest distinct books
* quarterly_publisher_ranking: top publishers per quarter by rank points
* first_to_rank_team: which of two buyers gets each book ranked 1st or 3rd

Every top-k keeps ties.  Each report has a DuckDB statement of its result
(``*_SQL``) over tables registered under their stored names; the tests run
both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.scoring import DEFAULT_POINTS_BASE, earlier_label, quarter_label, rank_points
from rankmart.functions.text import title_sort_key
from rankmart.operators.joins import broadcast_bounded
from rankmart.operators.ranking import dense_rank_values, rows_at_max
from rankmart.operators.sequences import islands, number_dates
from rankmart.schemas import BOOK_COLUMNS
from rankmart.sources import tables

STREAK_START, STREAK_END = "2022-01-01", "2022-12-31"
POINTS_START, POINTS_END = "2021-01-01", "2023-12-31"
TEAMS_START, TEAMS_END = "2023-01-01", "2023-12-31"
TOP_N = 3


def as_date(value: str):
    """A ``yyyy-MM-dd`` parameter as a date literal (so filters reach the Parquet scan)."""
    return F.lit(dt.date.fromisoformat(value))


def days_between(start: str, end: str) -> int:
    """Calendar days in an inclusive range: a bound on distinct dates inside it."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def in_range(start: str, end: str, col: str = "published_date"):
    return F.col(col).between(as_date(start), as_date(end))


def top_rows(placements: DataFrame, start: str, end: str, top_n: int = TOP_N) -> DataFrame:
    """Fact rows published in [start, end] with rank 1..top_n."""
    return placements.where(in_range(start, end) & F.col("rank").between(1, top_n))


def top_appearances(placements: DataFrame, start: str, end: str, top_n: int = TOP_N) -> DataFrame:
    """Distinct (published_date, book_sk) in the top n, with the number of lists
    behind each pair and the publication number of its date.

    Dates are numbered over the distinct dates that have top rows, so a week
    without such rows does not break a run.  The numbering table holds at most
    one row per day of the range, which bounds its broadcast.
    """
    pairs = (top_rows(placements, start, end, top_n)
             .groupBy("published_date", "book_sk")
             .agg(F.countDistinct("list_id").alias("lists")))
    numbers = number_dates(pairs)
    return pairs.join(broadcast_bounded(numbers, days_between(start, end)), "published_date")


def top_runs(placements: DataFrame, start: str, end: str, top_n: int = TOP_N) -> DataFrame:
    """Every run of two or more consecutive top-n publications per book."""
    app = top_appearances(placements, start, end, top_n)
    return islands(app, ["book_sk"], "publication_number", min_length=2)


def with_book_columns(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join on book_sk to the catalog (books without a catalog row drop out)."""
    return df.join(catalog.select("book_sk", *BOOK_COLUMNS), "book_sk")


def longest_streak(placements: DataFrame, catalog: DataFrame, start: str = STREAK_START,
                   end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    best = rows_at_max(top_runs(placements, start, end, top_n), "length")
    return with_book_columns(best, catalog).select(
        *BOOK_COLUMNS, F.col("length").alias("consecutive_publications_on_top3"))


def most_appearances(placements: DataFrame, catalog: DataFrame, start: str = STREAK_START,
                     end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    counts = (top_rows(placements, start, end, top_n).groupBy("book_sk")
              .agg(F.count(F.lit(1)).alias("appeareances")))
    best = rows_at_max(counts, "appeareances")
    return with_book_columns(best, catalog).select(*BOOK_COLUMNS, "appeareances")


def distinct_books_per_list(placements: DataFrame) -> DataFrame:
    return (placements.groupBy("list_id")
            .agg(F.countDistinct("book_sk").alias("unique_books")))


def least_diverse(placements: DataFrame, lists: DataFrame, k: int = 3) -> DataFrame:
    kept = dense_rank_values(distinct_books_per_list(placements), "unique_books", max_rank=k)
    return (kept.join(lists.select("list_id", "list_name"), "list_id")
            .orderBy("unique_books").select("list_name", "unique_books"))


def publisher_points(placements: DataFrame, start: str | None = POINTS_START,
                     end: str | None = POINTS_END, base: int = DEFAULT_POINTS_BASE,
                     by_quarter: bool = True) -> DataFrame:
    """Rank points and entries per calendar year (and quarter) and exact publisher text.

    With ``start`` and ``end`` both None every row counts.
    """
    keys = [F.year("published_date").cast("int").alias("published_year")]
    if by_quarter:
        keys.append(quarter_label(F.quarter("published_date")).alias("published_quarter"))
    rows = placements if start is None and end is None else placements.where(in_range(start, end))
    rows = rows.select(*keys, "publisher", rank_points("rank", base).alias("_points"))
    group = ["published_year"] + (["published_quarter"] if by_quarter else []) + ["publisher"]
    return rows.groupBy(*group).agg(F.sum("_points").cast("long").alias("points"),
                                    F.count(F.lit(1)).alias("entries"))


def quarterly_ranking(placements: DataFrame, start: str = POINTS_START, end: str = POINTS_END,
                      k: int = 5, base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    points = publisher_points(placements, start, end, base)
    ranked = dense_rank_values(points, "points", ["published_year", "published_quarter"],
                               descending=True, max_rank=k)
    return (ranked.orderBy("published_year", "published_quarter", "ranking")
            .select("published_year", "published_quarter", "publisher", "points", "ranking"))


def first_rank_dates(placements: DataFrame, start: str = TEAMS_START, end: str = TEAMS_END,
                     first: int = 1, second: int = 3) -> DataFrame:
    """Per book ranked ``first`` or ``second`` in range, the earliest date at each rank."""
    rows = placements.where(in_range(start, end) & F.col("rank").isin(first, second))
    return rows.groupBy("book_sk").agg(
        F.min(F.when(F.col("rank") == first, F.col("published_date"))).alias("first_ranked_1st"),
        F.min(F.when(F.col("rank") == second, F.col("published_date"))).alias("first_ranked_3rd"))


def first_to_rank(placements: DataFrame, catalog: DataFrame, start: str = TEAMS_START,
                  end: str = TEAMS_END) -> DataFrame:
    firsts = first_rank_dates(placements, start, end)
    labelled = firsts.select("book_sk", earlier_label("first_ranked_1st", "first_ranked_3rd")
                             .alias("bought_by"))
    books = with_book_columns(labelled, catalog)
    # Missing ISBNs sort after present ones.
    return (books.orderBy(title_sort_key("title"), "title",
                          F.col("primary_isbn10").asc_nulls_last(),
                          F.col("primary_isbn13").asc_nulls_last())
            .select(*BOOK_COLUMNS, "bought_by"))


# Entry points: (spark, tables_dir) with the documented defaults.

def longest_top3_streak(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                        end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Books with the longest run of consecutive top-3 publications in 2022, ties kept."""
    return longest_streak(tables.placements(spark, tables_dir), tables.catalog(spark, tables_dir),
                          start, end, top_n)


def most_top3_appearances(spark: SparkSession, tables_dir: str, start: str = STREAK_START,
                          end: str = STREAK_END, top_n: int = TOP_N) -> DataFrame:
    """Books with the most top-3 entries in 2022 (every entry counts), ties kept."""
    return most_appearances(tables.placements(spark, tables_dir),
                            tables.catalog(spark, tables_dir), start, end, top_n)


def least_diverse_lists(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Lists whose distinct-book count is among the k smallest distinct counts."""
    return least_diverse(tables.placements(spark, tables_dir),
                         tables.chart_lists(spark, tables_dir), k)


def quarterly_publisher_ranking(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                                end: str = POINTS_END, k: int = 5,
                                base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    """Top k publishers per calendar quarter by rank points, dense ranking with ties."""
    return quarterly_ranking(tables.placements(spark, tables_dir), start, end, k, base)


def first_to_rank_team(spark: SparkSession, tables_dir: str, start: str = TEAMS_START,
                       end: str = TEAMS_END) -> DataFrame:
    """Per book ranked 1st or 3rd in 2023: the first team if rank 1 came strictly first."""
    return first_to_rank(tables.placements(spark, tables_dir), tables.catalog(spark, tables_dir),
                         start, end)


LONGEST_TOP3_STREAK_SQL = """
WITH top AS (
  SELECT DISTINCT published_date, book_sk FROM list_placements
  WHERE published_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND rank BETWEEN 1 AND 3),
numbered AS (
  SELECT book_sk, dense_rank() OVER (ORDER BY published_date) AS n FROM top),
grouped AS (
  SELECT book_sk, n - row_number() OVER (PARTITION BY book_sk ORDER BY n) AS g FROM numbered),
runs AS (
  SELECT book_sk, count(*) AS len FROM grouped GROUP BY book_sk, g HAVING count(*) >= 2)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13,
       CAST(r.len AS BIGINT) AS consecutive_publications_on_top3
FROM runs r JOIN book_catalog c USING (book_sk)
WHERE r.len = (SELECT max(len) FROM runs)
"""

MOST_TOP3_APPEARANCES_SQL = """
WITH counts AS (
  SELECT book_sk, count(*) AS n FROM list_placements
  WHERE published_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND rank BETWEEN 1 AND 3
  GROUP BY book_sk)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13, CAST(n AS BIGINT) AS appeareances
FROM counts JOIN book_catalog c USING (book_sk)
WHERE n = (SELECT max(n) FROM counts)
"""

LEAST_DIVERSE_LISTS_SQL = """
WITH counts AS (
  SELECT list_id, count(DISTINCT book_sk) AS unique_books FROM list_placements GROUP BY list_id),
ranked AS (
  SELECT list_id, unique_books, dense_rank() OVER (ORDER BY unique_books) AS r FROM counts)
SELECT l.list_name, CAST(r.unique_books AS BIGINT) AS unique_books
FROM ranked r JOIN chart_lists l USING (list_id)
WHERE r.r <= 3
ORDER BY 2
"""

QUARTERLY_PUBLISHER_RANKING_SQL = """
WITH g AS (
  SELECT CAST(year(published_date) AS INTEGER) AS y, quarter(published_date) AS q, publisher,
         sum(CASE WHEN rank > 0 THEN 6 - rank ELSE 0 END) AS points
  FROM list_placements
  WHERE published_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, dense_rank() OVER (PARTITION BY y, q ORDER BY points DESC) AS ranking FROM g)
SELECT y AS published_year, 'Q' || q AS published_quarter, publisher,
       CAST(points AS BIGINT) AS points, CAST(ranking AS INTEGER) AS ranking
FROM r WHERE ranking <= 5
ORDER BY 1, 2, 5
"""

FIRST_TO_RANK_TEAM_SQL = r"""
WITH f AS (
  SELECT book_sk,
         min(CASE WHEN rank = 1 THEN published_date END) AS a,
         min(CASE WHEN rank = 3 THEN published_date END) AS b
  FROM list_placements
  WHERE published_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND rank IN (1, 3)
  GROUP BY book_sk)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13,
       CASE WHEN a IS NOT NULL AND (b IS NULL OR a < b) THEN 'Jakes_team' ELSE 'Petes_team' END
         AS bought_by
FROM f JOIN book_catalog c USING (book_sk)
ORDER BY regexp_replace(upper(c.title), '[^\p{L}\p{Nd}]', '', 'g'), c.title,
         c.primary_isbn10, c.primary_isbn13
"""
