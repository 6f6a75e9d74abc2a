"""Publisher standings, shares and spelling variants.

Publisher text is compared exactly (case and spacing matter) except in
``publisher_name_variants``, which groups spellings for review.  Rank points
are ``6 - rank`` for a positive rank, not clamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.functions.scoring import DEFAULT_POINTS_BASE
from rankmart.functions.text import normalized_publisher
from rankmart.operators.joins import broadcast_bounded
from rankmart.operators.ranking import dense_rank_values
from rankmart.plans.reports import POINTS_END, POINTS_START, in_range, publisher_points
from rankmart.sources import tables

QUARTER = ["published_year", "published_quarter"]


def quarters_between(start: str, end: str) -> int:
    """Calendar quarters touched by an inclusive range: a bound on quarter rows."""
    sy, sm = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    return (ey - sy) * 4 + (em - 1) // 3 - (sm - 1) // 3 + 1


def quarter_points(placements: DataFrame, start: str | None = POINTS_START,
                   end: str | None = POINTS_END, base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    points = publisher_points(placements, start, end, base)
    return (dense_rank_values(points, "points", QUARTER, descending=True)
            .select(*QUARTER, "publisher", "points", "entries", "ranking"))


def yearly_ranking(placements: DataFrame, start: str = POINTS_START, end: str = POINTS_END,
                   k: int = 5, base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    points = publisher_points(placements, start, end, base, by_quarter=False)
    return (dense_rank_values(points, "points", ["published_year"], descending=True, max_rank=k)
            .orderBy("published_year", "ranking")
            .select("published_year", "publisher", "points", "ranking"))


def quarter_share(placements: DataFrame, start: str = POINTS_START,
                  end: str = POINTS_END) -> DataFrame:
    counts = publisher_points(placements, start, end)
    totals = counts.groupBy(*QUARTER).agg(F.sum("entries").alias("_total"))
    return (counts.join(broadcast_bounded(totals, quarters_between(start, end)), QUARTER)
            .select(*QUARTER, "publisher", "entries",
                    (F.col("entries") / F.col("_total")).alias("share")))


def yearly_books(placements: DataFrame, start: str = POINTS_START,
                 end: str = POINTS_END) -> DataFrame:
    rows = placements.where(in_range(start, end))
    return (rows.groupBy(F.year("published_date").cast("int").alias("published_year"),
                         "publisher")
            .agg(F.countDistinct("book_sk").alias("books"),
                 F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("list_id").alias("lists")))


def name_variants(placements: DataFrame) -> DataFrame:
    """Distinct publisher texts whose normalised form is shared with another text.

    Rows are counted per exact text first, so only one row per spelling is
    normalised and regrouped.
    """
    counts = (placements.groupBy("publisher").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("normalized", normalized_publisher("publisher")))
    shared = (counts.groupBy("normalized").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") >= 2))
    return counts.join(shared, "normalized").select("normalized", "publisher", "rows")


# Entry points.

def publisher_quarter_points(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                             end: str = POINTS_END,
                             base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    """Rank points of every publisher per quarter with its dense rank, uncut."""
    return quarter_points(tables.placements(spark, tables_dir), start, end, base)


def publisher_yearly_ranking(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                             end: str = POINTS_END, k: int = 5,
                             base: int = DEFAULT_POINTS_BASE) -> DataFrame:
    """Top k publishers per calendar year by rank points, dense ranking with ties."""
    return yearly_ranking(tables.placements(spark, tables_dir), start, end, k, base)


def publisher_quarter_share(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                            end: str = POINTS_END) -> DataFrame:
    """Each publisher's share of all list entries per calendar quarter."""
    return quarter_share(tables.placements(spark, tables_dir), start, end)


def publisher_yearly_books(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                           end: str = POINTS_END) -> DataFrame:
    """Per year and publisher: distinct books, entries and lists."""
    return yearly_books(tables.placements(spark, tables_dir), start, end)


def publisher_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher spellings that differ only in case or spacing, grouped for review."""
    return name_variants(tables.placements(spark, tables_dir))


_RANGE = "published_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"

PUBLISHER_QUARTER_POINTS_SQL = f"""
WITH g AS (
  SELECT CAST(year(published_date) AS INTEGER) AS published_year,
         'Q' || quarter(published_date) AS published_quarter, publisher,
         CAST(sum(CASE WHEN rank > 0 THEN 6 - rank ELSE 0 END) AS BIGINT) AS points,
         count(*) AS entries
  FROM list_placements WHERE {_RANGE} GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY published_year, published_quarter
                                  ORDER BY points DESC) AS INTEGER) AS ranking
FROM g
"""

PUBLISHER_YEARLY_RANKING_SQL = f"""
WITH g AS (
  SELECT CAST(year(published_date) AS INTEGER) AS published_year, publisher,
         CAST(sum(CASE WHEN rank > 0 THEN 6 - rank ELSE 0 END) AS BIGINT) AS points
  FROM list_placements WHERE {_RANGE} GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY published_year ORDER BY points DESC)
                     AS INTEGER) AS ranking FROM g)
SELECT * FROM r WHERE ranking <= 5 ORDER BY published_year, ranking
"""

PUBLISHER_QUARTER_SHARE_SQL = f"""
WITH g AS (
  SELECT CAST(year(published_date) AS INTEGER) AS published_year,
         'Q' || quarter(published_date) AS published_quarter, publisher, count(*) AS entries
  FROM list_placements WHERE {_RANGE} GROUP BY 1, 2, 3)
SELECT *, CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY published_year,
                                                       published_quarter) AS share
FROM g
"""

PUBLISHER_YEARLY_BOOKS_SQL = f"""
SELECT CAST(year(published_date) AS INTEGER) AS published_year, publisher,
       count(DISTINCT book_sk) AS books, count(*) AS entries, count(DISTINCT list_id) AS lists
FROM list_placements WHERE {_RANGE} GROUP BY 1, 2
"""

PUBLISHER_NAME_VARIANTS_SQL = r"""
WITH c AS (
  SELECT publisher, count(*) AS rows,
         lower(regexp_replace(regexp_replace(publisher, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
           AS normalized
  FROM list_placements GROUP BY publisher)
SELECT normalized, publisher, rows FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) >= 2)
"""


def publisher_list_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and publisher, every list its books charted on with the best rank there,
    and how many lists that makes."""
    best = (tables.placements(spark, tables_dir)
            .groupBy(F.year("published_date").alias("published_year"), "publisher", "list_id")
            .agg(F.min("rank").alias("best_rank")))
    lists = F.count("*").over(Window.partitionBy("published_year", "publisher"))
    return best.withColumn("lists", lists)
