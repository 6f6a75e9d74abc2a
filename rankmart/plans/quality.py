"""Data-quality audits of the stored tables: orphans, replayed copies and catalog text.

These show what the reports silently rely on: facts whose book or list has
no dimension row drop out of inner joins, replayed appends double counts
that count every row, and placeholder ISBNs or stray spaces change keys and
sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.keys import PLACEHOLDER_ISBNS, book_key, natural_key
from rankmart.functions.text import title_sort_key
from rankmart.schemas import PLACEMENTS_KEY
from rankmart.sources import tables


def orphans(placements: DataFrame, catalog: DataFrame, lists: DataFrame) -> DataFrame:
    """Fact keys with no dimension row, aggregated before the anti-join so only
    one row per key meets the dimension."""
    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = placements.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("published_date").alias("first_date"),
            F.max("published_date").alias("last_date"))
        return (per_key.join(dim.select(key), key, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(key).alias("id"),
                        "rows", "first_date", "last_date"))
    return missing("book", "book_sk", catalog).unionByName(missing("list", "list_id", lists))


def duplicate_keys(placements: DataFrame) -> DataFrame:
    """Fact keys stored more than once, and whether all their copies agree.

    Keys are counted first (a partial count per task, shuffling only keys);
    only rows of repeated keys are then compared column by column.
    """
    repeated = (placements.groupBy(*PLACEMENTS_KEY).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = placements.join(repeated.select(*PLACEMENTS_KEY), PLACEMENTS_KEY, "left_semi")
    variants = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy(*PLACEMENTS_KEY).agg(F.count(F.lit(1)).alias("_variants")))
    return (repeated.join(variants, PLACEMENTS_KEY)
            .select(*PLACEMENTS_KEY, "copies", (F.col("_variants") == 1).alias("identical")))


def deduplicate(placements: DataFrame) -> DataFrame:
    """One row per fact key; copies are identical, so any of them is kept."""
    return placements.dropDuplicates(PLACEMENTS_KEY)


def text_profile(catalog: DataFrame) -> DataFrame:
    title = F.col("title")
    placeholder = (F.col("primary_isbn10").isin(*PLACEHOLDER_ISBNS)
                   | F.col("primary_isbn13").isin(*PLACEHOLDER_ISBNS))
    return catalog.select(
        "book_sk",
        title.rlike(r"^\s|\s$").alias("title_padded"),
        title.rlike(r"[^\x00-\x7F]").alias("title_non_ascii"),
        F.coalesce(placeholder, F.lit(False)).alias("isbn_placeholder"),
        F.char_length("description").cast("int").alias("description_chars"),
        title_sort_key(title).alias("sort_key"),
    )


def key_audit(catalog: DataFrame) -> DataFrame:
    keyed = catalog.select("book_sk", natural_key("primary_isbn13", "primary_isbn10")
                           .alias("natural_key"))
    keyed = keyed.withColumn("expected_sk", book_key("natural_key"))
    no_isbn = keyed.where(F.col("natural_key").isNull()).withColumn("problem", F.lit("no_isbn"))
    mismatch = (keyed.where(F.col("natural_key").isNotNull()
                            & (F.col("expected_sk") != F.col("book_sk")))
                .withColumn("problem", F.lit("key_mismatch")))
    shared_keys = (keyed.where(F.col("natural_key").isNotNull()).groupBy("natural_key")
                   .agg(F.countDistinct("book_sk").alias("_n")).where(F.col("_n") > 1))
    shared = (keyed.join(shared_keys.select("natural_key"), "natural_key")
              .withColumn("problem", F.lit("shared_isbn")))
    cols = ["book_sk", "natural_key", "expected_sk", "problem"]
    return (no_isbn.select(*cols).unionByName(mismatch.select(*cols))
            .unionByName(shared.select(*cols)))


def editions(catalog: DataFrame) -> DataFrame:
    """Title and author pairs stored under several book keys, with their sorted ISBN keys."""
    keyed = catalog.select("title", "author", "book_sk",
                           natural_key("primary_isbn13", "primary_isbn10").alias("_nk"))
    return (keyed.groupBy("title", "author")
            .agg(F.countDistinct("book_sk").alias("editions"),
                 F.sort_array(F.collect_list("_nk")).alias("isbns"))
            .where(F.col("editions") >= 2))


# Entry points.

def orphan_placement_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys pointing at a book or list the dimensions lack, with affected rows."""
    return orphans(tables.placements(spark, tables_dir), tables.catalog(spark, tables_dir),
                   tables.chart_lists(spark, tables_dir))


def duplicate_placement_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys stored more than once, with copy counts."""
    return duplicate_keys(tables.placements(spark, tables_dir))


def deduplicated_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table with replayed copies removed."""
    return deduplicate(tables.placements(spark, tables_dir))


def catalog_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, text-quality flags that affect matching and sorting."""
    return text_profile(tables.catalog(spark, tables_dir))


def catalog_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose key does not follow from their ISBNs, lack one, or share one."""
    return key_audit(tables.catalog(spark, tables_dir))


def same_title_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles by one author stored under more than one book key."""
    return editions(tables.catalog(spark, tables_dir))


ORPHAN_PLACEMENT_KEYS_SQL = """
SELECT 'book' AS kind, book_sk AS id, count(*) AS rows, min(published_date) AS first_date,
       max(published_date) AS last_date
FROM list_placements WHERE book_sk NOT IN (SELECT book_sk FROM book_catalog) GROUP BY book_sk
UNION ALL
SELECT 'list', list_id, count(*), min(published_date), max(published_date)
FROM list_placements WHERE list_id NOT IN (SELECT list_id FROM chart_lists) GROUP BY list_id
"""

DUPLICATE_PLACEMENT_KEYS_SQL = """
SELECT published_date_id, list_id, book_sk, count(*) AS copies,
       count(DISTINCT (published_date, bestsellers_date_id, bestsellers_date,
                       published_date_description, publisher, rank, rank_last_week,
                       weeks_on_list)) = 1 AS identical
FROM list_placements GROUP BY published_date_id, list_id, book_sk HAVING count(*) > 1
"""

DEDUPLICATED_PLACEMENTS_SQL = """
SELECT DISTINCT * FROM list_placements
"""

_NK = ("coalesce(CASE WHEN primary_isbn13 NOT IN ('', 'None') THEN primary_isbn13 END, "
       "CASE WHEN primary_isbn10 NOT IN ('', 'None') THEN primary_isbn10 END)")

CATALOG_TEXT_PROFILE_SQL = r"""
SELECT book_sk,
       regexp_matches(title, '^\s|\s$') AS title_padded,
       regexp_matches(title, '[^\x00-\x7F]') AS title_non_ascii,
       coalesce(primary_isbn10 IN ('', 'None') OR primary_isbn13 IN ('', 'None'), false)
         AS isbn_placeholder,
       CAST(length(description) AS INTEGER) AS description_chars,
       regexp_replace(upper(title), '[^\p{L}\p{Nd}]', '', 'g') AS sort_key
FROM book_catalog
"""

CATALOG_KEY_AUDIT_SQL = f"""
WITH k AS (SELECT book_sk, {_NK} AS natural_key FROM book_catalog),
e AS (SELECT *, ('0x' || substr(md5(natural_key), 1, 15))::BIGINT AS expected_sk FROM k)
SELECT book_sk, natural_key, expected_sk, 'no_isbn' AS problem FROM e WHERE natural_key IS NULL
UNION ALL
SELECT book_sk, natural_key, expected_sk, 'key_mismatch' FROM e
WHERE natural_key IS NOT NULL AND expected_sk <> book_sk
UNION ALL
SELECT book_sk, natural_key, expected_sk, 'shared_isbn' FROM e
WHERE natural_key IN (SELECT natural_key FROM e WHERE natural_key IS NOT NULL
                      GROUP BY natural_key HAVING count(DISTINCT book_sk) > 1)
"""

SAME_TITLE_EDITIONS_SQL = f"""
SELECT title, author, count(DISTINCT book_sk) AS editions,
       list_sort(list({_NK}) FILTER (WHERE {_NK} IS NOT NULL)) AS isbns
FROM book_catalog GROUP BY title, author HAVING count(DISTINCT book_sk) >= 2
"""
