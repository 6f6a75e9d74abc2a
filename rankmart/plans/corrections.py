"""Repairs of stored facts: book keys of an older loader, and rankings that were corrected later.

A load only appends facts.  Two kinds of fault therefore stay in the stored table until one of
these jobs mends it:

- *Old keys.*  An earlier loader gave books keys that do not follow from their ISBNs, so later
  loads would start a second history for the same book.  ``rekey`` moves facts and catalog rows
  to the keys that loads derive.
- *Corrected documents.*  A list may have been published again with other entries.
  ``fact_differences`` shows where stored rankings and fetched documents disagree, and
  ``correct_facts`` replaces those rankings whole.

Every job writes new tables, reads back what it wrote and changes nothing when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.keys import book_key, natural_key
from rankmart.operators.latest import first_by_order
from rankmart.operators.materialize import materialize
from rankmart.plans.documents import Documents, kept_facts, stored_facts_on_dates
from rankmart.schemas import BOOKS, BOOKS_SCHEMA, PLACEMENTS, PLACEMENTS_KEY, PLACEMENTS_SCHEMA
from rankmart.session import scratch_path
from rankmart.sources import tables
from rankmart.sources.tables import table_path

RANKING = ["list_id", "published_date"]
COMPARED = ["publisher", "rank", "rank_last_week", "weeks_on_list"]


def _others(schema, keys: list[str]) -> list[str]:
    return [name for name in schema.fieldNames() if name not in keys]


def one_per_key(placements: DataFrame) -> DataFrame:
    """The facts without their copies."""
    return first_by_order(placements, PLACEMENTS_KEY, [F.lit(0)], _others(PLACEMENTS_SCHEMA, PLACEMENTS_KEY)).select(
        *PLACEMENTS_SCHEMA.fieldNames())


# --- keys of an older loader -----------------------------------------------

def rekey(placements: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts and catalog under the keys that the books' ISBNs give.

    A book without a usable ISBN, and a fact without a catalog row, keep their keys.  Where facts
    then meet, the one that had the key before stays, else the one with the smallest former key;
    of catalog rows the one with the newest ``updated_date``.
    """
    right = F.coalesce(book_key(natural_key("primary_isbn13", "primary_isbn10")), F.col("book_sk"))
    keyed = books.withColumn("_former", F.col("book_sk")).withColumn("book_sk", right)
    newest = F.struct(F.col("updated_date").isNull().alias("missing"), (-F.unix_micros(F.col("updated_date").cast("timestamp"))).alias("age"))
    new_books = first_by_order(keyed, ["book_sk"], [newest, F.col("_former") != F.col("book_sk"), F.col("_former")],
                               _others(BOOKS_SCHEMA, ["book_sk"])).select(*BOOKS_SCHEMA.fieldNames())
    # Few books were keyed differently: only they are joined to the facts.
    moved = keyed.where("_former != book_sk").groupBy("_former").agg(F.min("book_sk").alias("_right"))
    facts = (placements.withColumn("_former", F.col("book_sk")).join(moved, "_former", "left")
             .withColumn("book_sk", F.coalesce("_right", "_former")))
    new_facts = first_by_order(facts, PLACEMENTS_KEY, [F.col("_right").isNotNull(), F.col("_former")],
                               _others(PLACEMENTS_SCHEMA, PLACEMENTS_KEY)).select(*PLACEMENTS_SCHEMA.fieldNames())
    return new_facts, new_books


def rekey_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the facts and the catalog of ``tables_dir`` under their right keys into ``out_dir``."""
    facts, books = rekey(tables.placements(spark, tables_dir), tables.catalog(spark, tables_dir))
    books.write.parquet(table_path(out_dir, BOOKS))
    facts.write.parquet(table_path(out_dir, PLACEMENTS))


def rekeyed_placements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move facts and catalog rows of an older loader to the keys that loads derive from ISBNs."""
    out_dir = out_dir or scratch_path(spark, "rekeyed")
    rekey_tables(spark, tables_dir, out_dir)
    return tables.placements(spark, out_dir)


# --- corrected documents ---------------------------------------------------

def fact_differences(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Facts that differ, on the rankings (list and date) that both sides have.

    Both sides meet in one grouping instead of a full outer join, so copies are combined inside
    the tasks and nulls in a key compare as equal.
    """
    stored = stored_facts_on_dates(stored, fetched)
    sides = {"stored": stored.join(fetched.select(*RANKING).distinct(), RANKING, "left_semi"),
             "fetched": fetched.join(stored.select(*RANKING).distinct(), RANKING, "left_semi")}
    key, values = ["published_date", "list_id", "book_sk"], F.struct(*COMPARED)
    none = F.lit(None).cast(stored.select(values.alias("v")).schema["v"].dataType)
    rows = [df.select(*key, *((values if side == name else none).alias(side) for side in sides)) for name, df in sides.items()]
    both = rows[0].unionByName(rows[1]).groupBy(*key).agg(*(F.min(side).alias(side) for side in sides))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fetched.{c}")), F.lit(c)) for c in COMPARED)))
    missing = F.when(F.col("fetched").isNull(), "only_stored").when(F.col("stored").isNull(), "only_fetched")
    return (both.select(*key, F.coalesce(missing, F.lit("changed")).alias("difference"),
                        F.when(missing.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                        F.col("stored.rank").alias("stored_rank"), F.col("fetched.rank").alias("fetched_rank"))
            .where((F.col("difference") != "changed") | (F.size("changed_columns") > 0)))


def correct_facts(stored: DataFrame, fetched: DataFrame, incomplete: DataFrame) -> DataFrame:
    """The stored facts with every ranking that ``fetched`` also has replaced whole.

    Rankings in ``incomplete`` (documents that lost an entry) stay as stored.
    """
    on_dates = stored_facts_on_dates(stored, fetched)
    replaced = materialize(on_dates.select(*RANKING).distinct().join(fetched.select(*RANKING).distinct(), RANKING, "left_semi")
                           .join(incomplete.select(*RANKING).distinct(), RANKING, "left_anti"), "replaced-rankings")
    return (one_per_key(stored.join(replaced, RANKING, "left_anti"))
            .unionByName(fetched.join(replaced, RANKING, "left_semi").select(*PLACEMENTS_SCHEMA.fieldNames())))


def stored_fact_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stored rankings and the fetched documents of the same lists and dates disagree."""
    fetched = materialize(kept_facts(Documents(tables.responses(spark, tables_dir)).entries()), "fetched-facts")
    return fact_differences(tables.placements(spark, tables_dir), fetched)


def corrected_stored_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace stored rankings by those of the fetched documents; writes and returns the whole fact table."""
    entries = materialize(Documents(tables.responses(spark, tables_dir)).entries().select(
        "edition", "list_position", "book_position", "natural_key", "published_date", "bestsellers_date",
        "published_date_description", "list_id", "book_sk", *COMPARED), "entries")
    corrected = correct_facts(tables.placements(spark, tables_dir), materialize(kept_facts(entries), "fetched-facts"),
                              entries.where("natural_key is null"))
    out_dir = out_dir or scratch_path(spark, "corrected")
    corrected.write.parquet(table_path(out_dir, PLACEMENTS))
    return tables.placements(spark, out_dir)
