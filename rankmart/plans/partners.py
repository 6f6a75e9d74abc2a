"""Loading overview documents of a partner whose feed holds faulty values.

The partner's documents have the form of the overview documents, but numbers may come as text,
and values may be missing, of another kind or impossible.  Every value that the warehouse needs is
therefore read as text and checked first:

- a document with any faulty value is set aside whole, and each fault is recorded with its fetch,
  list and entry, so that the partner can mend it;
- all others are loaded like own documents, with text numbers made numbers.

Checks depend on one fetch alone, and the load keeps the newest faultless fetch per document, so
bulk loads and streams end alike whatever the order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.functions.keys import parse_timestamp
from rankmart.operators.materialize import materialize
from rankmart.plans.warehouse import LoadResult, Warehouse, apply_documents
from rankmart.schemas import DOCUMENT_SCHEMA, PARTNER_RESPONSES
from rankmart.session import scratch_path
from rankmart.sources import storage
from rankmart.sources.overview import JSON_OPTIONS, fetch_status
from rankmart.sources.tables import read_table

# Positions count from 1; ``book_position`` is null for a fault of the list itself.
FAULTS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("list_position", T.IntegerType()),
    T.StructField("book_position", T.IntegerType()), T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("part", T.StringType())])
FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("faults", T.LongType()), T.StructField("part", T.StringType())])


def _as_text(kind: T.DataType) -> T.DataType:
    """The same nested type with every number as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


TEXT_DOCUMENT = _as_text(DOCUMENT_SCHEMA)


def _whole(value: Column) -> Column:
    return value.rlike(r"\A[0-9]+\z")


# Entry field -> whether its text is right; null counts as wrong.
ENTRY_CHECKS = {
    "title": Column.isNotNull, "author": Column.isNotNull, "publisher": Column.isNotNull, "rank": _whole,
    "rank_last_week": lambda v: v.isNull() | _whole(v), "weeks_on_list": lambda v: v.isNull() | _whole(v),
    "price": lambda v: v.rlike(r"\A[0-9]+(\.[0-9]+)?\z"),
    "created_date": lambda v: parse_timestamp(v).isNotNull(), "updated_date": lambda v: parse_timestamp(v).isNotNull()}


def document_faults(documents: DataFrame) -> DataFrame:
    """One row per faulty value of (fetch_id, results), documents read as text."""
    lists = documents.select("fetch_id", F.posexplode("results.lists").alias("list", "chart"))
    wrong = lists.where(~F.coalesce(_whole(F.col("chart.list_id")), F.lit(False))).select(
        "fetch_id", (F.col("list") + 1).alias("list_position"), F.lit(None).cast("int").alias("book_position"),
        F.lit("list_id").alias("field"), F.col("chart.list_id").alias("value"))
    entries = lists.select("fetch_id", "list", F.posexplode("chart.books").alias("book", "entry"))
    checked = F.array(*(F.when(~F.coalesce(right(F.col("entry")[name]), F.lit(False)),
                               F.struct(F.lit(name).alias("field"), F.col("entry")[name].alias("value")))
                        for name, right in ENTRY_CHECKS.items()))
    return wrong.unionByName(entries.select(
        "fetch_id", (F.col("list") + 1).alias("list_position"), (F.col("book") + 1).alias("book_position"),
        F.inline(F.array_compact(checked))))


def load_partner_documents(wh: Warehouse, responses: DataFrame, load_id: str | None = None) -> LoadResult:
    """Check one batch of fetches, record what is faulty, and load all faultless documents."""
    load_id = load_id or f"partner-{uuid.uuid4().hex}"
    status = materialize(fetch_status(responses).select("fetch_id", "reason"), "fetch-status")
    counting = status.where("reason is null").select("fetch_id")
    results = F.from_json("body", TEXT_DOCUMENT, JSON_OPTIONS)["results"]
    documents = materialize(responses.join(counting, "fetch_id", "left_semi")
                            .select(*(c for c in responses.columns if c != "body"), results.alias("results")), "partner-documents")
    faults = materialize(document_faults(documents), "faults")
    counts = faults.groupBy("fetch_id").agg(F.count("*").alias("faults"))
    storage.write_part(faults, wh.path("loads", "faults"), load_id)
    storage.write_part(status.join(counts, "fetch_id", "left").na.fill(0, ["faults"]), wh.path("loads", "fetches"), load_id)

    # Joins move fetch ids only: sizes are estimated from files, where documents take little room.
    typed = F.col("results").try_cast(DOCUMENT_SCHEMA["results"].dataType)
    clean = (documents.join(counts, "fetch_id", "left_anti")
             .withColumn("body", F.to_json(F.struct(typed.alias("results")))).select(*responses.columns))
    batch = responses.join(counting, "fetch_id", "left_anti").unionByName(clean)
    return apply_documents(wh, materialize(batch, "partner-batch"), load_id)


def recorded_faults(wh: Warehouse) -> DataFrame:
    """Every faulty value met so far, once."""
    stored = storage.read_parts(wh.spark, wh.path("loads", "faults"), FAULTS_SCHEMA)
    return (stored if stored is not None else wh.spark.createDataFrame([], FAULTS_SCHEMA)).drop("part").distinct()


def import_report(wh: Warehouse) -> DataFrame:
    """What became of every fetch: unreadable, set_aside, loaded or superseded, with its faults and facts."""
    stored = storage.read_parts(wh.spark, wh.path("loads", "fetches"), FETCHES_SCHEMA)
    fetches = (stored if stored is not None else wh.spark.createDataFrame([], FETCHES_SCHEMA)).drop("part").distinct()
    facts = (wh.used_entries().where("book_sk is not null").groupBy("fetch_id")
             .agg(F.countDistinct("list_id", "book_sk").alias("facts")))
    loaded = wh.registry().select("fetch_id", F.lit(True).alias("loaded"))
    outcome = (F.when(F.col("reason").isNotNull(), "unreadable").when(F.col("faults") > 0, "set_aside")
               .when(F.col("loaded"), "loaded").otherwise("superseded"))
    return (fetches.join(loaded, "fetch_id", "left").join(facts, "fetch_id", "left")
            .select("fetch_id", outcome.alias("outcome"), "faults", F.coalesce("facts", F.lit(0)).cast("long").alias("facts")))


def partner_feed_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a partner's documents into a new warehouse; returns what became of every fetch."""
    wh = Warehouse(spark, scratch_path(spark, "partner-warehouse"))
    load_partner_documents(wh, read_table(spark, tables_dir, PARTNER_RESPONSES))
    return import_report(wh)
