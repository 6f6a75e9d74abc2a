"""Find exact copies of texts with a stream whose keyed state never expires.

``follow_copies`` reads document files as a stream.  For every text digest its state, on disk
in RocksDB and saved with the stream's progress, retains the document that stays (its id), the
place of that document's text (file and row), and the number of copies.  Files that arrive
later, or a restart, continue from there: no earlier text is read again.

``copy_index`` reads that state as a table and ``mark_copies`` tells every document which one
stays.  Equal digests alone prove nothing, so the whole texts behind every digest met more than
once are compared first; texts that only share a digest are told apart.

Texts are equal when they are once white space is removed.  The longest original stays, then
the smallest id.  A null text counts as empty, and empty texts are copies of each other.  A null
id comes last.  Rows with a repeated id are rows of their own, of which one stays.  Other columns
are ignored.  A text must fit into a task's memory, nothing else has to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rankmart.operators.materialize import materialize
from rankmart.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A digest with more than one row in HOT_SHARE is sent to every task, so at most HOT_SHARE are.
HOT_SHARE = 1000
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every partition has a store of its own; reserving space ahead in each takes far more disk than the state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
Digest = Callable[[Column], Column]


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _session_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def document_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``path``, a folder or one file, as a stream."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, since a stream takes a plain path for a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _digests(docs: DataFrame, digest: Digest) -> DataFrame:
    """Every row's digest, normalised text, and rank and place as a copy: the least one stays."""
    text = F.coalesce("text", F.lit(""))
    place = docs.metadataColumn("_metadata")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.regexp_replace(text, WHITE_SPACE, "").alias("plain"),
        F.struct((-F.length(text)).alias("minus_length"), F.col("doc_id").isNull().alias("no_id"),
                 F.col("doc_id").cast("long").alias("doc_id"), place["file_path"].alias("file"),
                 place["row_index"].alias("row")).alias("copy")).withColumn("digest", digest(F.col("plain")))


def follow_copies(docs: DataFrame, folder: str, digest: Digest = text_digest) -> StreamingQuery:
    """Take all files that a stream of (doc_id, text) has now into the state kept in ``folder``."""
    seen = (_digests(docs, digest).groupBy("digest")
            .agg(F.count("*").alias("copies"), F.min("copy").alias("stays")))
    with _session_conf(docs.sparkSession, STATE_CONF):
        return (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", folder)
                .trigger(availableNow=True).start())


def copy_index(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, copies, stays) of every digest met so far, read from the stream's state."""
    state = spark.read.format("statestore").load(folder)
    copies, stays = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key")["digest"].alias("digest"), copies.alias("copies"), stays.alias("stays"))


def _look_up(rows: DataFrame, repeated: DataFrame, total: int) -> DataFrame:
    """Add ``copies`` and ``stays`` to the rows whose digest is repeated; null for all others."""
    found = F.struct("copies", "stays").alias("found")
    often = F.col("copies") * HOT_SHARE > total
    hot = repeated.where(often).select(F.col("digest").alias("hot_digest"), found)
    rest = repeated.where(~often).select(F.hex("digest").alias("key"), found.alias("found_rest"))
    # Rows found already get keys of their own: they match nothing and spread evenly.
    key = F.when(F.col("found").isNull(), F.hex("digest")).otherwise(F.concat(F.lit("row "), F.col("copy.row")))
    return (rows.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left")
            .withColumn("key", key).join(rest, "key", "left")
            .withColumn("found", F.coalesce("found", "found_rest"))
            .select(*rows.columns, "found.copies", "found.stays"))


def mark_copies(docs: DataFrame, index: DataFrame, digest: Digest = text_digest) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the normalised text's digest.

    ``docs`` are the files that the stream has read.
    """
    total = index.agg(F.sum("copies")).first()[0] or 0
    repeated = materialize(index.where("copies > 1"), "repeated-digests")
    rows = _digests(docs, digest)
    # Whole texts are compared within each task first, so a text copied a million times moves once per task.
    differing = materialize(
        rows.groupBy("digest").agg(F.min("plain").alias("least"), F.max("plain").alias("greatest"))
        .where("least != greatest").select("digest"), "shared-digests")
    if differing.isEmpty():
        marked = _look_up(rows.drop("plain"), repeated, total)
    else:
        apart = rows.join(differing, "digest").groupBy("digest", "plain").agg(
            F.count("*").alias("copies"), F.min("copy").alias("stays"))
        equal = _look_up(rows.join(differing, "digest", "left_anti").drop("plain"), repeated, total)
        marked = equal.unionByName(rows.join(apart, ["digest", "plain"]).drop("plain"))
    stays = F.coalesce("stays", "copy")
    return marked.select("doc_id", stays["doc_id"].alias("keep_id"),
                         F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                         (stays == F.col("copy")).alias("kept"), F.lower(F.hex("digest")).alias("digest"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all its exact copies."""
    path, folder = f"{tables_dir}/documents.parquet", scratch_path(spark, "copy-state")
    follow_copies(document_stream(spark, path), folder).awaitTermination()
    return mark_copies(spark.read.parquet(path), copy_index(spark, folder)).withColumnRenamed("digest", "text_sha256")
