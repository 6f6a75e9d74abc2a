"""Compare how the sources of each language use words.

Copied texts are common, so identical texts of a language are first collapsed into one that
knows how many copies every source holds.  Each distinct text is then split into terms once and
adds its counts, times its copies, to every source that holds it.

A language keeps the terms that stand in enough of its documents.  Every source gives each kept
term a smoothed share, in whole billionths, and two sources differ by the sum of the differences
of these shares.  Most sources lack most terms, and all terms that a source lacks have one share.
So only terms that both sources hold are compared one by one; the rest follows from each
source's own counts.

Null languages, sources and texts count as empty.  A source whose documents hold no term still
takes part.  Repeated ids and rows are documents of their own; other columns are ignored.  One
term's sources and one text must fit into a task's memory.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.operators.materialize import materialize

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"
PAIR_SCHEMA = "lang string, a int, b int, shared long"
# Counters are handed on at this many terms, pairs of sources at this many at once.
HELD_TERMS = 400_000
HELD_PAIRS = 1 << 20


@dataclass(frozen=True)
class AuditOptions:
    min_docs: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50


def collapse_copies(docs: DataFrame) -> DataFrame:
    """Distinct texts per language: lang, text and ``holders``, the copies in each source."""
    rows = docs.where("text != ''").withColumn("digest", F.sha2("text", 256))
    holders = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
               .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("holders")))
    return (rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
            .join(holders, ["lang", "digest"]).select("lang", "text", "holders"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per source, summed over many texts."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                 pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64()),
                 pa.array([docs[term] for term in n], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    waiting = 0
    for batch in batches:
        for lang, text, holders in zip(*(batch.column(c) for c in ("lang", "text", "holders")), strict=True):
            terms = TERM.findall(text.as_py().encode().lower().decode())  # bytes know only A-Z as capitals
            once = Counter(terms)
            for holder in holders.as_py():
                n, docs = counts[lang.as_py(), holder["source"]]
                if holder["copies"] == 1:
                    n.update(terms)
                    docs.update(once.keys())
                else:
                    for term, k in once.items():
                        n[term] += k * holder["copies"]
                        docs[term] += holder["copies"]
                waiting += len(once)
            if waiting > 8 * HELD_TERMS or waiting > HELD_TERMS and sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                yield from held()
                waiting = 0
    yield from held()


def _share(n: Column | str, total: str, terms: str, options: AuditOptions) -> Column:
    """1 + the term's smoothed share in units of 1 / scale, rounded down, in exact arithmetic."""
    above = (F.lit(options.scale).cast("decimal(12,0)") * (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)")
             + F.lit(options.scale * options.smoothing))
    below = F.col(total).cast("decimal(20,0)") + F.col(terms) * options.smoothing
    return F.call_function("div", above, below) + 1


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms held by both of two sources add to their difference, beyond what each would alone."""
    for batch in batches:
        sources = batch.column("sources")
        sizes = np.diff(sources.offsets.to_numpy())
        number, share, absent = (sources.flatten().field(k).to_numpy() for k in range(3))
        row = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.concatenate(([0], np.cumsum(sizes)))[row]
        partners = np.concatenate(([0], np.cumsum(sizes[row])))
        langs = batch.column("lang").dictionary_encode()
        lang_of = langs.indices.to_numpy()[row]
        at = 0
        while at < len(row):
            end = max(at + 1, int(np.searchsorted(partners, partners[at] + HELD_PAIRS, "right")) - 1)
            k = sizes[row[at:end]]
            a = np.repeat(np.arange(at, end), k)
            b = np.arange(len(a)) - np.repeat(partners[at:end] - partners[at], k) + np.repeat(starts[at:end], k)
            a, b = a[number[a] < number[b]], b[number[a] < number[b]]
            more = (np.abs(share[a] - share[b]) - np.abs(share[a] - absent[b])
                    - np.abs(absent[a] - share[b]) + np.abs(absent[a] - absent[b]))
            order = np.lexsort((number[b], number[a], lang_of[a]))
            keys = np.stack((lang_of[a], number[a], number[b]))[:, order]
            first = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))[:len(order)])
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys[0, first])), pa.array(keys[1, first], pa.int32()),
                     pa.array(keys[2, first], pa.int32()), pa.array(np.add.reduceat(more[order], first), pa.int64())],
                    names=["lang", "a", "b", "shared"])
            at = end


def audit_sources(docs: DataFrame, options: AuditOptions = AuditOptions()) -> tuple[DataFrame, DataFrame]:
    """(pairs, terms): lang, source, item, value of source pairs and of each source's own terms.

    ``pairs`` holds both directions; ``terms`` those used more than in the whole language.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by term once: counts per source, and then the term's sources, need no further exchange.
    counted = (collapse_copies(docs).mapInArrow(_count_terms, COUNT_SCHEMA).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = materialize(
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= options.min_docs), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    cells = kept.select("lang", "term", "lang_n", F.inline("held"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "own_terms", "terms", "lang_total"])
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
              .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms", options)).otherwise(0)))
    groups = materialize(groups, "sources")
    shares = materialize(
        cells.join(groups, ["lang", "source"])
        .select("lang", "term", "source", "number", "n", "absent", _share("n", "total", "terms", options).alias("share"),
                _share("lang_n", "lang_total", "terms", options).alias("lang_share")), "term-shares")

    shared = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share", "absent")).alias("sources"))
              .mapInArrow(_shared_terms, PAIR_SCHEMA).groupBy("lang", "a", "b").agg(F.sum("shared").alias("shared")))
    a = groups.select("lang", F.col("source"), F.col("number").alias("a"), F.col("absent").alias("absent_a"),
                      F.col("own_terms").alias("terms_a"), "terms")
    b = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("absent").alias("absent_b"),
                      F.col("own_terms").alias("terms_b"))
    # How far a source's own terms lie from another's share of absent terms; equal shares are counted, not listed.
    spread = shares.groupBy("lang", F.col("number").alias("a"), "share").agg(F.count("*").alias("times"))
    alone = (spread.join(b.select("lang", "b", "absent_b"), "lang").groupBy("lang", "a", "b")
             .agg(F.sum(F.abs(F.col("share") - F.col("absent_b")) * F.col("times")).alias("alone")))
    both = a.join(b, "lang").where("a != b").withColumn("low", F.least("a", "b")).withColumn("high", F.greatest("a", "b"))
    pairs = (both.join(alone, ["lang", "a", "b"], "left")
             .join(alone.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), F.col("alone").alias("alone_b")),
                   ["lang", "a", "b"], "left")
             .join(shared.select("lang", F.col("a").alias("low"), F.col("b").alias("high"), "shared"),
                   ["lang", "low", "high"], "left")
             .na.fill(0, ["alone", "alone_b", "shared"])
             .select("lang", "source", "item", (
                 F.col("shared") + F.col("alone") + F.col("alone_b")
                 + (F.col("terms") - F.col("terms_a") - F.col("terms_b")) * F.abs(F.col("absent_a") - F.col("absent_b"))
             ).alias("value")))
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return pairs, terms


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words lie from each other source of its language, and its most typical terms."""
    options = AuditOptions()
    pairs, terms = audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), options)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= options.top_terms)
                         .withColumn("part", F.lit("term")).select(columns)))
