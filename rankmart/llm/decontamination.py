"""Find benchmark passages in a training corpus with a positional inverted index.

``build_index`` stores, for segments of a megabyte of documents, where each term
occurs (its postings).  ``search`` then looks for every run of ``window`` consecutive
words of a benchmark item:

- *exact phrases*: start from the postings of the run's rarest term, shifted by its
  place in the run, and intersect them with those of the next rarest terms until
  nothing is left or all terms agree;
- *proximity*: an item's rarest terms all stand within ``near_span`` words of each
  other, a hint at a reworded passage; reported, but not counted as contamination.

A segment holds whole documents, so lists are intersected where they are stored and no
postings are shuffled.  The benchmark goes to every task; one above ``item_bytes`` is
searched in several parts of that size over the same index.

Items shorter than a window are one run of their own; items and documents without
words match nothing.  Repeated or null ids of documents need no care, as every
document keeps its own row.  An item without an id marks words but is not listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm.blocks import NOT_ALNUM, TextBlock, text_blocks
from rankmart.operators.materialize import materialize

INDEX_SCHEMA = ("segment string, doc_ids array<long>, bounds array<int>, terms array<long>, "
                "counts array<int>, places array<int>")
MATCH_SCHEMA = ("segment string, place int, doc_id long, n_words long, "
                "spans array<struct<first:int,last:int>>, items array<string>, near_items array<string>")


@dataclass(frozen=True)
class SearchOptions:
    window: int = 13
    near_terms: int = 5
    near_span: int = 40
    item_bytes: int = 16 << 20
    segment_bytes: int = 1 << 20


class Items:
    """Benchmark items as term numbers; ``terms`` are the hashes of all their words."""

    def __init__(self, rows: list[tuple[str | None, str | None]], options: SearchOptions):
        block = TextBlock.of([text for _, text in rows])
        words = block.words(NOT_ALNUM)
        self.terms, numbers = np.unique(block.hashes(words.starts, words.ends).view(np.int64), return_inverse=True)
        runs: dict[tuple[int, ...], set[int]] = {}
        self.ids = [item for item, _ in rows]
        self.words = [numbers[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        for i, own in enumerate(self.words):
            for k in range(max(1, len(own) - options.window + 1) if len(own) else 0):
                runs.setdefault(tuple(own[k:k + options.window].tolist()), set()).add(i)
        self.runs = list(runs.items())


def build_index(docs: DataFrame, terms: np.ndarray | None, options: SearchOptions) -> DataFrame:
    """Postings of the given terms (all terms if None), one row per segment, stored on shared disk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=options.segment_bytes):
            words = block.words(NOT_ALNUM)
            hashes = block.hashes(words.starts, words.ends).view(np.int64)
            places = np.arange(len(hashes), dtype=np.int32)
            if terms is not None:
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                places = places[terms[at] == hashes] if len(terms) else places[:0]
            places = places[np.argsort(hashes[places], kind="stable")]
            found, counts = np.unique(hashes[places], return_counts=True)
            row = [[uuid.uuid4().hex], [block.rows.column("doc_id").cast(pa.int64()).to_pylist()],
                   [words.bounds], [found], [counts], [places]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                                                      pa.list_(pa.int64()), pa.list_(pa.int32()),
                                                      pa.list_(pa.int32())), strict=True)],
                names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    return materialize(docs.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA), "postings")


def _intersect(run: tuple[int, ...], rank: np.ndarray, postings: dict[int, np.ndarray]) -> np.ndarray:
    """Where the run's terms stand side by side, from the rarest list on."""
    starts = None
    for k in sorted(range(len(run)), key=lambda k: rank[run[k]]):
        places = postings[run[k]]
        if starts is None:
            starts = places - k
        else:
            at = np.minimum(np.searchsorted(places, starts + k), len(places) - 1)
            starts = starts[places[at] == starts + k]
        if not len(starts):
            break
    return starts


def _near(terms: list[int], span: int, postings: dict[int, np.ndarray]) -> np.ndarray:
    """Places of the first term that have all others within ``span`` words."""
    here = postings[terms[0]]
    for term in terms[1:]:
        places = postings[term]
        at = np.searchsorted(places, here - span)
        here = here[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= here + span)]
    return here


def search(index: DataFrame, items: Items, frequency: np.ndarray, options: SearchOptions) -> DataFrame:
    """One row per document with the word spans that benchmark runs cover, and the items found."""
    rarest = [sorted(set(own.tolist()), key=lambda t: frequency[t])[:options.near_terms] for own in items.words]
    width = options.window
    grid = np.array([run + (run[0],) * (width - len(run)) for run, _ in items.runs], np.int64).reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield one(*(batch.column(c)[k] for c in range(batch.num_columns)))

    def one(segment, doc_ids, bounds, terms, counts, places) -> pa.RecordBatch:
        n = len(doc_ids)
        bounds, places = bounds.values.to_numpy(), places.values.to_numpy()
        terms, counts = terms.values.to_numpy(), counts.values.to_numpy()
        limits = np.concatenate(([0], np.cumsum(counts)))
        own = np.searchsorted(items.terms, terms) if len(items.terms) else np.empty(0, int)
        known = [(int(t), k) for k, t in enumerate(own) if t < len(items.terms) and items.terms[t] == terms[k]]
        postings = {t: places[limits[k]:limits[k + 1]] for t, k in known}
        present = np.zeros(len(items.terms), bool)
        present[list(postings)] = True
        spans: list[set[tuple[int, int]]] = [set() for _ in range(n)]
        found: list[set[int]] = [set() for _ in range(n)]
        near: list[set[int]] = [set() for _ in range(n)]
        for r in np.flatnonzero(present[grid].all(axis=1)) if len(grid) else ():
            words, sources = items.runs[r]
            starts = _intersect(words, frequency, postings)
            docs = np.searchsorted(bounds, starts, "right") - 1
            whole = (starts >= 0) & (starts + len(words) <= bounds[np.minimum(docs + 1, n)])
            for start, doc in zip(starts[whole].tolist(), docs[whole].tolist(), strict=True):
                first = start - int(bounds[doc])
                spans[doc].add((first, first + len(words)))
                found[doc] |= sources
        for i, own_terms in enumerate(rarest):
            if len(own_terms) == options.near_terms and present[own_terms].all():
                for place in _near(own_terms, options.near_span, postings).tolist():
                    near[int(np.searchsorted(bounds, place, "right")) - 1].add(i)

        def names(sets: list[set[int]]) -> list[list[str]]:
            return [sorted({items.ids[i] for i in s if items.ids[i] is not None}) for s in sets]

        return pa.RecordBatch.from_arrays(
            [pa.array([segment.as_py()] * n, pa.string()), pa.array(np.arange(n, dtype=np.int32)),
             doc_ids.values, pa.array(np.diff(bounds).astype(np.int64)),
             pa.array([[{"first": a, "last": b} for a, b in sorted(s)] for s in spans],
                      pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
             pa.array(names(found), pa.list_(pa.string())),
             pa.array(names([a - b for a, b in zip(near, found, strict=True)]), pa.list_(pa.string()))],
            names=["segment", "place", "doc_id", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(run, MATCH_SCHEMA)


def find_passages(docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()) -> DataFrame:
    """One row per document: the covered word spans, the items found, and items merely near."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = -(-size // options.item_bytes) or 1
    results, index = [], None
    for part in range(n_parts):
        own = items if n_parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part)
        part_items = Items([tuple(r) for r in own.collect()], options)
        if index is None:
            index = build_index(docs, part_items.terms if n_parts == 1 else None, options)
        terms = spark.createDataFrame(pa.table({"term": part_items.terms}))
        counts = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                  .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
                  .join(terms, "term").toArrow())
        frequency = np.zeros(len(part_items.terms), np.int64)
        frequency[np.searchsorted(part_items.terms, counts["term"].to_numpy())] = counts["n"].to_numpy()
        results.append(search(index, part_items, frequency, options))
    if n_parts == 1:
        return results[0].drop("segment", "place")
    together = results[0]
    for more in results[1:]:
        together = together.unionAll(more)
    lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near_items")]
    return (together.groupBy("segment", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *lists)
            .drop("segment", "place"))


def contamination(found: DataFrame) -> DataFrame:
    """Count the covered words and decide: at least one, and one in twenty or more."""
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["last"], x["last"]).alias("last"),
                              (s["n"] + F.greatest(x["last"] - F.greatest(s["last"], x["first"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    return (found.withColumn("n_hit", covered)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = contamination(find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                        spark.read.parquet(f"{tables_dir}/benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))
