"""Rank all documents for a set of queries by their words, through a stored index.

``build_index`` cuts the documents into segments of a few megabytes and stores, for each, the
postings of all terms: which documents hold a term and how often.  ``search`` keeps the ``top``
documents per query.  In every segment and for every query it

- sums the short lists term by term into accumulators,
- walks through the long lists document by document, together with the accumulators, which act
  as one more list.  Every list knows its highest value per block of documents, so blocks whose
  highest sum cannot reach the query's current worst hit are skipped.

Tasks keep their best hits over all their segments and hand on only these.  Scores are whole
numbers, so the result does not depend on how the documents are divided.

Queries go to every task in parts of at most ``query_bytes``; a larger set is searched in several
parts over the same index.  Terms are told apart by 64-bit hashes.  Null and empty texts hold no
terms and are never found.  Rows with a repeated id are documents or queries of their own, and so
are rows without an id.  Equal scores are ordered by id.  Other columns are ignored.  One segment
and one text must fit into a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.llm.blocks import NOT_ALNUM, TextBlock, text_blocks
from rankmart.operators.materialize import materialize

INDEX_SCHEMA = ("n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, starts binary, "
                "docs binary, times binary")
HIT_SCHEMA = "query int, doc_id long, score long"
NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class RankOptions:
    top: int = 10
    segment_bytes: int = 4 << 20
    query_bytes: int = 8 << 20
    block_docs: int = 64
    # A list is long when it holds more than one in this many of a segment's documents.
    long_share: int = 8


def _postings(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, document, times) of a block and every document's number of terms."""
    words = block.words(NOT_ALNUM)
    terms = block.hashes(words.starts, words.ends).view(np.int64)
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], words.text[order]
    first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])))[:len(terms)])
    return terms[first], docs[first], np.diff(np.append(first, len(terms))), words.counts


def build_index(docs: DataFrame, options: RankOptions = RankOptions()) -> DataFrame:
    """One row per segment: packed arrays of its documents and of its terms' postings."""
    def segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, terms, owners, times, lengths = zip(*parts, strict=True)
        shifts = np.cumsum([0, *(len(i) for i in ids[:-1])])
        terms, times, lengths = (np.concatenate(x) for x in (terms, times, lengths))
        owners = np.concatenate([o + shift for o, shift in zip(owners, shifts, strict=True)])
        order = np.argsort(terms, kind="stable")
        distinct, starts = np.unique(terms[order], return_index=True)
        packed = (np.concatenate(ids), lengths.astype(np.int64), distinct, np.append(starts, len(terms)).astype(np.int32),
                  owners[order].astype(np.int32), times[order].astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
             *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
            names=["n_docs", "n_terms", "doc_ids", "lengths", "terms", "starts", "docs", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for block in text_blocks(batches):
            parts.append((block.rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False), *_postings(block)))
            size += len(block.data)
            if size >= options.segment_bytes:
                yield segment(parts)
                parts, size = [], 0
        if parts:
            yield segment(parts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(rows.mapInArrow(run, INDEX_SCHEMA), "rank-index", "zstd")


class Queries:
    """Queries as terms with their number of repeats; ``terms`` holds all of them once."""

    def __init__(self, texts: list[str | None]):
        terms, owners, repeats, _ = _postings(TextBlock.of(texts))
        self.terms, numbers = np.unique(terms, return_inverse=True)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(1, len(texts)))
        self.queries = list(zip(np.split(numbers[order], cuts), np.split(repeats[order], cuts), strict=True))


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each of the sorted ``terms`` stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, starts in zip(*(batch.column(c) for c in ("terms", "starts")), strict=True):
                own, starts = np.frombuffer(own.as_py(), np.int64), np.frombuffer(starts.as_py(), np.int32)
                _, here, there = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
                found[here] += np.diff(starts)[there]
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["term", "docs"])

    counts = (index.select("terms", "starts").mapInArrow(run, "term long, docs long")
              .groupBy("term").agg(F.sum("docs").alias("docs")).toArrow())
    result = np.zeros(len(terms), np.int64)
    result[counts["term"].to_numpy()] = counts["docs"].to_numpy()
    return result


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, end) in a row, and the ranges' sizes."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), sizes


class Segment:
    """One segment's postings of the queries' terms, with values and their maxima per block of documents."""

    def __init__(self, row: dict[str, bytes], terms: np.ndarray, n_docs: int, n_terms: int, options: RankOptions):
        doc_ids, lengths, own = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths", "terms"))
        starts, docs, times = (np.frombuffer(row[c], np.int32) for c in ("starts", "docs", "times"))
        self.doc_ids, self.block_docs = doc_ids, options.block_docs
        _, here, there = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
        places, sizes = _ranges(starts[there].astype(np.int64), starts[there + 1].astype(np.int64))
        self.docs, times = docs[places], times[places].astype(np.int64)
        self.values = 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * lengths * n_docs // n_terms)[self.docs])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.place = np.full(len(terms), -1)  # of each query term among the lists found here
        self.place[here] = np.arange(len(here))

        self.edges = np.arange(0, len(doc_ids) + self.block_docs, self.block_docs)
        self.long = np.full(len(here), -1)
        many = np.flatnonzero(sizes * options.long_share > len(doc_ids))
        self.long[many] = np.arange(len(many))
        self.cuts = np.zeros((len(many), len(self.edges)), np.int64)
        self.highest = np.zeros((len(many), len(self.edges) - 1), np.int64)
        for k, i in enumerate(many):
            own_docs = self.docs[self.starts[i]:self.ends[i]]
            self.cuts[k] = self.starts[i] + np.searchsorted(own_docs, self.edges)
            np.maximum.at(self.highest[k], own_docs // self.block_docs, self.values[self.starts[i]:self.ends[i]])

    def scores(self, terms: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(documents, scores) of the blocks that can hold a score of ``least``, most promising first.

        ``least`` may be raised by sending a new value.
        """
        lists = self.place[terms]
        weights, lists = weights[lists >= 0], lists[lists >= 0]
        short, rows = self.long[lists] < 0, self.long[lists]
        sums = np.zeros((len(self.edges) - 1) * self.block_docs, np.int64)
        places, sizes = _ranges(self.starts[lists[short]], self.ends[lists[short]])
        np.add.at(sums, self.docs[places], self.values[places] * np.repeat(weights[short], sizes))
        rows, weights = rows[~short], weights[~short]
        bounds = sums.reshape(-1, self.block_docs).max(axis=1, initial=0) + weights @ self.highest[rows]
        blocks = np.argsort(-bounds, kind="stable")
        at, step = 0, 2
        while at < len(blocks) and bounds[blocks[at]] >= least:
            some = blocks[at:at + step]
            some = some[bounds[some] >= least]
            places, sizes = _ranges(self.cuts[np.ix_(rows, some)].ravel(), self.cuts[np.ix_(rows, some + 1)].ravel())
            np.add.at(sums, self.docs[places], self.values[places] * np.repeat(np.repeat(weights, len(some)), sizes))
            docs, _ = _ranges(self.edges[some], np.minimum(self.edges[some + 1], len(self.doc_ids)))
            least = (yield docs, sums[docs]) or least
            at, step = at + step, step * 4


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def search(index: DataFrame, queries: Queries, options: RankOptions = RankOptions()) -> DataFrame:
    """The best documents of every query by its place: query, rank, doc_id, score."""
    n_docs, n_terms = (n or 0 for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in document_frequencies(index, queries.terms)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries.queries)
        for batch in batches:
            for i in range(batch.num_rows if n_terms else 0):
                segment = Segment(batch.slice(i, 1).to_pylist()[0], queries.terms, n_docs, n_terms, options)
                for q, (terms, repeats) in enumerate(queries.queries):
                    scores, ids = best[q]
                    least = scores[-1] if len(scores) == options.top else 1
                    walk = segment.scores(terms, weights[terms] * repeats, least)
                    found = next(walk, None)
                    while found is not None:
                        docs, values = found
                        good = values >= least
                        if good.any():
                            scores, ids = _best(np.append(scores, values[good]), np.append(ids, segment.doc_ids[docs[good]]),
                                                options.top)
                            least = scores[-1] if len(scores) == options.top else 1
                        try:
                            found = walk.send(least)
                        except StopIteration:
                            found = None
                    best[q] = scores, ids
        owners = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best]).astype(np.int32)
        scores, ids = (np.concatenate([none, *(b[k] for b in best)]) for k in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         names=["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    hits = index.select("doc_ids", "lengths", "terms", "starts", "docs", "times").mapInArrow(run, HIT_SCHEMA)
    return hits.withColumn("rank", rank).where(F.col("rank") <= options.top).select("query", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, options: RankOptions = RankOptions()) -> DataFrame:
    """The best documents for every row of ``items`` (item_id, text): item_id, rank, doc_id, score."""
    spark, items = docs.sparkSession, items.select("item_id", "text")
    index = build_index(docs, options)
    n_parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // options.query_bytes) or 1
    results = []
    for part in range(n_parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = search(index, Queries([row.text for row in rows]), options)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    together = results[0]
    for more in results[1:]:
        together = together.unionAll(more)
    return together


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
