"""Link texts whose word n-gram sets are similar, exactly, through parity sketches.

The hash of every n-gram of a text is XORed into one word of its sketch, so two sketches
never differ in more words than there are n-grams that only one of the texts has.  Texts of
similar size get sketches of the same width, with more words than linked texts can differ in.
Linked texts therefore agree in some words, and the spare words allow each text to leave
out its emptiest, least telling ones: both keep the fullest word on which they agree.

1. Texts with equal sets form a class; each class emits its sketch words as keys.
2. Classes that share a key are compared with the key's smallest class, on their full sets.
3. Keys that still join several components are looked at again.  A short sketch, in which every
   n-gram flips one bit, differs in no more bits than the sets in n-grams.  Components that it
   does not keep apart form a family.  All sets of a family meet in one task, or in several when
   it is large, and only links that join two components leave it, so that many texts just below
   the limit cost time there but make no rows.

Texts without words have no set and no links.  Equal rows are members of one class.  A
null id takes part, but a component is named after its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankmart.llm.blocks import WHITE_SPACE, mix, text_blocks, windows
from rankmart.operators.components import component_roots
from rankmart.operators.materialize import at_places, materialize, with_places

_U = np.uint64
SHORT_WORDS = 8  # 64-bit words of the short sketch
TILE_GRAMS = 2 << 20


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when ``100 * intersection >= percent * union`` of their n-gram sets."""

    size: int = 3
    percent: int = 90

    def most_differing(self, total: int) -> int:
        """How many n-grams linked sets can differ in, for sets of ``total`` elements together."""
        return total * (100 - self.percent) // (100 + self.percent)

    def groups(self, n: int) -> list[tuple[int, int]]:
        """The size bands a set of ``n`` takes part in: (band, differences to allow for)."""
        limits = _limits(n)
        own = len(limits) - 2
        bands = [own]
        if own and self.percent * n <= 100 * (limits[own] - 1):
            bands.append(own - 1)  # it can link to a smaller set of the band below
        out = []
        for band in bands:
            largest = limits[band + 1] - 1
            out.append((band, self.most_differing(largest + largest * 100 // self.percent)))
        return out


@lru_cache(maxsize=4096)
def _limits(n: int) -> tuple[int, ...]:
    """Lower limits of the size bands up to the one above ``n``; each is about a third wider."""
    limits = [1]
    while limits[-1] <= n:
        limits.append(max(limits[-1] + 1, limits[-1] * 13 // 10))
    return tuple(limits)


def sketch_words(grams: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The set's sketch of 64-bit words, and how many n-grams went into each.

    An n-gram's hash picks its word, in the order of the sorted hashes.
    """
    word = (((grams >> _U(32)) * _U(n_words)) >> _U(32)).astype(np.int64)
    counts = np.bincount(word, minlength=n_words)
    full = counts > 0
    words = np.zeros(n_words, _U)
    words[full] = np.bitwise_xor.reduceat(grams, (np.cumsum(counts) - counts)[full])
    return words, counts


def short_sketch(grams: np.ndarray) -> np.ndarray:
    """A parity sketch in which every n-gram flips one bit."""
    bits = np.bincount((grams % _U(64 * SHORT_WORDS)).astype(np.int64), minlength=64 * SHORT_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def keys_of(grams: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The keys under which a set meets every set it may be linked to."""
    keys = []
    for band, differing in similarity.groups(len(grams)):
        if differing:  # else only equal sets are linked
            n_words = differing + 1 + (3 * differing + 12) // 10
            words, weight = sketch_words(grams, n_words)
            fullest = np.argsort(-weight, kind="stable")[:differing + 1]
            keys.append(mix(words[fullest] ^ mix((fullest + (band << 32) + 1).astype(_U))))
    return np.concatenate(keys) if keys else np.empty(0, _U)


def gram_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Blocks of rows with the sorted n-gram hashes of each text; short texts are one n-gram."""
    for block in text_blocks(batches):
        words = block.words(WHITE_SPACE)
        hashes = block.hashes(words.starts, words.ends)
        grams, starts = windows(hashes, words, size)
        limits = np.searchsorted(starts, words.bounds)
        sets = []
        for i, n in enumerate(words.counts.tolist()):
            if n >= size:
                sets.append(np.unique(grams[limits[i]:limits[i + 1]]))
            else:
                own = np.full(min(n, 1), n, _U)
                for h in hashes[words.bounds[i]:words.bounds[i + 1]]:
                    own = mix(own * _U(0x2545F4914F6CDD1D) + h)
                sets.append(own)
        yield block.rows, sets


def set_class(grams: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.array([grams.sum(dtype=_U) + _U(len(grams))], _U)).view(np.int64)[0])


def class_keys(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """(class, key) of every set; equal sets of one block count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in gram_sets(batches, similarity.size):
            own = {set_class(s): s for s in sets if len(s)}
            keys = [keys_of(s, similarity) for s in own.values()]
            classes = np.repeat(np.array(list(own), np.int64), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes), pa.array(np.concatenate([np.empty(0, _U), *keys]).view(np.int64))], names=["class", "key"])

    return docs.select("text").mapInArrow(run, "class long, key long")


def set_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """(place, doc_id, n_grams, class) of every text; texts without words have no class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in gram_sets(batches, similarity.size):
            yield pa.RecordBatch.from_arrays(
                [rows.column("place"), rows.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_class(s) if len(s) else None for s in sets], pa.int64())],
                names=["place", "doc_id", "n_grams", "class"])

    return docs.mapInArrow(run, "place long, doc_id long, n_grams long, class long")


def _sets(docs: DataFrame, sketches: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The full n-gram sets and short sketches of the given classes."""
    wanted = sketches.join(classes, "class", "left_semi").groupBy("class").agg(F.min("place").alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in gram_sets(batches, similarity.size):
            limits = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_class(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate(sets).view(np.int64))),
                 pa.array([short_sketch(s) for s in sets], pa.list_(pa.int64()))], names=["class", "grams", "short"])

    return materialize(at_places(docs, wanted).select("text")
                       .mapInArrow(run, "class long, grams array<long>, short array<long>"), "gram-sets")


def _possible(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs that sizes and short sketches do not rule out, so that fewer full sets are moved."""
    short = sets.select("class", F.size("grams").alias("n"), "short")
    first, second = (short.toDF(side, f"n_{side}", f"short_{side}") for side in "ab")
    differing = F.aggregate(F.zip_with("short_a", "short_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    at_least = F.greatest(differing, F.abs(F.col("n_a") - F.col("n_b"))).cast("long")
    return (pairs.distinct().join(first, "a").join(second, "b")
            .where(at_least * (100 + similarity.percent) <= (100 - similarity.percent) * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def _links(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) of classes that are linked, judged on their full sets."""
    first = sets.select(F.col("class").alias("a"), F.col("grams").alias("grams_a"))
    second = sets.select(F.col("class").alias("b"), F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
    union = F.size("grams_a") + F.size("grams_b") - common
    return (pairs.distinct().join(first, "a").join(second, "b")
            .where(100 * common >= similarity.percent * union).select("a", "b"))


def _possible_partners(i: int, sizes: np.ndarray, short: np.ndarray, groups: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The sets after the i-th, of other components, that sizes and short sketches allow to be linked to it."""
    rest = np.flatnonzero(groups[i + 1:] != groups[i]) + i + 1
    differing = np.bitwise_count((short[rest] ^ short[i]).view(_U)).sum(1, dtype=np.int64)
    at_least = np.maximum(differing, np.abs(sizes[rest] - sizes[i]))
    return rest[at_least * (100 + similarity.percent) <= (100 - similarity.percent) * (sizes[rest] + sizes[i])]


def _joining(partners: Callable[[int, np.ndarray], np.ndarray], groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places that join components, one for each two that meet; ``partners`` names a place's candidates."""
    groups = np.unique(groups, return_inverse=True)[1]
    for i in range(len(groups) - 1):
        found = partners(i, groups)
        if len(found):
            found = found[np.unique(groups[found], return_index=True)[1]]
            yield from ((i, j) for j in found.tolist())
            groups[np.isin(groups, groups[found])] = groups[i]
            if (groups == groups[0]).all():
                return


def possible_links(sizes: np.ndarray, short: np.ndarray, groups: np.ndarray, similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Pairs that may be linked, as few as join the components that all such pairs join."""
    return _joining(lambda i, now: _possible_partners(i, sizes, short, now, similarity), groups)


def exact_links(grams: np.ndarray, sizes: np.ndarray, short: np.ndarray, groups: np.ndarray,
                similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Linked pairs, judged on the full sets (``grams``, one after the other), as few as join their components."""
    numbers = np.unique(grams, return_inverse=True)[1]
    own = np.zeros(len(grams), bool)
    ends = np.cumsum(sizes)
    starts = ends - sizes

    def partners(i: int, now: np.ndarray) -> np.ndarray:
        rest = _possible_partners(i, sizes, short, now, similarity)
        if not len(rest):
            return rest
        first, last = rest[0], rest[-1]
        own[numbers[starts[i]:ends[i]]] = True
        common = np.add.reduceat(own[numbers[starts[first]:ends[last]]], starts[first:last + 1] - starts[first], dtype=np.int64)
        own[numbers[starts[i]:ends[i]]] = False
        common = common[rest - first]
        return rest[100 * common >= similarity.percent * (sizes[i] + sizes[rest] - common)]

    return _joining(partners, groups)


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, class, group) under keys that still hold classes of several components (groups)."""
    own = Window.partitionBy("key")
    return (members.join(roots.withColumnRenamed("node", "class"), "class", "left")
            .select("key", "class", F.coalesce("root", "class").alias("group"))
            .withColumn("low", F.min("group").over(own)).withColumn("high", F.max("group").over(own))
            .where("low != high").select("key", "class", "group"))


def _within_keys(rows: DataFrame, links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) of classes that ``links`` finds, as pairs of places, among the rows of each key."""

    def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by key; the last key of a batch may go on in the next one
            keys = batch.column("key").to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[0].column("key")[0].as_py() != keys[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            keys, classes = table["key"].to_numpy(), table["class"].to_numpy()
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            found = {(int(classes[a + i]), int(classes[a + j])) for a, b in zip(begin, np.append(begin[1:], len(keys)), strict=True)
                     for i, j in links(table.slice(a, b - a))}
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key", "n", "class").mapInArrow(run, "a long, b long")


def _sketched(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    short = table["short"].combine_chunks().flatten().to_numpy().reshape(-1, SHORT_WORDS)
    return table["n"].to_numpy().astype(np.int64), short, table["group"].to_numpy()


def _families(members: DataFrame, roots: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The components (group, family) that sketches do not keep apart: links can only lie within a family."""
    # Members repeat keys and classes: stored, they look small enough to be sent to every task, but are not.
    rows = members.hint("merge").join(sets.select("class", F.size("grams").alias("n"), "short"), "class")
    bridges = _within_keys(rows, lambda table: possible_links(*_sketched(table), similarity))
    names = roots.select(F.col("node").alias("a"), "root")
    for side in "ab":  # from classes to their components
        bridges = (bridges.join(names.withColumnRenamed("a", side), side, "left")
                   .withColumn(side, F.coalesce("root", side)).drop("root"))
    joined = component_roots(materialize(bridges.distinct(), "bridges"))
    return joined.withColumnRenamed("node", "group").withColumnRenamed("root", "family").unionAll(
        joined.select("root", "root").distinct())


def _remaining_links(members: DataFrame, roots: DataFrame, sets: DataFrame, similarity: Similarity, tile_grams: int) -> DataFrame:
    """Links between components that share keys, judged on full sets inside the tasks.

    Every set goes once to its family's task.  A family of more than ``tile_grams`` n-grams is
    cut into tiles, and each task compares two of them.
    """
    families = materialize(_families(members, roots, sets, similarity), "families")
    rows = materialize(members.select("class", "group").distinct().hint("merge").join(families, "group")
                       .join(sets.select("class", F.size("grams").alias("n")), "class"), "family-members")
    tiles = rows.groupBy("family").agg(F.ceil(F.sum("n") / tile_grams).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int")
    dealt = (rows.join(tiles, "family").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(F.xxhash64("family", F.least("tile", "other"), F.greatest("tile", "other")).alias("key"), "class", "group", "n"))

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        return exact_links(table["grams"].combine_chunks().flatten().to_numpy(), *_sketched(table), similarity)

    return _within_keys(dealt.hint("merge").join(sets, "class"), links)


def similar_texts(docs: DataFrame, similarity: Similarity = Similarity(), tile_grams: int = TILE_GRAMS) -> DataFrame:
    """(place, doc_id, n_grams, component): equal component numbers mean reachable by links."""
    return similar_placed_texts(with_places(docs.select("doc_id", "text")), similarity, tile_grams)


def similar_placed_texts(docs: DataFrame, similarity: Similarity = Similarity(), tile_grams: int = TILE_GRAMS) -> DataFrame:
    """The same for rows that ``with_places`` has stored, by their places."""
    docs = docs.select("doc_id", "text", "place")
    sketches = materialize(set_classes(docs, similarity), "set-classes")
    keys = class_keys(docs, similarity)
    own = Window.partitionBy("key")
    members = materialize(
        keys.withColumn("least", F.min("class").over(own)).withColumn("most", F.max("class").over(own))
        .where("least != most").select("key", "class", "least").distinct(), "shared-keys")
    sets = _sets(docs, sketches, members.select("class").distinct(), similarity)
    pairs = members.where("class != least").select(F.col("least").alias("a"), F.col("class").alias("b"))
    roots = component_roots(materialize(_links(_possible(pairs, sets, similarity), sets, similarity), "first-links"))
    links = materialize(_remaining_links(materialize(_open_members(members, roots), "open-keys"), roots, sets, similarity, tile_grams), "links")
    if not links.isEmpty():
        roots = component_roots(links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return (sketches.join(roots.withColumnRenamed("node", "class"), "class", "left")
            .select("place", "doc_id", "n_grams", F.coalesce("root", "class").alias("component")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-equal documents that every document belongs to."""
    rows = similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return (rows.join(least, "component", "left")
            .select("doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("least_id", "doc_id").alias("component_id")))
