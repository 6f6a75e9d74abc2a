"""Remove every passage of ``LENGTH`` bytes or more that already occurs earlier in the corpus.

Sorting all suffixes of a corpus would move each byte many times.  Two passages that are
equal also agree on their *anchor*, the short string with the smallest hash inside them,
so sorting the suffixes that begin at anchors is enough:

1. Find the anchors of all texts, and those whose short string occurs more than once.
2. Every task sorts the suffixes at its repeated anchors and front-codes them; runs are
   exchanged by anchor, so suffixes that may be equal meet.  Of suffixes with equal
   surroundings a task sends only the earliest: all passages around the others repeat it.
   At very common anchors suffixes meet by more of their bytes.  A passage reaches either
   ``MORE`` bytes from the anchor's start or far enough before it, so each suffix goes to
   one bucket by the bytes that follow and to one by those before.
3. A loser tree merges the runs and tells how long a prefix neighbours share.  With the
   bytes before each anchor this decides, for every passage around an anchor, whether an
   equal one starts earlier.
4. Texts drop the bytes that such passages cover.  Passages are judged on the input.

"Earlier" goes by doc_id, then by place in the table (repeated ids), then by position; null
ids come first.  Null texts are empty; shorter texts than ``LENGTH`` lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankmart.llm.blocks import TextBlock, mix, text_blocks
from rankmart.llm.suffix_runs import LoserTree, front_code
from rankmart.operators.materialize import materialize, with_places

LENGTH = 100
ANCHOR = 28
BEFORE = LENGTH - ANCHOR  # a passage starts at most so far before its anchor
RUN_SUFFIXES = 100_000
BUCKET_SUFFIXES = 100_000
COMMON = 20_000  # suffixes at one anchor above which they meet by more bytes
MORE = 64
SHARED_BYTES = 32 << 20
_U = np.uint64


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """best(values[i:i + width]) for every i, in a few passes whatever the width."""
    n = len(values)
    rows = np.full((-(-(n + width) // width), width), fill, _U)
    rows.ravel()[:n] = values
    forward = best.accumulate(rows, axis=1).ravel()
    backward = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[:n], forward[width - 1:n + width - 1])


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors in a block, and the hashes of their strings."""
    n = len(block.data)
    starts = np.arange(max(0, n - ANCHOR + 1))
    if n < LENGTH:
        return starts[:0], np.empty(0, _U)
    hashes = block.hashes(starts, starts + ANCHOR, lower=False)
    least = _sliding(hashes, BEFORE + 1, np.minimum, (1 << 64) - 1)
    passage = np.zeros(n + 1, np.int64)  # where a whole passage of one text begins
    long = np.diff(block.offsets) >= LENGTH
    np.add.at(passage, block.offsets[:-1][long], 1)
    np.add.at(passage, block.offsets[1:][long] - LENGTH + 1, -1)
    least[np.cumsum(passage)[:len(least)] == 0] = 0
    reach = np.concatenate((np.zeros(BEFORE, _U), least))
    found = np.flatnonzero((_sliding(reach, BEFORE + 1, np.maximum, 0)[:len(hashes)] == hashes) & (hashes > 0))
    return found, hashes[found]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found, hashes = anchors(block)
        text = np.searchsorted(block.offsets, found, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), block.rows.column("place").take(pa.array(text)),
             pa.array((found - block.offsets[text]).astype(np.int32))], names=["anchor", "place", "at"])


RUN_SCHEMA = ("bucket long, shared binary, rest binary, before binary, n_before array<int>, n_after array<int>, "
              "doc_id array<long>, place array<long>, at array<int>")


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of a byte matrix."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    total = np.zeros(len(rows), _U)
    for column in padded.view(_U).T:
        total = mix(total * _U(0x2545F4914F6CDD1D) + column + _U(1))
    return total


def _repeated_surroundings(around: np.ndarray, n_before: np.ndarray, n_after: np.ndarray, doc_id: np.ndarray,
                           place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which suffixes have the same bytes around their anchor as an earlier one."""
    alike = mix(_row_hashes(around) + (n_before * 256 + n_after).astype(_U))
    order = np.lexsort((at, place, doc_id, alike))
    repeated = np.zeros(len(at), bool)
    repeated[order[1:]] = alike[order[1:]] == alike[order[:-1]]
    return repeated


def _known_ranges(n_buckets: int, n_before: np.ndarray, n_after: np.ndarray, place: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """A row without a run: covered ranges that need no comparison, as (place, at, n_after)."""
    order = np.lexsort((at - n_before, place))
    place, first, last = place[order], (at - n_before)[order], (at + n_after)[order]
    text = np.cumsum(np.append(0, place[1:] != place[:-1])) << 32
    begin = np.flatnonzero(np.append(True, (text + first)[1:] > np.maximum.accumulate(text + last)[:-1]))
    size = np.maximum.reduceat(last, begin) - first[begin]
    bucket = 2 * int(mix(place[:1].astype(_U))[0] % _U(n_buckets))
    none = pa.array([None], pa.binary())
    lists = [pa.array([c], pa.list_(t)) for c, t in (
        ([], pa.int32()), (size, pa.int32()), ([], pa.int64()), (place[begin], pa.int64()), (first[begin], pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array([bucket]), none, none, none, *lists], names=[c.split()[0] for c in RUN_SCHEMA.split(", ")])


def _buckets(around: np.ndarray, anchor: np.ndarray, common: np.ndarray, n_before: np.ndarray, n_after: np.ndarray,
             n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes and their buckets, so that suffixes with an equal passage share one.

    Buckets by preceding bytes have odd numbers, as no bucket may hold a suffix twice.
    """
    back = LENGTH - MORE + 1
    plain, following, preceding = (np.flatnonzero(m) for m in (~common, common & (n_after >= MORE), common & (n_before >= back)))
    keys = (anchor[plain], _row_hashes(around[following, BEFORE:BEFORE + MORE]),
            _row_hashes(around[preceding, BEFORE - back:BEFORE + ANCHOR]))
    bucket = 2 * (mix(np.concatenate(keys)) % _U(n_buckets)).astype(np.int64)
    bucket[len(plain) + len(following):] += 1
    return np.concatenate((plain, following, preceding)), bucket


def _cut_runs(n_buckets: int):
    """Cut the suffixes at the wanted anchors out of each text; emit sorted runs per bucket.

    A wanted position of a very common anchor is given as its complement, a negative number.
    """

    def flush(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        around, anchor, common, *rest = (np.concatenate(c) for c in zip(*parts, strict=True))
        repeated = _repeated_surroundings(around, *rest)
        n_before, n_after, _, place, at = rest
        known = repeated & (n_before + n_after >= LENGTH)
        if known.any():
            yield _known_ranges(n_buckets, *(c[known] for c in (n_before, n_after, place, at)))
        around, anchor, common, *rest = (c[~repeated] for c in (around, anchor, common, *rest))
        which, bucket = _buckets(around, anchor, common, *rest[:2], n_buckets)
        if not len(which):
            return
        around, *rest = (c[which] for c in (around, *rest))
        after = np.ascontiguousarray(around[:, BEFORE:])
        # Sorting by anchor first keeps suffixes that can be equal side by side.
        order = np.lexsort((after.view(f"S{LENGTH}").ravel(), bucket))
        limits = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
        for a, b in zip(limits, np.append(limits[1:], len(order)), strict=True):
            own = order[a:b]
            shared, tails = front_code(after[own])
            columns = [c[own] for c in rest]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(bucket[own[0]])]), pa.array([shared]), pa.array([tails]), pa.array([around[own, :BEFORE].tobytes()]),
                 *(pa.array([c], pa.list_(t)) for c, t in zip(columns, types, strict=True))],
                names=[c.split()[0] for c in RUN_SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for block in text_blocks(batches):
            wanted = block.rows.column("wanted")
            counts = np.diff(wanted.offsets.to_numpy())
            text = np.repeat(np.arange(len(block)), counts)
            at = wanted.flatten().to_numpy().astype(np.int64)
            common = at < 0
            at = np.where(common, ~at, at)
            here = block.offsets[text] + at
            padded = np.concatenate((np.zeros(BEFORE, np.uint8), block.data, np.zeros(LENGTH, np.uint8)))
            around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + LENGTH)[here].copy()
            n_before, n_after = np.minimum(at, BEFORE), np.minimum(block.offsets[text + 1] - here, LENGTH)
            around[:, BEFORE:][np.arange(LENGTH) >= n_after[:, None]] = 0
            around[:, :BEFORE][np.arange(BEFORE) < BEFORE - n_before[:, None]] = 0
            doc_ids = block.rows.column("doc_id").cast(pa.int64()).fill_null(-(1 << 63)).to_numpy()
            parts.append((around, block.hashes(here, here + ANCHOR, lower=False), common, n_before, n_after, doc_ids[text],
                          block.rows.column("place").to_numpy()[text], at))
            held += len(at)
            if held >= RUN_SUFFIXES:
                yield from flush(parts)
                parts, held = [], 0
        if held:
            yield from flush(parts)

    return run


def covered_around(before: np.ndarray, n_before: np.ndarray, n_after: np.ndarray, order: np.ndarray,
                   common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in corpus order: how far before and after its anchor each is covered.

    ``order`` lists them as sorted, ``common`` what each shares there with the one before.
    Both results are 0 where no passage around the anchor has an earlier equal.
    """
    n = len(before)
    left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    spelled = np.zeros(n, _U)
    same = np.empty(n, np.int64)
    for back in range(BEFORE + 1):
        if back:
            spelled = (spelled + before[:, -back] + _U(1)) * _U(0x9E3779B97F4A7C15)
            spelled ^= spelled >> _U(29)
        same[order] = np.cumsum(common < LENGTH - back)
        fits = np.flatnonzero((n_before >= back) & (n_after >= LENGTH - back))
        if not len(fits):
            continue
        keys = mix(spelled[fits] + same[fits].astype(_U) * _U(0xD6E8FEB86659FD93))
        earlier = np.ones(len(fits), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        hit = fits[earlier]
        left[hit] = np.maximum(left[hit], back)
        right[hit] = np.maximum(right[hit], LENGTH - back)
    return left, right


def _merge_bucket(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's runs and report the covered ranges around its anchors."""
    table = pa.Table.from_batches(list(rows))
    known = table.filter(table["shared"].is_null())
    place, first, size = (known[c].combine_chunks().flatten().to_numpy() for c in ("place", "at", "n_after"))
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(first), pa.array(first + size)], names=["place", "first", "last"])
    table = table.filter(table["shared"].is_valid())
    if not table.num_rows:
        return
    runs = list(zip(table["shared"].to_pylist(), table["rest"].to_pylist(), strict=True))
    run, common = LoserTree(runs, LENGTH).merge()
    order = np.empty(len(run), np.int64)
    by_run = np.argsort(run, kind="stable")  # a run's suffixes keep their order in the merge
    order[by_run] = np.arange(len(run))
    flat = {c: table[c].combine_chunks().flatten().to_numpy() for c in ("n_before", "n_after", "doc_id", "place", "at")}
    before = np.frombuffer(b"".join(table["before"].to_pylist()), np.uint8).reshape(-1, BEFORE)
    corpus = np.lexsort((flat["at"], flat["place"], flat["doc_id"]))
    rank = np.empty_like(corpus)
    rank[corpus] = np.arange(len(corpus))
    left, right = covered_around(before[corpus].astype(_U), flat["n_before"][corpus], flat["n_after"][corpus], rank[order], common)
    hit = np.flatnonzero(right)
    at = flat["at"][corpus][hit]
    yield pa.RecordBatch.from_arrays(
        [pa.array(flat["place"][corpus][hit]), pa.array((at - left[hit]).astype(np.int32)), pa.array((at + right[hit]).astype(np.int32))],
        names=["place", "first", "last"])


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, sorted ranges that overlap or touch as one; as a flat list of their limits."""
    for batch in batches:
        ranges = batch.column("ranges")
        text = np.repeat(np.arange(batch.num_rows), np.diff(ranges.offsets.to_numpy()))
        first, last = ((text << 32) + ranges.flatten().field(name).to_numpy() for name in ("first", "last"))
        new = np.append(True, first[1:] > np.maximum.accumulate(last)[:-1])
        begin = np.flatnonzero(new)
        limits = np.stack((first[begin], np.maximum.reduceat(last, begin)), axis=1) & 0xFFFFFFFF
        offsets = 2 * np.searchsorted(text[begin], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(limits.ravel().astype(np.int32)))],
            names=["place", "covered"])


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """doc_id, the text's size, what was removed, and the text that is left (as bytes)."""
    docs = with_places(docs.select("doc_id", "text"))
    found = docs.select("place", "text").mapInArrow(_find_anchors, "anchor long, place long, at int")
    repeated = (found.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
                .groupBy("place").agg(F.collect_list(F.when(F.col("n") > common, F.bitwise_not("at")).otherwise(F.col("at"))).alias("wanted")))
    repeated = materialize(repeated, "repeated-anchors")
    total = repeated.agg(F.sum(F.size("wanted"))).first()[0] or 0
    runs = docs.join(repeated, "place").mapInArrow(_cut_runs(-(-total // BUCKET_SUFFIXES) or 1), RUN_SCHEMA)
    covered = (runs.groupBy("bucket").applyInArrow(_merge_bucket, "place long, first int, last int")
               .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
               .mapInArrow(_join_ranges, "place long, covered array<int>"))

    covered = materialize(covered, "covered-ranges")
    size = covered.agg(F.sum(F.size("covered") * 4 + 64)).first()[0] or 0
    if size <= SHARED_BYTES:  # short lists go to the texts; otherwise both are shuffled
        covered = F.broadcast(covered)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ranges = block.rows.column("covered")
            counts = np.diff(ranges.offsets.to_numpy())
            text = np.repeat(np.arange(len(block)), counts)
            limits = block.offsets[text] + ranges.flatten().to_numpy()
            step = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(step, limits[::2], 1)
            np.add.at(step, limits[1::2], -1)
            gone = np.cumsum(step[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edge = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[edge] = gone[edge]
            kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(block.offsets)), pa.array(block.count(gone)),
                 pa.array(block.count(begins)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (docs.join(covered, "place", "left").withColumn("covered", F.coalesce("covered", F.expr("cast(array() as array<int>)")))
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
