"""Score texts with a language model of passages, words and bits, and with a word-count baseline.

A text is its words (A-Z lower-cased) followed by an end mark.  The model has three
levels, each learned from the training texts:

1. Passages.  Texts are cut after word pairs whose hash ends in four zero bits, so equal
   passages are cut alike wherever they stand.  One seen ``c`` times has the weight ``c - 1``:
   its first occurrence says nothing about whether it will come again.
2. Words in text order, as the bits of a code in which frequent words are short.  For every bit,
   three predictors look up how often it was 0 or 1 in the training texts: at this place of the
   code, and there after the same previous word, and after the same previous two.  Logistic mixing
   combines them, with weights chosen by how many of the contexts are known.  A last table maps the
   mixed probability to the one observed.  Words that make up less than one in ``COMMON_WORDS`` of all
   share one code; after it they count by themselves, weighted like passages, or are spelled.
3. Spelling, byte by byte, as the bits of a Huffman code.  Predictors look up the place in the word,
   its last one to four bytes and all of it so far in the same way, over the distinct words.

Counts of passages and words are rows that grow with the corpus.  Counts of contexts lie in
tables that grow with it up to ``MAX_SLOTS``; beyond, more and more contexts share a slot.
Mixing weights are learned on every eighth training text (by hash) while the tables lack it,
as only unseen texts show how far a predictor can be trusted; then it is counted too.

Equal texts get equal scores, whether they trained the model or not.

Null and empty texts consist of the end mark alone.  Rows with a null id train the
model; repeated rows count and are scored each time.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm.blocks import WHITE_SPACE, TextBlock, mix, text_blocks
from rankmart.operators.materialize import materialize

WITHIN, ACROSS = 6, 2  # contexts within a word, and across words
COMMON_WORDS = 1 << 16
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22
CHUNKS = 64
LIMIT = 12  # of mixed log odds
STEPS = 33  # of the last table, over the mixed prediction
CELLS = 2048  # the same, interpolated
PRIOR = 0.4
SCALE = 8  # log odds are stored in eighths
RATE = 0.1
PIECE = 1 << 12  # words looked at together
SYMBOLS = 1 << 16
PASSAGE_MASK = 15  # a passage has 16 words on average
COMMON = 10_000
_U = np.uint64


def _spelled(block: TextBlock, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The lower-cased bytes of the given ranges."""
    limits = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(limits[-1]) + np.repeat(starts - limits[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(block.lowered()[at]))])


def vocabulary(docs: DataFrame) -> DataFrame:
    """Every distinct word with its hash and its count in the rows marked ``train`` (``n``), in those
    also marked ``tune`` (``tuned``) and in all (``times``).

    The end mark is the empty word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = block.words(WHITE_SPACE)
            hashes, first, number = np.unique(block.hashes(words.starts, words.ends), return_index=True,
                                              return_inverse=True)
            marks = [block.rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("train", "tune")]
            marks.append(np.ones(len(block), np.int64))
            counts = [np.bincount(number, weights=m[words.text], minlength=len(hashes)).astype(np.int64) for m in marks]
            names = ["hash", "word", "n", "tuned", "times"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), _spelled(block, words.starts[first], (words.ends - words.starts)[first]),
                 *map(pa.array, counts)], names=names)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([b""], pa.binary()),
                                              *(pa.array([m.sum()]) for m in marks)], names=names)

    return (docs.select("text", "train", "tune")
            .mapInArrow(run, "hash long, word binary, n long, tuned long, times long")
            .groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in ("n", "tuned", "times"))))


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, each word with a mark at its end, and the length of each."""
    sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]) + 1
    return np.frombuffer(b"".join(w + b" " if w else b"\n" for w in words.to_pylist()), np.uint8), sizes.astype(np.int64)


class ByteCode(NamedTuple):
    """A Huffman code of the byte values: each one's number of bits, and for each bit ``2 * node + bit``."""

    sizes: np.ndarray
    steps: np.ndarray


def byte_code(words: DataFrame) -> ByteCode:
    """The code that is shortest for the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            if batch.num_rows:
                symbols, sizes = _symbols(batch.column("word"))
                total += np.bincount(symbols, weights=np.repeat(batch.column("n").to_numpy(), sizes), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], names=["byte", "n"])

    counts = dict(map(tuple, words.select("word", "n").mapInArrow(count, "byte int, n double").groupBy("byte")
                      .agg(F.sum("n")).collect()))
    heap = [(counts.get(k, 0.0) + 1, k) for k in range(256)]
    heapq.heapify(heap)
    above = {}
    for node in range(256, 511):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node))
    paths = []
    for k in range(256):
        path: list[int] = []
        while k in above:
            k, bit = above[k]
            path.insert(0, 2 * (k - 256) + bit)
        paths.append(path)
    steps = np.zeros((256, max(map(len, paths))), np.int32)
    for k, path in enumerate(paths):
        steps[k, :len(path)] = path
    return ByteCode(np.array([len(p) for p in paths]), steps)


class Spelling:
    """Words as one sequence of bits, each with the hashes of its contexts within the word.

    ``limits[i]:limits[i + 1]`` are the bits of word ``i``; ``path`` is a hash of the word up to each bit.
    """

    def __init__(self, words: pa.Array, code: ByteCode):
        symbols, sizes = _symbols(words)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(symbols)) - np.repeat(starts, sizes)
        contexts = [mix(np.minimum(place, 12).astype(_U))]
        hashed = np.zeros(len(symbols), _U)
        for order in range(1, 5):
            before = np.zeros(len(symbols), _U)
            before[order:] = symbols[:-order].astype(_U) + _U(1)
            before[place < order] = 0
            hashed = hashed * _U(257) + before
            contexts.append(mix(hashed + _U(order << 40)))
        powers = mix(symbols.astype(_U) * _U(1 << 32) + place.astype(_U))
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(powers, dtype=_U)))
        contexts.append(mix(sums[:-1] - np.repeat(sums[starts], sizes) + place.astype(_U)))
        n_bits = code.sizes[symbols]
        ends = np.cumsum(n_bits)
        self.of = np.repeat(np.arange(len(symbols)), n_bits)
        step = code.steps.ravel()[np.repeat(symbols * np.int64(code.steps.shape[1]) - ends + n_bits, n_bits) + np.arange(len(self.of))]
        self.limits = np.concatenate(([0], ends))[np.append(starts, len(symbols))]
        self.bit = step & np.int32(1)
        self.node = (step >> np.int32(1)).astype(np.uint32) * np.uint32(0x9E3779B1)
        self.hashes = [(c >> _U(32)).astype(np.uint32) for c in contexts]

    def slots(self, k: int, n_slots: int) -> np.ndarray:
        """Where context ``k`` of every bit is counted."""
        return _slot(self.hashes[k][self.of] + self.node, n_slots)


def _slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0xC2B2AE35)
    hashes >>= np.uint32(33 - n_slots.bit_length())
    return hashes.astype(np.int64)


def spellings(batches: Iterator[pa.RecordBatch], code: ByteCode) -> Iterator[Spelling]:
    """Batches of words in pieces of about SYMBOLS symbols."""
    for batch in batches:
        words = batch.column("word")
        limits = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        limits = limits - limits[0] + np.arange(len(limits)) if len(words) else np.zeros(1, np.int64)
        at = 0
        while at < len(words):
            end = max(at + 1, int(np.searchsorted(limits, limits[at] + SYMBOLS, "right")) - 1)
            yield Spelling(words.slice(at, end - at), code)
            at = end


class WordCode(NamedTuple):
    """Bits for the frequent words, found by their sorted ``hashes``, and last for all others together.

    ``limits[i]:limits[i + 1]`` are the bits of word ``i``: ``bit`` their values, ``node`` a hash of
    the bits before, ``odds`` the log odds of a 1 there.
    """

    hashes: np.ndarray
    limits: np.ndarray
    bit: np.ndarray
    node: np.ndarray
    odds: np.ndarray


def word_code(words: DataFrame, n_tokens: int) -> tuple[WordCode, int, int]:
    """The code, and how many training tokens and distinct words it leaves to the common last place."""
    coded = F.col("hash") == 0
    coded |= (F.col("n") > 1) & (F.col("n") * COMMON_WORDS >= n_tokens)
    table = words.where(coded).select("hash", "n").orderBy("hash").toArrow()
    hashes, n = (table[c].to_numpy() for c in ("hash", "n")) if len(table) else np.zeros((2, 1), np.int64)
    left = n_tokens - int(n.sum())
    weights = np.maximum(np.append(n, left), 1)
    sizes = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(np.int64)
    order, longest = np.argsort(sizes, kind="stable"), int(sizes.max())
    room = 1 << (longest - sizes[order])
    codes = np.empty(len(sizes), np.int64)
    codes[order] = ((1 << longest) + np.cumsum(room) - room) >> (longest - sizes[order])
    limits = np.concatenate(([0], np.cumsum(sizes)))
    later = np.repeat(limits[1:], sizes) - np.arange(limits[-1])  # bits from here to the word's end
    path = np.repeat(codes, sizes) >> (later - 1)
    bit = path & 1
    _, place = np.unique(path >> 1, return_inverse=True)
    zeros, ones = (np.bincount(place, weights=np.repeat(weights, sizes) * (bit == b)) for b in (0, 1))
    odds = np.log((ones + PRIOR) / (zeros + PRIOR))[place].astype(np.float32)
    code = WordCode(hashes, limits, bit, (mix((path >> 1).astype(_U)) >> _U(32)).astype(np.uint32), np.clip(odds, -LIMIT, LIMIT))
    return code, left, int(np.count_nonzero(n))


class Tokens:
    """The words of a block in text order, then the end mark of every text, with their contexts across words."""

    def __init__(self, block: TextBlock, code: WordCode):
        self.words = words = block.words(WHITE_SPACE)
        self.own = own = block.hashes(words.starts, words.ends)
        distinct, number = np.unique(own.view(np.int64), return_inverse=True)
        self.distinct = np.append(distinct, 0)
        self.number = np.append(number, np.full(len(block), len(distinct)))
        self.code = code
        at = np.minimum(np.searchsorted(code.hashes, self.distinct), len(code.hashes) - 1)
        self.coded = code.hashes[at] == self.distinct
        self.at = np.where(self.coded, at, len(code.hashes))
        full = words.counts > 0
        heads, last = words.bounds[:-1][full], words.bounds[1:][full] - 1
        before = [own]
        for _ in range(ACROSS):
            previous = np.concatenate((np.zeros(1, _U), before[-1]))[:len(own)]
            previous[heads] = 0
            before.append(previous)
        ends = np.zeros((ACROSS, len(block)), _U)
        for row, previous in zip(ends, before, strict=False):
            row[full] = previous[last]
        one, two = (np.append(b, e) for b, e in zip(before[1:], ends, strict=True))
        self.before = [(mix(c) >> _U(32)).astype(np.uint32)
                       for c in (one + _U(1), one * _U(0x2545F4914F6CDD1D) + two + _U(2))]

    def pieces(self, n_slots: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """PIECE tokens at a time: which, where the bits of each begin, their places in the code, and their slots."""
        limits = self.code.limits
        for start in range(0, len(self.number), PIECE):
            part = slice(start, start + PIECE)
            word = self.at[self.number[part]]
            sizes = limits[word + 1] - limits[word]
            begins = np.cumsum(sizes) - sizes
            at = np.repeat(limits[word] - begins, sizes)
            at += np.arange(len(at))
            node = self.code.node[at]
            yield part, begins, at, [_slot(node ^ np.repeat(b[part], sizes), n_slots) for b in self.before]


def _packed(counts: np.ndarray) -> bytes:
    """Counts as 64-bit numbers, compressed: most are 0 or small, and rows of many megabytes strain the JVM."""
    return pa.compress(counts.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(counts: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, decompressed_size=8 * n, codec="zstd", asbytes=True), np.int64)


def _counted(rows: DataFrame, shape: tuple[int, int], add: Callable[[Iterator[pa.RecordBatch], np.ndarray], None]) -> DataFrame:
    """The tables that ``add`` fills in every task, in chunks: per context and slot, how often 0 and 1 followed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape[0], 2 * shape[1]), np.int32)
        add(batches, total)
        part = TaskContext.get().partitionId()
        for k, chunk in enumerate(np.split(total.ravel(), CHUNKS)):
            if chunk.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([k], pa.int32()), pa.array([_packed(chunk)])], names=["part", "chunk", "counts"])

    # Each task fills a whole table, so there are no more tasks than cores.
    return materialize(rows.coalesce(max(1, rows.sparkSession.sparkContext.defaultParallelism))
                       .mapInArrow(count, "part long, chunk int, counts binary"), "context-counts")


def counts_within(words: DataFrame, code: ByteCode, n_slots: int) -> DataFrame:
    """Counts of the contexts within words, over distinct words."""

    def add(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        for spelled in spellings(batches, code):
            for k in range(WITHIN):
                np.add.at(total[k], 2 * spelled.slots(k, n_slots) + spelled.bit, np.int32(1))

    return _counted(words.select("word"), (WITHIN, n_slots), add)


def counts_across(docs: DataFrame, code, n_slots: int) -> DataFrame:
    """Counts of the contexts that reach across words, over whole texts in order."""

    def add(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        for block in text_blocks(batches):
            for _, _, at, slots in Tokens(block, code.value).pieces(n_slots):
                bit = code.value.bit[at]
                for row, slot in zip(total, slots, strict=True):
                    np.add.at(row, 2 * slot + bit, np.int32(1))

    return _counted(docs.select("text"), (ACROSS, n_slots), add)


def log_odds(counts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Per context and slot, the log odds of a 1 in steps of 1 / SCALE; 0 where nothing was counted."""

    size = 2 * math.prod(shape) // CHUNKS

    def adding(finish: Callable[[np.ndarray], bytes]):
        def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for table in tables:
                for k in range(table.num_rows):
                    total += _unpacked(table.column("counts")[k].as_py(), size)
                    key = [table.column(c)[k].as_py() for c in ("part", "chunk")]
            yield pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int32()),
                                              pa.array([finish(total)])], names=["part", "chunk", "counts"])

        return add

    def odds(total: np.ndarray) -> bytes:
        zeros, ones = total.reshape(-1, 2).T
        return np.clip(np.rint(SCALE * np.log((ones + PRIOR) / (zeros + PRIOR))), -127, 127).astype(np.int8).tobytes()

    last = counts.agg(F.max("part")).first()[0] or 0
    while True:  # add up 64 parts at a time
        last //= 64
        counts = (counts.withColumn("part", F.expr("part div 64")).groupBy("part", "chunk")
                  .applyInArrow(adding(_packed if last else odds), "part long, chunk int, counts binary"))
        if not last:
            break
    found = {r.chunk: r.counts for r in counts.collect()}
    empty = bytes(math.prod(shape) // CHUNKS)
    return np.frombuffer(b"".join(found.get(k, empty) for k in range(CHUNKS)), np.int8).reshape(shape)


class Mixer(NamedTuple):
    """``weights`` of the predictors by how many of their contexts are known, and ``observed``: log10
    probability of a 0 and a 1 by the same number and the mixed log odds."""

    weights: np.ndarray
    observed: np.ndarray


def _known(opinions: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(opinions[0]), np.int8)
    for opinion in opinions:
        total += opinion.astype(bool).view(np.int8)
    return total.astype(np.int64)


def _within(spelling: Spelling, odds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The opinions of the predictors within words on every bit, and how many have one."""
    found = [row[spelling.slots(k, len(row))] for k, row in enumerate(odds)]
    return [o * np.float32(1 / SCALE) for o in found], _known(found)


def _across(code: WordCode, at: np.ndarray, slots: list[np.ndarray], odds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The same in text order."""
    found = [row[slot] for row, slot in zip(odds, slots, strict=True)]
    return [code.odds[at], *(o * np.float32(1 / SCALE) for o in found)], _known(found)


def _weighted(opinions, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    total = np.zeros(len(gate), np.float32)
    for opinion, weight in zip(opinions, weights.T, strict=True):
        part = np.ascontiguousarray(weight).take(gate)
        part *= opinion
        total += part
    return np.clip(total, -LIMIT, LIMIT, out=total)


def _fit(rows: DataFrame, n_contexts: int, n_gates: int,
         opinions: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]]) -> Mixer:
    """Mixing weights and the last table, learned on every partition and averaged.

    ``opinions`` gives the predictors' opinions on some bits, how many contexts are known, and the bits.
    """
    shapes = [(n_gates, n_contexts), (n_gates,), (2, n_gates, STEPS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full(shapes[0], 1 / n_contexts, np.float32)
        used, observed = np.zeros(shapes[1]), np.zeros(shapes[2])
        for all_given, all_gates, bits in opinions(batches):
            for start in range(0, len(bits), PIECE):
                part = slice(start, start + PIECE)
                given, gate, bit = [o[part] for o in all_given], all_gates[part], bits[part]
                mixed = _weighted(given, weights, gate)
                error = bit - 1 / (1 + np.exp(-mixed))
                n = np.bincount(gate, minlength=n_gates)
                for i, opinion in enumerate(given):
                    weights[:, i] += RATE * np.bincount(gate, weights=error * opinion, minlength=n_gates) / np.maximum(n, 256)
                used += n
                place = (bit * n_gates + gate) * STEPS + np.rint((mixed + LIMIT) * ((STEPS - 1) / (2 * LIMIT))).astype(np.int64)
                observed += np.bincount(place, minlength=observed.size).reshape(observed.shape)
        values = np.concatenate([(weights * used[:, None]).ravel(), used, observed.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["i", "value"])

    sums = (rows.mapInArrow(learn, "i long, value double")
            .groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").toArrow())["value"].to_numpy()
    sizes = [math.prod(s) for s in shapes]
    weights, used, (zeros, ones) = (v.reshape(s) for v, s in zip(
        np.split(sums if len(sums) else np.zeros(sum(sizes)), np.cumsum(sizes)[:-1]), shapes, strict=True))
    weights = np.where(used[:, None] > 0, weights / np.maximum(used, 1)[:, None], 1 / n_contexts).astype(np.float32)
    steps, cells = np.linspace(-LIMIT, LIMIT, STEPS), np.linspace(-LIMIT, LIMIT, CELLS)
    expected = 1 / (1 + np.exp(-steps))
    one = np.stack([np.interp(cells, steps, row) for row in (ones + 8 * expected) / (zeros + ones + 8)])
    one = (one + 1 / (1 + np.exp(-cells))) / 2
    return Mixer(weights, np.log10(np.stack([1 - one, one])).astype(np.float32))


def _log_probability(given: list[np.ndarray], gate: np.ndarray, bit: np.ndarray, mixer: Mixer) -> np.ndarray:
    """log10 probability of every bit."""
    mixed = _weighted(given, mixer.weights, gate)
    mixed += np.float32(LIMIT + LIMIT / (CELLS - 1))
    mixed *= np.float32((CELLS - 1) / (2 * LIMIT))
    cell = bit * np.int64(len(mixer.weights))
    cell += gate
    cell *= CELLS
    cell += mixed.astype(np.int64)
    return mixer.observed.ravel().take(cell)


def fit_spelling(words: DataFrame, code: ByteCode, odds) -> Mixer:
    """How to mix the predictors within words, learned on words that their counts lack."""

    def opinions(batches):
        for spelled in spellings(batches, code):
            yield *_within(spelled, odds.value), spelled.bit

    return _fit(words.select("word"), WITHIN, WITHIN + 1, opinions)


def fit_order(docs: DataFrame, code, odds) -> Mixer:
    """How to mix the predictors in text order, learned on texts that their counts lack."""

    def opinions(batches):
        for block in text_blocks(batches):
            for _, _, at, slots in Tokens(block, code.value).pieces(odds.value.shape[1]):
                yield *_across(code.value, at, slots, odds.value), code.value.bit[at]

    return _fit(docs.select("text"), ACROSS + 1, ACROSS + 1, opinions)


def score_words(words: DataFrame, code: ByteCode, odds, mixer: Mixer, n_tokens: int, n_distinct: int) -> DataFrame:
    """log10 probability of every distinct word among the rare ones: by its own count, and by its spelling.

    ``n_tokens`` and ``n_distinct`` count the rare words of the training texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.add.reduceat(_log_probability(*_within(s, odds.value), s.bit, mixer), s.limits[:-1], dtype=np.float64)
                      for s in spellings(iter([batch]), code)]
            score = np.concatenate(scores) if scores else np.empty(0)
            if n_tokens and n_distinct:
                again = np.maximum(batch.column("n").to_numpy() - 1, 0)
                with np.errstate(divide="ignore"):
                    score = np.logaddexp(np.log(again / n_tokens), score * math.log(10) + math.log(n_distinct / n_tokens)) / math.log(10)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("hash", "n", "times")), pa.array(score)],
                                             names=["hash", "n", "times", "score"])

    return words.select("hash", "word", "n", "times").mapInArrow(run, "hash long, n long, times long, score double")


def passages(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage starts, as a word's number, and the hash of its words.

    ``hashes`` and ``text`` are each word's hash and the number of its text.
    """
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, _U)
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    before = np.concatenate((np.zeros(1, _U), hashes[:-1]))
    before[new] = 0
    new[1:] |= (mix(before * _U(0x2545F4914F6CDD1D) + hashes) & _U(PASSAGE_MASK))[:-1] == 0
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(text)))
    place = (np.arange(len(text)) - np.repeat(starts, sizes)).astype(_U)
    return starts, mix(np.add.reduceat(mix(hashes + mix(place + _U(1))), starts))


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """One list per text of the values that belong to it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), pa.array(values))


SCHEMA = ("row long, doc_id long, held_out boolean, train boolean, n_tokens long, n_known long, log_counts double, "
          "score double, passages array<long>, scores array<float>, rare array<long>, places array<int>")


def score_texts(docs: DataFrame, shared: DataFrame, code, odds, mixer: Mixer) -> DataFrame:
    """Every text with the summed scores of its words, in all and per passage.

    ``shared`` goes to every task.  Words it lacks are listed in ``rare``, with the number
    of their passage in ``places``.
    """
    table = shared.toArrow()
    order = np.argsort(table["hash"].to_numpy())
    shared_words = docs.sparkSession.sparkContext.broadcast(
        tuple(table[c].to_numpy()[order] for c in ("hash", "n", "score")))
    del table, order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, scores = shared_words.value
        row = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            tokens, n = Tokens(block, code.value), len(block)
            own, text, number = tokens.own, tokens.words.text, tokens.number
            at = np.minimum(np.searchsorted(hashes, tokens.distinct), len(hashes) - 1)
            found = hashes[at] == tokens.distinct
            known, logs, alone = (np.where(found, v, 0)[number] for v in (
                counts[at] > 0, np.log10(counts[at] + 1.0), np.where(tokens.coded, 0, scores[at])))
            score = alone
            for part, begins, bits, slots in tokens.pieces(odds.value.shape[1]):
                score[part] += np.add.reduceat(_log_probability(
                    *_across(code.value, bits, slots, odds.value), code.value.bit[bits], mixer), begins, dtype=np.float64)
            starts, keys = passages(own, text)
            passage_text = text[starts]
            per_passage = np.add.reduceat(score[:len(own)], starts) if len(starts) else np.empty(0)
            rare = np.flatnonzero(~found[number[:len(own)]])
            passage = np.searchsorted(starts, rare, "right") - 1 - np.searchsorted(passage_text, text[rare])
            of = np.append(text, np.arange(n))
            sums = [np.bincount(of, weights=v, minlength=n) for v in (known, logs, score)]
            train = block.rows.column("train").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(n)), block.rows.column("doc_id").cast(pa.int64()), pa.array(~train), pa.array(train),
                 pa.array(tokens.words.counts + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                 _lists(keys.view(np.int64), passage_text, n), _lists(per_passage.astype(np.float32), passage_text, n),
                 _lists(own.view(np.int64)[rare], text[rare], n), _lists(passage.astype(np.int32), text[rare], n)],
                names=[c.split()[0] for c in SCHEMA.split(", ")])
            row += n

    return docs.select("doc_id", "text", "train").mapInArrow(run, SCHEMA)


def _add_rare_words(texts: DataFrame, passage_rows: DataFrame, scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the scores of the words that were not shared, found by a join, to texts and passages."""
    rare = (texts.select("row", F.explode(F.arrays_zip("rare", "places")).alias("w"))
            .select("row", F.col("w.rare").alias("hash"), F.col("w.places").alias("place")).join(scored, "hash"))
    per_passage = materialize(rare.groupBy("row", "place").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"),
        F.sum("score").alias("more")), "rare-words")
    per_text = per_passage.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more_known", "more_logs", "more")))

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    return (texts.join(per_text, "row", "left").withColumns({
                "n_known": plus("n_known", "more_known"), "log_counts": plus("log_counts", "more_logs"),
                "score": plus("score", "more")}),
            passage_rows.join(per_passage.select("row", "place", "more"), ["row", "place"], "left")
            .withColumn("score", plus("score", "more")).drop("more"))


def repeated_passage_gains(texts: DataFrame, passage_rows: DataFrame) -> tuple[DataFrame, float]:
    """By how much (log10) repeated passages make each text likelier than its words do, and
    the log10 share of passages that are left to the words.

    At most COMMON passages make up more than one in COMMON of all; they go to every task,
    so no key of the join holds more than that share of the rows.
    """
    counts = materialize(texts.select("train", F.explode("passages").alias("passage")).groupBy("passage").agg(
        F.count_if("train").alias("n"), F.count("*").alias("times")), "passages", "zstd")
    total, distinct, everything = (v or 0 for v in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("times")).first())
    common = F.col("times") * COMMON > everything
    seen = counts.select("passage", "n")
    marked = passage_rows.join(F.broadcast(seen.where(common)), "passage", "left")
    found = marked.where("n >= 2").unionByName(
        marked.where("n IS NULL").drop("n").join(seen.where(~common & (F.col("n") >= 2)), "passage"))
    weight = F.log10((F.col("n") - 1) / F.lit(max(distinct, 1))) - F.col("score")  # against the words' own
    gain = F.when(weight > 15, weight).otherwise(F.log10(1 + F.pow(F.lit(10.0), F.least(weight, F.lit(15.0)))))
    return found.groupBy("row").agg(F.sum(gain).alias("gain")), math.log10(distinct / total) if total else 0.0


def _slots(n: int, most: int) -> int:
    """A power of two of at least ``n`` slots, within the bounds."""
    return min(max(1 << max(n - 1, 0).bit_length(), MIN_SLOTS), most)


def score_documents(docs: DataFrame, shared_bytes: int = 256 << 20) -> DataFrame:
    """Model and baseline scores of every row of (doc_id, text, train).

    The scored words go to every task while they take at most ``shared_bytes``.  Of a larger
    vocabulary only the most frequent do, as many as fit; the others are joined.
    """
    spark = docs.sparkSession
    tune = F.col("train") & (F.pmod(F.xxhash64("text"), F.lit(8)) == 0)
    docs = docs.select("doc_id", "text", "train", tune.alias("tune"))
    words = materialize(vocabulary(docs), "words")
    size = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count("*"), F.sum("times")).first()
    n_tokens, n_distinct, n_words, all_tokens = (v or 0 for v in size)
    in_order, n_rare, n_coded = word_code(words, n_tokens)
    order = spark.sparkContext.broadcast(in_order)
    spelling = byte_code(words)
    within, across = (WITHIN, _slots(n_distinct, MAX_SLOTS // 4)), (ACROSS, _slots(n_tokens // 4, MAX_SLOTS))
    parts = [(counts_within(words.where(w), spelling, within[1]), counts_across(docs.where(d), order, across[1]))
             for w, d in (("n > tuned", "train AND NOT tune"), ("n > 0 AND n = tuned", "tune"))]
    odds = [spark.sparkContext.broadcast(log_odds(part, shape)) for part, shape in zip(parts[0], (within, across), strict=True)]
    mixers = fit_spelling(words.where("n > 0 AND n = tuned"), spelling, odds[0]), fit_order(docs.where("tune"), order, odds[1])
    odds = [spark.sparkContext.broadcast(log_odds(a.unionByName(b), shape))
            for a, b, shape in zip(*parts, (within, across), strict=True)]
    scored = materialize(score_words(words, spelling, odds[0], mixers[0], n_rare, n_distinct - n_coded), "scored-words")
    all_shared = 24 * n_words <= shared_bytes
    # Fewer than k words can each make up more than one in k of all.
    shared = F.lit(all_shared) | (F.col("times") * (shared_bytes // 24) > all_tokens) | (F.col("hash") == 0)
    if not n_words:
        scored = spark.createDataFrame([(0, 0, 0, 0.0)], scored.schema)
    narrow = scored.where(shared).select("hash", F.col("n").cast("int" if n_tokens < 1 << 31 else "long").alias("n"),
                                         F.col("score").cast("float").alias("score"))
    texts = materialize(score_texts(docs, narrow, order, odds[1], mixers[1]), "scored-texts", "zstd")
    passage_rows = texts.select("row", F.posexplode(F.arrays_zip("passages", "scores")).alias("place", "p")).select(
        "row", "place", F.col("p.passages").alias("passage"), F.col("p.scores").cast("double").alias("score"))
    n_passages = F.size("passages")
    if not all_shared:
        # What the code says of a frequent word is in the text's score already.
        alone = F.when((F.col("n") > 1) & (F.col("n") * COMMON_WORDS >= n_tokens), 0.0).otherwise(F.col("score"))
        texts, passage_rows = _add_rare_words(texts, passage_rows, scored.where(~shared).withColumn("score", alone))
    gains, left = repeated_passage_gains(texts, passage_rows)
    return texts.join(gains, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(n_tokens + n_distinct + 1)).alias("base_score"),
        (F.col("score") + n_passages * left + F.coalesce("gain", F.lit(0.0))).alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(docs.select("doc_id", "text", (~held_out).alias("train")))
