"""Encode texts with a SentencePiece BPE vocabulary, and decode them, a batch at a time.

The distinct words of a batch are written one after the other and indexed by a suffix
array.  A binary search then finds, for every piece of the vocabulary, the range of
suffixes that begin with it: all its occurrences.  These edges are sorted by word, merge
priority and position and relaxed: in each round every word takes its best edge that
joins exactly two current symbols, until none is left.  That is the order in which the
vocabulary's own merges apply, so the result equals the reference encoder's.

A null text stays null, an empty one has no pieces.  Characters outside the vocabulary
become byte pieces, so decoding restores every text (a literal "▁" reads as a space).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rankmart.llm.blocks import TextBlock, text_blocks

MARK = "▁"
SPACE_RUNS = -1e8  # pieces scored below merge last, and strictly from left to right
BLOCK_BYTES = 3 << 19
_U = np.uint64


def _concat(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of ``data``, one after the other."""
    limits = np.cumsum(sizes) - sizes
    return data[np.arange(int(sizes.sum())) + np.repeat(starts - limits, sizes)]


class Pieces:
    """A vocabulary: the bytes, merge priority and length of every piece."""

    def __init__(self, model: bytes):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = own.get_piece_size()
        self.byte_id = np.full(256, -1)
        self.text = [b""] * n
        merged: list[int] = []
        for i in range(n):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (own.is_control(i) or own.is_unknown(i)):
                self.text[i] = piece.encode()
                merged.append(i)
        scores = np.array([own.get_score(i) for i in range(n)])
        self.rank = np.unique(-scores, return_inverse=True)[1]
        self.tied = scores < SPACE_RUNS
        self.size = np.array([len(t) for t in self.text], np.int32)
        decoded = [t.replace(MARK.encode(), b" ") for t in self.text]
        self.plain = np.frombuffer(b"".join(decoded), np.uint8)
        self.plain_size = np.array([len(t) for t in decoded])
        self.plain_start = np.cumsum(self.plain_size) - self.plain_size
        self.short = np.array([i for i in merged if self.size[i] <= 8])
        self.low = np.array([int.from_bytes(self.text[i].ljust(8, b"\0"), "big") for i in self.short], _U)
        self.high = np.array([int.from_bytes(self.text[i].ljust(8, b"\xff"), "big") for i in self.short], _U)
        self.long = [i for i in merged if self.size[i] > 8]

    def occurrences(self, text: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece occurs, and which piece: ranges of the suffix array."""
        padded = np.concatenate((text, np.zeros(16, np.uint8))).astype(_U)
        head = np.zeros(len(text) + 8, _U)
        for k in range(8):
            head = (head << _U(8)) | padded[k:k + len(head)]
        first, second = head[chars], head[chars + 8]
        order = np.argsort(first)
        first, second, suffixes = first[order], second[order], chars[order]
        begin, end = np.searchsorted(first, self.low), np.searchsorted(first, self.high, "right")
        places = [_concat(suffixes, begin, end - begin)]
        pieces = [np.repeat(self.short.astype(np.int32), end - begin)]
        raw = text.tobytes()
        starts = np.array([int.from_bytes(self.text[i][:8], "big") for i in self.long], _U)
        begin, end = np.searchsorted(first, starts), np.searchsorted(first, starts, "right")
        for k in np.flatnonzero(begin < end):
            piece = self.text[i := self.long[k]]
            own = second[begin[k]:end[k]]
            low, high = (_U(int.from_bytes(piece[8:16].ljust(8, fill), "big")) for fill in (b"\0", b"\xff"))
            found = suffixes[begin[k]:end[k]][(own >= low) & (own <= high)]
            if len(piece) > 16:
                found = np.array([p for p in found.tolist() if raw.startswith(piece, p)], np.int32)
            places.append(found)
            pieces.append(np.full(len(found), i, np.int32))
        return np.concatenate(places), np.concatenate(pieces)

    def encode_words(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, and how many each has.  A 0xFF byte follows every word."""
        chars = np.flatnonzero(((text & 0xC0) != 0x80) & (text != 0xFF)).astype(np.int32)
        places, pieces = self.occurrences(text, chars)
        border = np.zeros(len(text) + 1, bool)
        border[chars] = True
        border[np.flatnonzero(text == 0xFF)] = True
        token = np.full(len(text), -1)
        after = np.cumsum(border, dtype=np.int32)
        single = after[places + self.size[pieces] - 1] == after[places]
        token[places[single]] = pieces[single]
        places, pieces = places[~single], pieces[~single]
        word_at = np.zeros(len(text), np.int32)
        word_at[starts[1:]] = 1
        word_at = np.cumsum(word_at, dtype=np.int32)
        word = word_at[places]
        key = (word.astype(_U) << _U(40)) | (self.rank[pieces].astype(_U) << _U(24)) | np.minimum(
            places - starts[word], (1 << 24) - 1).astype(_U)
        order = np.argsort(key)
        places, pieces, word = places[order], pieces[order], word[order]
        ends = places + self.size[pieces]
        while len(places):
            inner = np.cumsum(border, dtype=np.int32)
            inside = inner[ends - 1] - inner[places]
            open_ = border[places] & border[ends] & (inside > 0)
            places, pieces, word, ends, inside = (x[open_] for x in (places, pieces, word, ends, inside))
            ready = np.flatnonzero(inside == 1)
            if not len(ready):
                break
            own, rank = word[ready], self.rank[pieces[ready]]
            first = np.ones(len(ready), bool)
            first[1:] = own[1:] != own[:-1]
            lead = np.flatnonzero(first)[np.cumsum(first) - 1]
            best = (rank == rank[lead]) & (~self.tied[pieces[ready]] | first)
            taken = ready[best]
            # Occurrences of one piece can overlap ("aa" in "aaa"): of a chain, take every other one.
            overlap = np.zeros(len(taken), bool)
            overlap[1:] = (places[taken][1:] < ends[taken][:-1]) & (word[taken][1:] == word[taken][:-1])
            link = np.arange(len(taken))
            taken = taken[(link - np.maximum.accumulate(np.where(overlap, 0, link))) % 2 == 0]
            a, b = places[taken], ends[taken]
            token[a] = pieces[taken]
            sizes = b - a - 1
            border[_concat(np.arange(len(border)), a + 1, sizes)] = False
        begin = np.flatnonzero(border[:-1] & (text != 0xFF))
        stop = np.append(begin[1:], len(text))
        ids = token[begin]
        unknown = ids < 0
        width = np.ones(len(ids), np.int64)
        if unknown.any():  # characters without a piece: one id for each of their bytes
            limits = np.searchsorted(chars, begin[unknown], "right")
            stop = np.append(chars, len(text))[limits]
            stop = np.minimum(stop, np.flatnonzero(text == 0xFF)[np.searchsorted(np.flatnonzero(text == 0xFF), begin[unknown])])
            width[unknown] = stop - begin[unknown]
            spelled = self.byte_id[_concat(text, begin[unknown], width[unknown])]
            ids = np.repeat(ids, width)
            ids[np.repeat(unknown, width)] = spelled
        owner = np.repeat(word_at[begin], width)
        return ids, np.bincount(owner, minlength=len(starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and how many each has."""
        full = pc.not_equal(pc.binary_length(texts), 0)
        marked = pc.replace_substring(texts, " ", MARK)
        marked = pc.if_else(full, pc.binary_join_element_wise(MARK, marked, ""), "")
        block = TextBlock.of(marked)
        data = block.data
        mark = np.zeros(len(data) + 3, bool)
        if len(data) >= 3:
            mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        begins = mark[3:] & ~mark[:-3]
        begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(data))
        _, first, number = np.unique(block.hashes(starts, ends, lower=False), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        limits = np.cumsum(sizes + 1) - sizes - 1
        words = np.full(int((sizes + 1).sum()), 0xFF, np.uint8)
        words[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = _concat(data, starts[first], sizes)
        ids, counts = self.encode_words(words, limits)
        where = np.cumsum(counts) - counts
        text = np.searchsorted(block.offsets, starts, "right") - 1
        return (_concat(ids, where[number], counts[number]),
                np.bincount(text, weights=counts[number], minlength=len(texts)).astype(np.int64))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids, without the space that encoding puts first."""
        data = _concat(self.plain, self.plain_start[ids], self.plain_size[ids]).tobytes()
        sizes = np.concatenate(([0], np.cumsum(self.plain_size[ids])))
        limits = sizes[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[a + 1:b].decode("utf-8", "replace") for a, b in zip(limits[:-1], limits[1:], strict=True)]


@lru_cache(maxsize=1)
def _pieces(name: str) -> Pieces:
    with open(SparkFiles.get(name), "rb") as f:
        return Pieces(f.read())


def _shared(spark: SparkSession, model: str | None) -> str:
    """Send the vocabulary file to every executor; return the name it has there."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, the piece ids of its text, and whether decoding them restores the text."""
    name = _shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            texts = block.rows.column("text")
            ids, counts = _pieces(name).encode(texts.fill_null(""))
            limits = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(limits), pa.array(ids.astype(np.int32)), mask=texts.is_null())
            back = _pieces(name).decode(ids, counts)
            same = pc.equal(pa.array(back, pa.string()), pc.replace_substring(texts.fill_null("").cast(pa.string()), MARK, " "))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").cast(pa.int64()), pa.array(counts), lists, same],
                names=["doc_id", "n_pieces", "pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and the text that its pieces spell."""
    name = _shared(encoded.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            texts = _pieces(name).decode(lists.flatten().to_numpy(), counts.astype(np.int64))
            texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids of the SentencePiece vocabulary."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
