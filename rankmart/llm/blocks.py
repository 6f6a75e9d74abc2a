"""Whole Arrow batches of text as flat byte arrays, for numpy code inside tasks.

Spark hands a task its rows as Arrow batches.  ``text_blocks`` cuts them into
blocks of whole texts of half a megabyte, so that the arrays derived from a
block stay small whatever the batch size; one very long text is a block of its
own.  A null text counts as empty.  Words, lines and their hashes are then
computed for a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10

WHITE_SPACE = b" \t\n\v\f\r"
# Everything in ASCII but digits and lower-case letters (applied after lower-casing).
NOT_ALNUM = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_known_powers: list[np.ndarray] = [np.ones(1, _U)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least up to the n-th; kept for the next block."""
    if len(_known_powers[0]) <= n:
        for k, m in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            p = np.full(n + n // 8 + 2, m, _U)
            p[0] = 1
            _known_powers[k] = np.multiply.accumulate(p)
    return _known_powers


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))


class Spans:
    """Byte ranges [start, end) in a block, in order, none crossing a text's end.

    ``bounds[i]:bounds[i + 1]`` are the spans of text ``i``; ``text`` is each span's text.
    """

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.counts)


class TextBlock:
    """Some whole texts: ``data`` holds their UTF-8 bytes, ``offsets`` their limits."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.rows, self.data, self.offsets = rows, data, offsets
        self._sums: dict[bool, np.ndarray] = {}

    @classmethod
    def of(cls, texts: list[str | None] | pa.Array) -> TextBlock:
        """A block of the given texts."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        rows = pa.RecordBatch.from_arrays([texts], names=["text"])
        return next(text_blocks(iter([rows]), block_bytes=1 << 62), cls(rows, np.empty(0, np.uint8), np.zeros(1, np.int64)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes the mask marks."""
        return np.diff(self.running(mask)[self.offsets])

    def running(self, mask: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))

    def words(self, separators: bytes, lower: bool = True) -> Spans:
        """Maximal runs of bytes outside ``separators``."""
        table = np.ones(256, bool)
        table[list(separators)] = False
        inside = table[self.lowered() if lower else self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        edge = self.offsets[:-1][full]
        first[edge] = inside[edge]
        edge = self.offsets[1:][full] - 1
        last[edge] = inside[edge]
        return Spans(np.flatnonzero(first), np.flatnonzero(last) + 1, self.offsets)

    def lines(self) -> Spans:
        """The \\n-separated lines of every text, empty ones left out."""
        return self.words(b"\n", lower=False)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """64-bit hashes of byte ranges: equal exactly when the bytes are, but for chance."""
        forward, back = _powers(len(self.data))
        if lower not in self._sums:
            codes = _BYTE_CODES[self.lowered() if lower else self.data]
            codes *= forward[:len(codes)]
            self._sums[lower] = np.concatenate((np.zeros(1, _U), np.cumsum(codes, dtype=_U)))
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(_U))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of whole texts of about ``block_bytes``, with the rows they came from."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        if values.null_count:
            values = values.fill_null("")
        wide = np.int64 if pa.types.is_large_string(values.type) else np.int32
        _, limits, data = values.buffers()
        offsets = np.frombuffer(limits, wide)[values.offset:values.offset + len(values) + 1].astype(np.int64)
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        at = 0
        while at < len(values):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
            end = min(end, len(values))
            yield TextBlock(batch.slice(at, end - at), flat[offsets[at]:offsets[end]],
                            offsets[at:end + 1] - offsets[at])
            at = end


def windows(hashes: np.ndarray, spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive spans of one text, and where each window starts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, _U), np.empty(0, np.int64)
    starts = np.flatnonzero(spans.text[:n] == spans.text[size - 1:])
    total = np.zeros(n, _U)
    for k in range(size):
        total = total * _U(0x2545F4914F6CDD1D) + hashes[k:n + k]
    return mix(total[starts]), starts
