"""Find and mask personal data, also where a text disguises it, with exact source offsets.

Two passes over every text:

1. Plain detection of e-mail addresses, IPv4 addresses, payment card numbers (with
   their check digit) and international phone numbers.
2. Deobfuscation. A chain of small rewriting steps turns look-alike letters and digits
   into ASCII, spelled digits ("four two ...") into digits, and "[at]" / " dot " into
   ``@`` / ``.``. Each step records which source characters every output character came
   from. The same detectors then run on the rewritten text, and what they find is
   mapped back to the source. A find that overlaps one from the first pass is dropped,
   unless it covers it and more.

Offsets are code points of the source text, end exclusive.  A null text is empty
and has no spans.  Rows are independent, so repeated or null ids need no care.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

# "@" and what follows; the part before "@" is read backwards from there, which keeps
# the search linear on long runs of letters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def detect(text: str) -> list[Span]:
    """Undisguised personal data: leftmost, non-overlapping within each kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-3].strip("0") for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return spans


# Cyrillic and Greek letters that look like Latin ones, in alphabetical order of the Latin letter.
_LOOK_ALIKE = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o",
               "ο": "o", "р": "p", "ѕ": "s", "ν": "v", "х": "x", "у": "y", "․": ".", "＠": "@", "﹫": "@"}
# Capitals, Cyrillic and then Greek.
_LOOK_ALIKE |= dict(zip("\u0410\u0412\u0421\u0415\u050c\u041d\u0406\u04c0\u0408\u041a\u041c\u041e\u0420\u051a\u0405\u0422\u051c\u0425\u0423\u04ae",
                        "ABCEGHIIJKMOPQSTWXYY", strict=True))
_LOOK_ALIKE |= dict(zip("\u0391\u0392\u0395\u0397\u0399\u039a\u039c\u039d\u039f\u03a1\u03a4\u03a7\u03a5\u0396",
                        "ABEHIKMNOPTXYZ", strict=True))
# Full-width forms of the printable ASCII characters.
_LOOK_ALIKE |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(_DIGIT_WORDS)
_AT = r"[ ]{0,3}(?:\[at\]|\(at\)|\{at\}|<at>)[ ]{0,3}"
_DOT = r"[ ]{0,3}(?:\[dot\]|\(dot\)|\{dot\}|<dot>)[ ]{0,3}"
_NAME = r"[A-Za-z0-9_%+-]+"

# Each step: what to look for, and what the found characters become.
_GLYPHS = re.compile("[" + re.escape("".join(_LOOK_ALIKE)) + "]")
_SPELLED = re.compile(rf"(?i)\b(?:{_DIGIT})(?:[ -](?:{_DIGIT}|[0-9]))+\b")
_SPELLED_ONE = re.compile(rf"(?i)(?:{_DIGIT})[ -]?|[ -]")
_MARKED = re.compile(rf"(?i){_AT}|{_DOT}")
# A plain " at " counts only before a domain with a disguised dot.
_PLAIN_AT = re.compile(rf"(?i)(?<=[A-Za-z0-9_%+-]) at (?={_NAME}(?:\.{_NAME})*(?: dot |{_DOT}){_NAME})")
_PLAIN_DOT = re.compile(rf"(?i)(?<=[A-Za-z0-9])( dot )(?={_NAME})")
# A plain " dot " counts only in an address: after an "@" part, or before one.
_BEFORE_DOT = re.compile(r"@[A-Za-z0-9-]+(?:(?:\.| dot )[A-Za-z0-9-]+)*$")
_AFTER_DOT = re.compile(r"[A-Za-z0-9_%+-]{1,64}(?:(?:\.| dot )[A-Za-z0-9_%+-]{1,64}){0,4}@")
_TRIGGER = re.compile(rf"(?i){_GLYPHS.pattern}|[\[({{<](?:at|dot)[\])}}>]| dot |\b(?:{_DIGIT})[ -](?:{_DIGIT}|[0-9])\b")


class Aligned:
    """A rewritten text that knows, for each of its pieces, where in the source it stood.

    ``marks`` holds (position here, source start, source end) of pieces in order; inside a
    piece as long as its source, characters correspond one to one.
    """

    def __init__(self, text: str, marks: list[tuple[int, int, int]]):
        self.text, self.marks = text, marks
        self._at = [m[0] for m in marks]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._one(start)[0], self._one(end - 1)[1]

    def _one(self, at: int) -> tuple[int, int]:
        i = bisect_right(self._at, at) - 1
        here, a, b = self.marks[i]
        length = (self._at[i + 1] if i + 1 < len(self._at) else len(self.text)) - here
        return (a + at - here, a + at - here + 1) if length == b - a else (a, b)

    def rewrite(self, edits: Iterator[tuple[int, int, str]]) -> Aligned:
        """Replace [start, end) by a string, for edits in order, and keep the alignment."""
        out: list[str] = []
        marks: list[tuple[int, int, int]] = []
        size = last = 0

        def keep(a: int, b: int) -> None:
            nonlocal size
            while a < b:  # copied text keeps the pieces it consisted of
                i = bisect_right(self._at, a) - 1
                stop = min(b, self._at[i + 1] if i + 1 < len(self._at) else len(self.text))
                marks.append((size, *self.source(a, stop)))
                out.append(self.text[a:stop])
                size += stop - a
                a = stop

        for start, end, new in edits:
            keep(last, start)
            if new:
                marks.append((size, *self.source(start, end)))
                out.append(new)
                size += len(new)
            last = end
        keep(last, len(self.text))
        return Aligned("".join(out), marks)


def _digits(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _SPELLED.finditer(text):
        for m in _SPELLED_ONE.finditer(text, run.start(), run.end()):
            yield m.start(), m.end(), _DIGIT_WORDS.get(m[0].strip(" -").lower(), "")


STEPS: tuple[Callable[[str], Iterator[tuple[int, int, str]]], ...] = (
    lambda t: ((m.start(), m.end(), _LOOK_ALIKE[m[0]]) for m in _GLYPHS.finditer(t)),
    _digits,
    lambda t: ((m.start(), m.end(), "@") for m in _PLAIN_AT.finditer(t)),
    lambda t: ((m.start(), m.end(), "@" if "at" in m[0].lower() else ".") for m in _MARKED.finditer(t)),
    lambda t: ((m.start(1), m.end(1), ".") for m in _PLAIN_DOT.finditer(t)
               if _BEFORE_DOT.search(t, max(0, m.start() - 64), m.start()) or _AFTER_DOT.match(t, m.end())),
)


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only the rewritten text shows, as spans of the source."""
    if not _TRIGGER.search(text):
        return []
    aligned = Aligned(text, [(0, 0, len(text))])
    for step in STEPS:
        edits = list(step(aligned.text))
        if edits:
            aligned = aligned.rewrite(iter(edits))
    taken = sorted(plain)
    starts, reach = [s[0] for s in taken], []
    for s in taken:
        reach.append(max(s[1], reach[-1]) if reach else s[1])
    found = []
    for start, end, kind in detect(aligned.text):
        a, b = aligned.source(start, end)
        known = taken[bisect_right(reach, a):bisect_right(starts, b - 1)]
        if all(a <= s[0] and s[1] <= b and b - a > s[1] - s[0] for s in known if s[1] > a):
            found.append((a, b, kind))
    return found


def joined(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans as one."""
    out, last = [], 0
    for start, end, kind in sorted(spans):
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*out, text[last:]]) if spans else text


SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
          "spans string, n_disguised long, masked_text string")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            plain = detect(text)
            hidden = disguised(text, plain)
            counts = [sum(s[2] == kind for s in plain) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(joined(plain).encode()).hexdigest(),
                         joined(plain + hidden), len(hidden), masked(text, plain + hidden)))
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names[1:]]
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns, types)], names=names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of undisguised data, all spans, and the masked text."""
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def mask_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                plain = detect(text) if text else []
                texts.append(masked(text, plain + disguised(text, plain)) if text else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document, as spans of its text."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("masked_text")
