"""Line-first cleaning: judge every line, drop the failing ones, then judge the document.

A line fails when it is
- *navigation*: menu separators (``|``, ``>``, ``»``, ``·``) are frequent among its words;
- *boilerplate*: it holds a phrase of cookie, script or copyright notices and is short;
- *symbols*: it has more ``#*$%&|<>`` characters than ``max_symbol_share`` of its words;
- *fragment*: several words without any punctuation mark that ends or divides a sentence,
  in a text that otherwise has such marks.  Where fragments hold more than
  ``max_fragment_share`` of the words, as in verse or transcripts, they are its style and stay.

A document is rejected when the lines removed for other reasons than missing punctuation
held more than ``max_lost_share`` of its words, or when the text as a whole is too short or repeats itself (five-word
windows found twice cover more than a fifth of its words).

Null and empty texts have no words and are rejected.  Every input row gives one
output row; rows with equal or null ids are judged separately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankmart.llm.blocks import WHITE_SPACE, Spans, TextBlock, text_blocks, windows

SYMBOLS = b"#*$%&|<>"
MENU_MARKS = re.compile(rb"[|>]|\xc2[\xbb\xb7]|\xe2\x80[\xba\xa2]|\xe2\x86\x92")
# Marks outside ASCII that end or divide sentences, by script, as code points.
SCRIPT_MARKS = {
    "general": "2026 203C 203D 2047 2048 2049 2E2E 2E3C 2E41", "Greek": "037E 0387", "Armenian": "055C 055D 055E 0589",
    "Hebrew": "05C3", "Arabic": "060C 061B 061D 061E 061F 06D4", "Syriac": "0700 0701 0702 0703 0704 0705 0706 0707 0708 0709 070A 070C",
    "NKo": "07F8 07F9", "Samaritan": "0830 0831 0832 0833 0834 0835 0837 0838 0839 083A 083B 083C 083D 083E", "Mandaic": "085E",
    "Indic": "0964 0965", "Sinhala": "0DF4", "Thai": "0E5A 0E5B", "Tibetan": "0F08 0F0D 0F0E 0F0F 0F10 0F11 0F12",
    "Myanmar": "104A 104B", "Georgian": "10FB", "Ethiopic": "1362 1363 1364 1365 1366 1367 1368", "Canadian": "166E",
    "Philippine": "1735 1736", "Khmer": "17D4 17D5 17D6 17DA", "Mongolian": "1802 1803 1804 1805 1808 1809", "Limbu": "1944 1945",
    "Tai Tham": "1AA8 1AA9 1AAA 1AAB", "Balinese": "1B5A 1B5B 1B5D 1B5E 1B5F 1B7D 1B7E", "Lepcha": "1C3B 1C3C 1C3D 1C3E 1C3F",
    "Ol Chiki": "1C7E 1C7F", "CJK": "3001 3002 FE10 FE11 FE12 FE13 FE14 FE15 FE16 FE50 FE51 FE52 FE54 FE55 FE56 FE57 "
    "FF01 FF0C FF0E FF1A FF1B FF1F FF61 FF64", "Lisu": "A4FE A4FF", "Vai": "A60D A60E A60F", "Bamum": "A6F3 A6F4 A6F5 A6F6 A6F7",
    "Phags-pa": "A876 A877", "Saurashtra": "A8CE A8CF", "Kayah Li": "A92F", "Javanese": "A9C7 A9C8 A9C9",
    "Cham": "AA5D AA5E AA5F", "Meetei Mayek": "AAF0 AAF1 ABEB", "Chakma": "11141 11142 11143", "Adlam": "1E95E 1E95F"}


def _sentence_marks() -> re.Pattern[bytes]:
    """One pattern for all marks in UTF-8; ASCII bytes are settled by its first part."""
    ends: dict[bytes, bytes] = {}
    for code in " ".join(SCRIPT_MARKS.values()).split():
        mark = chr(int(code, 16)).encode()
        ends[mark[:-1]] = ends.get(mark[:-1], b"") + mark[-1:]
    firsts = bytes(sorted({start[0] for start in ends}))
    others = b"|".join(re.escape(start) + b"[" + last + b"]" for start, last in ends.items())
    return re.compile(b"[.!?,;:]|(?=[" + firsts + b"])(?:" + others + b")")


SENTENCE_MARKS = _sentence_marks()
BOILERPLATE = re.compile(
    rb"(?i)cookie (?:policy|settings)|uses cookies|accept (?:all )?cookies|enable javascript"
    rb"|all rights reserved|privacy policy|terms of (?:use|service)|skip to (?:main )?content"
    rb"|sign up for our newsletter|subscribe to our|share (?:this )?on (?:facebook|twitter)"
    rb"|click here to|back to top|lorem ipsum")

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, n_lines long, "
          "n_failed_lines long, n_lost_words long, clean_text string")


@dataclass(frozen=True)
class LineRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5
    max_symbol_share: float = 0.5
    menu_share: float = 0.25
    notice_words: int = 30
    fragment_words: int = 8
    max_fragment_share: float = 0.2


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its counts, the verdict, and the text without failed lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield judge_block(block, rules)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_clean(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with all their columns and the failed lines taken out of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            judged = judge_block(block, rules)
            at = block.rows.schema.get_field_index("text")
            cleaned = judged.column("clean_text").cast(block.rows.schema.field(at).type)
            yield block.rows.set_column(at, block.rows.schema.field(at), cleaned).filter(judged.column("kept"))

    return docs.mapInArrow(run, docs.schema)


def distinct_per_text(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=n)


def repeated_words(block: TextBlock, words: Spans, size: int = 5) -> np.ndarray:
    """Per text, the words inside windows of ``size`` words that the text has twice or more."""
    hashes, starts = windows(block.hashes(words.starts, words.ends, lower=False), words, size)
    keyed = hashes + words.text[starts].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(keyed), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    step = np.zeros(len(words.starts) + 1, np.int64)
    hit = starts[again]
    np.add.at(step, hit, 1)
    np.add.at(step, hit + size, -1)
    return np.bincount(words.text[np.cumsum(step[:-1]) > 0], minlength=len(block))


def failed_lines(block: TextBlock, lines: Spans, line_words: np.ndarray, n_words: np.ndarray,
                 rules: LineRules) -> tuple[np.ndarray, np.ndarray]:
    """Which lines fail as fragments only, and which fail another rule."""
    data, n = block.data.tobytes(), len(lines.starts)

    def per_line(pattern: re.Pattern[bytes]) -> np.ndarray:
        at = np.fromiter((m.start() for m in pattern.finditer(data)), np.int64)
        return np.bincount(np.searchsorted(lines.starts, at, "right") - 1, minlength=n) if len(at) else np.zeros(n, np.int64)

    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    marks = block.running(table[block.data])
    symbols = marks[lines.ends] - marks[lines.starts]
    menu = per_line(MENU_MARKS) > rules.menu_share * line_words
    notice = (per_line(BOILERPLATE) > 0) & (line_words <= rules.notice_words)
    fragment = (per_line(SENTENCE_MARKS) == 0) & (line_words >= rules.fragment_words)
    other = (line_words > 0) & (menu | notice | (symbols > rules.max_symbol_share * line_words))
    fragment &= ~other
    held = np.bincount(lines.text, weights=fragment * line_words, minlength=len(block))
    return fragment & (held <= rules.max_fragment_share * n_words)[lines.text], other


def judge_block(block: TextBlock, rules: LineRules) -> pa.RecordBatch:
    n = len(block)
    words, lines = block.words(WHITE_SPACE, lower=False), block.lines()
    n_words = words.counts
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    code_points = (block.data & 0xC0) != 0x80
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    worded = line_words > 0
    line_hashes = block.hashes(lines.starts, lines.ends, lower=False)[worded]
    line_text = lines.text[worded]
    n_dup = np.bincount(line_text, minlength=n) - distinct_per_text(line_hashes, line_text, n)
    n_repeat = repeated_words(block, words)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)

    fragments, others = failed_lines(block, lines, line_words, n_words, rules)
    failed = fragments | others
    lost, judged = (np.bincount(lines.text, weights=f * line_words, minlength=n).astype(np.int64) for f in (failed, others))
    kept = ~base_failed & (judged <= rules.max_lost_share * n_words)
    texts = block.rows.column("text").to_pylist()
    for i in np.unique(lines.text[failed]):
        a, b = lines.bounds[i], lines.bounds[i + 1]
        texts[i] = b"\n".join(block.data[s:e].tobytes() for s, e, bad in
                              zip(lines.starts[a:b], lines.ends[a:b], failed[a:b], strict=True)
                              if not bad).decode("utf-8", "replace")
    columns = [n_words, block.count(code_points & ~space[block.data]), block.count(symbol[block.data]),
               n_dup, n_repeat]
    return pa.RecordBatch.from_arrays(
        [block.rows.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns),
         pa.array(base_failed), pa.array(kept), pa.array(lines.counts, pa.int64()),
         pa.array(np.bincount(lines.text, weights=failed, minlength=n).astype(np.int64)),
         pa.array(lost), pa.array(texts, pa.string())],
        names=[c.split()[0] for c in SCHEMA.split(", ")])


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality verdicts and their counts for every document."""
    judged = clean_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.drop("clean_text")
