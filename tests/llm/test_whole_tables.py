"""Whole tables through the operators' queries, against plain Python versions of their counts."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rankmart.llm import decontamination, license_scan, personal_data, quality_rules, web_archive, word_scores

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return dict(map(tuple, spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()))


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_licence_phrases(spark, odd, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = {}
    for doc_id, text in texts.items():
        words = ALNUM.findall(lower(text))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        want[doc_id] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
    assert rows(license_scan.license_scan(spark, odd), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_baseline_of_word_counts(spark, odd, texts):
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in texts.items()}
    train = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in own)
    total = train.total()
    got = rows(word_scores.language_model_scores(spark, odd), "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    for i, own in tokens.items():
        score = sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in own)
        assert got[i][:4] == (zlib.crc32(str(i).encode()) % 7 == 2, len(own), sum(t in train for t in own), total)
        assert got[i][4] == pytest.approx(score)


def test_words_inside_benchmark_windows(spark, odd, texts):
    windows: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = ALNUM.findall(lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item_id))
    sizes, want = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        words, hit, items = ALNUM.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc_id] = len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)
    assert rows(decontamination.benchmark_passages(spark, odd), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_personal_data(spark, odd, texts):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    want = {}
    for doc_id, text in texts.items():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, right)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if right(m)]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        want[doc_id] = (*(sum(s[3] == kind for s in spans) for kind in kinds), hashlib.sha256(joined.encode()).hexdigest())
    assert rows(personal_data.personal_data(spark, odd), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_text_counts(spark, odd, texts):
    want = {}
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        want[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                        len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert rows(quality_rules.quality_rules(spark, odd), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want


def test_archived_payloads(spark, odd):
    pages = {i: (html or "").encode() for i, html in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {i: (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first[data] == i else "revisit",
                None if first[data] == i else first[data]) for i, data in pages.items()}
    got = web_archive.archived_pages(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
