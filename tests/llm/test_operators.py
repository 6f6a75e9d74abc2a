"""The text corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile

import pyarrow as pa
import pytest
from rankmart.llm import license_scan, personal_data, web_archive, word_scores
from rankmart.llm.decontamination import SearchOptions, contamination, find_passages
from rankmart.llm.piece_encoding import Pieces, decode_documents, encode_documents
from rankmart.llm.quality_rules import SENTENCE_MARKS, clean_documents, keep_clean
from rankmart.llm.repeated_passages import _cut_runs, remove_repeats
from rankmart.llm.similar_texts import Similarity, similar_texts

LONG = " ".join(f"word{i * i % 97} and{i}" for i in range(150)) + "."
ROWS = [  # made up: nulls, repeated ids and rows, copies, near copies, unusual characters
    (1, LONG), (2, LONG), (2, LONG), (3, LONG.replace("and7 ", "changed ")), (None, LONG[:900]), (5, None), (None, None),
    (6, ""), (7, " \n\t"), (8, "one"), (9, "One"), (10, "é" * 300), (11, "日本語 😀 text " * 20), (12, "a" * 5000)]


@pytest.fixture(scope="module")
def docs(spark):
    path = f"{tempfile.mkdtemp(prefix='llm-docs-')}/docs"
    clashing = [(*row, "x", 1) for row in ROWS]
    spark.createDataFrame(clashing, "doc_id long, text string, n_words string, place int").coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_quality_rules(docs, empty):
    got = clean_documents(docs).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: r.kept for r in got if r.doc_id in (1, 5, 6, 8)} == {1: True, 5: False, 6: False, 8: False}
    assert keep_clean(docs).columns == docs.columns
    assert clean_documents(empty).count() == 0


def test_menu_lines_are_removed(spark):
    text = "This is a sentence, and it has enough words to stay.\nHome | News | About | Contact\nAnother good line ends here."
    row = clean_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and "Home" not in row.clean_text and row.n_failed_lines == 1


def test_licenses(spark, docs, empty):
    text = "Licensed under the Apache License, Version 2.0. SPDX-License-Identifier: MIT. MIT\n license"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {d.label for d in found.licenses} == {"apache-2.0", "mit"}
    assert [d.label for d in found.mentions] == ["mit", "apache"] and len(found.licenses) == 3
    assert license_scan.scan_licenses(docs).count() == len(ROWS)
    assert license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize(("text", "hidden"), [  # made-up addresses and numbers
    ("mail jane dot doe at example dot com today", "jane dot doe at example dot com"),
    ("jane [at] example [dot] com", "jane [at] example [dot] com"), ("jаne@example.com", "jаne@example.com"),
    ("+four four 1234567 eight nine", "+four four 1234567 eight nine"), ("we met at home", None)])
def test_disguised_personal_data(text, hidden):
    plain = personal_data.detect(text)
    found = [text[a:b] for a, b, _ in personal_data.disguised(text, plain)]
    assert hidden in [*found, *(text[a:b] for a, b, _ in plain), None]
    assert hidden is None or hidden[-6:] not in personal_data.masked(text, plain + personal_data.disguised(text, plain))


def test_personal_data_rows(docs, empty):
    assert personal_data.find_personal_data(docs).count() == len(ROWS)
    assert _sorted(personal_data.mask_documents(docs).collect()) == _sorted(docs.collect())
    assert personal_data.find_personal_data(empty).count() == 0


def test_benchmark_passages(spark, docs, empty):
    passage = " ".join(LONG.split()[20:50])
    items = spark.createDataFrame([(7, passage), (8, "ONE"), (9, None), (None, "")], "item_id long, text string")
    for options in (SearchOptions(), SearchOptions(item_bytes=100, segment_bytes=2000)):
        got = contamination(find_passages(docs, items, options)).collect()
        assert len(got) == len(ROWS)
        assert {r.doc_id: (r.n_hit, r["items"]) for r in got if r.doc_id in (1, 5, 8, 9, 11)} == {
            1: (30, ["7"]), 5: (0, []), 8: (1, ["8"]), 9: (1, ["8"]), 11: (0, [])}
    assert find_passages(empty, items).count() == 0
    assert not contamination(find_passages(docs, empty.withColumnRenamed("doc_id", "item_id"))).where("n_hit > 0").count()


def test_word_scores_by_table_and_by_join(docs, empty):
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id != 3, true) as train")
    table, join = (word_scores.score_documents(marked, size).collect() for size in (1 << 20, 0))
    assert len(table) == len(ROWS)
    for a, b in zip(*(sorted(rows, key=lambda r: (str(r.doc_id), r.n_tokens, r.held_out)) for rows in (table, join)), strict=True):
        assert tuple(a)[:5] == tuple(b)[:5] and a.score == pytest.approx(b.score) and a.base_score == pytest.approx(b.base_score)
    score = {r.doc_id: r.score / r.n_tokens for r in table}
    assert score[3] > score[11]  # a near copy of training texts is likelier than rare characters
    assert word_scores.score_documents(empty.selectExpr("doc_id", "text", "true as train")).count() == 0


def test_word_scores_know_what_the_corpus_repeats(spark):
    """Made-up texts of random words: one occurs twice, one also held out, one with its words shuffled."""
    draw = random.Random(5)
    names = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(draw.choices(names, k=120)) for _ in range(60)]
    shuffled = " ".join(draw.sample(texts[0].split(), 120))
    rows = [(k, t, True) for k, t in enumerate(texts)] + [(100, texts[0], True), (101, texts[0], False), (102, shuffled, False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    score = {r.doc_id: r.score for r in word_scores.score_documents(frame).collect()}
    assert score[0] == pytest.approx(score[100]) == pytest.approx(score[101])
    assert score[0] > score[102] + 50
    assert score[0] > max(score[k] for k in range(1, 60)) + 50
    assert all(v < 0 for v in score.values())


def test_word_scores_depend_on_the_words_before(spark):
    """Made-up texts of random pairs of words; in one of those held out, every second word moves to another pair."""
    draw = random.Random(7)
    pairs = [(f"a{k}", f"b{k}") for k in range(60)]
    texts = [draw.choices(pairs, k=100) for _ in range(200)]
    own = draw.choices(pairs, k=100)
    apart = [(a, b) for (a, _), (_, b) in zip(own, own[1:] + own[:1], strict=True)]
    rows = [(k, " ".join(map(" ".join, t)), k < 200) for k, t in enumerate([*texts, own, apart])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    score = {r.doc_id: r.score for r in word_scores.score_documents(frame).where("held_out").collect()}
    assert score[200] > score[201] + 150


def test_pieces_equal_the_library_and_decode(docs, empty):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, texts = Pieces(open(model, "rb").read()), [t or "" for _, t in ROWS] + ["  two   spaces ", "x\0y\n"]
    ids, counts = own.encode(pa.array(texts))
    assert ids.tolist() == sum(sentencepiece.SentencePieceProcessor(model_file=model).encode(texts), [])
    assert own.decode(ids, counts) == texts
    back = decode_documents(encode_documents(docs)).collect()
    assert _sorted(back) == _sorted(docs.select("doc_id", "text").collect())
    assert encode_documents(empty).count() == 0


def test_archives_round_trip(spark, docs):
    pages = docs.selectExpr("doc_id as page_id", "'http://example.org/' as url", "text as html")
    got = web_archive.read_pages(web_archive.write_pages(pages, web_archive._new_folder(spark))).collect()
    assert len(got) == len(ROWS)
    stored = {r.payload_digest: r.payload for r in got if r.record_type == "response"}
    for r in got:
        assert len(stored[r.payload_digest]) == r.payload_bytes
    assert _sorted((r.page_id, stored[r.payload_digest]) for r in got) == _sorted((i, (t or "").encode()) for i, t in ROWS)
    assert {r.refers_to for r in got if r.page_id == 2} == {1}


def test_similar_texts(docs, empty):
    got = similar_texts(docs).collect()
    assert len(got) == len(ROWS)
    component = {r.doc_id: r.component for r in got if r.doc_id is not None}
    assert component[1] == component[2] == component[3] and component[8] == component[9]
    assert component[5] is component[6] is component[7] is None and component[1] != component[8]
    assert similar_texts(empty, Similarity(5, 80)).count() == 0


def test_repeated_passages(docs, empty):
    got = _sorted(tuple(r)[:5] for r in remove_repeats(docs).collect())
    place = {i: k for k, i in enumerate(ROWS)}
    seen, expected = set(), []
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, place[r])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert got == _sorted(expected)
    assert _sorted(tuple(r)[:5] for r in remove_repeats(docs, common=1).collect()) == got
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize(("text", "spans"), [  # made-up addresses
    ("ask john.doe at example dot com now", [(4, 31)]), ("ask jane at mail.example dot com now", [(4, 32)]),
    ("ask j.doe at mail.example dot co dot uk now", [(4, 39)]), ("ask jane at example [dot] com now", [(4, 29)]),
    ("ask АnnΕ@example.com now", [(4, 20)]), ("ask ВОВ@example.com", [(4, 19)]),
    ("we met at the dot", []), ("see you at example.com", [])])
def test_dotted_and_capital_disguises_keep_their_offsets(text, spans):
    plain = personal_data.detect(text)
    hidden = personal_data.disguised(text, plain)
    assert [(a, b) for a, b, _ in hidden] == spans
    assert not spans or personal_data.masked(text, plain + hidden).startswith("ask <email>")


def test_marks_of_all_scripts_and_texts_without_marks(spark):
    texts = [  # made up: Hindi, Urdu and Amharic sentences, verse, and prose with one menu-like line
        "यह एक साफ वाक्य है जिसमें शब्द सब काफी हैं।",
        "یہ ایک صاف جملہ ہے جس میں لفظ 7 کافی ہیں۔",
        "ይህ ንጹህ ዓረፍተ ነገር ነው ቃል 7 በቂ ቃላት አሉት።",
        "the river runs below the hill and carries every leaf away\nno bell is heard the mill is still and evening ends the day",
        "This sentence is long enough, and it has its marks, so that it stays in the text for good, as it should do here. "
        "A second one follows it, with as many words as the first, to make the whole text long enough for the last line.\n"
        "home products services about contact jobs press legal"]
    rows = clean_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(SENTENCE_MARKS.search(text.encode()) for text in texts[:3]) and not SENTENCE_MARKS.search(texts[3].encode())
    assert [(r.kept, r.n_failed_lines) for r in sorted(rows, key=lambda r: r.doc_id)] == [(True, 0)] * 4 + [(True, 1)]


def test_hard_wrapped_licence_texts(spark):
    texts = ["Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse\n   or promote products.",
             "Permission is hereby\n  granted, free of charge, to any person obtaining a copy", "It was placed into the public\ndomain."]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(d.label, r.text[d.start:d.start + 7]) for d in r.licenses] for r in rows} == {
        0: [("bsd-3-clause", "Neither")], 1: [("mit", "Permiss")], 2: [("public-domain", "placed ")]}


def test_few_suffixes_of_a_very_common_passage_are_exchanged():
    texts = [LONG[:400]] * 500
    rows = pa.table({"doc_id": range(500), "text": texts, "place": range(500), "wanted": pa.array([[100, 200]] * 500, pa.list_(pa.int32()))})
    runs = pa.Table.from_batches(_cut_runs(1)(iter(rows.to_batches())))
    assert sum(len(r["at"]) for r in runs.to_pylist() if r["shared"] is not None) == 2
