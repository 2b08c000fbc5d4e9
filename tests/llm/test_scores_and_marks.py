"""Personal data, benchmark passages, language, toxicity, mixing and archives."""

import gzip
import io
import random
import re
import time
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from transitlens.llm import decontaminate, language, mixing, personal_data, queries, toxicity, web_archive
from transitlens.llm.personal_data import KINDS, Span, all_spans, luhn, plain_spans


def test_plain_spans_equal_the_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice("a1.@-+ 25_(4é") for _ in range(draw.randint(0, 40)))
        want = [Span(*m.span(), k) for k, p in zip(KINDS, patterns) for m in re.finditer(p, text) if holds(k, m[0])]
        assert plain_spans(text) == personal_data.in_order(want), text


@pytest.mark.parametrize("text, disguised", [  # made-up addresses and numbers
    ("mail jo.doe [at] mail (dot) example [dot] com now", "jo.doe [at] mail (dot) example [dot] com"),
    ("write jo dot doe at example dot com please", "jo dot doe at example dot com"),
    ("call +4 four one seven nine 5 five five zero one two three now", "+4 four one seven nine 5 five five zero one two three"),
    ("ask jo at example dot ca today", "jo at example dot ca"), ("ask jo at example.com today", "jo at example.com"),
    ("host 192 dot 168 dot 1 dot 1 is up", "192 dot 168 dot 1 dot 1"), ("find us at example.com", None), ("he was at home.It rained", None),
    ("Tel. +4 neun eins sieben fünf 5 null zwei drei vier acht bitte", "+4 neun eins sieben fünf 5 null zwei drei vier acht"),
    ("tél. +3 trois un deux quatre 5 zéro sept huit neuf six merci", "+3 trois un deux quatre 5 zéro sept huit neuf six"),
    ("tel. +3 cuatro uno dos tres 5 cero siete ocho nueve seis gracias", "+3 cuatro uno dos tres 5 cero siete ocho nueve seis"),
    ("Please register at example.com", None), ("She works at booking.com", None), ("Prices start at amazon.de", None),
    ("We met at paypal.com", None), ("Contact us at example.com", None), ("try jo.doe at example.com", "jo.doe at example.com"),
    ("write to jo at example.com", "jo at example.com"), ("see jо@exаmple.com", "jо@exаmple.com"), ("look at the dot there", None), ("", None)])
def test_disguised_spans_map_back_to_the_source(text, disguised):
    spans = [text[s.start:s.end] for s in all_spans(text, plain_spans(text))]
    assert spans == ([disguised] if disguised else [])


def test_long_texts_take_time_in_proportion():
    for piece in ("a.", "a ", " ", "1 ", "a at ", "a@", "a dot ", "[ ", "one two ", "1.1."):
        text = "€ (at) " + piece * (1_000_000 // len(piece))
        started = time.process_time()
        all_spans(text, plain_spans(text))
        assert time.process_time() - started < 20, piece


def test_personal_data_report_keeps_every_row(docs):
    # Made-up data, plain and disguised.
    text = "é jo@example.com, 10.0.0.1 or ann at example dot org, +44 20 7946 0958"
    rows = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(50, text)], "doc_id long, text string"))
    got = personal_data.personal_data_report(rows).collect()
    (row,) = [r for r in got if r.doc_id == 50]
    plain = ["email:2:16", "ip:18:26", "phone:54:70"]
    assert len(got) == rows.count() and (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    assert row.spans == ",".join(plain[:2] + ["email:30:52"] + plain[2:]) and row.base_sha256 == sha256(",".join(plain).encode()).hexdigest()
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_windows", [1000, 3])
def test_contamination_equals_brute_force(corpus_spark, docs, block_windows):
    base = docs.filter("doc_id = 1").first().text
    items = [(1, " ".join(base.upper().split(" ")[20:45])), (2, "three"), (3, None), (None, "two three"), (4, "!"), (4, "nowhere")]
    benchmark = corpus_spark.createDataFrame(items, "item_id long, text string")
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(tuple(w[k:k + 10]), str(i) if i is not None else "") for i, t in items if (w := word(t))
               for k in range(max(1, len(w) - 9))}
    for r in decontaminate.mark_contamination(docs, benchmark, keep=docs.columns, block_windows=block_windows).collect():
        words, hit, names = word(r.text), set(), set()
        for window, name in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(name)
        marks = r[-1]
        got = {i for a, b in zip(marks.starts, marks.ends) for i in range(a, b)}
        assert (marks.n_words, got, marks["items"]) == (len(words), hit, sorted(names))


def test_languages_of_held_out_documents(corpus_spark):
    folder = tables_dir("sf0.01")
    found = queries.languages(corpus_spark, folder).join(corpus_spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_paths_equal_search_over_all_paths():
    draw = np.random.default_rng(2)
    scores = draw.normal(0, 3, (9, 2)).astype(np.float32)
    offsets = np.array([0, 0, 4, 9])
    path = language.best_paths(scores, offsets, 2.0)

    def value(own, row):
        return sum(row[i][x] for i, x in enumerate(own)) - 2.0 * sum(a != b for a, b in zip(own, own[1:]))

    for a, b in ((0, 4), (4, 9)):
        ways = [[n >> i & 1 for i in range(b - a)] for n in range(1 << (b - a))]
        assert path[a:b].tolist() == max(ways, key=lambda w: value(w, scores[a:b]))


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: r.lang_pred for r in language.language_report(docs).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {4, 5, 6, 7}


def test_toxic_documents_of_held_out_labels(corpus_spark, docs):
    folder = tables_dir("sf0.1")
    found = queries.toxic_documents(corpus_spark, folder).join(corpus_spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rate = {r.toxic: r.rate for r in found.filter("held_out").groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.85 and rate[0] < 0.03
    none = corpus_spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_report(docs.limit(0), none).count() == 0
    assert toxicity.toxicity_report(docs, none).count() == docs.count()


def test_short_and_wholly_toxic_texts_score_high(corpus_spark):
    # Made-up texts: the words "vile" and "foul" mark the toxic ones.
    draw, plain = random.Random(8), [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        words = draw.choices(plain, k=draw.randint(20, 200))
        for _ in range(3 * (i % 4 == 0)):
            words.insert(draw.randrange(len(words)), draw.choice(["vile", "foul"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    odd = {2000: "vile", 2001: "foul vile", 2002: "Vile word7", 2003: "vile " * 50, 2004: "word7", 2005: "new", 2006: "word1 word2", 2007: "", 2008: None}
    texts = corpus_spark.createDataFrame([r[:2] for r in rows] + list(odd.items()), "doc_id long, text string")
    labels = corpus_spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_report(texts, labels).collect() if r.doc_id >= 2000}
    assert got == {i: int(i < 2004) for i in odd}


def test_mix_meets_targets_and_repeats_alike(corpus_spark):
    documents = corpus_spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    report = mixing.mixing_report(documents).toPandas().sort_values("doc_id")
    sources = report.groupby("number").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(sources.taken - sources.target) <= 1).all() and (report.taken <= 3 * report["size"]).all()
    again = mixing.mixing_report(documents.repartition(7)).toPandas().sort_values("doc_id")
    assert (again.taken.values == report.taken.values).all()


def test_targets_are_capped_and_shared_anew():
    assert mixing.capped_targets(np.array([10., 1000., 0.]), np.array([5., 2., 1.])).tolist() == [30, 980, 0]


def test_mix_of_odd_and_empty_tables(docs):
    assert mixing.mixing_report(docs).count() == docs.count()
    assert mixing.mixing_report(docs.limit(0)).count() == 0


def test_archives_round_trip(corpus_spark):
    big, tricky = "é" * 600, "WARC/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 1000
    rows = [(1, "http://b.example.org/x", big), (9, "http://a.example.org/", big), (5, None, big), (2, "http://a.example.org/", tricky),
            (3, "not a\r\nurl", "small"), (4, "http://a.example.org/", "small"), (6, "", None), (None, "http://c", "no id"), (-7, "http://[", "")]
    pages = corpus_spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archive.archive_report(pages).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (1200, "revisit", 9), 9: (1200, "response", None), 5: (1200, "revisit", 9), 2: (len(tricky), "response", None),
        3: (5, "response", None), 4: (5, "response", None), 6: (0, "response", None), None: (5, "response", None), -7: (0, "response", None)}
    order = [(r.url_key, r.captured) for r in got]
    assert order == sorted(order) and len(got) == len(rows)
    assert web_archive.archive_report(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted(draw.randint(0, 20) for _ in range(draw.randint(0, 6))) for _ in range(k)]
        assert list(web_archive.merge_runs([[(x,) for x in run] for run in runs], lambda e: e)) == sorted((x,) for run in runs for x in run)


def test_revisit_records_say_why_and_many_runs_merge_in_order(corpus_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_FILE", 7)
    monkeypatch.setattr(web_archive, "HEAD_ROWS", 2)
    same = "same " * 300
    rows = [(i, f"http://site{i * 7 % 11}.example.org/{i % 5}", same if i % 10 == 0 else f"page {i}", "clash", 1) for i in range(200)]
    pages = corpus_spark.createDataFrame(rows, "page_id long, url string, html string, digest string, bytes int").repartition(4)
    folder = str(tmp_path / "archive")
    web_archive.write_archives(pages.withColumn("captured", F.timestamp_seconds("page_id")), folder)
    heads = [head for path in Path(folder).glob("*.gz") for head, _ in web_archive.records(io.BufferedReader(gzip.open(path)))]
    revisits = [head for head in heads if head["WARC-Type"] == "revisit"]
    assert len(heads) == 200 and len(revisits) == 19
    assert {head["WARC-Profile"] for head in revisits} == {"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    assert len({head["WARC-Refers-To"] for head in revisits}) == 1
    assert not any("WARC-Profile" in head for head in heads if head["WARC-Type"] == "response")
    order = [(r.url_key, r.captured, r.page_id) for r in web_archive.capture_index(corpus_spark, folder).collect()]
    assert len(order) == 200 and order == sorted(order)
