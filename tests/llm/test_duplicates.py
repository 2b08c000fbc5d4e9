"""Duplicate removal against brute force over small odd documents."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from transitlens.llm import exact_dedup, near_dedup, sentence_dedup, suffix_dedup
from transitlens.llm.components import components


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("most_contexts", [20_000, 1])
def test_repeated_strings_equal_brute_force(docs, most_contexts):
    texts = [(r.text or "").encode() for r in docs.collect()]
    size = suffix_dedup.LENGTH
    times = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if times[t[i:i + size]] > 1:
                gone[i:i + size] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[len(t), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()] += 1
    got = Counter((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
                  for r in rows_of(suffix_dedup.repeats_report(docs, most_contexts)))
    assert got == want


def test_exact_copies_equal_grouping(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    want = Counter()
    for text, members in groups.items():
        best = min(members)
        for m in members:
            want[None if m[1] else m[2], None if best[1] else best[2], len(members), m == best, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.mark_copies(docs).collect())) == want


def test_cuckoo_index_inserts_deletes_and_grows():
    index, keys = exact_dedup.Index(), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        assert index.get(key) is None
        index.insert(key, [i])
    for key in keys[::2]:
        index.delete(key)
        index.delete(key)
    assert [index.get(k) for k in keys] == [None if i % 2 == 0 else [i] for i in range(3000)]
    assert index.filter.size == 1500 and len(index.filter.table) > 64


def test_near_duplicates_equal_all_pairs(docs):
    plain = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in plain.collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_report(plain).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_dedup.near_duplicate_report(docs).count() >= docs.count()


def test_large_nodes_are_dealt_out_and_stay_connected(corpus_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 20)
    base = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(100)]
    report = near_dedup.near_duplicate_report(corpus_spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in report.collect()} == {0}


def test_copies_that_only_resemble_their_original_stay_with_it(corpus_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 20)
    draw, base = np.random.default_rng(4), [f"word{i}" for i in range(204)]
    rows = [(0, " ".join(base))]
    for i in range(1, 301):
        changed = set((10 * draw.choice(np.arange(1, 20), 4, replace=False) + draw.integers(0, 5)).tolist())
        rows.append((i, " ".join(f"new{i}x{k}" if k in changed else word for k, word in enumerate(base))))
    report = near_dedup.near_duplicate_report(corpus_spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in report.collect()} == {0}


def test_one_link_among_many_pairs_in_doubt_is_found(corpus_spark):
    shared, rows = [f"word{i}" for i in range(258)], []
    for side in "ab":
        whole = shared + [f"{side}{i}" for i in range(42)]
        for i in range(60):
            rows.append((len(rows), " ".join(whole[:4 * i + 4] + [f"new{side}{i}"] * (i > 0) + whole[4 * i + 4 + (i > 0):])))
    report = near_dedup.near_duplicate_report(corpus_spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in report.collect()} == {0}


def test_components_of_chains_and_stars(corpus_spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 51), (51, 50), (60, 60)]
    got = dict(map(tuple, components(corpus_spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 50: 50, 51: 50}


def test_later_sentence_spans_go(corpus_spark):
    first = "Here is one sentence that has some more words in it. And here comes another one with quite as many words. "
    rows = [(1, "Alone. " + first + "End."), (2, "Before it. " + first + "After it."), (3, None), (4, ""), (5, "No. No. No. No.")]
    got = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in
           sentence_dedup.without_repeated_sentences(corpus_spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 4, 0), 2: ("Before it. After it.", 4, 2), 3: ("", 0, 0), 4: ("", 0, 0), 5: (rows[4][1], 4, 0)}


def test_short_last_sentences_and_long_single_ones_go(corpus_spark):
    sentence = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + ". "
    passage, long = sentence("a", 12) + sentence("b", 12) + sentence("c", 5), sentence("d", 60)
    rows = [(1, "One. " + passage + "Two. " + long + "Three."), (2, "Four. " + passage + "Five."), (3, "Six. " + long + "Seven.")]
    got = {r.doc_id: (r.text, r.n_removed) for r in
           sentence_dedup.without_repeated_sentences(corpus_spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Four. Five.", 3), 3: ("Six. Seven.", 1)}


def test_empty_tables(docs):
    none = docs.limit(0)
    for report in (suffix_dedup.repeats_report, exact_dedup.mark_copies, near_dedup.near_duplicate_report,
                   sentence_dedup.without_repeated_sentences):
        assert report(none).count() == 0
