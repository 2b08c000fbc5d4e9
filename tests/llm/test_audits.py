"""Quality scores, divergence of sources and the hash tree."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from transitlens.llm import manifest, quality, queries, source_audit


@pytest.fixture(scope="module")
def odd_docs(docs):
    """The odd documents, more copies of which give terms several documents, with lengths of which some are null."""
    more = docs.withColumn("doc_id", F.col("doc_id") + 100).withColumn("source", F.concat("source", F.lit("ü")))
    return docs.union(more).withColumn("n_chars", F.when(F.col("doc_id") % 3 > 0, F.length("text").cast("long")))


def test_quality_of_held_out_documents(corpus_spark):
    folder = tables_dir("sf0.1")
    found = queries.good_documents(corpus_spark, folder)
    marked = found.join(corpus_spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    rate = {r.quality: r.rate for r in marked.groupBy("quality").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.98 and rate[0] < 0.05


def test_quality_of_odd_documents(corpus_spark, docs):
    labels = corpus_spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1), (8, 1), (13, 1), (12, 0), (12, 0), (7, 0), (9, None), (None, 1)], "doc_id long, quality int")
    got = quality.quality_report(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert len({r.score for r in got if r.doc_id in (4, 5, 6)}) == 1
    assert {r.score for r in quality.quality_report(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_report(docs.limit(0), labels).count() == 0


def divergence(rows, least, top):
    """The report by its definition."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def probabilities(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // total for t in kept}

        whole = probabilities(sum((counts[lang, name] for name in names), Counter()))
        each = {name: probabilities(counts[lang, name]) for name in names}
        for name in names:
            p = each[name]
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in each.items() if other != name]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, name][t] and p[t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                yield from ((lang, name, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("least, top", [(3, 200), (2, 7), (99, 5)])
def test_divergence_equals_its_definition(corpus_spark, odd_docs, least, top):
    for docs in odd_docs, corpus_spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet"):
        got = [tuple(r) for r in source_audit.divergence_report(docs, least, top).collect()]
        assert sorted(got) == sorted(divergence(docs.select("lang", "source", "text").collect(), least, top))
    assert source_audit.divergence_report(odd_docs.limit(0)).count() == 0


def test_small_tables_of_sources_give_the_same_sums(corpus_spark, odd_docs, monkeypatch):
    want = source_audit.divergence_report(odd_docs).filter("part = 'pair'").collect()
    monkeypatch.setattr(source_audit, "TABLE_SIZE", 10)
    assert sorted(source_audit.divergence_report(odd_docs).filter("part = 'pair'").collect()) == sorted(want)


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def folded(nodes, at, node):
    """Top of ``nodes``, the siblings of number ``at``, and the top with ``node`` in its place, one level at a time."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at - at % 2:at - at % 2 + 2]
        siblings += run[:at % 2] + run[at % 2 + 1:]
        run[at % 2] = node
        nodes, at, node = [joined(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2, joined(*run)
    return nodes[0], siblings, node


def manifest_of(rows):
    """The report by its definition."""
    def leaf(*values):
        return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        changed = doc_id is not None and crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
        trees[lang].append((doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, (n_chars or 0) + 1, text) if changed else None))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for name in names]
    subroots = [folded([r[1] for r in tree], 0, "")[0] for tree in trees]
    for number, tree in enumerate(trees):
        for at, (doc_id, own, changed) in enumerate(tree):
            subroot, low, node = folded([r[1] for r in tree], at, changed or own)
            root, high, node = folded(subroots, number, node)
            yield doc_id, own, subroot, root, joined(*low, *high), node, node == root


@pytest.mark.parametrize("storey", [12, 2, 1])
def test_manifest_equals_its_definition(corpus_spark, odd_docs, storey, monkeypatch):
    monkeypatch.setattr(manifest, "verify", lambda docs, now, verify=manifest.verify: verify(docs, now, storey))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    for docs in odd_docs, odd_docs.filter("doc_id = 1"), odd_docs.filter("lang is null"):
        got = [tuple(r) for r in manifest.manifest_report(docs).collect()]
        assert sorted(got, key=key) == sorted(manifest_of(docs.select("doc_id", "source", "lang", "n_chars", "text").collect()), key=key)
    assert manifest.manifest_report(odd_docs.limit(0)).count() == 0
