"""How a source's words differ from those of other sources in the same language.

Each text is cut into terms, runs of letters.  A language keeps the terms that several of its
documents have.  A group is one source's documents in one language; by its counts, with one added
to each, it gives every kept term a probability in billionths.  Two of them, p and q, diverge
in a term by (p - q)^2 / q, rounded down, so all sums are exact.

A term's divergence from its language depends on two counts alone, its own in the group and
in the language.  Terms with the same two form a cell.  There are few cells, so these are ranked
instead of terms: by value, with the number of terms that lie above each.  Only the cells that
reach the report's ranks are then spelled out in terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta

#: Documents of a language that must have a term, and terms listed for each group.
LEAST_DOCUMENTS, TOP_TERMS = 3, 200
#: Probabilities are whole numbers of this fraction.
SCALE = 1_000_000_000
BLOCK_BYTES = 4 << 20
#: Most numbers in a table of sources by terms.
TABLE_SIZE = 2_000_000

LETTERS = ((ta._bytes >= 65) & (ta._bytes <= 90)) | ((ta._bytes >= 97) & (ta._bytes <= 122)) | (ta._bytes >= 128)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For blocks of documents: how often each group has each term, and in how many documents."""
    for batch in batches:
        lang, source = (column.dictionary_encode() for column in batch.columns[:2])
        groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for block in ta.blocks(batch.column(2), BLOCK_BYTES):
            words = ta.words(block, LETTERS)
            if not len(words.starts):
                continue
            ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
            letters = ta.LOWER[block.data][LETTERS[block.data]]
            terms = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
            rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
            size = len(terms.dictionary)
            own, n = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
            keys = groups[block.first + own // size] * size + own % size
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            group, term = keys // size, keys % size
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(np.add.reduceat(n[order], first)),
                pa.array(np.diff(np.append(first, len(order))))], names=["lang", "source", "term", "n", "documents"])


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms that at least ``least`` documents of a language have: ``lang``, ``term``, ``total``
    occurrences, and how many each source has (``sources``).  Only counts are shuffled, not texts."""
    counted = docs.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources")
    ).filter(F.col("documents") >= least).drop("documents")


def _probability(count: str, total: str) -> Column:
    return F.expr(f"1 + (cast({count} + 1 as decimal(19)) * {SCALE}BD) div ({total})")


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(batches: Iterator[pa.RecordBatch], totals: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Divergence of each two sources of a language, summed over a batch's terms.  ``totals`` has,
    by language and source, what counts are divided by."""
    for batch in batches:
        langs, (starts, values) = np.array(batch.column(0).to_pylist(), object), (batch.column(1).offsets.to_numpy(), batch.column(1).values)
        for lang in set(langs):
            sources = pa.array(totals[lang], pa.string())
            number = pc.index_in(values.field("source"), value_set=sources)
            rows, width = np.flatnonzero(langs == lang), max(1, TABLE_SIZE // len(sources))
            sums = np.zeros((len(sources), len(sources)), np.int64)
            for part in np.split(rows, range(width, len(rows), width)):
                # The sources of the part's terms, one after another.
                sizes = starts[part + 1] - starts[part]
                at = np.repeat(starts[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                table = np.zeros((len(sources), len(part)), np.int64)
                table[number.take(pa.array(at)).to_numpy(), np.repeat(np.arange(len(part)), sizes)] = values.field("n").to_numpy()[at]
                for own, total in zip(table, totals[lang].values()):
                    seen, which = np.unique(own, return_inverse=True)
                    own[:] = np.array([1 + SCALE * (int(n) + 1) // total for n in seen], np.int64)[which]
                for i, own in enumerate(table):
                    sums[i] += ((own - table) ** 2 // table).sum(axis=1)
            one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(one), pa.string()), sources.take(pa.array(one)), sources.take(pa.array(other)),
                                              pa.array(sums[one, other])], names=["lang", "source", "item", "value"])


def _source_pairs(terms: DataFrame, groups: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """The divergence of each source from every other one of its language, 0 without kept terms."""
    sums = terms.select("lang", "sources").mapInArrow(
        partial(_compare, totals=totals), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _top_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source has relatively more often than its language."""
    group = ["lang", "source"]
    spread = terms.select("lang", "term", "total", F.inline("sources"))
    p, q = F.col("p"), F.col("q")
    cells = (spread.groupBy(*group, "n", "total").agg(F.count("*").alias("terms")).join(groups, group)
             .withColumn("p", _probability("n", "own_total")).withColumn("q", _probability("total", "lang_total"))
             .filter(p > q).select(*group, "n", "total", "terms", _divergence(p, q).alias("value")))
    by_value = W.partitionBy(*group).orderBy(F.desc("value"))
    # Each cell has a term, so cells that reach the top are among the top cells.
    ranked = cells.withColumn("place", F.rank().over(by_value)).filter(F.col("place") <= top)
    above = F.coalesce(F.sum("terms").over(by_value.rangeBetween(W.unboundedPreceding, -1)), F.lit(0))
    reached = ranked.withColumn("above", above).filter(F.col("above") < top).select(*group, "n", "total", "value")
    named = spread.join(reached, [*group, "n", "total"]).select(*group, F.col("term").alias("item"), "value")
    return named.withColumn("place", F.row_number().over(by_value.orderBy(F.desc("value"), "item"))).filter(F.col("place") <= top).drop("place")


def divergence_report(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source in a language, the other sources by how far they are from it (part
    ``pair``) and its own typical terms (part ``term``).

    Null texts, languages and sources are taken as empty ones; an empty one is a language or source
    like others.  A source whose documents have no kept term diverges by the counts added alone.
    Equal values rank by the item's UTF-8 bytes.  Rows count each, also if they repeat an id, and
    columns other than ``lang``, ``source`` and ``text`` are ignored.  One row for each language and
    source goes to the driver; the report has a row for each two of them.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = kept_terms(docs, least).checkpoint()
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("occurrences"))
    by_source = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", (F.coalesce("own", F.lit(0)) + F.coalesce("kept", F.lit(0))).alias("own_total"),
        F.coalesce(F.col("occurrences") + F.col("kept"), F.lit(0)).alias("lang_total")).checkpoint()
    totals: dict[str, dict[str, int]] = {}
    for row in groups.collect():
        totals.setdefault(row["lang"], {})[row["source"]] = row["own_total"]

    parts = [_source_pairs(terms, groups, totals).withColumn("part", F.lit("pair")),
             _top_terms(terms, groups, top).withColumn("part", F.lit("term"))]
    order = W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
