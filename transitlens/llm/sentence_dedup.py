"""Repeated spans of sentences.

The fewest consecutive sentences that make a span, at least two with SPAN_WORDS words, are hashed
from every sentence on and up to every sentence, so that they cover a repeated passage to both its
ends.  A sentence of over LONG_WORDS words is a span by itself.  Spans that occur again anywhere are joined over all documents; the
first keeps its sentences, and all sentences that another one covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import found, map_texts

SPAN_SENTENCES, SPAN_WORDS, LONG_WORDS = 2, 20, 50
_ends = np.isin(ta._bytes, list(b".!?"))


def _sentences(block: ta.Block, words: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence of a block and, one longer than the rows, each row's first
    sentence.  A sentence ends with a word that ends in . ! or ?, or with the line."""
    line_breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
    last = np.ones(len(words.starts), bool)
    if len(last):
        last[:-1] = _ends[block.data[words.ends[:-1] - 1]] | (line_breaks[words.starts[1:]] > line_breaks[words.ends[:-1]])
        last[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = True
    firsts = np.flatnonzero(np.concatenate([[True], last[:-1]])) if len(last) else np.zeros(0, np.int64)
    return firsts, np.searchsorted(firsts, words.offsets)


def _spans(texts: pa.Array) -> dict[str, pa.Array]:
    """For each text its spans: their hashes, first sentences and numbers of sentences."""
    hashes, begins, lengths, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for block in ta.blocks(texts):
        words = ta.words(block)
        firsts, offsets = _sentences(block, words)
        bounds = np.append(firsts, len(words.starts))
        at, row = np.arange(len(firsts)), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        end = np.maximum(np.searchsorted(bounds, firsts + SPAN_WORDS), at + SPAN_SENTENCES)
        onward = end <= offsets[1:][row]
        start = np.minimum(np.searchsorted(bounds, bounds[1:] - SPAN_WORDS, "right") - 1, at + 1 - SPAN_SENTENCES)
        # Many spans are the shortest in both directions; those are taken once.
        back = (start >= offsets[:-1][row]) & (end[start] != at + 1)
        long = np.diff(bounds) > LONG_WORDS
        first = np.concatenate([at[onward], start[back], at[long]])
        last = np.concatenate([end[onward], at[back] + 1, at[long] + 1])
        order = np.argsort(first, kind="stable")
        first, last = first[order], last[order]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * ta.powers(len(words.hashes)))])
        hashes.append(ta.signed(ta.mix(ta.span_hashes(sums, bounds[first], bounds[last]))))
        begins.append(first - offsets[:-1][row[first]])
        lengths.append(last - first)
        sizes.append(np.bincount(row[first], minlength=len(offsets) - 1))
    offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    lists = lambda parts, kind: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))
    return {"spans": lists(hashes, pa.int64()), "begins": lists(begins, pa.int32()), "lengths": lists(lengths, pa.int32())}


def _remove(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts, lengths = (batch.column(i).to_pylist() for i in (2, 3))
        rows = []
        for block in ta.blocks(batch.column(1)):
            words = ta.words(block)
            begins, offsets = _sentences(block, words)
            for i in range(block.last - block.first):
                text = block.data[block.offsets[i]:block.offsets[i + 1]]
                own = np.append(words.starts[begins[offsets[i]:offsets[i + 1]]] - block.offsets[i], len(text))
                gone = np.zeros(len(own), np.int64)
                for first, length in zip(firsts[block.first + i] or (), lengths[block.first + i] or ()):
                    gone[first:first + length] = 1
                # White space before the first sentence stays.
                parts = [text[:own[0]].tobytes()] + [text[own[k]:own[k + 1]].tobytes() for k in np.flatnonzero(gone[:-1] == 0)]
                rows.append((b"".join(parts).decode(), len(own) - 1, int(gone.sum())))
        texts, n, removed = zip(*rows) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n, pa.int64()),
                                          pa.array(removed, pa.int64())], names=["doc_id", "text", "n_sentences", "n_removed"])


def without_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Each document's text without its repeated sentences, and how many it had and lost.

    A span's first occurrence is that with the smallest document id, then place.  Null texts count
    as empty.  Rows that repeat are documents of their own only if their texts differ."""
    ids = ["doc_id", "fingerprint"]
    docs = docs.select("doc_id", F.xxhash64("text").alias("fingerprint"), "text")
    packed = found(map_texts(docs, "spans array<long>, begins array<int>, lengths array<int>", _spans, keep=ids), *ids).checkpoint()
    spans = packed.select(*ids, F.explode(F.arrays_zip("spans", "begins", "lengths")).alias("span")).select(
        *ids, F.col("span.begins").alias("first"), F.col("span.spans").alias("hash"), F.col("span.lengths").alias("length"))
    # Written first: a join right on top of a grouping can't split the rows of a frequent key.
    stays = spans.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct(*ids, "first")).alias("stays")).filter(
        "times > 1").drop("times").checkpoint()
    goes = spans.join(stays, "hash").filter(~F.struct(*ids, "first").eqNullSafe(F.col("stays"))).groupBy(*ids).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("length").alias("lengths"))
    same = docs["doc_id"].eqNullSafe(goes["doc_id"]) & docs["fingerprint"].eqNullSafe(goes["fingerprint"])
    return docs.join(goes, same, "left").select(docs["doc_id"], "text", "firsts", "lengths").mapInArrow(
        _remove, "doc_id long, text string, n_sentences long, n_removed long")
