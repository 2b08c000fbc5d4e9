"""Passages of benchmark items inside documents.

An item is cut into windows of ten consecutive words (an item of fewer words is
one window).  A document contains a window when it has all its words in a row,
that is, all the window's five-word shingles at consecutive places.  As every
shingle is needed, it is enough to look for one: the shingle that the corpus
has least often.  Its place in the window says where the window would begin and
end, which must lie within the document; the other shingles then decide.

The benchmark goes to the tasks in blocks of bounded size and documents never
leave their task, so common passages put no load on any single one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import found, map_texts

WINDOW = 10
SHINGLE = 5
#: Windows sent to the tasks at once; a larger benchmark takes more passes.
BLOCK_WINDOWS = 200_000

MARKS = "n_words long, starts array<long>, ends array<long>, items array<string>"


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each different window of the benchmark: its number of ``words``, its
    ``shingles`` in order and the ``items`` that have it."""

    def cut(texts: pa.Array) -> dict[str, pa.Array]:
        rows = []
        for block in ta.blocks(texts):
            words = ta.words(block, ta.ALNUM)
            by_size = {size: ta.shingles(words, size) for size in range(1, SHINGLE + 1)}
            for i, n in enumerate(np.diff(words.offsets)):
                n_words = min(int(n), window)
                hashes, offsets = by_size[max(1, min(n_words, SHINGLE))]
                own = ta.signed(hashes[offsets[i]:offsets[i + 1]])
                each = n_words - min(n_words, SHINGLE) + 1
                rows.append([{"words": n_words, "shingles": own[k:k + each].tolist()}
                             for k in range(max(0, int(n) - n_words + 1) if n else 0)])
        return {"windows": pa.array(rows, pa.list_(pa.struct([("words", pa.int32()),
                                                             ("shingles", pa.list_(pa.int64()))])))}

    cuts = map_texts(benchmark, "windows array<struct<words: int, shingles: array<long>>>", cut, keep=("item_id",))
    return (found(cuts, F.col("item_id").cast("string").alias("item"))
            .select("item", F.explode("windows").alias("w")).groupBy("w.words", "w.shingles")
            .agg(F.sort_array(F.collect_set(F.coalesce("item", F.lit("")))).alias("items")))


class Lookup:
    """A block of windows, arranged for finding them in texts."""

    def __init__(self, windows: list) -> None:
        self.n_words = np.array([w["words"] for w in windows], np.int64)
        self.size = np.minimum(self.n_words, SHINGLE)
        self.n_shingles = self.n_words - self.size + 1
        self.shingles = np.zeros((len(windows), max(self.n_shingles, default=1)), np.uint64)
        for row, w in zip(self.shingles, windows):
            row[:len(w["shingles"])] = np.array(w["shingles"], np.int64).view(np.uint64)
        self.items = [w["items"] for w in windows]
        self.there = np.arange(self.shingles.shape[1]) < self.n_shingles[:, None]
        self.known = np.unique(self.shingles[self.there])

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle; forget the windows of which some
        shingle never occurs."""
        often = np.where(self.there, counts[np.searchsorted(self.known, self.shingles).clip(max=len(counts) - 1)],
                         np.iinfo(np.int64).max)
        self.place = often.argmin(axis=1)
        rarest = self.shingles[np.arange(len(often)), self.place]
        alive = np.flatnonzero(often.min(axis=1) > 0)
        self.order = alive[np.argsort(rarest[alive], kind="stable")]
        self.rarest = rarest[self.order]


def _hits(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of known hashes, and which they are."""
    slot = np.searchsorted(known, hashes).clip(max=max(len(known) - 1, 0))
    at = np.flatnonzero(known[slot] == hashes) if len(known) else np.zeros(0, np.int64)
    return at, slot[at]


def _count(batches, lookup: Lookup, column: int):
    counts = np.zeros(len(lookup.known), np.int64)
    for batch in batches:
        for block in ta.blocks(batch.column(column)):
            words = ta.words(block, ta.ALNUM)
            for size in np.unique(lookup.size):
                slots = _hits(ta.shingles(words, int(size))[0], lookup.known)[1]
                counts += np.bincount(slots, minlength=len(counts))
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])


def _occurrences(words: ta.Words, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first words and windows of all occurrences in a block."""
    found_at = []
    for size in np.unique(lookup.size[lookup.order]):
        hashes, offsets = ta.shingles(words, int(size))
        at, _ = _hits(hashes, lookup.rarest)
        low, high = (np.searchsorted(lookup.rarest, hashes[at], side) for side in ("left", "right"))
        at, nth = np.repeat(at, high - low), np.arange((high - low).sum())
        window = lookup.order[nth - np.repeat(np.cumsum(high - low) - high + low, high - low) + np.repeat(low, high - low)]
        row = np.searchsorted(offsets, at, "right") - 1
        first = at - lookup.place[window]
        fits = ((lookup.size[window] == size) & (first >= offsets[row])
                & (first + lookup.n_shingles[window] <= offsets[row + 1]))
        row, first, window = row[fits], first[fits], window[fits]
        same = np.ones(len(row), bool)
        for k in range(lookup.shingles.shape[1]):
            other = hashes[np.minimum(first + k, len(hashes) - 1)]
            same &= (k >= lookup.n_shingles[window]) | (other == lookup.shingles[window, k])
        found_at.append((row[same], first[same] - offsets[row[same]], window[same]))
    return tuple(np.concatenate(x) for x in zip(*found_at)) if found_at else (np.zeros(0, np.int64),) * 3


def _mark(texts: pa.Array, lookup: Lookup) -> dict[str, pa.Array]:
    n_words, starts, ends, items = [], [], [], []
    for block in ta.blocks(texts):
        words = ta.words(block, ta.ALNUM)
        n_words.append(np.diff(words.offsets))
        row, first, window = _occurrences(words, lookup)
        order = np.argsort(row, kind="stable")
        row, first, window = row[order], first[order], window[order]
        cuts = np.searchsorted(row, np.arange(block.last - block.first + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            starts.append(first[a:b])
            ends.append(first[a:b] + lookup.n_words[window[a:b]])
            items.append(sorted({x for w in np.unique(window[a:b]) for x in lookup.items[w]}) if b > a else [])
    longs = pa.list_(pa.int64())
    return {"n_words": pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), "starts": pa.array(starts, longs),
            "ends": pa.array(ends, longs), "items": pa.array(items, pa.list_(pa.string()))}


def mark_contamination(docs: DataFrame, benchmark: DataFrame, keep=("doc_id",), window: int = WINDOW,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The ``keep`` columns and a last one, a struct of the document's number of
    words, the word ranges (``starts``, ``ends``) that are windows of benchmark
    items, and those ``items``.

    Null and empty texts have no words.  An item without words has no window;
    a null ``item_id`` counts as an empty one; repeated items count once.
    """
    windows = item_windows(benchmark, window).checkpoint()
    passes = -(-windows.count() // block_windows) or 1
    block_of = F.pmod(F.xxhash64("words", "shingles"), F.lit(passes))
    texts, marked = docs.select("text"), None
    for i in range(passes):
        lookup = Lookup(windows.filter(block_of == i).collect())
        counts = np.zeros(max(len(lookup.known), 1), np.int64)
        for slot, n in texts.mapInArrow(partial(_count, lookup=lookup, column=0), "slot long, n long").groupBy(
                "slot").agg(F.sum("n")).toLocalIterator():
            counts[slot] = n
        lookup.order_by_rarity(counts)
        if marked is None:
            marked = map_texts(docs, MARKS, partial(_mark, lookup=lookup),
                               keep=[*keep] if passes == 1 or "text" in keep else [*keep, "text"])
        else:
            before, name = marked, marked.columns[-1]
            marked = map_texts(before, MARKS, partial(_mark, lookup=lookup), keep=before.columns)
            new = marked.columns[-1]
            both = [F.concat(f"{name}.{x}", f"{new}.{x}").alias(x) for x in ("starts", "ends")]
            marked = marked.select(*before.columns[:-1], F.struct(f"{new}.n_words", *both, F.array_sort(F.array_union(
                f"{name}.items", f"{new}.items")).alias("items")).alias(name))
    return marked.select(*keep, marked.columns[-1])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document its words, the words inside benchmark windows, and a
    digest of the items they come from."""
    marks = found(mark_contamination(docs, benchmark), "doc_id")
    # Sum of the parts of the ranges that no earlier range has covered.
    ranges = F.array_sort(F.arrays_zip("starts", "ends"))
    covered = F.aggregate(ranges, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                          lambda a, r: F.struct((a["n"] + F.greatest(F.lit(0), r["ends"] - F.greatest(a["to"], r["starts"]))).alias("n"),
                                                F.greatest(a["to"], r["ends"]).alias("to")), lambda a: a["n"])
    return marks.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))
