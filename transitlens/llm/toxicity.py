"""Toxicity of texts from two Kneser-Ney word models.

One model is fitted to toxic texts, one to ordinary ones.  Each takes a discount
off its words' counts and hands what it saves to a lower-order distribution that both share: in
how many different texts of either class a word occurs.  A word that training
saw rarely or never thus gets nearly the same probability from both and says
little.  Only words that some class has more often than the discount differ from
the rest, so these alone, with their full hashes, go to the tasks that score.

A text is scored by the difference of its log-likelihoods in both models, divided by its
length, and by the part of it that comes from words that clearly speak for the toxic model, as
a few such words are enough in a long text.  A logistic curve over both, fitted to texts neither
model has seen, turns them into a score.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import HELD_OUT, fold, found, map_texts

DISCOUNT = 2.0
#: Nats by which a word must speak for the toxic model to be clear.
CLEAR = 1.5
#: Of the four folds of documents, that which fits the logistic curve.
CURVE_FOLD = 3
#: Labelled rows, ordinary and toxic, that the curve is fitted to at most (about), chosen by a hash of the id.
CURVE_ROWS = (15_000, 5_000)
THRESHOLD = 0.3


class Odds(NamedTuple):
    """Log-odds of toxic against ordinary text for known words, in order of their hashes, and for all others."""

    words: np.ndarray
    known: np.ndarray
    other: float

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), self.other)
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        return np.where(self.words[at] == words, self.known[at], self.other)


def _word_sets(texts: pa.Array) -> dict[str, pa.Array]:
    """The different words of each text, as hashes."""
    words, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for block in ta.blocks(texts):
        found_words = ta.words(block, ta.ALNUM)
        for a, b in zip(found_words.offsets[:-1], found_words.offsets[1:]):
            own = np.unique(found_words.hashes[a:b])
            words.append(ta.signed(own))
            sizes.append(np.array([len(own)]))
    offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    return {"words": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(words)))}


#: Counts of a word: in ordinary and toxic texts outside the curve's fold, and in all.
COUNTS = ("ordinary", "toxic", "all_ordinary", "all_toxic")


def count_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """In how many different texts of each class each ``word`` occurs (``COUNTS``).

    All labelled documents count, copies of a text once.  Only their ids, hashes and words'
    hashes are joined with the labels, never whole texts."""
    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("one"), F.crc32(F.col("text").cast("binary")).alias("two"))
    different = texts.join(labels, "doc_id").groupBy("one", "two", "toxic").agg(F.min("doc_id").alias("doc_id"))
    words = found(map_texts(docs.filter(fold(F.col("doc_id")) != HELD_OUT), "words array<long>", _word_sets), "doc_id")
    # Labels are the small side and spread evenly, so the words needn't be sorted to meet them.
    rows = words.join(different.select("doc_id", F.col("toxic").alias("label")).hint("shuffle_hash"), "doc_id").select(
        (fold(F.col("doc_id")) == CURVE_FOLD).alias("curve"), "label", F.explode("words").alias("word"))
    return rows.groupBy("word").agg(
        *(F.count_if((F.col("label") == y) & ~F.col("curve")).alias(COUNTS[y]) for y in (0, 1)),
        *(F.count_if(F.col("label") == y).alias(COUNTS[y + 2]) for y in (0, 1)))


def fit(counts: DataFrame, ordinary: str = "all_ordinary", toxic: str = "all_toxic") -> Odds:
    """The log-odds of words from the number of texts of either class that have them.  Without
    texts of both classes no word says anything."""
    both = [ordinary, toxic]
    sums = counts.agg(F.count_if(F.greatest(*both) > 0), *(F.coalesce(F.sum(c), F.lit(0)) for c in both),
                      *(F.coalesce(F.sum(F.greatest(F.col(c) - DISCOUNT, F.lit(0))), F.lit(0)) for c in both)).first()
    total, kept_total = np.array(sums[1:3], float), np.array(sums[3:5], float)
    if not total.all():
        return Odds(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    saved = (total - kept_total) / total
    table = counts.filter(F.greatest(*both) > DISCOUNT).select("word", *both).toArrow()
    own = np.stack([table.column(c).to_numpy().astype(float) for c in both])
    shared = (own.sum(axis=0) + 0.1) / (total.sum() + 0.1 * sums[0])
    likely = np.maximum(own - DISCOUNT, 0) / total[:, None] + saved[:, None] * shared
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Odds(words[order], np.log(likely[1] / likely[0])[order], float(np.log(saved[1] / saved[0])))


def _compare(texts: pa.Array, odds: Odds) -> dict[str, pa.Array]:
    ratios, clear = [np.zeros(0)], [np.zeros(0)]
    for block in ta.blocks(texts):
        words = ta.words(block, ta.ALNUM)
        n = np.diff(words.offsets)
        row, says = np.repeat(np.arange(len(n)), n), odds.of(words.hashes)
        ratios.append(np.bincount(row, says, len(n)) / n.clip(min=1))
        clear.append(np.bincount(row, np.where(says > CLEAR, says, 0), len(n)) / n.clip(min=1))
    return {"ratio": pa.array(np.concatenate(ratios), pa.float64()), "clear": pa.array(np.concatenate(clear), pa.float64())}


def compare(docs: DataFrame, odds: Odds, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``ratio``, the nats by which both models differ for each word of the text, and
    ``clear``, those of words that clearly speak for the toxic one; 0 for texts without words."""
    return found(map_texts(docs, "ratio double, clear double", partial(_compare, odds=odds), keep=keep), *keep)


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slopes, one for each column of ``x``, and offset of the logistic curve from ``x`` to
    labels, by Newton's method with a slight pull to 0."""
    columns = np.column_stack([x, np.ones(len(x))])
    weights, pull = np.zeros(columns.shape[1]), np.full(columns.shape[1], 0.01)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        curvature = (columns * (p * (1 - p))[:, None]).T @ columns + np.diag(pull)
        step = np.linalg.solve(curvature, columns.T @ (toxic - p) - pull * weights)
        weights = weights + np.clip(step, -2, 2)
    return weights


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1; labels of held-out documents are never
    read.  Texts without words get what the curve gives to no evidence.  Repeated rows are scored
    each; of several labels for one id, toxic counts."""
    labels = labels.filter(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != HELD_OUT)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    counts = count_words(docs, labels).checkpoint()

    curve = labels.filter(fold(F.col("doc_id")) == CURVE_FOLD)
    sizes = {r["toxic"]: r["count"] for r in curve.groupBy("toxic").count().collect()}
    limit = [int(min(1.0, CURVE_ROWS[y] / max(sizes.get(y, 0), 1)) * (1 << 30)) for y in (0, 1)]
    sample = curve.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.when(F.col("toxic") == 1, limit[1]).otherwise(limit[0]))
    # The ids of so few rows can go to every task, so no text has to move.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    strength = F.log(F.col("clear") + 1e-3)
    seen = compare(known, fit(counts, "ordinary", "toxic"), keep=("toxic",)).select(strength.alias("x"), "ratio", "toxic").toArrow()
    x = np.column_stack([seen["x"].to_numpy(), seen["ratio"].to_numpy()])
    by_strength, by_ratio, offset = fit_curve(x, seen["toxic"].to_numpy().astype(float)).tolist()

    # With the curve known, its rows can teach words too.
    score = 1 / (1 + F.exp(-(strength * by_strength + F.col("ratio") * by_ratio + offset)))
    return compare(docs, fit(counts)).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), score.alias("score"),
        F.when(score >= THRESHOLD, 1).otherwise(0).alias("predicted"), "ratio", "clear")
